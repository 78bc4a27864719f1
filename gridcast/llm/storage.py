"""Where the operators read tables and keep intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.tables import new_run_id, shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run's output, below the shared folder that all executors reach."""
    return f"{shared_dir(spark)}/gridcast/{name}/run={new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then read only the columns they need, and a lost executor
    costs a reread instead of the work that made the rows.
    """
    return Steps(df.sparkSession).write(df, name)


class Steps:
    """Tables that one run writes for its own later steps, each removable once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.folders[name] = new_folder(self.spark, name)
        df.write.parquet(self.folders[name])
        return self.spark.read.schema(df.schema).parquet(self.folders[name])

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
