from pyspark.sql import functions as F

from gridcast.operators.versions import resolve_versions
from gridcast.streaming.points import STATE_STORE, state_on_disk


def test_state_of_a_stream_is_kept_on_disk(spark, scratch):
    landing = f"{scratch.root}/landing"
    spark.range(20).select((F.col("id") % 5).alias("key"), F.col("id").alias("updated_at")).write.parquet(landing)
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    resolved = resolve_versions(spark.readStream.schema("key long, updated_at long").parquet(landing), ["key"])
    writer = resolved.writeStream.outputMode("update").format("memory").queryName("stream_state")
    with state_on_disk(spark):
        query = writer.option("checkpointLocation", f"{scratch.root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert {name: spark.conf.get(name, None) for name in STATE_STORE} == before
    assert sorted(spark.table("stream_state").select("key", "updated_at").collect()) == [(k, k + 15) for k in range(5)]
