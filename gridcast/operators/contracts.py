"""Schema contracts and integrity checks: missing columns, casts, repeated keys, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.errors import ContractError
from gridcast.functions.columns import integral, number

Contract = Sequence[tuple[str, str]]

INTEGER_TYPES = {"bigint", "int", "integer", "long", "smallint", "tinyint"}


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from ``df``, sorted by name."""
    return sorted(set(required) - set(df.columns))


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> None:
    """Raise naming the missing columns, sorted, when ``df`` lacks any of ``required``."""
    missing = missing_columns(df, required)
    if missing:
        raise ContractError(f"{table} is missing required columns: {missing}")


def conform_schema(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """Cast the contract's columns to their types and keep every other column unchanged.

    Fails at once, naming the missing columns sorted, when a contract column
    is absent.  Integer columns accept a zero fraction (``7.0``) and fail the
    job on NULL or a fraction; NaN in a DOUBLE column becomes NULL, and text
    that is not a number fails the job.  Contract
    columns come first, in contract order, then the extra columns.
    """
    require_columns(df, [name for name, _ in contract], table)
    selected = []
    for name, kind in contract:
        kind = kind.lower()
        if kind in INTEGER_TYPES:
            value = integral(F.col(name), f"{table}.{name}").cast(kind)
        elif kind == "double":
            value = number(F.col(name), f"{table}.{name}")
        else:
            value = F.col(name).cast(kind)
        selected.append(value.alias(name))
    names = {name for name, _ in contract}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*selected, *extras)


def lossless(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """The contract's columns in their types; NULL stays, and a value that does not fit its type fails the job.

    Missing columns fail at once, named and sorted.
    """
    require_columns(df, [name for name, _ in contract], table)
    own = dict(df.dtypes)
    selected = []
    for name, kind in contract:
        value, given = F.col(name).try_cast(kind), F.col(name)
        problem = F.concat(F.lit(f"{table}.{name} does not fit {kind}: "), given.cast("string"))
        selected.append(F.when(given.eqNullSafe(value.try_cast(own[name])), value).otherwise(F.raise_error(problem).cast(kind)).alias(name))
    return df.select(*selected)


def audit_table(df: DataFrame, contract: Contract, table: str, key: Sequence[str], known: DataFrame) -> DataFrame:
    """One row on how ``df`` keeps its contract, from one pass over it.

    ``table_name, row_count, repeated_keys`` (distinct keys of several rows),
    ``required_nulls`` (in the id, the first column of ``key``, and whole-number
    columns), ``missing_values`` (NULL in other contract columns),
    ``orphan_keys`` (distinct id and season that ``known`` lacks), ``passed``.
    Rows are counted per key before the shuffle, so no key fills a task.
    """
    required = [name for name, kind in contract if kind in INTEGER_TYPES or name == key[0]]
    others = [name for name, _ in contract if name not in required]
    nulls = lambda names: F.sum(sum((F.col(c).isNull().cast("long") for c in names), F.lit(0).cast("long")))
    entity = list(key[:2])
    per_key = lossless(df, contract, table).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), nulls(required).alias("_required"), nulls(others).alias("_missing")
    )
    per_entity = per_key.groupBy(*entity).agg(
        F.sum("_rows").alias("_rows"), F.count_if(F.col("_rows") > 1).alias("_repeated"),
        F.sum("_required").alias("_required"), F.sum("_missing").alias("_missing"),
    )
    matched = per_entity.join(known.select(*entity).distinct().withColumn("_known", F.lit(True)), entity, "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return matched.agg(
        total("_rows").alias("row_count"), total("_repeated").alias("repeated_keys"), total("_required").alias("required_nulls"),
        total("_missing").alias("missing_values"), F.count_if(F.col("_known").isNull()).alias("orphan_keys"),
    ).select(
        F.lit(table).alias("table_name"), "*", ((F.col("repeated_keys") == 0) & (F.col("required_nulls") == 0)).alias("passed")
    )


def duplicate_keys(dim: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur in two or more rows of ``dim``, with ``row_count``; NULL keys are ignored.

    A partial (map-side) count makes a hot key cost one row per task in the shuffle.
    """
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        dim.where(not_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_keys(facts: DataFrame, dim: DataFrame, key: Sequence[str], name_col: str = "name") -> DataFrame:
    """Distinct fact keys with no dimension row that has that key and a non-NULL ``name_col``.

    NULL keys never match (anti join, not NOT IN), so they are reported.
    """
    named = dim.where(F.col(name_col).isNotNull()).select(*key)
    return facts.select(*key).distinct().join(named, list(key), "left_anti")


def sample_keys(rows: DataFrame, limit: int = 20) -> list[tuple]:
    """A bounded sample of offending keys for an error message."""
    return [tuple(r) for r in rows.limit(limit).collect()]


def check_no_rows(rows: DataFrame, message: str, limit: int = 20) -> None:
    """Raise ``ContractError`` with a bounded sample when ``rows`` is not empty."""
    sample = sample_keys(rows, limit)
    if sample:
        raise ContractError(f"{message}: {sample}")


def null_audit(df: DataFrame, column: str) -> DataFrame:
    """One row: ``rows`` in ``df`` and ``null_predictions``, the rows whose ``column`` is NULL."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(column).isNull()).alias("null_predictions"),
    )
