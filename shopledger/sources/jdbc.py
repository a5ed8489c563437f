"""Parallel extract of a table or query result from an operational database.

The read is split into ``num_partitions`` ranges of a numeric key so that the
executors pull in parallel, each over its own connection. The key's bounds are
asked of the database first (one small aggregate query); the rows themselves
never pass through the driver. Rows outside the bounds are still read: Spark's
first and last ranges are open-ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.schema import spec


def _relation(table_or_query: str) -> str:
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        return f"({text}) src"
    return text


def key_bounds(spark: SparkSession, url: str, table_or_query: str, key: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` of the relation, from the database."""
    bounds_sql = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {_relation(table_or_query)}) b"
    row = spark.read.jdbc(url, bounds_sql, properties=properties).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, key: str,
              num_partitions: int, properties: dict[str, str] | None = None,
              table: str | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table_or_query`` in ``num_partitions`` parallel key ranges.

    ``properties`` carries the driver class and credentials. When ``table`` names
    one of the declared tables, the result is cast to its declared schema.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table_or_query, key, props)
    relation = _relation(table_or_query)
    if lo is None or hi is None or num_partitions <= 1 or lo == hi:
        df = spark.read.jdbc(url, relation, properties=props)
    else:
        df = spark.read.jdbc(url, relation, column=key, lowerBound=int(lo), upperBound=int(hi),
                             numPartitions=num_partitions, properties=props)
    if table is not None:
        df = df.to(spec(table).schema)
    return df
