"""Loading a whole batch of the eleven tables, parents first, with rejects.

A row is rejected when it breaks a rule of its own table (a missing required
value, a value too long or out of range, a key or unique value shared with
another row) or when a non-NULL reference names a parent row that was not
loaded. Because parents are loaded first and children are checked against the
stored parents, a rejected customer takes its addresses, orders and notes with
it, and a rejected order its lines and payments. Identical repeated rows count
as one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.text import folded
from shopledger.operators.integrity import apply_defaults
from shopledger.schema import DATABASE_TABLES, SMALL_ID_RANGE, spec
from shopledger.sources.files import append_rows, read_stored, table_exists

REASON = T.StructType([T.StructField("rule", T.StringType()),
                       T.StructField("column_name", T.StringType())])


def _reason(flag: Column, rule: str, column: str) -> Column:
    return F.when(flag, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _value(column: str, dtype: T.DataType) -> dict[str, Column]:
    """The value of a key or reference as ``number`` or, for a text, as ``text``."""
    is_text = isinstance(dtype, T.StringType)
    return {"number": F.lit(None).cast("bigint") if is_text else F.col(column).cast("bigint"),
            "text": F.col(column) if is_text else F.lit(None).cast("string")}


def broken_values(rows: DataFrame, table: str, parents: Mapping[str, DataFrame],
                  repeated: DataFrame) -> DataFrame:
    """``rule, column_name, number, text``: each value that several of the distinct ``rows`` share in
    a unique column, and each reference to no row of ``parents`` (the parent rows loaded).
    ``repeated`` are the rows whose key came more than once, so no others can share theirs."""
    s = spec(table)
    types = dict(s.columns)
    found = []
    for c in s.unique_columns:
        value = folded(c) if isinstance(types[c], T.StringType) else F.col(c)
        shared = ((repeated if c == s.key else rows).where(F.col(c).isNotNull())
                  .groupBy(value.alias(c)).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
        # Collation belongs to the comparison, so texts are stored as plain ones.
        plain = (shared.withColumn(c, F.collate(c, "UTF8_BINARY"))
                 if isinstance(types[c], T.StringType) else shared)
        found.append(("unique", c, plain))
    for fk in s.foreign_keys:
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        found.append(("foreign_key", fk.column,
                      rows.where(F.col(fk.column).isNotNull()).select(fk.column).distinct()
                      .join(keys, fk.column, "left_anti")))
    parts = [values.select(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                           *[v.alias(n) for n, v in _value(c, types[c]).items()])
             for rule, c, values in found]
    return reduce(DataFrame.unionByName, parts)


def with_reasons(rows: DataFrame, table: str, broken: DataFrame) -> DataFrame:
    """Adds ``_reasons``: the (rule, column) pairs that a row breaks, given the ``broken`` values."""
    s = spec(table)
    lo, hi = SMALL_ID_RANGE
    types = dict(s.columns)
    checks = [_reason(F.col(c).isNull(), "not_null", c) for c in s.required_columns]
    checks += [_reason(F.coalesce(F.char_length(c) > n, F.lit(False)), "domain", c)
               for c, n in s.lengths.items()]
    checks += [_reason(F.coalesce(~F.col(c).between(lo, hi), F.lit(False)), "domain", c)
               for c in s.small_ids]
    flagged = rows
    by_value = [("unique", c) for c in s.unique_columns]
    by_value += [("foreign_key", fk.column) for fk in s.foreign_keys]
    for i, (rule, c) in enumerate(by_value):
        is_text = isinstance(types[c], T.StringType)
        # Each broken value stands there once, so the join multiplies no row.
        values = (broken.where((F.col("rule") == rule) & (F.col("column_name") == c))
                  .select((folded("text") if is_text else F.col("number")).alias(f"_b{i}")))
        flagged = flagged.join(values, (folded(c) if is_text else F.col(c)) == F.col(f"_b{i}"), "left")
        checks.append(_reason(F.col(f"_b{i}").isNotNull(), rule, c))
    return (flagged.withColumn("_reasons", F.array_compact(F.array(*checks)))
            .select(*rows.columns, "_reasons"))


def distinct_rows(rows: DataFrame, key: str, path: str) -> DataFrame:
    """``rows`` with identical ones once. These share their key, so only rows with a repeated key
    are compared; the repeated keys and the distinct rows that have them are stored as ``<path>/keys``
    and ``<path>/rows``."""
    spark = rows.sparkSession
    (rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
     .where(F.col("_n") > 1).select("_key").write.mode("overwrite").parquet(f"{path}/keys"))
    repeated = spark.read.parquet(f"{path}/keys")
    same = F.col(key).eqNullSafe(F.col("_key"))
    (rows.join(repeated, same, "left_semi").distinct()
     .write.mode("overwrite").parquet(f"{path}/rows"))
    return rows.join(repeated, same, "left_anti").unionByName(
        spark.read.schema(rows.schema).parquet(f"{path}/rows"))


def load_batch(spark: SparkSession, batch: Mapping[str, DataFrame], target: str,
               now: dt.datetime, names=DATABASE_TABLES) -> DataFrame:
    """Load a batch into the tables under ``target`` (``<target>/<table>``).

    Per table, parents first: fill omitted columns with defaults, de-duplicate
    identical rows and stage them, attach every broken rule, append the
    clean rows whose key is not stored yet (so rerunning the batch adds nothing),
    and quarantine the rejected rows under ``<target>/_rejects/<table>`` with rule
    and column. Children are checked against the stored parent tables, which also
    cuts the lineage between tables. Returns ``table_name, loaded, rejected``.

    Repeated keys and missing parents are found from single columns and stored. They are few
    in most batches, so that Spark can send them to the rows instead of shuffling whole rows
    for each rule. Rows are counted while the rejects among them are written.
    """
    loaded_tables: dict[str, DataFrame] = {}
    counts = []
    for name in names:
        s = spec(name)
        staging, broken = f"{target}/_staging/{name}", f"{target}/_broken/{name}"
        repeated = f"{target}/_repeated/{name}"
        rows = distinct_rows(apply_defaults(batch[name], name, now), s.key, repeated)
        rows.write.mode("overwrite").parquet(staging)
        rows = spark.read.schema(s.schema).parquet(staging)
        (broken_values(rows, name, loaded_tables,
                       spark.read.schema(s.schema).parquet(f"{repeated}/rows"))
         .write.mode("overwrite").parquet(broken))
        staged = with_reasons(rows, name, spark.read.parquet(broken))
        clean = staged.where(F.size("_reasons") == 0).drop("_reasons")
        path = f"{target}/{name}"
        if table_exists(spark, path):
            clean = clean.join(read_stored(spark, path, name).select(s.key), s.key, "left_anti")
        append_rows(spark, path, name, clean)
        loaded_tables[name] = read_stored(spark, path, name)
        judged, rejected = Observation(f"judged:{name}"), F.size("_reasons") > 0
        rejects = (staged.select(s.key, "_reasons")
                   .observe(judged, F.count(F.lit(1)).alias("rows"),
                            F.count_if(rejected).alias("rejected"))
                   .where(rejected)
                   .select(F.lit(name).alias("table_name"), F.explode("_reasons").alias("r"),
                           F.col(s.key).cast("bigint").alias("row_key"))
                   .select("table_name", "r.rule", "r.column_name", "row_key"))
        rejects.write.mode("overwrite").parquet(f"{target}/_rejects/{name}")
        found = judged.get
        counts.append((name, found["rows"] - found["rejected"], found["rejected"]))
    return spark.createDataFrame(counts, "table_name string, loaded bigint, rejected bigint")
