"""Integrity rules as set-based jobs, and the loading primitives built on them.

The source database enforced keys, ``NOT NULL``, lengths and references row by
row. Here each rule is a scan (or a grouped aggregate plus a join) over a whole
table, and every violation is a row ``(table_name, rule, column_name, row_key)``
where ``row_key`` is the offending row's first column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.text import folded
from shopledger.operators.lines import parts_for
from shopledger.schema import DATABASE_TABLES, NOW, SMALL_ID_RANGE, TABLES, spec
from shopledger.session import shared_dir

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]


def _violations(df: DataFrame, table: str, rule: str, flags: list[tuple[str, Column]]) -> DataFrame:
    """One scan: explode the names of the flagged columns of each row."""
    key = spec(table).key
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return (df.select(F.col(key).cast("bigint").alias("row_key"),
                      F.explode(names).alias("column_name"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    "column_name", "row_key")
            .dropDuplicates(["column_name", "row_key"]))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _tables(tables: Mapping[str, DataFrame], names) -> list[tuple[str, DataFrame]]:
    return [(n, tables[n]) for n in names]


def check_not_null(tables: Mapping[str, DataFrame],
                   names=DATABASE_TABLES) -> DataFrame:
    """Missing values in required columns; the empty string is a value."""
    parts = []
    for name, df in _tables(tables, names):
        s = spec(name)
        flags = [(c, F.col(c).isNull()) for c in s.required_columns]
        parts.append(_violations(df, name, "not_null", flags))
    return _union(parts)


def _key_value(name: str, column: str) -> Column:
    dtype = dict(spec(name).columns)[column]
    c = F.col(column)
    return folded(c) if isinstance(dtype, T.StringType) else c


def check_unique(tables: Mapping[str, DataFrame], names=DATABASE_TABLES) -> DataFrame:
    """Rows whose primary key or unique column value occurs in two or more rows.

    Strings compare ignoring case and accents, without trimming; NULLs never
    collide. Counts are a grouped aggregate (combined map-side, so a hot value is
    cheap). Nearly every primary key is a group of its own, so these are dealt out in parts of
    bounded size first. A repeated primary key names its rows itself; the rows of another
    repeated value are found with a semi join on the repeated values only.
    """
    parts = []
    for name, df in _tables(tables, names):
        s = spec(name)
        for column in s.unique_columns:
            keyed = df.select(F.col(s.key).cast("bigint").alias("row_key"),
                              _key_value(name, column).alias("v")).where(F.col("v").isNotNull())
            if column == s.key:
                keyed = keyed.select("v").repartition(parts_for(df), "v")
            repeated = (keyed.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > 1).select("v"))
            found = (repeated.select(F.col("v").cast("bigint").alias("row_key"))
                     if column == s.key else
                     keyed.join(repeated, "v", "left_semi").dropDuplicates(["row_key"]))
            parts.append(found.select(F.lit(name).alias("table_name"),
                                      F.lit("unique").alias("rule"),
                                      F.lit(column).alias("column_name"), "row_key"))
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame], names=DATABASE_TABLES) -> DataFrame:
    """Rows whose non-NULL reference names no parent row (anti join per key). The parents are
    joined as they are, so that Spark can split a parent with a large share of the children."""
    parts = []
    for name, df in _tables(tables, names):
        s = spec(name)
        for fk in s.foreign_keys:
            parent = tables[fk.parent].select(F.col(fk.parent_column).alias("_ref"))
            child = df.select(F.col(s.key).cast("bigint").alias("row_key"),
                              F.col(fk.column).alias("_ref")).where(F.col("_ref").isNotNull())
            parts.append(child.join(parent, "_ref", "left_anti")
                         .select(F.lit(name).alias("table_name"),
                                 F.lit("foreign_key").alias("rule"),
                                 F.lit(fk.column).alias("column_name"), "row_key")
                         .dropDuplicates(["row_key"]))
    return _union(parts)


DOMAIN_TABLES = tuple(n for n in DATABASE_TABLES if TABLES[n].lengths or TABLES[n].small_ids)


def check_domains(tables: Mapping[str, DataFrame], names=DOMAIN_TABLES) -> DataFrame:
    """Values longer than the declared length (in characters) or lookup ids
    outside 0..255. NULLs pass."""
    lo, hi = SMALL_ID_RANGE
    parts = []
    for name, df in _tables(tables, names):
        s = spec(name)
        flags = [(c, F.char_length(c) > n) for c, n in s.lengths.items()]
        flags += [(c, ~F.col(c).between(lo, hi)) for c in s.small_ids]
        flags = [(c, F.coalesce(cond, F.lit(False))) for c, cond in flags]
        if flags:
            parts.append(_violations(df, name, "domain", flags))
    return _union(parts)


def all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables), check_unique(tables),
                   check_foreign_keys(tables), check_domains(tables)])


def count_violations(violations: DataFrame) -> DataFrame:
    """Violations per (table_name, rule, column_name)."""
    return (violations.groupBy("table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def apply_defaults(batch: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Fill columns the batch omits with their declared default (NULL when there
    is none). A column that is present keeps its values, NULLs included."""
    s = spec(table)
    present = set(batch.columns)
    cols = []
    for name, dtype in s.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
            continue
        default = s.defaults.get(name)
        if default is NOW:
            if now is None:
                raise ValueError(f"{table}.{name} defaults to the current time; pass now")
            default = now
        cols.append(F.lit(default).cast(dtype).alias(name))
    return batch.select(*cols)


def in_ranges(df: DataFrame, order_cols: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``_range``, the number of the range of ``order_cols`` that a row lies in, and ``_at``, its
    place in that range from 1.

    Spark cuts the ranges by a sample of the rows, so they hold about equal numbers of rows however
    the values lie, and chooses how many unless told. The result is checkpointed: read
    twice, it has the same ranges.
    """
    shared_dir(df.sparkSession)
    row = F.monotonically_increasing_id()  # the partition's number, and 33 bits for the row's
    parts = [ranges] if ranges else []
    return (df.repartitionByRange(*parts, *order_cols).sortWithinPartitions(*order_cols)
            .withColumn("_at", row)
            .withColumns({"_range": F.shiftright("_at", 33).cast("int"),
                          "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1})
            .checkpoint())


def number_in_order(df: DataFrame, order_cols: list[str], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_cols``, with no gaps.

    A single global ``row_number`` would run in one task. Instead rows are numbered within
    ranges, and shifted by the row counts of the ranges before them.
    """
    ranged = in_ranges(df, order_cols)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so broadcasting is safe.
    offsets = counts.select("_range", F.coalesce(
        F.sum("_n").over(Window.orderBy("_range")
                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_at")).cast("bigint"))
            .drop("_range", "_at", "_offset"))


def max_key(existing: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty (one scalar to the driver)."""
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(existing: DataFrame, rows: DataFrame, key: str,
                order_by: list[str]) -> DataFrame:
    """Give ``rows`` keys M+1, M+2, ... in ``order_by`` order, M the largest key
    of ``existing`` (0 when empty)."""
    m = max_key(existing, key)
    numbered = number_in_order(rows, order_by, name="_k")
    return numbered.withColumn(key, (F.lit(m) + F.col("_k")).cast("bigint")).drop("_k")


def insert_ignore(existing: DataFrame, batch: DataFrame, key: Column,
                  order_by: str) -> DataFrame:
    """Batch rows whose natural ``key`` is new: absent from ``existing`` and not
    seen on an earlier batch row (by ``order_by``). Returns the rows to append."""
    k = batch.withColumn("_nk", key)
    first = (k.groupBy("_nk").agg(F.min(order_by).alias("_first")))
    taken = existing.select(key.alias("_nk")).distinct()
    return (k.join(first, "_nk")
            .where(F.col(order_by) == F.col("_first"))
            .join(taken, "_nk", "left_anti")
            .drop("_nk", "_first"))


def key_holders(table: DataFrame, column: str, id_col: str) -> DataFrame:
    """``name, id, matches``: for each text in ``column``, ignoring case and accents, the
    smallest id of the rows that hold it and how many do."""
    return (table.where(F.col(column).isNotNull()).groupBy(folded(column).alias("name"))
            .agg(F.min(id_col).alias("id"), F.count(F.lit(1)).alias("matches")))


def resolve_keys(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct change with an email: the smallest id of the customers holding
    it (case- and accent-insensitive) and how many hold it."""
    distinct = changes.where(F.col("email").isNotNull()).dropDuplicates(["change_id"])
    return (distinct.select("change_id", "email", folded("email").alias("name"))
            .join(key_holders(customers, "email", "customer_id"), "name", "left")
            .select("change_id", "email", F.col("id").alias("matched_customer_id"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("match_count")))


def resolve_primary_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer: primary address count, the address when exactly one, and
    status 'none', 'one' or 'many'."""
    primaries = (addresses.where(F.col("is_primary"))
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("primary_count"),
                      F.min("address_id").alias("_only")))
    n = F.coalesce("primary_count", F.lit(0)).cast("bigint")
    return (customers.select("customer_id").join(primaries, "customer_id", "left")
            .select("customer_id", n.alias("primary_count"),
                    F.when(n == 1, F.col("_only")).alias("address_id"),
                    F.when(n == 0, "none").when(n == 1, "one").otherwise("many")
                    .alias("status")))


def attach_latest_order(orders: DataFrame) -> DataFrame:
    """The order with the highest id (not the latest date) and its date."""
    return orders.agg(F.max("order_id").alias("order_id"),
                      F.max_by("order_date", "order_id").alias("order_date"))


def lookup_seed_load(existing: DataFrame, batch: DataFrame, id_col: str,
                     name_col: str, order_col: str = "pos") -> DataFrame:
    """Idempotent lookup load: names new to the table (ignoring case and accents)
    get ids above the current maximum in batch order. Returns the whole table."""
    new = insert_ignore(existing, batch, folded(name_col), order_col)
    numbered = assign_keys(existing, new, id_col, [order_col])
    return existing.unionByName(numbered.select(id_col, name_col))
