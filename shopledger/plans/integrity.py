"""Integrity checks, key resolution and the audit job, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.functions.text import normalized_op
from shopledger.operators import integrity as ops
from shopledger.schema import DATABASE_TABLES, SMALL_ID_RANGE, TABLES
from shopledger.session import run_dir
from shopledger.sources.tables import read_tables


def _db(spark, location):
    t = read_tables(spark, location)
    return {n: t[n] for n in DATABASE_TABLES}


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_not_null(_db(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_unique(_db(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_foreign_keys(_db(spark, location))


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    return ops.check_domains(_db(spark, location))


def integrity_audit(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the full violation list as a table, then count it per table, rule and
    column from the written copy (which also cuts the long lineage)."""
    out = out or run_dir(spark, "violations")
    ops.all_violations(_db(spark, location)).write.mode("overwrite").parquet(out)
    return ops.count_violations(spark.read.parquet(out))


def assign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Ids for the create changes of the feed, above the largest customer id."""
    t = read_tables(spark, location)
    creates = (t["shopper_change"].where(normalized_op("op") == "create")
               .dropDuplicates(["change_id"]).select("change_id", "seq"))
    return (ops.assign_keys(t["shopper"], creates, "customer_id", ["seq", "change_id"])
            .select("change_id", "seq", "customer_id"))


def resolve_keys(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.resolve_keys(t["shopper_change"], t["shopper"])


def resolve_primary_address(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.resolve_primary_address(t["shopper"], t["shopper_address"])


def attach_latest_order(spark: SparkSession, location: str) -> DataFrame:
    return ops.attach_latest_order(read_tables(spark, location)["purchase_order"])


def _fold_sql(column: str) -> str:
    return f"lower(strip_accents({column}))"


def _not_null_sql() -> str:
    parts = []
    for name in DATABASE_TABLES:
        s = TABLES[name]
        for c in s.required_columns:
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, 'not_null' AS rule, "
                         f"'{c}' AS column_name, CAST({s.key} AS BIGINT) AS row_key "
                         f"FROM {name} WHERE {c} IS NULL")
    return "\nUNION ALL ".join(parts)


def _unique_sql() -> str:
    parts = []
    for name in DATABASE_TABLES:
        s = TABLES[name]
        types = dict(s.columns)
        for c in s.unique_columns:
            v = _fold_sql(c) if isinstance(types[c], T.StringType) else c
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, 'unique' AS rule, "
                         f"'{c}' AS column_name, CAST({s.key} AS BIGINT) AS row_key FROM {name} "
                         f"WHERE {v} IN (SELECT {v} FROM {name} WHERE {c} IS NOT NULL "
                         f"GROUP BY 1 HAVING COUNT(*) > 1)")
    return "\nUNION ALL ".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for name in DATABASE_TABLES:
        s = TABLES[name]
        for fk in s.foreign_keys:
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, 'foreign_key' AS rule, "
                         f"'{fk.column}' AS column_name, CAST({s.key} AS BIGINT) AS row_key "
                         f"FROM {name} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                         f"(SELECT {fk.parent_column} FROM {fk.parent} "
                         f"WHERE {fk.parent_column} IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


def _domain_sql() -> str:
    lo, hi = SMALL_ID_RANGE
    parts = []
    for name in DATABASE_TABLES:
        s = TABLES[name]
        checks = [(c, f"length({c}) > {n}") for c, n in s.lengths.items()]
        checks += [(c, f"{c} NOT BETWEEN {lo} AND {hi}") for c in s.small_ids]
        for c, cond in checks:
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, 'domain' AS rule, "
                         f"'{c}' AS column_name, CAST({s.key} AS BIGINT) AS row_key "
                         f"FROM {name} WHERE {cond}")
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_UNIQUE_SQL = _unique_sql()

CHECK_FOREIGN_KEYS_SQL = _foreign_key_sql()

CHECK_DOMAINS_SQL = _domain_sql()

INTEGRITY_AUDIT_SQL = f"""
SELECT table_name, rule, column_name, CAST(COUNT(*) AS BIGINT) AS violations FROM (
{CHECK_NOT_NULL_SQL}
UNION ALL {CHECK_UNIQUE_SQL}
UNION ALL {CHECK_FOREIGN_KEYS_SQL}
UNION ALL {CHECK_DOMAINS_SQL}
) v GROUP BY 1, 2, 3"""

ASSIGN_KEYS_SQL = """
WITH creates AS (
  SELECT DISTINCT change_id, seq FROM shopper_change WHERE lower(trim(op)) = 'create'
)
SELECT change_id, seq,
       CAST((SELECT COALESCE(MAX(customer_id), 0) FROM shopper)
            + row_number() OVER (ORDER BY seq, change_id) AS BIGINT) AS customer_id
FROM creates"""

RESOLVE_KEYS_SQL = f"""
WITH changes AS (SELECT DISTINCT change_id, email FROM shopper_change WHERE email IS NOT NULL),
holders AS (
  SELECT {_fold_sql('email')} AS k, MIN(customer_id) AS matched_customer_id, COUNT(*) AS n
  FROM shopper WHERE email IS NOT NULL GROUP BY 1
)
SELECT c.change_id, c.email, h.matched_customer_id, CAST(COALESCE(h.n, 0) AS BIGINT) AS match_count
FROM changes c LEFT JOIN holders h ON h.k = {_fold_sql('c.email')}"""

RESOLVE_PRIMARY_ADDRESS_SQL = """
WITH p AS (
  SELECT customer_id, COUNT(*) AS n, MIN(address_id) AS a FROM shopper_address
  WHERE is_primary GROUP BY 1
)
SELECT s.customer_id, CAST(COALESCE(p.n, 0) AS BIGINT) AS primary_count,
       CASE WHEN p.n = 1 THEN p.a END AS address_id,
       CASE WHEN p.n IS NULL THEN 'none' WHEN p.n = 1 THEN 'one' ELSE 'many' END AS status
FROM shopper s LEFT JOIN p USING (customer_id)"""

ATTACH_LATEST_ORDER_SQL = """
SELECT MAX(order_id) AS order_id, arg_max(order_date, order_id) AS order_date FROM purchase_order"""

