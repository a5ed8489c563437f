"""Customer maintenance queries over the stored table and its change feed, with
reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import customers as ops
from shopledger.operators import customer_merge as merging
from shopledger.operators import erasure
from shopledger.operators import integrity
from shopledger.operators import note_search
from shopledger.operators import trust
from shopledger.operators.merge import merge_into, read_keyed
from shopledger.plans.common_sql import LEDGER_CTE
from shopledger.session import run_dir, shared_dir
from shopledger.sources.tables import read_tables

SEARCH_TERM = "  KA "
LOOKUP_IDS = (1, 2, 3, 3, 999999999999)
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
NOTE_PHRASES = ("refund issued", "card declined", "damaged box photo")


def customer_list(spark: SparkSession, location: str) -> DataFrame:
    return ops.customer_list(read_tables(spark, location)["shopper"])


def customer_search(spark: SparkSession, location: str, term: str = SEARCH_TERM) -> DataFrame:
    return ops.customer_search(read_tables(spark, location)["shopper"], term)


def customer_lookup(spark: SparkSession, location: str, ids=LOOKUP_IDS) -> DataFrame:
    return ops.customer_lookup(read_tables(spark, location)["shopper"], ids)


def customer_create(spark: SparkSession, location: str, now: dt.datetime = NOW) -> DataFrame:
    t = read_tables(spark, location)
    return (ops.customer_create(t["shopper"], t["shopper_change"], now)
            .select("change_id", "seq", "customer_id", "email", "created_at", "status",
                    "reason"))


def _write_version(spark, table: DataFrame, rejects: DataFrame, name: str,
                   out: str | None) -> DataFrame:
    """Store the new table version and its rejects under a fresh folder (never over
    the input) and return the stored table."""
    out = out or run_dir(spark, name)
    table.write.mode("overwrite").parquet(f"{out}/table")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/table")


def customer_update(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Patched customer table, written as a new version next to its rejects."""
    t = read_tables(spark, location)
    table, rejects = ops.customer_update(t["shopper"], t["shopper_change"])
    return _write_version(spark, table, rejects, "customer-update", out)


def customer_soft_delete(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.customer_soft_delete(t["shopper"], t["shopper_change"])


def customer_change_apply(spark: SparkSession, location: str, now: dt.datetime = NOW,
                          out: str | None = None) -> DataFrame:
    """The whole feed merged: a new customer table version plus rejects."""
    shared_dir(spark)
    t = read_tables(spark, location)
    table, rejects = ops.customer_change_apply(t["shopper"], t["shopper_change"], now)
    return _write_version(spark, table, rejects, "customer-changes", out)


def customer_duplicate_clusters(spark: SparkSession, location: str) -> DataFrame:
    shared_dir(spark)
    return ops.customer_duplicate_clusters(read_tables(spark, location)["shopper"])


def customer_360(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    primary = integrity.resolve_primary_address(t["shopper"], t["shopper_address"])
    ledger = trust.ledger_rows(t["purchase_order"], t["order_line"], t["order_payment"])
    return ops.customer_360(t["shopper"], primary, ledger, t["shopper_note"])


def customer_merge(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Duplicate customers merged, with their addresses, orders and notes moved."""
    return merging.write_merged(spark, read_tables(spark, location),
                                out or run_dir(spark, "customer-merge"))


def customer_erasure(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """The personal data of deleted customers erased in every table, their orders kept."""
    return erasure.write_erased(spark, read_tables(spark, location),
                                out or run_dir(spark, "customer-erasure"))


def note_search_index(spark: SparkSession, location: str, phrases=NOTE_PHRASES,
                      out: str | None = None) -> DataFrame:
    """All notes indexed, and the 20 that match each phrase best."""
    out = out or run_dir(spark, "note-index")
    note_search.build_note_index(spark, read_tables(spark, location)["shopper_note"], out)
    return note_search.search_notes(spark, out, phrases)


def customer_history_scd2(spark: SparkSession, location: str, out: str | None = None
                          ) -> DataFrame:
    """The stored history of names and emails, brought up to date with the change feed: new
    versions are added and the ones before them closed. The same feed adds none."""
    out = out or run_dir(spark, "customer-history")
    t, key = read_tables(spark, location), ["customer_id", "version"]
    merge_into(spark, out, ops.customer_history_scd2(t["shopper"], t["shopper_change"]), key)
    return read_keyed(spark, out, key)


def _fold(column: str) -> str:
    return f"lower(strip_accents({column}))"


CUSTOMER_LIST_SQL = """
SELECT customer_id,
       COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') || ' — ' || COALESCE(email, '')
         AS label,
       CAST((SELECT COUNT(*) FROM shopper) AS BIGINT) AS total
FROM shopper"""

CUSTOMER_SEARCH_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone, created_at FROM shopper
WHERE contains({_fold("COALESCE(first_name, '') || ' ' || COALESCE(last_name, '')")}, 'ka')
   OR COALESCE(contains({_fold('email')}, 'ka'), false)"""

CUSTOMER_LOOKUP_SQL = """
SELECT customer_id, first_name, last_name, email, phone, created_at FROM shopper
WHERE customer_id IN (1, 2, 3, 999999999999)"""

_CREATES_CTE = f"""
creates AS (SELECT DISTINCT * FROM shopper_change WHERE lower(trim(op)) = 'create'),
complete AS (
  SELECT *, {_fold('email')} AS k,
         row_number() OVER (PARTITION BY {_fold('email')} ORDER BY seq, change_id) AS pos
  FROM creates WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
),
accepted AS (
  SELECT change_id, seq FROM complete
  WHERE pos = 1 AND k NOT IN (SELECT {_fold('email')} FROM shopper WHERE email IS NOT NULL)
),
numbered AS (
  SELECT change_id, (SELECT COALESCE(MAX(customer_id), 0) FROM shopper)
                    + row_number() OVER (ORDER BY seq, change_id) AS cid
  FROM accepted
),
create_outcome AS (
  SELECT c.*, CAST(n.cid AS BIGINT) AS new_id,
         CASE WHEN n.cid IS NOT NULL THEN NULL
              WHEN c.first_name IS NULL OR c.last_name IS NULL OR c.email IS NULL
                THEN 'missing_field'
              ELSE 'email_taken' END AS reason
  FROM creates c LEFT JOIN numbered n USING (change_id)
)"""

CUSTOMER_CREATE_SQL = "WITH " + _CREATES_CTE + """
SELECT change_id, seq, new_id AS customer_id, email,
       CASE WHEN new_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' END AS created_at,
       CASE WHEN new_id IS NOT NULL THEN 'created' ELSE 'rejected' END AS status, reason
FROM create_outcome"""

_UPDATES_CTE = f"""
updates AS (SELECT DISTINCT * FROM shopper_change WHERE lower(trim(op)) = 'update'),
holders AS (
  SELECT {_fold('email')} AS k, COUNT(*) AS n, MIN(customer_id) AS h
  FROM shopper WHERE email IS NOT NULL GROUP BY 1
),
ok AS (
  SELECT u.* FROM updates u LEFT JOIN holders h ON h.k = {_fold('u.email')}
  WHERE u.customer_id IN (SELECT customer_id FROM shopper)
    AND NOT COALESCE(u.email IS NOT NULL AND (h.n > 1 OR (h.n = 1 AND h.h <> u.customer_id)), false)
),
patch AS (
  SELECT customer_id,
         arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS fn,
         arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS ln,
         arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS em
  FROM ok GROUP BY 1
),
patched AS (
  SELECT s.customer_id, COALESCE(p.fn, s.first_name) AS first_name,
         COALESCE(p.ln, s.last_name) AS last_name, COALESCE(p.em, s.email) AS email,
         s.phone, s.created_at
  FROM shopper s LEFT JOIN patch p USING (customer_id)
)"""

CUSTOMER_UPDATE_SQL = "WITH " + _UPDATES_CTE + " SELECT * FROM patched"

_DELETES_CTE = """
deletes AS (
  SELECT customer_id, MIN(changed_at) AS deleted_at FROM shopper_change
  WHERE lower(trim(op)) = 'delete' AND customer_id IS NOT NULL GROUP BY 1
)"""

CUSTOMER_SOFT_DELETE_SQL = "WITH " + _DELETES_CTE + """
SELECT s.*, d.deleted_at FROM shopper s LEFT JOIN deletes d USING (customer_id)"""

CUSTOMER_CHANGE_APPLY_SQL = ("WITH " + _UPDATES_CTE + "," + _DELETES_CTE + "," + _CREATES_CTE
                             + """
SELECT p.*, d.deleted_at FROM patched p LEFT JOIN deletes d USING (customer_id)
UNION ALL
SELECT new_id, first_name, last_name, email, phone, TIMESTAMP '2025-01-01 00:00:00',
       CAST(NULL AS TIMESTAMP)
FROM create_outcome WHERE new_id IS NOT NULL""")

CUSTOMER_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT customer_id,
         CASE WHEN contains(trim(email), '@') AND trim(email) <> '' THEN {_fold('trim(email)')} END AS ek,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
              THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS pk
  FROM shopper
),
edges AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM nodes a JOIN nodes b
    ON a.customer_id <> b.customer_id AND (a.ek = b.ek OR a.pk = b.pk)
),
reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
),
clusters AS (
  SELECT a AS customer_id, LEAST(a, MIN(b)) AS cluster_id, COUNT(DISTINCT b) + 1 AS size
  FROM reach WHERE a <> b GROUP BY a
)
SELECT customer_id, cluster_id, CAST(size AS BIGINT) AS cluster_size FROM clusters"""

CUSTOMER_MERGE_SQL = CUSTOMER_DUPLICATE_CLUSTERS_SQL.replace(
    "trim(email) <> ''", "trim(email) <> '@'").replace(
    "SELECT customer_id, cluster_id, CAST(size AS BIGINT) AS cluster_size FROM clusters", "") + """,
named AS (
  SELECT s.*, COALESCE(cluster_id, customer_id) AS survivor
  FROM shopper s LEFT JOIN clusters USING (customer_id)
),
survivors AS (
  SELECT survivor AS customer_id, arg_min(email, customer_id) AS email,
         arg_min(phone, customer_id) AS phone, COUNT(*) AS merged
  FROM named GROUP BY survivor
),
a AS (SELECT survivor AS id, COUNT(*) AS n FROM shopper_address JOIN named USING (customer_id) GROUP BY 1),
o AS (SELECT survivor AS id, COUNT(*) AS n FROM purchase_order JOIN named USING (customer_id) GROUP BY 1),
nt AS (SELECT survivor AS id, COUNT(*) AS n FROM shopper_note JOIN named USING (customer_id) GROUP BY 1)
SELECT customer_id, email, phone, merged, COALESCE(a.n, 0) AS addresses, COALESCE(o.n, 0) AS orders,
       COALESCE(nt.n, 0) AS notes
FROM survivors LEFT JOIN a ON a.id = customer_id LEFT JOIN o ON o.id = customer_id
LEFT JOIN nt ON nt.id = customer_id"""

CUSTOMER_ERASURE_SQL = "WITH " + _DELETES_CTE + """,
erased AS (SELECT DISTINCT customer_id, deleted_at FROM shopper JOIN deletes USING (customer_id)),
a AS (SELECT customer_id, COUNT(*) AS n FROM shopper_address GROUP BY 1),
nt AS (SELECT customer_id, COUNT(*) AS n FROM shopper_note GROUP BY 1),
c AS (SELECT customer_id, COUNT(DISTINCT change_id) AS n FROM shopper_change
      WHERE first_name IS NOT NULL OR last_name IS NOT NULL OR email IS NOT NULL
            OR phone IS NOT NULL GROUP BY 1),
o AS (SELECT customer_id, COUNT(*) AS n FROM purchase_order GROUP BY 1)
SELECT customer_id, deleted_at, COALESCE(a.n, 0) AS addresses_removed,
       COALESCE(nt.n, 0) AS notes_removed, COALESCE(c.n, 0) AS changes_blanked,
       COALESCE(o.n, 0) AS orders_kept
FROM erased LEFT JOIN a USING (customer_id) LEFT JOIN nt USING (customer_id)
LEFT JOIN c USING (customer_id) LEFT JOIN o USING (customer_id)"""

NOTE_SEARCH_INDEX_SQL = rf"""
WITH tokens AS (
  SELECT note_id, customer_id, unnest(regexp_extract_all(note_text, '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS w
  FROM shopper_note
),
tf AS (SELECT note_id, customer_id, {_fold('w')} AS w, COUNT(*) AS f FROM tokens GROUP BY ALL),
lengths AS (SELECT note_id, SUM(f) AS l FROM tf GROUP BY 1),
df AS (SELECT w, COUNT(*) AS n FROM tf GROUP BY 1),
size AS (SELECT (SELECT COUNT(*) FROM shopper_note) AS n_notes,
                (SELECT SUM(l) FROM lengths) / (SELECT COUNT(*) FROM shopper_note) AS mean_l),
phrases AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS w
            FROM (VALUES {", ".join(f"('{p}')" for p in NOTE_PHRASES)}) AS v(phrase)),
scored AS (
  SELECT phrase, note_id, customer_id,
         ROUND(SUM(ln(1 + (n_notes - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean_l)), 9)
           AS score
  FROM phrases JOIN tf USING (w) JOIN df USING (w) JOIN lengths USING (note_id) CROSS JOIN size
  GROUP BY ALL
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, note_id) AS INTEGER) AS rank,
       note_id, customer_id, score
FROM scored QUALIFY rank <= 20"""

CUSTOMER_360_SQL = "WITH " + LEDGER_CTE + """,
prim AS (
  SELECT customer_id, CASE WHEN COUNT(*) = 1 THEN MIN(address_id) END AS a
  FROM shopper_address WHERE is_primary GROUP BY 1
),
o AS (
  SELECT customer_id, COUNT(*) AS n, CAST(SUM(order_total) AS DECIMAL(38,6)) AS rev,
         MAX(CAST(order_date AS DATE)) AS last_day,
         COUNT(*) FILTER (WHERE paid_status IN ('partial', 'unpaid')) AS open_n
  FROM ledger GROUP BY 1
),
nt AS (SELECT customer_id, COUNT(*) AS n FROM shopper_note GROUP BY 1)
SELECT s.customer_id, s.first_name, s.last_name, s.email, prim.a AS primary_address_id,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS orders_count,
       COALESCE(o.rev, CAST(0 AS DECIMAL(38,6))) AS revenue, o.last_day AS last_order_day,
       CAST(COALESCE(o.open_n, 0) AS BIGINT) AS open_orders,
       CAST(COALESCE(nt.n, 0) AS BIGINT) AS notes_count
FROM shopper s LEFT JOIN prim USING (customer_id) LEFT JOIN o USING (customer_id)
LEFT JOIN nt USING (customer_id)"""

CUSTOMER_HISTORY_SCD2_SQL = "WITH " + _UPDATES_CTE + """,
events AS (
  SELECT customer_id, first_name, last_name, email, created_at AS valid_from,
         CAST(NULL AS BIGINT) AS seq, 0 AS origin FROM shopper
  UNION ALL
  SELECT customer_id, first_name, last_name, email, changed_at, seq, 1 FROM ok
),
state AS (
  SELECT customer_id, valid_from, origin, seq,
         last_value(first_name IGNORE NULLS) OVER w AS first_name,
         last_value(last_name IGNORE NULLS) OVER w AS last_name,
         last_value(email IGNORE NULLS) OVER w AS email
  FROM events
  WINDOW w AS (PARTITION BY customer_id ORDER BY origin, seq NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
marked AS (
  SELECT *, origin = 0
            OR first_name IS DISTINCT FROM lag(first_name) OVER v
            OR last_name IS DISTINCT FROM lag(last_name) OVER v
            OR email IS DISTINCT FROM lag(email) OVER v AS keep
  FROM state WINDOW v AS (PARTITION BY customer_id ORDER BY origin, seq NULLS FIRST)
),
versions AS (
  SELECT customer_id, first_name, last_name, email, valid_from,
         CAST(row_number() OVER v AS INTEGER) AS version,
         lead(valid_from) OVER v AS valid_to
  FROM marked WHERE keep
  WINDOW v AS (PARTITION BY customer_id ORDER BY origin, seq NULLS FIRST)
)
SELECT customer_id, version, first_name, last_name, email, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM versions"""


def address_country_mix(spark: SparkSession, location: str) -> DataFrame:
    return ops.address_country_mix(read_tables(spark, location)["shopper_address"])


ADDRESS_COUNTRY_MIX_SQL = """
WITH a AS (
  SELECT *, CASE WHEN upper(trim(country)) = '' THEN NULL
                 WHEN upper(trim(country)) IN ('USA', 'UNITED STATES', 'UNITED STATES OF AMERICA')
                   THEN 'US'
                 WHEN upper(trim(country)) IN ('CAN', 'CANADA') THEN 'CA'
                 WHEN upper(trim(country)) IN ('MEX', 'MEXICO') THEN 'MX'
                 ELSE upper(trim(country)) END AS code
  FROM shopper_address
)
SELECT code AS country, CAST(COUNT(*) AS BIGINT) AS addresses,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE is_primary) AS BIGINT) AS primary_addresses,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS spellings
FROM a GROUP BY code"""
