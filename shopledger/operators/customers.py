"""Customer maintenance: listing and search, and the change feed applied as batch
jobs (creates, patches, soft deletes), plus duplicate clusters, profiles and
versioned history.

A change batch is validated against the current table with joins and grouped
aggregates; the result is a new table version and a frame of rejected changes
``(change_id, seq, op, reason)``. Emails compare ignoring case and accents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import day_of
from shopledger.functions.text import digits_only, folded, normalized_op
from shopledger.operators.integrity import max_key, number_in_order

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "created_at"]
PATCHED_FIELDS = ["first_name", "last_name", "email"]
REJECT_COLUMNS = ["change_id", "seq", "op", "reason"]
LABEL_DASH = " — "


def _blank(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def customer_list(customers: DataFrame) -> DataFrame:
    """``customer_id, label, total``: 'First Last — Email' (missing parts as ''),
    with the number listed on every row (a scalar subquery, not a window)."""
    total = customers.select(F.count(F.lit(1))).scalar()
    label = F.concat(_blank("first_name"), F.lit(" "), _blank("last_name"),
                     F.lit(LABEL_DASH), _blank("email"))
    return customers.select("customer_id", label.alias("label"), total.alias("total"))


def customer_search(customers: DataFrame, term: str) -> DataFrame:
    """Customers whose full name or email contains the trimmed term as a literal
    substring, ignoring case and accents. An empty term lists everyone."""
    t = (term or "").strip()
    if not t:
        return customers.select(*CUSTOMER_COLUMNS)
    full = F.concat(_blank("first_name"), F.lit(" "), _blank("last_name"))
    hit = folded(full).contains(F.lit(t)) | F.coalesce(
        folded("email").contains(F.lit(t)), F.lit(False))
    return customers.where(hit).select(*CUSTOMER_COLUMNS)


def customer_lookup(customers: DataFrame, ids) -> DataFrame:
    """Full records for requested ids; unknown ids give nothing, repeats one row.
    ``ids`` is a list (pushed into the scan as an IN filter) or a DataFrame with a
    ``customer_id`` column (a semi join)."""
    if isinstance(ids, DataFrame):
        return customers.join(ids.select("customer_id"), "customer_id", "left_semi") \
            .select(*CUSTOMER_COLUMNS)
    wanted = sorted({int(i) for i in ids})
    return customers.where(F.col("customer_id").isin(wanted)).select(*CUSTOMER_COLUMNS)


def _ops(changes: DataFrame, op: str) -> DataFrame:
    return (changes.where(normalized_op("op") == op)
            .dropDuplicates(["change_id"]))


def customer_create(customers: DataFrame, changes: DataFrame, now: dt.datetime,
                    start_after: int | None = None) -> DataFrame:
    """Outcome of every create change (identical repeats once).

    Rejected with 'missing_field' when a name or the email is NULL, else with
    'email_taken' when the email matches a stored one or that of an earlier
    (lower seq) create. Accepted creates get ids M+1, M+2, ... by seq, M the
    largest stored id (or ``start_after``).
    """
    creates = _ops(changes, "create")
    missing = (F.col("first_name").isNull() | F.col("last_name").isNull()
               | F.col("email").isNull())
    stored = (customers.where(F.col("email").isNotNull())
              .select(folded("email").alias("_ek")).distinct()
              .withColumn("_stored", F.lit(True)))
    complete = creates.where(~missing).withColumn("_ek", folded("email"))
    first = complete.groupBy("_ek").agg(
        F.min_by("change_id", F.struct("seq", "change_id")).alias("_first"))
    judged = (complete.join(first, "_ek").join(stored, "_ek", "left")
              .withColumn("_ok", (F.col("change_id") == F.col("_first"))
                          & F.col("_stored").isNull()))
    accepted = judged.where("_ok").drop("_ek", "_first", "_stored", "_ok")
    m = start_after if start_after is not None else max_key(customers, "customer_id")
    numbered = (number_in_order(accepted.select("change_id", "seq"), ["seq", "change_id"],
                                name="_k")
                .select("change_id", (F.lit(m) + F.col("_k")).cast("bigint").alias("_new_id")))
    outcome = creates.join(numbered, "change_id", "left")
    created = F.col("_new_id").isNotNull()
    reason = (F.when(created, F.lit(None).cast("string"))
              .when(missing, "missing_field").otherwise("email_taken"))
    return outcome.select(
        "change_id", "seq", F.col("_new_id").alias("customer_id"), "email",
        F.when(created, F.lit(now).cast("timestamp_ntz")).alias("created_at"),
        F.when(created, "created").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        "first_name", "last_name", "phone")


def _judge_updates(customers: DataFrame, changes: DataFrame) -> DataFrame:
    updates = _ops(changes, "update")
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    holders = (customers.where(F.col("email").isNotNull())
               .groupBy(folded("email").alias("_ek"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("_holder")))
    judged = (updates.join(known, "customer_id", "left")
              .withColumn("_ek", folded("email"))
              .join(holders, "_ek", "left"))
    taken = F.col("email").isNotNull() & (
        (F.col("_n") > 1) | ((F.col("_n") == 1) & (F.col("_holder") != F.col("customer_id"))))
    reason = (F.when(F.col("_known").isNull(), "unknown_customer")
              .when(F.coalesce(taken, F.lit(False)), "email_taken"))
    return judged.withColumn("reason", reason).drop("_known", "_ek", "_n", "_holder")


def accepted_updates(customers: DataFrame, changes: DataFrame) -> DataFrame:
    return _judge_updates(customers, changes).where(F.col("reason").isNull()).drop("reason")


def customer_update(customers: DataFrame, changes: DataFrame,
                    judged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Patch names and emails from the update changes.

    Each field takes the non-NULL value of the accepted update with the highest
    seq, whatever the arrival order; NULL means keep. Rejected: unknown customer,
    or an email held by another stored customer. Returns ``(table, rejects)``.
    ``judged`` may pass in updates already judged against ``customers``.
    """
    if judged is None:
        judged = _judge_updates(customers, changes)
    ok = judged.where(F.col("reason").isNull())
    patch = ok.groupBy("customer_id").agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_{f}")
        for f in PATCHED_FIELDS])
    table = (customers.join(patch, "customer_id", "left")
             .select("customer_id",
                     *[F.coalesce(f"_{f}", f).alias(f) for f in PATCHED_FIELDS],
                     "phone", "created_at"))
    rejects = (judged.where(F.col("reason").isNotNull())
               .select("change_id", "seq", "op", "reason"))
    return table, rejects


def customer_soft_delete(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every customer plus ``deleted_at``: the earliest delete naming it. Deletes
    of unknown ids are ignored; applying the same deletes again changes nothing."""
    deletes = (changes.where(normalized_op("op") == "delete")
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.min("changed_at").alias("_deleted")))
    out = customers.join(deletes, "customer_id", "left")
    if "deleted_at" in customers.columns:
        deleted = F.least(F.col("deleted_at"), F.col("_deleted"))
    else:
        deleted = F.col("_deleted")
    return out.select(*CUSTOMER_COLUMNS, deleted.alias("deleted_at"))


def customer_change_apply(customers: DataFrame, changes: DataFrame,
                          now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Creates, patches and soft deletes of one feed. Returns ``(table, rejects)``.

    The table and the rejects are usually written by two jobs. The judged updates
    and the create outcomes feed both, so each is checkpointed once rather than
    judged again against the customer table by every job that reads it.
    """
    judged = _judge_updates(customers, changes).checkpoint()
    patched, update_rejects = customer_update(customers, changes, judged=judged)
    deleted = customer_soft_delete(patched, changes)
    created = customer_create(customers, changes, now).checkpoint()
    new_rows = (created.where(F.col("status") == "created")
                .select("customer_id", "first_name", "last_name", "email", "phone",
                        "created_at", F.lit(None).cast("timestamp_ntz").alias("deleted_at")))
    create_rejects = (created.where(F.col("status") == "rejected")
                      .select("change_id", "seq", F.lit("create").alias("op"), "reason"))
    return deleted.unionByName(new_rows), update_rejects.unionByName(create_rejects)


def customer_duplicate_clusters(customers: DataFrame, placeholders: tuple[str, ...] = ()
                                ) -> DataFrame:
    """Customers linked through an equal email (trimmed, case- and
    accent-insensitive, non-empty, with '@') or equal phone digits (10 or more),
    grouped transitively. Only clusters of two or more are returned. Emails that equal one of
    the ``placeholders`` once trimmed link nobody.

    Each email value and each phone value first becomes a group (a grouped
    aggregate, so a value shared by many rows stays cheap). Labels then spread by
    hash-to-min over the groups until no label changes. Each round also takes the label
    of the customer that a label names, which halves what is left of a long chain. Rounds are
    checkpointed to cut lineage.
    """
    email = F.trim(F.col("email"))
    phone = digits_only("phone")
    nodes = customers.select(
        "customer_id",
        F.when(email.contains("@") & ~email.isin(*placeholders), folded(email)).alias("_ek"),
        F.when(F.length(phone) >= 10, phone).alias("_pk"))
    e_group = (nodes.where(F.col("_ek").isNotNull()).groupBy("_ek")
               .agg(F.min("customer_id").alias("eg")))
    p_group = (nodes.where(F.col("_pk").isNotNull()).groupBy("_pk")
               .agg(F.min("customer_id").alias("pg")))
    member = (nodes.join(e_group, "_ek", "left").join(p_group, "_pk", "left")
              .where(F.col("eg").isNotNull() | F.col("pg").isNotNull())
              .select("customer_id", "eg", "pg"))
    labels = member.select("customer_id", "eg", "pg",
                           F.least("customer_id", "eg", "pg").alias("label")).checkpoint()
    changed = 1
    while changed:
        e_min = labels.where(F.col("eg").isNotNull()).groupBy("eg").agg(
            F.min("label").alias("e_label"))
        p_min = labels.where(F.col("pg").isNotNull()).groupBy("pg").agg(
            F.min("label").alias("p_label"))
        nxt = (labels.join(e_min, "eg", "left").join(p_min, "pg", "left")
               .select("customer_id", "eg", "pg",
                       F.least("label", "e_label", "p_label").alias("new_label"),
                       "label"))
        nxt = nxt.checkpoint()
        named = nxt.select(F.col("customer_id").alias("new_label"),
                           F.col("new_label").alias("_further"))
        nxt = (nxt.join(named, "new_label")
               .select("customer_id", "eg", "pg", F.least("new_label", "_further")
                       .alias("new_label"), "label").checkpoint())
        changed = nxt.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = nxt.select("customer_id", "eg", "pg", F.col("new_label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))


def customer_360(customers: DataFrame, primary: DataFrame, ledger: DataFrame,
                 notes: DataFrame) -> DataFrame:
    """One profile row per customer: primary address, orders, spend, last order
    day, open (partial or unpaid) orders and notes."""
    orders = (ledger.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("orders_count"),
                   money.exact_sum("order_total").alias("revenue"),
                   F.max(day_of("order_date")).alias("last_order_day"),
                   F.sum(F.when(F.col("paid_status").isin("partial", "unpaid"), 1)
                         .otherwise(0)).cast("bigint").alias("open_orders")))
    note_counts = notes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("notes_count"))
    zero = F.lit(0).cast("bigint")
    return (customers.select("customer_id", "first_name", "last_name", "email")
            .join(primary.select("customer_id", F.col("address_id")
                                 .alias("primary_address_id")), "customer_id", "left")
            .join(orders, "customer_id", "left")
            .join(note_counts, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "primary_address_id",
                    F.coalesce("orders_count", zero).alias("orders_count"),
                    F.coalesce("revenue", money.zero6()).alias("revenue"),
                    "last_order_day",
                    F.coalesce("open_orders", zero).alias("open_orders"),
                    F.coalesce("notes_count", zero).alias("notes_count")))


HISTORY_BLOCK = 1 << 16  # seq values per block of one customer's updates


def customer_history_scd2(customers: DataFrame, changes: DataFrame,
                          block: int = HISTORY_BLOCK) -> DataFrame:
    """Versioned name and email history: version 1 is the stored row (valid from
    ``created_at``); each accepted update that changes a value opens a version at
    its ``changed_at`` and closes the previous one.

    One customer may own a large share of the feed, so no window spans all of a
    customer's updates. They are cut into blocks of ``block`` consecutive seq
    values; windows run per (customer, block). What a block needs from the ones
    before it (the values in force when it starts, how many versions came before,
    where the next block's first version starts) comes from one summary row per
    block, so the per-customer windows see only those summaries. The accepted
    updates and the new versions are each checkpointed once, so the steps that
    read them twice do not judge the feed again.
    """
    key = ["customer_id", "_block"]
    base = customers.select("customer_id", *PATCHED_FIELDS, "created_at")
    ups = (accepted_updates(customers, changes)
           .select("customer_id", *PATCHED_FIELDS, "changed_at", "seq", "change_id",
                   F.floor(F.col("seq") / F.lit(block)).alias("_block"))
           .checkpoint())
    rank = F.struct("seq", "change_id")

    # Values in force when each block starts: the stored row, overridden by the
    # last non-NULL value of every earlier block.
    block_last = ups.groupBy(*key).agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), rank)).alias(f"_last_{f}")
        for f in PATCHED_FIELDS])
    earlier = (Window.partitionBy("customer_id").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (block_last.join(base, "customer_id")
             .select(*key, *[F.coalesce(F.last(f"_last_{f}", ignorenulls=True).over(earlier),
                                        F.col(f)).alias(f"_in_{f}")
                             for f in PATCHED_FIELDS]))

    # Running values inside a block, and whether an update changes any of them.
    order = Window.partitionBy(*key).orderBy("seq", "change_id")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    state = ups.join(carry, key).select(
        *key, "seq", "change_id", F.col("changed_at").alias("valid_from"),
        *[F.coalesce(F.last(f, ignorenulls=True).over(running), F.col(f"_in_{f}")).alias(f)
          for f in PATCHED_FIELDS],
        *[F.col(f"_in_{f}") for f in PATCHED_FIELDS])
    first_in_block = F.row_number().over(order) == 1
    changed = F.lit(False)
    for f in PATCHED_FIELDS:
        before = F.when(first_in_block, F.col(f"_in_{f}")).otherwise(F.lag(f).over(order))
        changed = changed | ~F.col(f).eqNullSafe(before)
    kept = (state.withColumn("_changed", changed).where("_changed")
            .select(*key, "seq", "change_id", "valid_from", *PATCHED_FIELDS)
            .checkpoint())

    # Version numbers continue across blocks; a block's last version closes at
    # the next block's first.
    per_block = kept.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("valid_from", rank).alias("_first_from"))
    blocks = Window.partitionBy("customer_id").orderBy("_block")
    offsets = per_block.select(
        *key, "_first_from",
        F.coalesce(F.sum("_n").over(blocks.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first_from").over(blocks).alias("_next_from"))
    later = (kept.join(offsets, key)
             .select("customer_id",
                     (F.lit(1) + F.col("_before") + F.row_number().over(order))
                     .cast("int").alias("version"),
                     *PATCHED_FIELDS, "valid_from",
                     F.coalesce(F.lead("valid_from").over(order),
                                F.col("_next_from")).alias("valid_to")))
    first_change = offsets.where(F.col("_before") == 0).select(
        "customer_id", F.col("_first_from").alias("valid_to"))
    stored = (base.join(first_change, "customer_id", "left")
              .select("customer_id", F.lit(1).alias("version"), *PATCHED_FIELDS,
                      F.col("created_at").alias("valid_from"), "valid_to"))
    return (stored.unionByName(later)
            .select("customer_id", "version", *PATCHED_FIELDS, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


# Country spellings folded to one code (keys upper-cased and trimmed); any other
# value stays as written, upper-cased and trimmed.
COUNTRY_ALIASES = {
    "USA": "US", "UNITED STATES": "US", "UNITED STATES OF AMERICA": "US",
    "CAN": "CA", "CANADA": "CA",
    "MEX": "MX", "MEXICO": "MX",
}


def country_code(c="country"):
    """Trimmed, upper-cased country with known aliases folded; NULL when missing
    or blank."""
    raw = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    aliases = F.create_map(*[F.lit(x) for kv in COUNTRY_ALIASES.items() for x in kv])
    return F.when(raw != "", F.coalesce(F.element_at(aliases, raw), raw))


def address_country_mix(addresses: DataFrame) -> DataFrame:
    """Addresses per normalised country: how many, for how many customers, how
    many are primary, and how many raw spellings were folded into the code.
    Missing or blank countries form the NULL row."""
    return (addresses.groupBy(country_code("country").alias("country"))
            .agg(F.count(F.lit(1)).alias("addresses"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.coalesce(F.col("is_primary"), F.lit(False)))
                 .cast("bigint").alias("primary_addresses"),
                 F.count_distinct("country").alias("spellings")))
