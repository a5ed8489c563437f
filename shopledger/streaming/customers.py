"""The customer change feed applied as a stream.

Every micro-batch is judged by the same rules as the batch job (against the
starting customer table) and merged into two upsert logs:

* ``existing``: per stored customer, each patched field with the seq that set
  it, and the deletion time. A field only changes when the incoming seq is
  higher, so a late change never overwrites a newer value and the final table
  does not depend on arrival order.
* ``created``: per created customer, the winning create of its email. A later
  create with a lower seq for the same email takes over the fields (the id
  stays), matching "the earliest create wins".

Rejected changes are written per batch to a side table with their reason.

What a batch is judged by is kept until the batch is applied: winners, losers and rejects are all
read from it, and comparing emails with the whole customer table costs most of the time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.text import folded, normalized_op
from shopledger.operators.customers import CUSTOMER_COLUMNS, PATCHED_FIELDS, _judge_updates
from shopledger.operators.integrity import max_key, number_in_order
from shopledger.streaming.sinks import BATCH, read_latest, run_to_end, table_stream, \
    write_upserts

NO_SEQ = -(2 ** 62)

#: Keeps a frame's rows until the batch is applied.
Keep = Callable[[DataFrame], DataFrame]


def _seq(f: str) -> str:
    return f"{f}_seq"


def _write_rejects(df: DataFrame, batch_id: int, path: str) -> None:
    if df.isEmpty():
        return
    (df.select("change_id", "seq", "op", "reason")
     .withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _apply_patches(spark, batch, batch_id, customers, existing_path, keep: Keep) -> DataFrame:
    judged = keep(_judge_updates(customers, batch))
    ok = judged.where(F.col("reason").isNull())
    patch = ok.groupBy("customer_id").agg(*[
        agg for f in PATCHED_FIELDS for agg in (
            F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f),
            F.max(F.when(F.col(f).isNotNull(), F.col("seq"))).alias(_seq(f)))])
    deletes = (batch.where(normalized_op("op") == "delete")
               .join(customers.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.min("changed_at").alias("deleted_at")))
    incoming = patch.join(deletes, "customer_id", "full")
    current = read_latest(spark, existing_path, ["customer_id"], before=batch_id)
    if current is None:
        merged = incoming
    else:
        old = current.join(incoming.select("customer_id"), "customer_id", "left_semi")
        old = old.select("customer_id", *[F.col(c).alias(f"_old_{c}") for c in old.columns
                                          if c != "customer_id"])
        both = incoming.join(old, "customer_id", "full")
        cols = []
        for f in PATCHED_FIELDS:
            newer = F.coalesce(F.col(_seq(f)), F.lit(NO_SEQ)) > F.coalesce(
                F.col(f"_old_{_seq(f)}"), F.lit(NO_SEQ))
            cols += [F.when(newer, F.col(f)).otherwise(F.col(f"_old_{f}")).alias(f),
                     F.when(newer, F.col(_seq(f))).otherwise(F.col(f"_old_{_seq(f)}"))
                     .alias(_seq(f))]
        merged = both.select("customer_id", *cols,
                             F.least("deleted_at", "_old_deleted_at").alias("deleted_at"))
    write_upserts(merged, batch_id, existing_path)
    return judged.where(F.col("reason").isNotNull())


def _apply_creates(spark, batch, batch_id, customers, created_path, now,
                   start_after: int, keep: Keep) -> DataFrame:
    creates = batch.where(normalized_op("op") == "create")
    missing = (F.col("first_name").isNull() | F.col("last_name").isNull()
               | F.col("email").isNull())
    stored = (customers.where(F.col("email").isNotNull())
              .select(folded("email").alias("_ek")).distinct().withColumn("_stored", F.lit(True)))
    complete = keep(creates.where(~missing).withColumn("_ek", folded("email"))
                    .join(stored, "_ek", "left"))
    free = complete.where(F.col("_stored").isNull()).drop("_stored")
    best = free.groupBy("_ek").agg(F.min_by("change_id", F.struct("seq", "change_id"))
                                   .alias("_best"))
    ranked = keep(free.join(best, "_ek"))
    cands = ranked.where(F.col("change_id") == F.col("_best")).drop("_best")
    rejected = [creates.where(missing).withColumn("reason", F.lit("missing_field")),
                complete.where(F.col("_stored").isNotNull()).drop("_ek", "_stored")
                .withColumn("reason", F.lit("email_taken")),
                ranked.where(F.col("change_id") != F.col("_best"))
                .drop("_ek", "_best").withColumn("reason", F.lit("email_taken"))]
    current = read_latest(spark, created_path, ["customer_id"], before=batch_id)
    fields = ["first_name", "last_name", "email", "phone"]
    if current is None:
        won = cands.withColumn("customer_id", F.lit(None).cast("bigint"))
        top = start_after
    else:
        held = current.select(F.col("customer_id").alias("_held_id"),
                              F.col("seq").alias("_held_seq"),
                              F.col("change_id").alias("_held_change"),
                              folded("email").alias("_ek"))
        joined = keep(cands.join(held, "_ek", "left"))
        lost = joined.where(F.col("_held_seq").isNotNull() & (F.col("seq") > F.col("_held_seq")))
        rejected.append(lost.select(*batch.columns).withColumn("reason", F.lit("email_taken")))
        displaced = (joined.where(F.col("_held_seq").isNotNull()
                                  & (F.col("seq") < F.col("_held_seq")))
                     .select(F.col("_held_change").alias("change_id"),
                             F.col("_held_seq").alias("seq"), F.lit("create").alias("op"),
                             F.lit("email_taken").alias("reason")))
        rejected.append(displaced)
        won = (joined.where(F.col("_held_seq").isNull() | (F.col("seq") < F.col("_held_seq")))
               .withColumn("customer_id", F.col("_held_id")))
        top = max(start_after, max_key(current, "customer_id"))
    fresh = won.where(F.col("customer_id").isNull()).drop("customer_id")
    numbered = number_in_order(fresh.select("change_id", "seq"), ["seq", "change_id"], name="_k")
    fresh = fresh.join(numbered.select("change_id", "_k"), "change_id").withColumn(
        "customer_id", (F.lit(top) + F.col("_k")).cast("bigint"))
    rows = (won.where(F.col("customer_id").isNotNull()).select("customer_id", "seq", "change_id",
                                                              *fields)
            .unionByName(fresh.select("customer_id", "seq", "change_id", *fields))
            .withColumn("created_at", F.lit(now).cast("timestamp_ntz")))
    write_upserts(rows, batch_id, created_path)
    out = None
    for r in rejected:
        part = r.select("change_id", "seq", "op", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def stream_customer_changes(spark: SparkSession, source: str, customers: DataFrame,
                            state_path: str, checkpoint: str, now: dt.datetime,
                            max_files_per_trigger: int | None = None) -> None:
    """Apply the change feed as it arrives; repeated change ids apply once."""
    start_after = max_key(customers, "customer_id")
    changes = table_stream(spark, source, "shopper_change", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []

        def keep(frame: DataFrame) -> DataFrame:
            kept.append(frame.persist())
            return kept[-1]

        try:
            batch = keep(batch)
            rejects = _apply_patches(spark, batch, batch_id, customers,
                                     f"{state_path}/existing", keep)
            rejects = rejects.select("change_id", "seq", "op", "reason").unionByName(
                _apply_creates(spark, batch, batch_id, customers, f"{state_path}/created",
                               now, start_after, keep))
            _write_rejects(rejects, batch_id, f"{state_path}/rejects")
        finally:
            for frame in reversed(kept):
                frame.unpersist()

    query = (changes.dropDuplicates(["change_id"]).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(apply)
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def current_customers(spark: SparkSession, customers: DataFrame, state_path: str) -> DataFrame:
    """The customer table after the changes applied so far, with ``deleted_at``."""
    existing = read_latest(spark, f"{state_path}/existing", ["customer_id"])
    base = customers.select(*CUSTOMER_COLUMNS)
    if existing is None:
        table = base.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
    else:
        e = existing.select("customer_id", *[F.col(f).alias(f"_new_{f}") for f in PATCHED_FIELDS],
                            "deleted_at")
        table = (base.join(e, "customer_id", "left")
                 .select("customer_id",
                         *[F.coalesce(f"_new_{f}", f).alias(f) for f in PATCHED_FIELDS],
                         "phone", "created_at", "deleted_at"))
    created = read_latest(spark, f"{state_path}/created", ["customer_id"])
    if created is not None:
        table = table.unionByName(created.select(
            *CUSTOMER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("deleted_at")))
    return table
