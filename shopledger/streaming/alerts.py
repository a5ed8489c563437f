"""Alerts for orders that nobody has paid anything on by their deadline.

Orders and payments stream in together, and either side of an order may come first. The state of
an order is its date and its earliest payment, which don't depend on the order of arrival.
Time passes as payments come in: the clock is the latest payment time received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.files import path_exists
from shopledger.streaming.sinks import BATCH, latest_rows, run_to_end, table_stream, write_upserts

PAYMENT_DAYS = 14


def _log(spark: SparkSession, path: str, batches: Column) -> DataFrame | None:
    """The rows of some batches of a log."""
    return spark.read.parquet(path).where(batches) if path_exists(spark, path) else None


def _raise_alerts(changed: DataFrame, batch_id: int, result_path: str) -> None:
    """Store the changed orders, and raise or withdraw the alerts that follow from them and from
    the time that has passed.

    Besides the changed orders only those are read whose deadline the clock has just passed.
    Each batch is sorted by deadline, so most of the log is skipped. A batch that runs again
    after a crash doesn't see what its first attempt logged, and comes to the same result.
    """
    spark = changed.sparkSession
    orders, alerts, clocks = (f"{result_path}/{n}" for n in ("orders", "alerts", "clock"))
    write_upserts(changed.sortWithinPartitions("deadline"), batch_id, orders)
    changed = _log(spark, orders, F.col(BATCH) == batch_id)
    if changed is None:
        return
    earlier = F.col(BATCH) < batch_id
    past = _log(spark, clocks, earlier)
    then = None if past is None else past.agg(F.max("clock")).first()[0]
    now = max((c for c in (then, changed.agg(F.max("clock")).first()[0]) if c is not None),
              default=None)
    if now is None:
        return
    write_upserts(spark.createDataFrame([(now,)], "clock timestamp_ntz"), batch_id, clocks)
    passed = F.col("deadline") < F.lit(now)
    if then is not None:
        passed &= F.col("deadline") >= F.lit(then)
    due = latest_rows(_log(spark, orders, earlier & passed), ["order_id"])
    unpaid = (F.col("deadline") < F.lit(now)) & (
        F.col("first_paid_at").isNull() | (F.col("first_paid_at") > F.col("deadline")))
    judged = (changed.drop(BATCH).unionByName(due.join(changed, "order_id", "left_anti"))
              .where(F.col("deadline").isNotNull()).withColumn("open", unpaid))
    raised = _log(spark, alerts, earlier)
    if raised is None:
        news = judged.where("open")
    else:
        known = latest_rows(raised.select("order_id", F.col("open").alias("was_open"), BATCH),
                            ["order_id"])
        news = (judged.join(known, "order_id", "left")
                .where(F.col("open") != F.coalesce("was_open", F.lit(False))))
    write_upserts(news.select("order_id", "customer_id", "order_date", "deadline", "open"),
                  batch_id, alerts)


def stream_unpaid_orders(spark: SparkSession, orders: str, payments: str, result_path: str,
                         checkpoint: str, days: int = PAYMENT_DAYS,
                         max_files_per_trigger: int | None = None) -> None:
    """Raise one alert for each order without a payment above 0 within ``days`` of its date.

    A payment dated before the order counts, refunds and payments of unknown orders don't.
    An order whose deadline the clock has not passed is still open. If a payment made in time
    arrives only after the alert, the alert is withdrawn, so that the result does not depend
    on how the input was split. Rows delivered twice change nothing.
    """
    nothing = F.lit(None)
    placed = table_stream(spark, orders, "purchase_order", max_files_per_trigger).select(
        "order_id", F.struct("order_date", "customer_id").alias("placed"),
        nothing.cast("timestamp_ntz").alias("paid_at"), nothing.cast("timestamp_ntz").alias("seen"))
    paid = table_stream(spark, payments, "order_payment", max_files_per_trigger).select(
        "order_id", nothing.cast(placed.schema["placed"].dataType).alias("placed"),
        F.when(F.col("amount") > 0, F.col("paid_at")).alias("paid_at"),
        F.col("paid_at").alias("seen"))
    state = (placed.unionByName(paid).groupBy("order_id")
             .agg(F.max("placed").alias("placed"), F.min("paid_at").alias("first_paid_at"),
                  F.max("seen").alias("clock"))
             .select("order_id", "placed.customer_id", "placed.order_date",
                     (F.col("placed.order_date") + F.make_dt_interval(days=F.lit(days)))
                     .alias("deadline"), "first_paid_at", "clock"))
    query = (state.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: _raise_alerts(df, batch_id, result_path))
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def unpaid_orders(spark: SparkSession, result_path: str) -> DataFrame:
    """The alerts that stand."""
    path = f"{result_path}/alerts"
    columns = "order_id bigint, customer_id bigint, order_date timestamp_ntz, deadline timestamp_ntz"
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return latest_rows(spark.read.parquet(path), ["order_id"]).where("open").drop("open")
