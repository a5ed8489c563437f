"""Streaming payment jobs: exactly-once ingest, running totals per order and
hourly windows per payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import utc_instant
from shopledger.streaming.sinks import read_latest, run_to_end, table_stream, write_upserts


WINDOW_SCHEMA = ("window_start timestamp_ntz, payment_method_id bigint, payments bigint, "
                 "amount decimal(20,2)")


def ingest_payments(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Store every payment as delivered, each ``payment_id`` once.

    The file sink records committed batches next to the data, so a batch that is
    replayed after a restart is not written twice; the de-duplication state (kept
    in the checkpoint) drops a payment delivered again in a later file.
    """
    stream = table_stream(spark, source, "order_payment", max_files_per_trigger)
    query = (stream.dropDuplicates(["payment_id"])
             .writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(table_path))
    run_to_end(query)


def stream_payment_totals(spark: SparkSession, source: str, result_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep ``order_id, paid_amount, first_paid_at`` current: each micro-batch
    upserts the orders whose totals changed."""
    stream = table_stream(spark, source, "order_payment", max_files_per_trigger)
    totals = (stream.dropDuplicates(["payment_id"])
              .groupBy("order_id")
              .agg(F.sum("amount").cast(money.PAID).alias("paid_amount"),
                   F.min("paid_at").alias("first_paid_at")))
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: write_upserts(df, batch_id, result_path))
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def hour_start(column: str):
    """The start of a zoneless timestamp's hour, still without a zone."""
    return F.col(column) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute(column), F.date_part(F.lit("SECOND"), F.col(column)))


def stream_hourly_windows(spark: SparkSession, source: str, result_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          lateness: str = "1 hour") -> None:
    """Payments and amount per method in one-hour windows of payment time.

    A window is written once, when the watermark has passed it and it can no longer change.
    The windows that are still open stay in the checkpoint's state, from which
    :func:`hourly_windows` reads them, and the next run carries on with them.
    """
    stream = table_stream(spark, source, "order_payment", max_files_per_trigger)
    windows = (stream.withColumn("_event", utc_instant("paid_at"))
               .withWatermark("_event", lateness)
               .groupBy(F.window("_event", "1 hour"), "payment_method_id")
               .agg(F.min(hour_start("paid_at")).alias("window_start"),
                    F.count(F.lit(1)).alias("payments"),
                    F.sum("amount").cast(money.PAID).alias("amount"))
               .select("window_start", "payment_method_id", "payments", "amount"))
    query = (windows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(result_path))
    run_to_end(query)


def payment_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["order_id"])


def hourly_windows(spark: SparkSession, result_path: str, checkpoint: str) -> DataFrame:
    """Every window so far: the written ones, and those still open as the state has them."""
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(result_path)
    still_open = (spark.read.format("statestore").load(checkpoint)
                  .select(F.col("value.min").alias("window_start"), "key.payment_method_id",
                          F.col("value.count").alias("payments"),
                          F.col("value.sum").cast(money.PAID).alias("amount")))
    return closed.unionByName(still_open)
