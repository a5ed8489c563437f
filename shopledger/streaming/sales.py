"""Daily net revenue kept current while order lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.streaming.sinks import read_latest, run_to_end, table_stream, write_upserts


def stream_daily_sales(spark: SparkSession, source: str, orders: DataFrame, result_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Lines stream against the order table (read whole each micro-batch). A line
    counts once per ``order_item_id`` however far apart its copies arrive (the
    de-duplication state lives in the checkpoint); lines of unknown orders drop.
    Each micro-batch upserts the days whose revenue changed."""
    lines = table_stream(spark, source, "order_line", max_files_per_trigger)
    net = money.net().cast(money.AMOUNT6)
    daily = (lines.dropDuplicates(["order_item_id"])
             .select("order_id", net.alias("net"))
             .join(orders.select("order_id", F.to_date("order_date").alias("day")), "order_id")
             .groupBy("day")
             .agg(F.sum("net").cast(money.AMOUNT6).alias("revenue")))
    query = (daily.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: write_upserts(df, batch_id, result_path))
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def daily_sales(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["day"])
