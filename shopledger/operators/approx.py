"""Approximate and sampled summaries: distinct buyers, order-total quantiles,
heavy-hitter products and a stratified sample of the ledger.

All are single grouped aggregates whose state is bounded (HyperLogLog++ for
distinct counts, a quantile sketch for percentiles), so a hot group costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import day_of, month_of
from shopledger.operators.lines import distinct_lines

# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_daily_buyers(orders: DataFrame) -> DataFrame:
    """Orders per day and the number of distinct customers.

    Orders are first counted per day and customer, which is combined before the
    shuffle and spreads a busy day over all tasks, and then per day. That makes the
    count exact in one pass, at every size.
    """
    return (orders.groupBy(day_of("order_date").alias("day"), "customer_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("day").agg(F.sum("_n").alias("orders"),
                                F.count("customer_id").cast("double").alias("buyers_estimate")))


def order_total_percentiles(order_totals: DataFrame,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per month: exact order count and approximate p50, p90, p99 of order totals.
    Each returned value is an actual order total of the month."""
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (order_totals.groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("month", "orders",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all distinct lines, with their line counts.

    Counting per product is a grouped aggregate combined map-side (its state is one
    counter per product), so the counts are exact at the cost of a sketch.
    """
    d = distinct_lines(lines).select("product_id")
    total = d.select(F.count(F.lit(1))).scalar()
    return (d.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= F.lit(share) * total)
            .select("product_id", F.col("_n").cast("double").alias("estimated_lines")))


def _uniform(key: str, seed: int):
    """A repeatable uniform draw in [0, 1) from the row key and the seed,
    independent of partitioning."""
    bits = 1 << 53
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(bits)).cast("double") / float(bits)


def stratified_sample(rows: DataFrame, stratum: str, key: str, fraction: float = 0.01,
                      seed: int = 42, min_group: int = 500) -> DataFrame:
    """Keep each row with probability ``fraction`` within every stratum; a stratum
    of ``min_group`` rows or more that drew nothing keeps its lowest draw.

    The draw hashes the row key with the seed, so the sample repeats exactly for a
    given seed whatever the partitioning.
    """
    drawn = rows.withColumn("_u", _uniform(key, seed))
    per_group = (drawn.groupBy(stratum)
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.sum(F.when(F.col("_u") < fraction, 1).otherwise(0)).alias("_kept"),
                      F.min_by(key, "_u").alias("_lowest")))
    rescue = (per_group.where((F.col("_n") >= min_group) & (F.col("_kept") == 0))
              .select(F.col("_lowest").alias(key), F.lit(True).alias("_rescued")))
    return (drawn.join(rescue, key, "left")
            .where((F.col("_u") < fraction) | F.col("_rescued").isNotNull())
            .drop("_u", "_rescued"))
