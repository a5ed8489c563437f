"""Predictive models and segmentation, trained and scored with Spark ML.

* Late shipment: will an order ship after its required date? Features use only
  what is known when the order is placed (lead time to the required date, order
  method, time of day and week, the order's lines, whether an address and a staff
  member are named).
* Repurchase: will a customer order again within the next half year? Features
  come from orders before the cutoff only (recency, frequency, spend, tenure,
  recent activity).
* Segments: four customer segments from log-scaled, standardized recency,
  frequency and spend, by k-means; a final Lloyd pass guarantees that every
  customer is nearest to the mean of its own segment.

Models are gradient-boosted trees (distributed training, no feature scaling
needed); each trained pipeline is stored with its held-out area under the ROC
curve next to it.
"""

from __future__ import annotations

import datetime as dt
import json
from itertools import count

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import MICROS_PER_SECOND, micros_between
from shopledger.operators.lines import per_order_lines

LATE_FEATURES = ["lead_hours", "order_method_id", "hour_of_day", "day_of_week", "line_count",
                 "order_total", "has_discount", "has_address", "has_employee"]
REPURCHASE_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days",
                       "orders_last_90d", "orders_last_180d", "mean_gap_days"]
SEGMENT_FEATURES = ["f_recency", "f_frequency", "f_monetary"]
ROUNDS_KEPT = 10  # rounds of segmenting that a lost executor can cost


def _gbt(features: list[str], seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                      seed=seed)])


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p", vector_to_array("probability")[1])


def held_out_auc(model: PipelineModel, rows: DataFrame) -> float | None:
    if rows.isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label",
                                              rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(rows)))


def store_model(spark: SparkSession, model: PipelineModel, path: str, metrics: dict) -> None:
    """Save the fitted pipeline and a one-row metrics table next to it."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string") \
        .write.mode("overwrite").json(f"{path}/metrics")


def order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: the late-shipment features and, where both dates exist, the label."""
    per_order = per_order_lines(lines)
    lead = micros_between(F.col("order_date"), F.col("required_date")) / F.lit(
        3600 * MICROS_PER_SECOND)
    late = F.col("shipped_date") > F.col("required_date")
    return (orders.join(per_order, "order_id", "left")
            .select("order_id", "order_date", "required_date",
                    lead.cast("double").alias("lead_hours"),
                    F.col("order_method_id").cast("double").alias("order_method_id"),
                    F.hour("order_date").cast("double").alias("hour_of_day"),
                    F.dayofweek("order_date").cast("double").alias("day_of_week"),
                    F.coalesce("line_count", F.lit(0)).cast("double").alias("line_count"),
                    F.coalesce(F.col("order_total").cast("double"), F.lit(0.0))
                    .alias("order_total"),
                    F.coalesce("has_discount", F.lit(0)).cast("double").alias("has_discount"),
                    F.col("address_id").isNotNull().cast("double").alias("has_address"),
                    F.col("employee_id").isNotNull().cast("double").alias("has_employee"),
                    F.when(F.col("shipped_date").isNotNull() & F.col("required_date").isNotNull(),
                           late.cast("double")).alias("label")))


def late_shipment_model(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                        model_path: str, train_before: dt.datetime,
                        score_from: dt.datetime, score_until: dt.datetime) -> DataFrame:
    """Train on labelled orders before ``train_before``; score orders dated in
    [score_from, score_until) that have a required date."""
    feats = order_features(orders, lines)
    train = feats.where(F.col("label").isNotNull() & (F.col("order_date") < F.lit(train_before)))
    scoring = feats.where((F.col("order_date") >= F.lit(score_from))
                          & (F.col("order_date") < F.lit(score_until))
                          & F.col("required_date").isNotNull())
    model = _gbt(LATE_FEATURES).fit(train)
    auc = held_out_auc(model, scoring.where(F.col("label").isNotNull()))
    store_model(spark, model, model_path, {"held_out_auc": auc})
    return (_probability(model.transform(scoring))
            .select("order_id", F.col("p").alias("late_probability")))


def customer_history(orders: DataFrame, lines: DataFrame, cutoff: dt.datetime,
                     horizon_end: dt.datetime) -> DataFrame:
    """Per customer with an order before ``cutoff``: history features from those
    orders only, and the label 'ordered in [cutoff, horizon_end]'."""
    cut = F.lit(cutoff)
    before = orders.where(F.col("order_date") < cut)
    totals = per_order_lines(lines).select("order_id", "order_total")
    days_to_cut = F.datediff(F.lit(cutoff.date()), F.to_date("order_date"))
    history = (before.join(totals, "order_id", "left")
               .groupBy("customer_id")
               .agg(F.min(days_to_cut).alias("recency_days"),
                    F.max(days_to_cut).alias("tenure_days"),
                    F.count(F.lit(1)).alias("frequency"),
                    F.coalesce(F.sum("order_total"), F.lit(0)).cast("double").alias("monetary"),
                    F.sum(F.when(days_to_cut <= 90, 1).otherwise(0)).alias("orders_last_90d"),
                    F.sum(F.when(days_to_cut <= 180, 1).otherwise(0)).alias("orders_last_180d")))
    later = (orders.where((F.col("order_date") >= cut)
                          & (F.to_date("order_date") <= F.lit(horizon_end.date())))
             .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    gap = (F.col("tenure_days") - F.col("recency_days")) / F.greatest(
        F.col("frequency") - 1, F.lit(1))
    return (history.join(later, "customer_id", "left")
            .select("customer_id", *[F.col(c).cast("double").alias(c) for c in
                                     ["recency_days", "frequency", "monetary", "tenure_days",
                                      "orders_last_90d", "orders_last_180d"]],
                    gap.cast("double").alias("mean_gap_days"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def repurchase_model(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                     model_path: str, cutoff: dt.datetime, horizon_end: dt.datetime,
                     holdout_every: int = 5) -> DataFrame:
    """Train on customers whose id is not a multiple of ``holdout_every``, report
    the area under the curve on the others, and score every customer."""
    feats = customer_history(orders, lines, cutoff, horizon_end)
    held = F.pmod(F.col("customer_id"), F.lit(holdout_every)) == 0
    model = _gbt(REPURCHASE_FEATURES).fit(feats.where(~held))
    auc = held_out_auc(model, feats.where(held))
    store_model(spark, model, model_path, {"held_out_auc": auc})
    return (_probability(model.transform(feats))
            .select("customer_id", F.col("p").alias("repurchase_probability")))


def segment_features(rfm: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and spend, standardized over all rows (a
    constant feature becomes 0)."""
    raw = rfm.select(
        "customer_id", "monetary",
        F.log1p(F.greatest(F.col("recency").cast("double"), F.lit(0.0))).alias("r"),
        F.log(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"))
    stats = raw.agg(*[agg for c in "rfm" for agg in
                      (F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"))]).first()
    out = []
    for c, name in zip("rfm", SEGMENT_FEATURES):
        mean, sd = stats[f"{c}_mean"] or 0.0, stats[f"{c}_sd"] or 0.0
        out.append(((F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)).alias(name))
    return raw.select("customer_id", "monetary", *out)


def _distance(center: list[float]):
    return sum((F.col(f) - F.lit(v)) ** 2 for f, v in zip(SEGMENT_FEATURES, center))


def _nearest(centers: list[list[float]]):
    best = None
    for i, c in enumerate(centers):
        d = _distance(c)
        best = (d, F.lit(i)) if best is None else (
            F.least(best[0], d), F.when(d < best[0], F.lit(i)).otherwise(best[1]))
    return best[1]


def _without_gaps(assigned: DataFrame, means: dict[int, list[float]], k: int) -> list[list[float]]:
    """The centers of all ``k`` segments. An empty one starts at a customer who is farthest from
    the center of their own, if any is away from it."""
    empty = [i for i in range(k) if i not in means]
    if empty:
        own = F.get(F.array(*[_distance(means[i]) if i in means else F.lit(0.0) for i in range(k)]),
                    F.col("segment"))
        farthest = (assigned.groupBy(*SEGMENT_FEATURES).agg(F.max(own).alias("_away"))
                    .orderBy(F.desc("_away"), *SEGMENT_FEATURES).limit(len(empty)).collect())
        farthest += farthest[-1:] * (len(empty) - len(farthest))
        means = means | {i: [r[f] for f in SEGMENT_FEATURES]
                         for i, r in zip(empty, farthest, strict=True)}
    return [means[i] for i in range(k)]


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """``customer_id, segment``: ``k`` segments numbered by ascending mean spend.

    k-means (k-means|| start) gives the first centers; then assignment to the
    nearest center and recomputing the means alternate until no customer moves. A
    customer moves only to a center that is strictly nearer, so ties cannot go on. Each round
    is one distributed pass over what the last one kept in memory, written to a checkpoint
    now and then; only the ``k`` centers reach the driver. No segment is empty if ``k`` customers
    or more differ.
    """
    # Features are scaled by figures over all customers, so the orders would be summed up twice.
    rfm = rfm.select("customer_id", "recency", "frequency", "monetary").persist()
    feats = segment_features(rfm).persist()
    kept: list[DataFrame] = []
    try:
        assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features")
        km = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(
            assembler.transform(feats))
        centers = [list(map(float, c)) for c in km.clusterCenters()]
        assigned = feats.select("*", _nearest(centers).alias("segment"),
                                F.lit(True).alias("_moved")).persist()
        kept.append(assigned)
        for round_number in count(1):
            found = assigned.groupBy("segment").agg(
                *[F.avg(f).alias(f) for f in SEGMENT_FEATURES], F.max("_moved").alias("_moved")).collect()
            for earlier in kept[:-1]:
                earlier.unpersist()
            del kept[:-1]
            if not any(r["_moved"] for r in found):
                break
            means = {r["segment"]: [r[f] for f in SEGMENT_FEATURES] for r in found}
            centers = _without_gaps(assigned, means, k)
            far = F.array(*[_distance(c) for c in centers])
            nearest = _nearest(centers)
            moved = F.get(far, nearest) < F.get(far, F.col("segment"))
            assigned = assigned.select(*feats.columns, F.when(moved, nearest).otherwise(
                F.col("segment")).alias("segment"), moved.alias("_moved"))
            if round_number % ROUNDS_KEPT == 0:
                assigned = assigned.checkpoint()
            kept.append(assigned.persist())
        order = (assigned.groupBy("segment").agg(F.avg(F.col("monetary").cast("double"))
                                                 .alias("_spend"))
                 .orderBy("_spend", "segment").collect())
        rank = {r["segment"]: i for i, r in enumerate(order)}
        relabel = F.create_map(*[x for s, i in rank.items() for x in (F.lit(s), F.lit(i))])
        return assigned.select("customer_id", relabel[F.col("segment")].cast("int")
                               .alias("segment")).checkpoint()
    finally:
        for frame in (rfm, feats, *kept):
            frame.unpersist()
