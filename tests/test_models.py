"""Models: held-out quality, scored row sets and probability range; segments:
stability checked by brute force over every customer."""

import glob
import json
import math

from pyspark.sql import functions as F

from shopledger.operators import models as model_ops
from shopledger.operators import sales as sales_ops
from shopledger.plans import models
from shopledger.sources.tables import read_tables


def _auc(path):
    for f in glob.glob(path + "/metrics/*.json"):
        text = open(f).read().strip()
        if text:
            return json.loads(json.loads(text)["metrics"])["held_out_auc"]


def test_late_shipment_model(spark, sf001, scratch):
    scored = models.late_shipment_model(spark, sf001, out=scratch)
    orders = read_tables(spark, sf001)["purchase_order"]
    expected = orders.where((F.year("order_date") == 2024) & F.col("required_date").isNotNull())
    assert sorted(r.order_id for r in scored.select("order_id").collect()) == \
        sorted(r.order_id for r in expected.select("order_id").collect())
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)
                        | F.col("late_probability").isNull()).count() == 0
    assert _auc(scratch) >= 0.75
    assert len(glob.glob(scratch + "/model/*")) > 0


def test_repurchase_model(spark, sf001, scratch):
    scored = models.repurchase_model(spark, sf001, out=scratch)
    orders = read_tables(spark, sf001)["purchase_order"]
    expected = orders.where(F.col("order_date") < F.lit("2024-07-01").cast("timestamp_ntz")) \
        .select("customer_id").distinct()
    assert scored.count() == expected.count()
    assert scored.join(expected, "customer_id", "left_anti").count() == 0
    assert _auc(scratch) >= 0.65


def test_segments_are_stable(spark, sf001):
    t = read_tables(spark, sf001)
    rfm = sales_ops.rfm(t["shopper"], t["purchase_order"], t["order_line"],
                        models.AS_OF)
    seg = {r.customer_id: r.segment for r in models.customer_segments(spark, sf001).collect()}
    feats = model_ops.segment_features(rfm).collect()
    assert len(seg) == len(feats) and set(seg.values()) == {0, 1, 2, 3}
    pts = {r.customer_id: [r[f] for f in model_ops.SEGMENT_FEATURES] for r in feats}
    spend = {r.customer_id: float(r.monetary) for r in feats}
    means, avg_spend = {}, {}
    for s in range(4):
        members = [c for c in seg if seg[c] == s]
        means[s] = [sum(pts[c][i] for c in members) / len(members) for i in range(3)]
        avg_spend[s] = sum(spend[c] for c in members) / len(members)
    assert [avg_spend[s] for s in range(4)] == sorted(avg_spend.values())
    for c, p in pts.items():
        d = {s: math.dist(p, means[s]) for s in range(4)}
        assert d[seg[c]] <= min(d.values()) + 1e-9


def test_no_segment_is_empty(spark):
    """Nearly all customers are alike, so that a start drawn at random has fewer centers."""
    rows = [(i, 10, 1, 5.0) for i in range(500)] + [(600, 10, 1, 6.0), (601, 10, 2, 5.0), (602, 11, 1, 5.0)]
    rfm = spark.createDataFrame(rows, "customer_id bigint, recency int, frequency bigint, monetary double")
    found = {r.customer_id: r.segment for r in model_ops.customer_segments(rfm).collect()}
    assert len(found) == 503 and set(found.values()) == {0, 1, 2, 3}
    assert len({found[i] for i in range(500)}) == 1
    few = model_ops.customer_segments(rfm.where("customer_id in (0, 1, 600)")).collect()
    assert {r.segment for r in few} == {0, 1}


def test_rounds_of_segmenting_stay_in_memory(spark, monkeypatch):
    rows = [(i, i * i % 997, 1 + i % 37, float(i * 31 % 5003)) for i in range(3000)]
    rfm = spark.createDataFrame(rows, "customer_id bigint, recency int, frequency bigint, monetary double")
    written, means = [], []
    checkpoint, group = type(rfm).checkpoint, type(rfm).groupBy
    monkeypatch.setattr(type(rfm), "checkpoint", lambda *a: written.append(1) or checkpoint(*a))
    monkeypatch.setattr(type(rfm), "groupBy", lambda *a: means.append(1) or group(*a))
    assert model_ops.customer_segments(rfm).count() == 3000
    assert len(means) > 2 and len(written) <= 1 + len(means) // model_ops.ROUNDS_KEPT
