import os

import numpy as np
from pyspark.sql import functions as F

from shopledger.llm.toxicity import chain_probabilities, exceeds, fit_chain, train_chain
from tests.llm.cases import documents



def held_out():
    return F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0


def test_held_out_documents(spark, sf001):
    location = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet").withColumn("junk", 1 - F.col("quality"))
    chain = train_chain(docs, labels.where(~held_out()), ["junk", "toxic"])
    p = chain_probabilities(chain, F.col("text"))
    rows = (docs.join(labels.where(held_out()), "doc_id")
            .select("toxic", "junk", p.alias("p"))
            .select("toxic", "junk", exceeds(chain, F.col("p"), "toxic").alias("t"),
                    exceeds(chain, F.col("p"), "junk").alias("j")).collect())
    for label, flag, precision, recall in (("toxic", "t", 0.9, 0.8), ("junk", "j", 0.75, 0.75)):
        hits = sum(r[label] and r[flag] for r in rows)
        assert hits / sum(r[flag] for r in rows) > precision
        assert hits / sum(r[label] for r in rows) > recall


def test_later_links_use_earlier_probabilities():
    random = np.random.default_rng(0)
    first = random.random(600) < 0.5
    rows = [np.array([1 if x else 2, 3], np.int32) for x in first]
    second = (first & (random.random(600) < 0.95)).astype(float)
    chain = fit_chain(rows, {"first": first.astype(float), "second": second})
    assert chain.links[1].earlier.shape == (1,)
    assert chain.links[1].earlier[0] > 0


def test_odd_rows(spark):
    frame = documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, 1), (None, 1, 1), (4, 0, 0)],
                                   "doc_id bigint, a int, b int")
    for some in (labels, labels.limit(0)):
        chain = train_chain(frame, some, ["a", "b"])
        p = chain_probabilities(chain, F.col("text"))
        rows = frame.select(p.alias("p")).collect()
        assert len(rows) == frame.count()
        assert all(0 <= x <= 1 for r in rows for x in r.p)
    assert documents(spark, []).select(p).count() == 0
