"""A merge leaves what is stored alone, and merging again changes nothing."""

import glob
import os

from pyspark.sql import functions as F

from shopledger.operators.merge import merge_into, read_keyed


def _files(path):
    return {f: (os.path.getmtime(f), os.path.getsize(f))
            for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _counts(frame):
    return {r.action: r.rows for r in frame.collect()}


def test_small_merge_keeps_files(spark, scratch):
    path = f"{scratch}/table"
    old = spark.range(5000).select(
        F.col("id").alias("k"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"),
        F.lit(None).cast("string").alias("note"))
    assert _counts(merge_into(spark, path, old, "k")) == {
        "inserted": 5000, "updated": 0, "unchanged": 0}
    before = _files(path)
    # Made up for the test: 1 changes, 3 gets a value, 9001 is new, 6 keeps its null.
    fresh = spark.createDataFrame([(1, 7, None), (3, 3, "x"), (9001, None, None), (6, None, None)],
                                  "k bigint, v bigint, note string")
    want = {(r.k, r.v, r.note) for r in old.where("k not in (1, 3, 6)").collect()}
    want |= {tuple(r) for r in fresh.collect()}
    for counts in ({"inserted": 1, "updated": 2, "unchanged": 1},
                   {"inserted": 0, "updated": 0, "unchanged": 4}):
        assert _counts(merge_into(spark, path, fresh, "k")) == counts
        after = _files(path)
        assert {f: after[f] for f in before} == before
        rows = read_keyed(spark, path, "k").collect()
        assert len(rows) == 5001 and {(r.k, r.v, r.note) for r in rows} == want
    assert len(glob.glob(f"{path}/batch_id=*")) == 2
