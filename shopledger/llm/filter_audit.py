"""What each of several document filters removes, in every order they may run in.

Every filter has a stored table of the ids that fail it. Left-semi and left-anti joins
with these tables tell the documents that a filter removes from those that it leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_ID = (1 << 63) - 1
KEY = ["id", "content"]  # what names a document: rows that agree in both fail alike


def _keyed(documents: DataFrame, id_col: str, text_col: str) -> dict[str, Column]:
    return {"id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)),
            "content": F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))}


def store_failures(documents: DataFrame, conditions: Mapping[str, Column], folder: str, *,
                   copies: str | None = None, id_col: str = "doc_id", text_col: str = "text"
                   ) -> None:
    """Write the ids that fail each filter to ``folder/failures/filter=<name>``.

    ``conditions`` maps a filter's name to the condition under which a row of ``documents``
    fails it; a null condition is no failure. ``copies`` names one more filter, failed by
    every text that a document with a smaller id has too. Texts are read once. A null
    text counts as empty, and a row without an id comes after all others.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conditions.items()]))
    (documents.select(*[c.alias(n) for n, c in _keyed(documents, id_col, text_col).items()],
                      F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed"))
     .write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    failures = judged.select(*KEY, F.explode("failed").alias("filter"))
    if copies is not None:
        # The least id of a text is found by an aggregate and met by (text, id), so that
        # the copies of a frequent text are never in one task.
        first = judged.groupBy("digest").agg(F.min("id").alias("id"))
        failures = failures.unionByName(judged.join(first, ["digest", "id"], "left_anti")
                                        .select(*KEY, F.lit(copies).alias("filter")))
    failures.distinct().write.partitionBy("filter").parquet(f"{folder}/failures")


def failing_ids(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored ids that fail one filter."""
    stored = spark.read.schema("id bigint, content bigint, filter string").parquet(
        f"{folder}/failures")
    return stored.where(F.col("filter") == name).select(*KEY)


def failure_classes(documents: DataFrame, filters: Sequence[str], folder: str, *, part: Column,
                    losses: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``part, failed, documents, <losses>``: documents counted by the filters they fail.

    ``failed`` has bit i set for the i-th filter. Each filter splits what it is given into
    what it removes, by a left-semi join with its ids, and what it leaves, by a
    left-anti join. ``losses`` has an id and columns of 0 and 1, one for each kind of
    document whose loss is to be counted; if an id repeats, the largest values hold.
    """
    spark = documents.sparkSession
    kinds = [] if losses is None else [c for c in losses.columns if c != id_col]
    rows = documents.select(*[c.alias(n) for n, c in _keyed(documents, id_col, text_col).items()],
                            part.alias("part"), F.lit(0).alias("failed"))
    if kinds:
        marked = (losses.where(F.col(id_col).isNotNull())
                  .groupBy(F.col(id_col).cast("bigint").alias("id"))
                  .agg(*[F.max(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in kinds]))
        rows = rows.join(marked, "id", "left").fillna(0, kinds)
    for bit, name in enumerate(filters):
        # Both joins read the rows, so these are stored once rather than made twice.
        rows = rows.checkpoint()
        ids = failing_ids(spark, folder, name)
        removed = rows.join(ids, KEY, "left_semi").withColumn(
            "failed", F.col("failed").bitwiseOR(F.lit(1 << bit)))
        rows = removed.unionByName(rows.join(ids, KEY, "left_anti"))
    return rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), *[F.sum(c).cast("bigint").alias(c) for c in kinds])


def audit_orders(classes: DataFrame, filters: Sequence[str], losses: Iterable[str] = (),
                 orders: Iterable[Sequence[str]] | None = None) -> DataFrame:
    """One row for each part, order of the filters (all, unless given) and step.

    Counts within the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails
    the step's filter, removed before), ``unique_fails`` (fails no other filter),
    ``<loss>_lost`` for each kind, and ``shapley``, what the filter removes summed over all
    orders: of the filters that a document fails, each is first in an equal share of them.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    steps = []
    for order in orders or permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, before, bits[name]))
            before |= bits[name]
    # The steps depend on the filters alone, never on the data.
    plan = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"),
                              F.lit(b).alias("before"), F.lit(n).alias("own"))
                     for o, s, b, n in steps])
    failed, before, own = F.col("failed"), F.col("before"), F.col("own")
    earlier, fails = failed.bitwiseAND(before) != 0, failed.bitwiseAND(own) != 0
    removed = fails & ~earlier

    def total(condition: Column, value: Column | str = "documents") -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.sum(F.when(condition, value).otherwise(0)).cast("bigint")

    share = F.lit(factorial(len(filters))) / F.greatest(F.bit_count(failed), F.lit(1))
    return (classes.select("*", F.inline(plan)).groupBy("part", "filter_order", "step")
            .agg(total(~fails & ~earlier).alias("kept"), total(removed).alias("removed"),
                 total(fails & earlier).alias("redundant"), total(failed == own)
                 .alias("unique_fails"), *[total(removed, c).alias(f"{c}_lost") for c in losses],
                 total(fails, F.col("documents") * share.cast("bigint")).alias("shapley")))


def text_conditions(documents: DataFrame, text_col: str = "text") -> tuple[DataFrame, dict]:
    """``documents`` with the measures of their texts, and four conditions on these: fewer
    than 100 words, under 80 % distinct words, over 10 % capitals, and signs of markup.

    The measures are added as the struct ``measures``, and replace a column of that name.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = documents.withColumn("measures", words).withColumn("measures", F.struct(
        F.size("measures").alias("words"), F.size(F.array_distinct("measures")).alias("distinct"),
        F.length(text).alias("letters"),
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("markup")))
    m = F.col("measures")
    return measured, {
        "short": m["words"] < 100,
        "repetitive": 100 * m["distinct"].cast("bigint") < 80 * m["words"].cast("bigint"),
        "capitals": 100 * m["capitals"].cast("bigint") > 10 * m["letters"].cast("bigint"),
        "markup": m["markup"],
    }
