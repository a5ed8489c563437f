"""A stored full-text index over notes, and ranked search in it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.text import folded

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# How soon further mentions of a word stop to matter, and how much long notes are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def build_note_index(spark: SparkSession, notes: DataFrame, out: str) -> None:
    """Store the index of all notes under ``out``, a new folder.

    ``words`` names the term that stands for all spellings of a word which differ in letter
    case and accents only. ``postings`` has a row for each term and note, with the number
    of times it occurs. Its files are sorted by term, so that a search reads few pages of each.
    They are dealt by note and term together: a word that every note holds is no hot key.
    ``size`` has the number of notes and of their words.
    """
    words = notes.select("note_id", "customer_id", _words("note_text").alias("words"))
    (words.select(F.explode("words").alias("word")).distinct()
     .withColumn("term", F.min("word").over(Window.partitionBy(folded("word"))))
     .write.parquet(f"{out}/words"))
    respelled = spark.read.parquet(f"{out}/words").where("word != term")
    (words.select("note_id", "customer_id", F.size("words").alias("length"),
                  F.explode("words").alias("word"))
     .join(respelled, "word", "left")
     .groupBy("note_id", "customer_id", "length", F.coalesce("term", "word").alias("term"))
     .agg(F.count(F.lit(1)).alias("times"))
     .sortWithinPartitions("term", "note_id").write.parquet(f"{out}/postings"))
    total = spark.read.parquet(f"{out}/postings").agg(F.sum("times")).first()[0] or 0
    (notes.agg(F.count(F.lit(1)).alias("notes")).withColumn("words", F.lit(total).cast("bigint"))
     .write.parquet(f"{out}/size"))


def search_notes(spark: SparkSession, index: str, phrases: Iterable[str], top: int = 20
                 ) -> DataFrame:
    """``phrase, rank, note_id, customer_id, score``: the ``top`` notes for each phrase.

    Reads the stored index alone. A note's score adds up, over the phrase's different words,
    the word's rarity times a share that grows with its mentions and shrinks with the
    note's length (BM25). Equal scores are ranked by note id. Word order, letter
    case and accents of a phrase don't matter, and one without known words finds nothing.
    """
    asked = (spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
             .select("phrase", F.explode(_words("phrase")).alias("asked")))
    words = spark.read.parquet(f"{index}/words")
    # At most one term for each word of the phrases.
    terms = (asked.join(words, folded("asked") == folded("word")).select("phrase", "term")
             .distinct().collect())
    size = spark.read.parquet(f"{index}/size").first()
    found = spark.read.parquet(f"{index}/postings").where(
        F.col("term").isin(sorted({r["term"] for r in terms})))
    held = found.groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    rarity = F.log(1 + (size["notes"] - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weights = (spark.createDataFrame(terms, "phrase string, term string").join(held, "term")
               .select("phrase", "term", rarity.alias("rarity")))
    mean_length = size["words"] / max(size["notes"], 1)
    longer = F.col("length") / F.lit(mean_length or 1.0)
    share = ((SATURATION + 1) * F.col("times")
             / (F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * longer)))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "note_id")
    return (found.join(F.broadcast(weights), "term")
            .groupBy("phrase", "note_id", "customer_id")
            .agg(F.round(F.sum(F.col("rarity") * share), 9).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("phrase", "rank", "note_id", "customer_id", "score"))
