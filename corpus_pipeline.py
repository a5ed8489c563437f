"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it left, and the folder
of tables, and returns a DataFrame. ``run`` writes each result as Parquet and reads it
again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import line_chunks, packing, queries, secret_scan, simhash, toxicity
from shopledger.llm.tokenizer import BYTE_RANKS, tokenized, vocabulary_file
from shopledger.session import run_dir, shared_dir


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` set to what their texts have now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity chain accepts."""
    chain = queries.trained_chain(spark, location)
    probabilities = toxicity.chain_probabilities(chain, F.col("text"))
    return docs.where(~toxicity.exceeds(chain, probabilities, "toxic"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without passages that earlier ones have too."""
    return _measured(line_chunks.without_shared_passages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates."""
    shared_dir(spark)
    return simhash.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return _measured(docs.withColumn("text", secret_scan.redacted(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(tokenized(docs, vocabulary_file(BYTE_RANKS), 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_shared_passages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = queries.read(spark, location, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
