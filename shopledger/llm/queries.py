"""The corpus jobs as queries over a folder of tables.

Each takes the session and the folder, reads whole tables, and returns a row per
document, vector, conversation or piece. Ids and texts of the tokenizers are reported as
checksums, so that results stay small; the operators themselves return them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (chat, contamination, filter_audit, line_chunks, nearest, packing,
                            pieces, secret_scan, simhash, token_blocks, toxicity, vector_links)
from shopledger.llm.tokenizer import BYTE_RANKS, WORD_BPE, tokenized, vocabulary_file
from shopledger.session import run_dir, shared_dir
from shopledger.sources.tables import table_path

CATEGORIES = ("junk", "toxic")


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(table_path(location, name))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens, one row per piece."""
    tokens = tokenized(read(spark, location, "documents"), vocabulary_file(BYTE_RANKS), 1)
    return packing.pack(tokens).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate documents: each one's fingerprint and component."""
    return simhash.near_duplicates(read(spark, location, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def documents_without_shared_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the passages that earlier ones have too."""
    return line_chunks.without_shared_passages(read(spark, location, "documents")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Token ids written to disk in document order and read back."""
    folder = run_dir(spark, "token-blocks")
    documents = (read(spark, location, "documents").select("doc_id", "text")
                 .repartitionByRange("doc_id", F.xxhash64("text"))
                 .sortWithinPartitions("doc_id", F.xxhash64("text")))
    token_blocks.write_blocks(tokenized(documents, vocabulary_file(WORD_BPE), 2), folder)
    return token_blocks.read_blocks(spark, folder).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Documents encoded into pieces and decoded again."""
    path = vocabulary_file(pieces.PIECE_MODEL)
    encoded = pieces.encode_pieces(read(spark, location, "documents"), path)
    return pieces.decode_pieces(encoded, path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("starts").alias("starts_hash"))


def chat_texts(spark: SparkSession, location: str) -> DataFrame:
    """Conversations in a chat template, without snapshots that longer ones continue."""
    return chat.maximal_conversations(read(spark, location, "conversations"))


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate embeddings: each one's links and component."""
    return vector_links.near_duplicate_vectors(read(spark, location, "embeddings"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read(spark, location, "embeddings")
    return nearest.nearest_neighbours(rows.where(F.col("vec_id") % 100 == 0), rows)


def _described(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in documents: counts of the base kinds, and all spans."""
    base = [r.kind for r in secret_scan.BASE_RULES]
    found = read(spark, location, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[F.size(_of_kinds([k])).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(_described(_of_kinds(base)), 256)
        .alias("base_sha256"), _described(F.col("found")).alias("spans"))


def trained_chain(spark: SparkSession, location: str) -> toxicity.Chain:
    """A chain for junk (text of low quality) and then toxic text, from ``labels``."""
    labels = read(spark, location, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train_chain(read(spark, location, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """The probability of each category for every document, and whether it is toxic."""
    chain = trained_chain(spark, location)
    return (read(spark, location, "documents")
            .select("doc_id", toxicity.chain_probabilities(chain, F.col("text")).alias("p"))
            .select("doc_id", *[F.col("p")[c].alias(f"p_{c}") for c in CATEGORIES],
                    toxicity.exceeds(chain, F.col("p"), "toxic").alias("toxic")))


def filter_orders(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters remove per language, in each order they may run in.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals. D: signs of
    markup. E: the text of a document with a smaller id.
    """
    documents, folder = read(spark, location, "documents"), run_dir(spark, "filter-audit")
    measured, conditions = filter_audit.text_conditions(documents)
    filter_audit.store_failures(measured, dict(zip("ABCD", conditions.values(), strict=True)),
                                folder, copies="E")
    losses = read(spark, location, "labels").select(
        "doc_id", (F.col("quality") == 1).cast("int").alias("good"),
        (F.col("toxic") == 1).cast("int").alias("toxic"))
    classes = filter_audit.failure_classes(documents, "ABCDE", folder, losses=losses,
                                           part=F.coalesce("lang", F.lit("")))
    return filter_audit.audit_orders(classes, "ABCDE", ["good", "toxic"])


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents with the benchmark items that they hold ten words in a row of."""
    found = contamination.benchmark_passages(read(spark, location, "documents"),
                                             read(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"))
