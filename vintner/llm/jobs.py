"""One function of ``(spark, folder)`` per operator, applied to a whole stored table.

``folder`` holds ``documents``, ``pages``, ``embeddings`` and ``labels``, one Parquet dataset each.
Long results (ids, texts) are returned as digests, so that runs can be compared cheaply. Tokenizer
files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.llm import (
    byte_bpe,
    code_search,
    hard_negatives,
    html_extraction,
    jaccard_join,
    line_dedup,
    nearest_neighbours,
    passage_dedup,
    secret_scan,
    sequence_packing,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document with a byte-level BPE vocabulary and decodes the ids again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Finds credentials in every document: counts by kind, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    of_kind = {kind: secret_scan.count_of(F.col("found"), kind) for kind in secret_scan.KINDS}
    by_form = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", of_kind["assign"].alias("n_assign"), of_kind["access"].alias("n_access"), of_kind["hex"].alias("n_hex"),
        F.sha2(secret_scan.describe(by_form), 256).alias("base_sha256"),
        secret_scan.describe(F.col("found")).alias("spans"), of_kind["entropy"].alias("n_entropy"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of at most 2048 tokens."""
    return sequence_packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the ids, chosen by checksum, is never learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of every stored web page."""
    texts = _table(spark, folder, "pages").select("page_id", "url", html_extraction.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest_by_cosine(vectors.where("vec_id % 50 = 0"), vectors, 5)


def code_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors, by Hamming distance of sign codes, of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return code_search.nearest_codes(vectors.where("vec_id % 20 = 0"), vectors, 10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents that share at least 85 of 100 distinct runs of 4 words."""
    found = jaccard_join.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)
    return found.select("doc_id", F.col("shingles").alias("n_shingles"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Finds passages of at least 50 words that occur in several documents."""
    return passage_dedup.repeated_passages(_table(spark, folder, "documents")).drop("key")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drops the lines that at least 10 documents hold from every document."""
    left = line_dedup.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 4 leading whitened components of every vector."""
    found = whitening.whiten(_table(spark, folder, "embeddings").select("vec_id", "embedding"), 4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50.

    The labels of ids divisible by 7 are moved on by one, so that close vectors have different labels too.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 50 = 0").select("vec_id"))
