"""Prepares a document corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, folder)``. ``docs`` holds what the stage before it kept, with the
columns of the ``documents`` table; ``folder`` holds the stored tables, of which the first stage reads the
``labels``. The result of a stage is written to the session's shared folder and read again, so a lost executor
costs at most one stage.

1. toxicity: drops documents that the learned grammar takes for toxic.
2. similar documents: of each group of near copies, keeps the document with the smallest id.
3. repeated passages: cuts passages of 50 words or more that another document keeps; drops emptied documents.
4. secrets: replaces credentials by a mask and keeps the documents.
5. packing: lays the token ids of all documents out in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.llm import jaccard_join, passage_dedup, secret_scan, sequence_packing, toxicity
from vintner.llm.jobs import tokenizer_file
from vintner.llm.links import stored


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The same columns with another text; a stored length follows it."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; null and empty texts stay."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(docs["text"], model) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, Jaccard similarity 0.8 or more).

    The smallest id stays. Rows repeated as a whole stay once; documents without words all stay.
    """
    groups = jaccard_join.similar_groups(docs, size=5, percent=80)
    # With a repeated id, the lowest key stands for it.
    kept = groups.where("shingles > 0 and doc_id <=> component_id").groupBy("doc_id", "component_id").agg(
        F.min("key").alias("key")).select("doc_id", "key")
    key = F.xxhash64("text")
    chosen = docs.join(kept.select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")),
                       docs["doc_id"].eqNullSafe(F.col("kept_id")) & (key == F.col("kept_key")), "left_semi")
    blank = ~F.coalesce(docs["text"], F.lit("")).rlike(r"[^ \t-\r]")
    return chosen.dropDuplicates(["doc_id", "text"]).unionByName(docs.where(blank))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that another document keeps; those left without words go."""
    found = passage_dedup.repeated_passages(docs)
    # As many spans as a single text has passages.
    cuts = found.groupBy(F.col("doc_id").alias("cut_id"), F.col("key").alias("cut_key")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    joined = docs.join(cuts, (docs["doc_id"] == cuts["cut_id"]) & (F.xxhash64(docs["text"]) == cuts["cut_key"]), "left")
    rest = F.when(cuts["cuts"].isNull(), docs["text"]).otherwise(secret_scan.redact(docs["text"], cuts["cuts"], mask=""))
    left = cuts["cuts"].isNull() | rest.rlike(r"[^ \t-\r]")
    return _with_text(joined.where(left).select(*(rest.alias("text") if c == "text" else docs[c] for c in docs.columns)),
                      F.col("text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every credential replaced by a mask."""
    spans = "found secret spans"
    found = docs.withColumn(spans, secret_scan.find_secrets(docs["text"]))
    masked = secret_scan.redact(F.col("text"), F.col(f"`{spans}`"))
    return _with_text(found.withColumn("text", masked).select(*docs.columns), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their ids and places in sequences of at most 2048 tokens."""
    return sequence_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
