"""Drops lines that recur across many documents, such as licence headers, menus and cookie notices.

Documents are taken apart into lines, every line is reduced to a key (white space around it stripped, A-Z in
lower case) and hashed, and the documents that hold each hash are counted. Lines whose key is found in too
many documents go; the others are put together again by their position.

Only column expressions are used. Counting is combined before the shuffle, so a line that most documents
hold costs one row per task. Looking up the frequent lines has no hot key either: the most frequent ones, whose
number is bounded by ``HEAVY_LINES`` whatever the size of the corpus, are broadcast, and only the others are joined
by their hash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.llm.links import stored

# Most lines that are looked up in a broadcast table.
HEAVY_LINES = 50_000

WHITE_SPACE = " \t\n\v\f\r"

# The lines that stay, by document. Placeholders: least documents and least length of a key.
KEPT_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, i AS place, split[i] AS line,
           translate(trim(split[i], concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents), LATERAL unnest(range(1, len(split) + 1)) t(i)
), common AS (
    SELECT key FROM lines WHERE length(key) >= {length} GROUP BY key HAVING count(DISTINCT doc_id) >= {documents}
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def _hashes(key: Column) -> list[Column]:
    """128 bits of a key in two numbers; different keys of any corpus do not share both."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


def common_lines(docs: DataFrame, text: str, min_documents: int, min_length: int) -> DataFrame:
    """Hashes (h1, h2) of the line keys that at least ``min_documents`` rows hold, with their number."""
    lines = F.split(F.col(text), "\n")
    keys = docs.select(F.explode(F.array_distinct(F.transform(lines, line_key))).alias("key"))
    return keys.where(F.length("key") >= min_length).groupBy(*_hashes(F.col("key"))).agg(
        F.count("*").alias("documents")).where(F.col("documents") >= min_documents)


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """The documents without the lines whose key at least ``min_documents`` of them hold.

    Lines are what ``\\n`` parts. Keys shorter than ``min_length`` characters, such as those of empty lines, never go.
    All columns return, ``text`` with the lines that stay, followed by ``n_lines`` (before dropping) and
    ``n_dropped``; input columns with these two names are replaced. Every row is a document of its own, repeated
    ids and rows included. A null or empty text is one empty line, and a text that loses all lines becomes empty.
    """
    common = stored(common_lines(docs, text, min_documents, min_length), "common-lines")
    # A line of more than 1/HEAVY_LINES of all counts is heavy, so there are fewer than HEAVY_LINES of these.
    total = common.agg(F.sum("documents")).first()[0] or 0
    is_heavy = F.col("documents") * HEAVY_LINES > total
    heavy = common.where(is_heavy).select("h1", "h2", F.lit(True).alias("heavy"))
    rest = common.where(~is_heavy).select(F.col("h1").alias("r1"), F.col("h2").alias("r2"), F.lit(True).alias("open"))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("none"), *others).alias("others"),
                        F.split(F.coalesce(F.col(text), F.lit("")), "\n").alias("lines"))
    lines = whole.select("row", "others", F.posexplode("lines").alias("place", "line")).withColumn("key", line_key(F.col("line")))
    lines = lines.select("row", F.when(F.col("place") == 0, F.col("others")).alias("others"), "place", "line",
                         (F.length("key") >= min_length).alias("counts"), *_hashes(F.col("key")))
    lines = lines.join(F.broadcast(heavy), ["h1", "h2"], "left")
    # Lines that are settled by now get a key of their own, so that they spread over all tasks of the second join.
    lines = lines.withColumn("open", F.col("counts") & F.col("heavy").isNull()).withColumns({
        "r1": F.when(F.col("open"), F.col("h1")).otherwise(F.xxhash64("row", "place")),
        "r2": F.when(F.col("open"), F.col("h2")).otherwise(F.col("place"))})
    found = lines.join(rest.withColumnRenamed("open", "found"), ["r1", "r2"], "left")
    dropped = F.col("counts") & (F.col("heavy").isNotNull() | (F.col("open") & F.col("found").isNotNull()))
    pieces = found.select("row", "others", F.when(~dropped, F.struct("place", "line")).alias("kept"))
    joined = pieces.groupBy("row").agg(
        F.any_value("others", True).alias("others"), F.count("*").alias("n_lines"), F.count("kept").alias("n_kept"),
        F.array_sort(F.collect_list("kept")).alias("kept"))
    result = {text: F.array_join(F.col("kept.line"), "\n"), "n_lines": F.col("n_lines"), "n_dropped": F.col("n_lines") - F.col("n_kept")}
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return joined.select(*(result[c].alias(c) if c in result else F.col("others").getField(c).alias(c) for c in names))
