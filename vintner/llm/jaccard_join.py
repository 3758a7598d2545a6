"""Finds all documents whose sets of word shingles are similar, exactly, and the groups they form.

Two sets of Jaccard similarity s share so many shingles that, in any fixed order of all shingles, they
already share some within a short prefix. The order here puts frequent shingles last, so prefixes are
made of rare ones. A document whose prefix still meets frequent shingles lengthens it: with l - 1 more
shingles, a similar document must share at least l of them, which rules out most chance meetings. Each
document picks the l with the lowest estimated cost of candidates, and a pair has to meet the smaller l.

Groups of copies are never compared pair by pair. Documents with equal sets are one node from the start.
In a first round the nodes that share a shingle are compared only with the most typical of them, the one made of the most frequent
shingles; verified links join nodes into groups. The second round compares what the first left open: pairs that share
enough prefix shingles and are still in different groups. A short signature of every set bounds from below in how many
shingles two sets differ, so that edited copies which differ too much never become pairs. After this round, every similar
pair is in one group.
Shingle frequencies come from a table of hashed counts of fixed size, summed over all documents.

A document without words has no shingles and is in no group but its own. Repeated ids count as separate
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintner.llm.links import connected, stored, with_texts
from vintner.llm.shingles import Shingler, mixed

# Hashed shingle counts; the table has this size for any corpus.
COUNTERS = 1 << 18

# Bits of a set's signature, a multiple of 64.
SIGNATURE_BITS = 512

# Most shared prefix shingles that a document may ask for.
MOST_MATCHES = 4

# Cost of verifying a candidate, in units of reading one entry of a shingle's list.
VERIFY_COST = 50.0


def _set_id(distinct: np.ndarray) -> int:
    """One number for a set of shingles, as a signed 64-bit integer."""
    total = int(mixed(distinct, 1).sum(dtype=np.uint64)) ^ int(mixed(distinct, 2).sum(dtype=np.uint64)) * 3
    return (total + 2 ** 63) % 2 ** 64 - 2 ** 63


def signature(distinct: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles falls on each bit, packed into 64-bit integers.

    Every shingle that only one of two sets holds flips one bit, so the sets differ in at least as many
    shingles as their signatures differ in bits.
    """
    bits = np.bincount((distinct >> np.uint64(32)).astype(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sets_and_counts(docs: DataFrame, size: int) -> DataFrame:
    """A row per document (doc_id, key, shingles, node, signature), and rows of hashed shingle counts (counter, seen)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Shingler(size), np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "key", "shingles", "node", "signature", "counter", "seen"]
        numbers = pa.list_(pa.int64())
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for text in batch.column(2).to_pylist():
                distinct = np.unique(own.shingles(text))
                counts.append(len(distinct))
                nodes.append(_set_id(distinct) if len(distinct) else None)
                signatures.append(signature(distinct))
                np.add.at(seen, distinct % np.uint64(COUNTERS), 1)
            none = pa.nulls(len(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(
                nodes, pa.int64()), pa.array(signatures, numbers), none.cast(pa.int32()), none.cast(pa.int64())], names)
        some = np.flatnonzero(seen)
        none = pa.nulls(len(some), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(some), numbers), pa.array(some, pa.int32()),
                                          pa.array(seen[some])], names)

    return docs.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary")).mapInArrow(
        read, "doc_id long, key long, shingles long, node long, signature array<long>, counter int, seen long")


def prefix(distinct: np.ndarray, seen: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The prefix of a set in order, how many of its shingles a similar set must share with it, and a rank.

    The rank is low for sets of frequent shingles: the original among many edited copies has the lowest.

    ``seen`` has the hashed counts of all shingles, and ``usual`` their median.
    """
    often = seen[(distinct % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((distinct, often))
    least = -(-len(distinct) * percent // 100)  # what a similar set must share at least
    base = len(distinct) - least
    # What a counter shows beyond the usual is taken for the shingle's own frequency.
    own = np.maximum(often - usual, 0.0) + 1
    lists = np.cumsum(own[order[:base + MOST_MATCHES]])
    options = range(1, min(MOST_MATCHES, least) + 1)
    matches = min(options, key=lambda m: lists[base + m - 1] * (1 + VERIFY_COST / m ** 2))
    return distinct[order[:base + matches]], matches, -int(1000 * np.log2(own).mean())


def _prefixes(docs: DataFrame, size: int, percent: int, seen: np.ndarray) -> DataFrame:
    """Prefix shingles of every set: token, at (its place), node, shingles, matches and rank.

    Copies within a task count once; those of other tasks come again.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, usual, done = Shingler(size), float(np.median(seen)), set()
        for batch in batches:
            parts = []
            for text in batch.column(0).to_pylist():
                distinct = np.unique(own.shingles(text))
                node = _set_id(distinct) if len(distinct) else None
                if node is None or node in done:
                    continue
                done.add(node)
                tokens, matches, rank = prefix(distinct, seen, usual, percent)
                parts.append((tokens.view(np.int64), node, len(distinct), matches, rank))
            if parts:
                lengths = [len(p[0]) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p[0] for p in parts])), pa.array(np.concatenate([np.arange(n) for n in lengths])),
                     *(pa.array(np.repeat(np.array([p[i] for p in parts], np.int64), lengths)) for i in (1, 2, 3, 4))],
                    ["token", "at", "node", "shingles", "matches", "rank"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(
        read, "token long, at long, node long, shingles long, matches long, rank long")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler(size)
        for batch in batches:
            last, right, good = None, None, []
            for b, left_text, right_text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if b != last:  # rows with the same b often follow each other
                    last, right = b, np.unique(own.shingles(right_text))
                left = np.unique(own.shingles(left_text))
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return with_texts(pairs.select("a", "b"), texts).select("a", "b", "a_body", "b_body").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document (doc_id, key) with its number of shingles and its group's smallest id.

    Documents link when ``100 * shared >= percent * all`` distinct shingles of ``size`` words; a group is
    what links connect. ``key`` is a hash of the text that tells documents with a repeated id apart.
    Columns: doc_id, key, shingles, component_id.
    """
    rows = stored(_sets_and_counts(docs, size), "similar-sets")
    sets = rows.where("counter is null").select("doc_id", "key", "shingles", "node")
    seen = np.zeros(COUNTERS, np.int64)
    for row in rows.where("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).collect():
        seen[row.counter] = row.seen
    by_token = Window.partitionBy("token")
    entry = F.struct("rank", "node", "shingles", "matches", "at")
    # Copies from several tasks would meet others once each, so a token keeps a node once.
    again = F.lag("node").over(by_token.orderBy("node")).eqNullSafe(F.col("node"))
    shared = stored(
        _prefixes(docs, size, percent, seen).withColumn("again", again).where("not again").drop("again")
        .withColumn("first", F.min(entry).over(by_token))
        .withColumn("last", F.max(entry).over(by_token)).where("first.node <> last.node").drop("last", "rank"), "similar-tokens")
    # One text per node. All copies of a node have the same set, so any of them will do, best one with an id.
    of_node = sets.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("at"))
    bodies = docs.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("body"))

    def verified(pairs: DataFrame) -> DataFrame:
        """Of pairs that meet at a shingle, those that are similar, after two tests that need no text.

        They must meet often enough, and from the first meeting on both sets must hold enough shingles. Which of two
        nodes comes first differs by shingle, so they are put in order before their meetings are counted.
        """
        turned = F.col("a") > F.col("b")
        names = ["", "_matches", "_shingles", "_at"]
        ordered = pairs.where(alike).select(*(
            F.when(turned, F.col(x + n)).otherwise(F.col(y + n)).alias(y + n) for n in names for x, y in ("ba", "ab")))
        met = ordered.groupBy("a", "b", "a_matches", "b_matches", "a_shingles", "b_shingles").agg(
            F.count("*").alias("found"), F.least(F.col("a_shingles") - F.min("a_at"), F.col("b_shingles") - F.min("b_at"))
            .alias("most"))
        fitting = stored(met.where("found >= least(a_matches, b_matches)").where(
            f"100 * most >= {percent} * (a_shingles + b_shingles - most)").select("a", "b"), "similar-pairs")
        wanted = fitting.select(F.col("a").alias("node")).unionByName(fitting.select(F.col("b").alias("node"))).distinct()
        places = wanted.join(of_node, "node").select("node", F.col("at.doc_id").alias("at_id"), F.col("at.key").alias("at_key"))
        texts = places.join(bodies, F.col("at_id").eqNullSafe(F.col("doc_id")) & (F.col("at_key") == F.col("key"))).dropDuplicates(
            ["node"]).select(F.col("node").alias("key"), "body")
        return stored(_verified(fitting, texts, size, percent), "similar-links")

    alike = f"100 * least(a_shingles, b_shingles) >= {percent} * greatest(a_shingles, b_shingles)"
    first = shared.where("node <> first.node").select(
        F.col("node").alias("a"), F.col("first.node").alias("b"), F.col("shingles").alias("a_shingles"),
        F.col("first.shingles").alias("b_shingles"), F.col("matches").alias("a_matches"),
        F.col("first.matches").alias("b_matches"), F.col("at").alias("a_at"), F.col("first.at").alias("b_at"))
    links = verified(first)

    # A token's largest group is set against the others only, never against itself.
    groups = connected(links)
    grouped = shared.drop("first").join(groups, "node", "left").select(
        "token", "at", "node", "shingles", "matches", F.coalesce("root", "node").alias("root"))
    mixed_tokens = stored(
        grouped.withColumn("main", F.mode("root").over(by_token)).withColumn("low", F.min("root").over(by_token))
        .withColumn("high", F.max("root").over(by_token)).where("low <> high").drop("low", "high")
        .withColumn("before", F.row_number().over(Window.partitionBy("node").orderBy("at")) - 1), "similar-open")
    signatures = rows.where("node is not null").groupBy("node").agg(F.any_value("signature").alias("signature"))
    mixed_tokens = mixed_tokens.join(signatures, "node")
    names = ["node", "at", "before", "shingles", "matches", "root", "signature"]
    left = mixed_tokens.where("root <> main").select("token", *(F.col(n).alias(f"a_{n}") for n in names))
    right = mixed_tokens.select("token", (F.col("root") == F.col("main")).alias("b_main"), *(F.col(n).alias(f"b_{n}") for n in names))
    # All that two sets can share, seen from one shared shingle: what other sets hold of the shingles before
    # it, the shingle itself, and all after it. Edited copies without a similar one fail here.
    most = "(least(a_before, b_before) + least(a_shingles - a_at, b_shingles - b_at))"
    differing = " + ".join(f"bit_count(a_signature[{i}] ^ b_signature[{i}])" for i in range(SIGNATURE_BITS // 64))
    # The first shared shingles, as many as a pair needs, come early in both sets: before them are only the others
    # of these and what the other set lacks. Later meetings say nothing new, so they never become rows.
    overlap = f"ceil({percent} * (a_shingles + b_shingles) / {100 + percent})"
    early = " and ".join(f"{s}_at < {s}_shingles - {overlap} + least(a_matches, b_matches)" for s in "ab")
    second = left.join(right, "token").where("a_root <> b_root and (b_main or a_node < b_node)").where(alike).where(
        f"100 * {most} >= {percent} * (a_shingles + b_shingles - {most})").where(early).where(
        f"{100 + percent} * (a_shingles + b_shingles - ({differing})) >= {2 * percent} * (a_shingles + b_shingles)")
    more = verified(second.withColumnsRenamed({"a_node": "a", "b_node": "b"}))
    groups = connected(links.unionByName(more))

    placed = sets.join(groups, "node", "left").select(
        "doc_id", "key", "shingles", F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "key", "shingles", F.coalesce("least", "doc_id").alias("component_id"))
