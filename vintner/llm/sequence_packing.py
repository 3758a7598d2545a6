"""Packs tokenised documents into training sequences of fixed capacity, as few as possible.

Packing is a best-fit choice over three capacities at once: tokens, documents and attention cost
(the sum of squared piece lengths, which is what attention within documents costs). Pieces are placed
from the longest to the shortest; each goes to the sequence, among those that can take it under every
capacity, that it leaves with the smallest weighted residual norm, or that it matches best by weighted
dot product.

Pieces of equal length are interchangeable, so the choice is made for all of them at once, from a
count per length: a table of at most as many numbers as a sequence has tokens, however large the
corpus. Each piece then finds its place from its length and its number among the pieces of that length.
Numbers are counted inside each task and offset by small per-task totals, so a length shared by a third
of all documents is no hot key.

A document is its ids and an end id. Only documents longer than a sequence are cut. Null texts count
as empty and consist of the end id alone. Repeated ids are separate documents.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from vintner.llm.memo import Memo
from vintner.session import run_folder

# Most words whose ids a process remembers.
WORD_LIMIT = 600_000

# Words without white space, marks or other letters than Latin ones; lower case is all that normalising changes in them.
PLAIN_WORD = regex.compile("[!-~\u00a1-\u024f]+").fullmatch


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each of the three counts when sequences are compared.

    By default documents and attention cost have their natural bounds, which tokens imply.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


class WordTokenizer:
    """Ids of whole texts from a tokenizer that treats white space as a mere separator.

    Words between spaces are encoded on their own and remembered, which gives the same ids. Words of plain Latin
    letters, digits and signs, whose normal form is their lower case, go straight to the vocabulary's merges, piece
    by piece; all others go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): bytes_as_text.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x21, 0x250)) if PLAIN_WORD(c)}
        added = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(added) or "(?!)").search
        self.pieces = Memo(self._piece, WORD_LIMIT)
        self.words = Memo(self._ids, WORD_LIMIT)

    def _piece(self, piece: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(piece.translate(self.letters))])

    def _ids(self, word: str) -> bytes:
        if PLAIN_WORD(word) and not self.special(word):
            pieces = self.split(word.lower())
            return self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def packed(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            yield b"".join(map(self.words.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenise(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
             keep_ids: bool = False) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, on request, packed ids.

    ``task`` and ``number`` tell the pieces of one length apart: the task that cut the piece and how
    many of that length it had cut before. Store the result before using them.
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, number long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, seen, end = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), Counter(), \
            np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), own.packed(batch.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, start // 4, length, zlib.crc32(part), task, seen[length],
                                 *([part] if keep_ids else [])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    if keep_ids:
        schema += ", ids binary"
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int]]:
    """Places for all pieces: (length, first number, first sequence, offset), by length and number.

    Each row covers the numbers up to the next row's; they go to consecutive sequences.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    free = np.empty((0, 3))  # what groups of equal sequences can still take
    size = np.empty(0, np.int64)  # sequences in each group
    base = np.empty(0, np.int64)  # the first one's id
    places, sequences = [], 0
    smallest = min(counts, default=1)
    for length in sorted(counts, reverse=True):
        item, left, number = np.array([length, 1, length ** 2], float), counts[length], 0
        if (item > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while left:
            fits = (free >= item).all(axis=1)
            if not fits.any():
                each = int((limits // item).min())
                new = -(-left // each)
                free, size, base = np.vstack([free, limits]), np.append(size, new), np.append(base, sequences)
                sequences += new
                fits = np.append(fits, True)
            if capacity.rule == "norm":
                cost = ((((free - item) / limits) ** 2) * weights).sum(axis=1)
            else:
                cost = -((free / limits) * (item / limits) * weights).sum(axis=1)
            group = int(np.where(fits, cost, np.inf).argmin())
            taken = min(left, int(size[group]))
            if taken < size[group]:
                free, size, base = (np.vstack([free, free[group]]), np.append(size, size[group] - taken),
                                    np.append(base, base[group] + taken))
                size[group] = taken
            places.append((length, number, int(base[group]), int(limits[0] - free[group, 0])))
            free[group] -= item
            left -= taken
            number += taken
        open_ = (free[:, 0] >= smallest) & (free[:, 1] >= 1) & (free[:, 2] >= smallest ** 2)
        free, size, base = free[open_], size[open_], base[open_]
    return sorted(places)


def pack(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity(), end_id: int = 0,
         keep_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, with ``keep_ids``, the
    piece's ids as packed unsigned 32-bit integers. ``tokenizer_path`` must be readable everywhere.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    tokenise(docs, tokenizer_path, capacity.tokens, end_id, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    totals = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in totals.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 4)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    # Lengths stay below 2^20 and numbers below 2^43, so both fit into one sorted key.
    keys = (places[:, 0] << 43) + places[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.searchsorted(keys, (length.to_numpy(zero_copy_only=False).astype(np.int64) << 43) + number, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(places[row, 2] + number - places[row, 1]), pa.array(places[row, 3])], ["sequence_id", "offset"])

    placed = pieces.join(offsets, ["length", "task"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "place.sequence_id", "place.offset", *(["ids"] if keep_ids else []))
