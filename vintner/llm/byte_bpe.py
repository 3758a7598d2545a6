"""Byte-level BPE encoding and decoding with published rank files.

A piece of text is encoded in linear time instead of by repeated merging: an Aho-Corasick automaton
over the vocabulary (bytes seen as Latin-1 characters) gives the longest token starting at every
byte, and a walk from left to right takes the longest token that merging could really have left
beside its predecessor. When none fits, the position is marked as dead and the walk backs up.
Whether two tokens may stand side by side depends on their bytes alone, so it is worked out once
per pair by plain merging and remembered. The result equals plain merging exactly.

Null texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import base64
import gc
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from vintner.llm.batches import slices
from vintner.llm.memo import Memo

# Splits a text into pieces that are encoded one by one (contractions, letters, digits, other
# signs, white space), as the published vocabularies expect.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Most words, pieces and token pairs that a process remembers; what goes is simply worked out again.
WORD_LIMIT = 240_000
PIECE_LIMIT = 150_000
PAIR_LIMIT = 200_000

ANY = defaultdict(lambda: True)

# The regular-expression engine counts these four control characters as white space; the Unicode
# property, which the vocabularies were built with, does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes texts by a vocabulary of ranked byte strings that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.split_exact = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = Memo(self._shorter, len(ranks))
        self.adjacent = Memo(lambda left: Memo(lambda right: self._adjacent(left, right), 2 * len(ranks)), 2 * len(ranks))
        self.pairs = 0
        self.four = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.pieces = Memo(self._pack_piece, PIECE_LIMIT)
        self.words = Memo(lambda word: self._pack(" " + word), WORD_LIMIT)
        self.by_word = pattern == SPLIT_PATTERN

    def merge(self, data: bytes) -> list[int]:
        """Plain merging: join the neighbours of lowest rank until none can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == 1 << 62:
                break
            at = ranked.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side."""
        self.pairs += 1
        if self.pairs > PAIR_LIMIT:
            self.adjacent.clear()
            self.pairs = 0
        return self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]

    def _shorter(self, rank: int) -> int:
        """The longest token that begins this one, or -1."""
        token = self.bytes_of[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, in time linear in its length."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, length, adjacent, shorter = len(piece), self.length, self.adjacent, self.shorter
        longest = [0] * size
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length[rank]] = rank  # matches come by rising end, so the longest stays
        dead: set[int] = set()
        ids = [longest[0]]
        at = length[longest[0]]
        while at < size:
            token, beside = longest[at], adjacent[ids[-1]]
            while token >= 0 and (at + length[token] in dead or not beside[token]):
                token = shorter[token]
            while token < 0:  # nothing can follow: take the last token back and try a shorter one
                dead.add(at)
                token = ids.pop()
                at -= length[token]
                beside = adjacent[ids[-1]] if ids else ANY
                token = shorter[token]
                while token >= 0 and (at + length[token] in dead or not beside[token]):
                    token = shorter[token]
                if token < 0 and not ids:
                    raise ValueError("the vocabulary lacks a byte of this text")
            ids.append(token)
            at += length[token]
        return ids

    def _pack_piece(self, piece: str) -> bytes:
        return b"".join(map(self.four.__getitem__, self.encode_piece(piece.encode())))

    def _pack(self, text: str) -> bytes:
        split = self.split_exact if NOT_SPACE.search(text) else self.split
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        The published pattern always starts a piece at a single space, so words can be looked up
        with the space before them. Runs of spaces and a final space are pieces of their own.
        """
        if not self.by_word or "  " in text or text.endswith(" "):
            return self._pack(text)
        first, *words = text.split(" ")
        return self._pack(first) + b"".join(map(self.words.__getitem__, words))



@lru_cache(maxsize=2)
def encoder(ranks_path: str, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The encoder of a rank file, built once per process.

    Its memos hold no cycles, so the garbage collector is told to leave them out of its rounds.
    """
    own = BytePairEncoder(read_ranks(ranks_path), pattern)
    gc.freeze()
    return own


@lru_cache(maxsize=2)
def token_bytes(ranks_path: str) -> dict[int, bytes]:
    """The bytes of every id; all that decoding needs."""
    return {rank: token for token, rank in read_ranks(ranks_path).items()}


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of each text, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` must be readable on every executor.
    """
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(ranks_path, pattern)
        for batch in slices(batches):
            yield pa.array([own.encode_packed(x or "") for x in batch.to_pylist()], pa.binary())

    return packed(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes of the text behind packed ids; null ids count as none."""
    @F.arrow_udf("binary")
    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = token_bytes(ranks_path).__getitem__
        for batch in slices(batches):
            yield pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.to_pylist()], pa.binary())

    return unpacked(ids)
