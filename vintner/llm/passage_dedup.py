"""Finds passages that repeat, word for word or nearly, across otherwise different documents.

Several hash functions order the five-word shingles of a text. For each function the text falls into
compact windows: all passages of a minimum length within the window share the window's smallest shingle,
and the windows are the large nodes of the Cartesian tree over the shingles' hashes. There are only about
two windows per minimum length of text, so windows stand in for the vast number of passages. Two similar
passages lie in windows with the same smallest shingle for most of the functions. Where enough windows of
two texts meet, the texts are aligned there, and a common passage counts if it is long enough and its
shingles are similar enough.

In a first round, each of the texts that share a window's shingle is compared only with the one of lowest key,
which settles exact copies however many there are. Windows that recur within a batch are tied together there
first; a passage that very many documents hold reaches its group as one row per batch.

The second round takes the windows where no passage was found, such as those around a short line that many texts
hold. A passage has at most one change in about 45 words, so one of its unchanged runs has some 24 words or more. The
texts are therefore grouped again, by the runs of words around the centre of each such window, and the open ones are
compared with one text a group: the most typical, which shares most runs there, as the origin of many edited copies
does. Short runs find changed passages, long ones keep apart the texts that only share a longer line. Pairs thus grow
with the open windows, never with the square of a group. Two texts stay uncompared only where in every group of theirs
a third one is more typical without holding their passage. Copies of whole texts are found by a hash of the text and
take no part in this.

Texts shorter than the minimum length, null and empty ones have no passages. Repeated ids count as separate
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintner.llm.batches import slices
from vintner.llm.links import stored, with_texts
from vintner.llm.shingles import Shingler, mixed

SHINGLE = 5
FUNCTIONS = 4
# Windows that must meet in the first round, of those that the functions give for one passage.
LEAST_MEETINGS = 2

WINDOWS = "name long, token long, text long, left int, centre int, right int"
RUN_WINDOWS = "name long, text long, left int, centre int, right int, open int"

WORD = re.compile(r"[^ \t-\r]+")

# Runs of shingles around the centre of an open window: their length, and where they start from the centre. Wherever the
# centre lies in an unchanged run of 20 or 46 shingles (24 or 50 words), one of these runs lies in it too.
RUNS = ((14, (-13, -6, 0)), (35, (-34, -23, -12, 0)))

# Positions of a batch share a 64-bit number with a hash, which keeps the other bits.
PLACE_BITS = 28


def compact_windows(order: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows (left, centre, right; all inclusive) at least ``width`` long of a sequence of distinct values.

    The centre is the smallest value from left to right, and the window cannot be extended. Such centres are
    exactly the smallest values of the runs of ``width``; among them, the next smaller ones on either side
    bound the windows, as in a Cartesian tree.
    """
    if len(order) < width:
        return (np.empty(0, np.int64),) * 3
    least, span = order, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(order) - width + 1], least[width - span:])
    values = least[np.concatenate([[True], least[1:] != least[:-1]])]
    centres = np.flatnonzero(np.isin(order, values, assume_unique=False)) if len(values) else values
    left, right, open_ = np.zeros(len(centres), np.int64), np.full(len(centres), len(order) - 1), []
    heights, places = order[centres].tolist(), centres.tolist()
    for i, height in enumerate(heights):
        while open_ and heights[open_[-1]] > height:
            right[open_.pop()] = places[i] - 1
        left[i] = places[open_[-1]] + 1 if open_ else 0
        open_.append(i)
    return left, centres, right


def batch_windows(texts: list[tuple[int, np.ndarray]], width: int) -> dict[str, np.ndarray]:
    """Windows of several texts (key, shingles): name, token, text, and centre and bounds in the text.

    A token that recurs in the batch keeps its first text under its own name; that text and the others share
    a second name.
    """
    texts = [(key, s) for key, s in texts if len(s) >= width]
    if not texts:
        return {}
    lengths = np.array([len(s) for _, s in texts])
    starts = np.cumsum(lengths + 1) - lengths  # one separator, smaller than all, before each text
    joined = np.zeros(starts[-1] + lengths[-1] + 1, np.uint64)
    inside = np.zeros(len(joined), bool)
    for start, (_, shingles) in zip(starts, texts):
        joined[start:start + len(shingles)] = shingles
        inside[start:start + len(shingles)] = True
    keys, places = np.array([key for key, _ in texts], np.int64), np.arange(len(joined), dtype=np.uint64)
    found = []
    for function in range(1, FUNCTIONS + 1):
        hashes = mixed(joined, function)
        order = ((hashes >> np.uint64(PLACE_BITS)) | np.uint64(1)) << np.uint64(PLACE_BITS)
        order = np.where(inside, order, np.uint64(0)) | places
        left, centre, right = compact_windows(order, width)
        real = inside[centre]
        left, centre, right = left[real], centre[real], right[real]
        text = np.searchsorted(starts, centre, "right") - 1
        found.append(np.stack([hashes[centre].view(np.int64), keys[text], left - starts[text], centre - starts[text],
                               right - starts[text]]))
    windows = np.concatenate(found, axis=1)
    token, text, left, centre, right = windows[:, np.lexsort((windows[2], windows[1], windows[0]))]
    first = np.concatenate([[True], token[1:] != token[:-1]])
    several = ~first | np.concatenate([token[1:] == token[:-1], [False]])
    salted = mixed(token.view(np.uint64), int(abs(int(text[0])) % 1_000_003) + 11).view(np.int64)
    rows = np.concatenate([np.flatnonzero(first), np.flatnonzero(several)])
    return {"name": np.concatenate([token[first], salted[several]]), "token": token[rows], "text": text[rows],
            "left": left[rows], "centre": centre[rows], "right": right[rows]}


def runs_around(shingles: np.ndarray, centres: np.ndarray, width: int) -> np.ndarray:
    """Runs of shingles around the centres, as rows: name, left, centre, right. Equal runs have equal names.

    The bounds reach ``width`` further than the run on either side.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles, FUNCTIONS + 1), dtype=np.uint64)])
    found = []
    for length, starts in RUNS:
        for start in starts:
            at = centres[(centres + start >= 0) & (centres + start + length <= len(shingles))] + start
            found.append(np.stack([mixed(sums[at + length] - sums[at], length).view(np.int64), np.maximum(at - width, 0),
                                   at - start, np.minimum(at + length + width, len(shingles)) - 1]))
    return np.concatenate(found, axis=1)


def _windows(texts: DataFrame, width: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler(SHINGLE)
        for batch in slices(batches):
            some = {k: own.shingles(t) for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())}
            if found := batch_windows(list(some.items()), width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[n].astype(np.int64 if n in ("name", "token", "text") else np.int32)) for n in found], list(found))

    return texts.select("key", "body").mapInArrow(read, WINDOWS)


def _runs(texts: DataFrame, width: int) -> DataFrame:
    """The runs around the ``centres`` of texts (key, body, centres, open), marked where the centre is an open one."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler(SHINGLE)
        for batch in slices(batches):
            found = []
            for key, text, centres, left_open in zip(*(c.to_pylist() for c in batch.columns)):
                name, left, centre, right = runs_around(own.shingles(text), np.array(centres, np.int64), width)
                found.append(np.stack([name, np.full(len(name), key), left, centre, right, np.isin(centre, left_open)]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64 if i < 2 else np.int32)) for i, c in enumerate(
                    np.concatenate(found, axis=1))], ["name", "text", "left", "centre", "right", "open"])

    return texts.select("key", "body", "centres", "open").mapInArrow(read, RUN_WINDOWS)


def _with_first(windows: DataFrame) -> DataFrame:
    """Windows whose name another text shares, each with the first of the windows of that name."""
    by_name = Window.partitionBy("name")
    return windows.withColumn("first", F.min(F.struct("text", "left", "centre", "right")).over(by_name)).withColumn(
        "last", F.max("text").over(by_name)).where("first.text <> last").drop("name", "last")


def _meetings(windows: DataFrame) -> DataFrame:
    """Pairs of texts (a, b, meetings), from windows with the ``first`` of their group; ``b`` has the lower key."""
    names = ["left", "centre", "right"]
    ours, theirs = [F.col(n) for n in names], [F.col(f"first.{n}") for n in names]
    above = F.col("text") > F.col("first.text")
    meeting = [F.when(above, x).otherwise(y).alias(n) for n, x, y in zip(
        names + [f"other_{n}" for n in names], ours + theirs, theirs + ours)]
    return windows.where("text <> first.text").select(
        F.greatest("text", "first.text").alias("a"), F.least("text", "first.text").alias("b"),
        F.struct(*meeting).alias("meeting")).groupBy("a", "b").agg(F.collect_set("meeting").alias("meetings"))


def _open_centres(shared: DataFrame, settled: DataFrame) -> DataFrame:
    """Texts (key, centres, open) with the centres of windows that lie in no ``settled`` passage, the open ones.

    ``centres`` adds those of all windows that share a shingle with an open one: their texts may hold its passage.
    """
    spans = settled.groupBy(F.col("key").alias("text")).agg(  # as many as a text has passages
        F.collect_set(F.struct("at", (F.col("at") + F.col("words") - SHINGLE).alias("to"))).alias("spans"))
    windows = shared.join(spans, "text", "left").select("token", "text", "centre", F.expr(
        "text <> first.text and not coalesce(exists(spans, s -> centre between s.at and s.to), false)").alias("open"))
    return windows.join(windows.where("open").select("token").distinct(), "token", "left_semi").groupBy(F.col("text").alias("key")).agg(
        F.collect_set("centre").alias("centres"), F.collect_set(F.when(F.col("open"), F.col("centre"))).alias("open"))


def _with_most_typical(runs: DataFrame) -> DataFrame:
    """Open runs with the most typical text of their group as ``first``.

    That is the text whose runs around the same centre recur most often. Groups are only aggregated, never gathered.
    """
    sizes = runs.groupBy("name").agg(F.count("*").alias("size"), F.max("open").alias("any_open")).where("size > 1 and any_open = 1")
    ranked = runs.join(sizes.drop("any_open"), "name").withColumn(
        "recurring", F.sum("size").over(Window.partitionBy("text", "centre")))
    first = ranked.groupBy("name").agg(F.min(F.struct((-F.col("recurring")).alias("rank"), "text", "left", "centre", "right")).alias("first"))
    return runs.where("open = 1").join(first, "name")


def _shifts(a: np.ndarray, b: np.ndarray, meetings: list[tuple[int, int, int, int, int, int]]) -> list[int]:
    """How far equal shingles of two texts lie apart inside the windows that met.

    Of a shingle that recurs in the windows of ``b``, the first and the last place count.
    """
    bounds = np.array(meetings, np.int64)

    def inside(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.cumsum(np.bincount(left, minlength=size + 1) - np.bincount(right + 1, minlength=size + 1))[:size])

    at, other = inside(len(a), bounds[:, 0], bounds[:, 2]), inside(len(b), bounds[:, 3], bounds[:, 5])
    ours, theirs = a[at], b[other]
    order = np.argsort(theirs, kind="stable")
    ranked = theirs[order]
    first, after = np.searchsorted(ranked, ours), np.searchsorted(ranked, ours, "right")
    same = np.flatnonzero(after > first)
    return np.unique(np.concatenate([other[order[place]] - at[same] for place in (first[same], after[same] - 1)])).tolist()


def common_passages(a: np.ndarray, b: np.ndarray, meetings: list[tuple[int, int, int, int, int, int]], width: int,
                    percent: int) -> list[tuple[int, int, int, int]]:
    """Passages of ``a`` (first and last shingle) similar to ones of ``b``, near the given meetings of windows.

    A meeting has the bounds and centre of a window of each text. The texts are compared along the diagonals
    of all shingles that the windows share, so both sides of an inserted or dropped word are aligned; stretches
    are joined over small changes and verified as a whole.
    """
    slack = 2 * SHINGLE
    pieces = []
    for shift in _shifts(a, b, meetings):
        first, last = max(0, -shift), min(len(a), len(b) - shift)
        same = np.flatnonzero(a[first:last] == b[first + shift:last + shift]) + first
        if len(same):
            cuts = np.flatnonzero(np.diff(same) > 1)
            pieces += [(int(s), int(e), shift) for s, e in zip(same[np.concatenate([[0], cuts + 1])],
                                                              same[np.concatenate([cuts, [len(same) - 1]])])]
    # A passage of which half the shingles or more agree has a longer unchanged run.
    if percent >= 50 and not any(end - start + 1 >= width // 8 for start, end, _ in pieces):
        return []
    pieces.sort()
    chains: list[list[int]] = []
    growing: list[list[int]] = []  # chains that a later piece can still reach
    for start, end, shift in pieces:
        growing = [c for c in growing if start <= c[1] + slack + 1]
        near = [c for c in growing if abs(shift - c[4]) <= slack]
        if longer := [c for c in near if end > c[1]]:
            chain = min(longer, key=lambda c: (abs(shift - c[4]), c[0]))
            chain[1], chain[3], chain[4] = end, max(chain[3], end + shift), shift
        elif not near:
            chains.append([start, end, start + shift, end + shift, shift])
            growing.append(chains[-1])

    def similar(start: int, end: int, other: int, other_end: int) -> bool:
        left, right = np.unique(a[start:end + 1]), np.unique(b[other:other_end + 1])
        both = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * both >= percent * (len(left) + len(right) - both)

    found = [tuple(c[:4]) for c in chains if c[1] - c[0] + 1 >= width and similar(*c[:4])]
    # Stretches without any change stand on their own where the whole chain is not similar enough.
    found += [(s, e, s + d, e + d) for s, e, d in pieces if e - s + 1 >= width]
    kept: list[tuple[int, int, int, int]] = []
    for passage in sorted(set(found), key=lambda f: (f[0], -f[1])):  # a passage inside another one adds nothing
        if not kept or passage[1] > kept[-1][1]:
            kept.append(passage)
    return kept


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that another text also holds, a row per passage to drop.

    Columns: doc_id, key, start, end (code points, end exclusive), words, kept_doc_id, where another copy of the
    passage stays, and ``whole``, set for a document that repeats the whole text of ``kept_doc_id``. ``key`` is a
    hash of the text that tells documents with a repeated id apart. Of a passage's texts, the one with the lowest
    key keeps it.
    """
    width = least_words - SHINGLE + 1
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("body"))
    sizes = stored(docs.select("doc_id", F.xxhash64("text").alias("key"), F.length("text").alias("end"),
                               F.regexp_count("text", F.lit(r"[^ \t-\r]+")).alias("words")), "passage-texts")
    texts = sizes.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    shared = stored(_with_first(_windows(rows, width)), "passage-windows")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shingler(SHINGLE)
        for batch in slices(batches):
            last, right, found = None, None, []
            for a, b, met, left_text, right_text in zip(*(c.to_pylist() for c in batch.columns)):
                if b != last:
                    last, right = b, own.shingles(right_text)
                passages = common_passages(own.shingles(left_text), right, [tuple(m.values()) for m in met], width, percent)
                if passages:
                    spans = [m.span() for m in WORD.finditer(left_text.decode())]
                    found += [(a, b, s, spans[s][0], spans[e + SHINGLE - 1][1], e - s + SHINGLE) for s, e, _, _ in passages]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*found), [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()])],
                    ["key", "other", "at", "start", "end", "words"])

    def bodies(wanted: DataFrame) -> DataFrame:
        """One body for each key."""
        return rows.join(wanted.join(texts.select("key", "doc_id"), "key"), ["key", "doc_id"]).dropDuplicates(["key"]).drop("doc_id")

    def compared(met: DataFrame) -> DataFrame:
        """The common passages of pairs of texts (a, b, meetings)."""
        met = stored(met, "passage-meetings")
        wanted = met.select(F.col("a").alias("key")).unionByName(met.select(F.col("b").alias("key"))).distinct()
        return stored(with_texts(met, bodies(wanted)).select("a", "b", "meetings", "a_body", "b_body").mapInArrow(
            verify, "key long, other long, at int, start int, end int, words int"), "passages")

    settled = compared(_meetings(shared).where(F.size("meetings") >= LEAST_MEETINGS))
    runs = stored(_runs(bodies(_open_centres(shared, settled)), width), "passage-runs")
    found = settled.unionByName(compared(_meetings(_with_most_typical(runs))))
    found = found.select("key", "other", "start", "end", "words").distinct()
    passages = found.join(texts.select("key", "doc_id"), "key").join(
        texts.select(F.col("key").alias("other"), F.col("doc_id").alias("kept_doc_id")), "other").select(
        "doc_id", "key", "start", "end", "words", "kept_doc_id", F.lit(False).alias("whole"))
    copies = sizes.join(
        texts.where("copies > 1").select("key", F.col("doc_id").alias("kept_doc_id")), "key").where(
        (F.col("words") >= least_words) & (F.col("doc_id") > F.col("kept_doc_id"))).select(
        "doc_id", "key", F.lit(0).alias("start"), "end", "words", "kept_doc_id", F.lit(True).alias("whole"))
    return passages.unionByName(copies)
