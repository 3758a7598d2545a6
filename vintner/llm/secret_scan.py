"""Finds credentials in texts, with column expressions only.

Three patterns find what looks like a secret by form: an assignment to a telling name, a cloud
access key and a long hexadecimal run. A fourth search finds secrets without a known form: among
the long mixed runs of letters and digits it slides a window along each run and keeps the window's
Shannon entropy up to date from the counts of the one character that enters and the one that
leaves. A run is reported when a window is as random as its character class allows, unless the
allow list knows it as harmless.

Positions are code points from 0; ends are exclusive. Null and empty texts have no spans. Matches of
one kind never overlap; those of different kinds may, and then both are reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
# Shorter runs would be dropped anyway, so the pattern skips them.
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
# A run of at least 20 signs that holds both a letter and a digit.
MIXED_RUN = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)

WINDOW = 20

# Bits per character from which a window of 20 counts as random, by character class. A window of
# 20 different characters has 4.32 bits; random hexadecimal digits repeat more often.
THRESHOLDS = {r"[0-9a-fA-F]+": 3.0, r"[a-z0-9]+|[A-Z0-9]+": 3.6, r".*": 3.8}

# Runs that are random or long by design but no secrets: identifiers, integrity digests, names made
# of short lower-case parts, and placeholders.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"sha(256|384|512)-.*",
    r"/?[a-z0-9]{1,15}([-_/=]+[a-z0-9]{0,15})+",
    r"(?i).*(example|placeholder|dummy|sample|changeme|xxxx|0123456789|1234567890).*",
]

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _located(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Spans of the matches whose ``group`` passes ``keep``.

    The text between the matches and the matches themselves add up to the positions.
    """
    every = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind")).cast(SPAN)
        good = part["match"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(every, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def highest_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a run of characters.

    Each step changes two counts: the entering character's rises and the leaving one's falls, and
    the sum of ``count * log2(count)`` over the window follows from those two alone.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def over(characters: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            held = F.slice(characters, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
            new, old = characters[i - 1], characters[F.greatest(i - window - 1, F.lit(0))]
            full = i > window
            leaving = F.size(F.filter(held, lambda c: c == old))
            entering = F.size(F.filter(held, lambda c: c == new)) - F.when(full & (old == new), 1).otherwise(0)
            total = (state["total"]
                     + F.when(full, weight(leaving - 1) - weight(leaving)).otherwise(F.lit(0.0))
                     + weight(entering + 1) - weight(entering))
            entropy = F.lit(math.log2(window)) - total / window
            return F.struct(total.alias("total"), F.when(i >= window, F.greatest(state["best"], entropy))
                            .otherwise(state["best"]).alias("best"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, step, lambda s: s["best"])

    # One element, so that the characters are split once and not at every step.
    return F.transform(F.array(F.split(run, "")), over)[0]


def _random(run: Column) -> Column:
    """Whether a run is as random as a secret and not on the allow list."""
    threshold = F.coalesce(*[F.when(run.rlike(f"^({form})$"), F.lit(bits)) for form, bits in THRESHOLDS.items()])
    allowed = run.rlike("^(" + "|".join(ALLOWED) + ")$")
    return F.when(allowed, F.lit(False)).otherwise(highest_entropy(run) >= threshold)


def find_secrets(text: Column) -> Column:
    """All spans of a text as an array of (start, rank, end, kind), by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _located(text, ASSIGN, "assign", lambda value: F.length(value) >= 8, group=2),
        _located(text, ACCESS, "access", lambda value: F.length(value) >= 16),
        _located(text, HEX, "hex"),
        _located(text, MIXED_RUN, "entropy", _random),
    ))


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; spans that overlap or touch become one mask."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] > state["at"]
        first = F.size(state["parts"]) == 0
        between = F.when(apart, F.substring(text, state["at"] + 1, span["start"] - state["at"])).otherwise(F.lit(""))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart | first, F.concat(state["parts"], F.array(between, F.lit(mask))))
            .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
