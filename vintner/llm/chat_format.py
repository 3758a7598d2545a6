"""Turns conversations in differing layouts into one training format, with column expressions only.

Records arrive as JSON texts whose layout nobody declares. The nested field paths of a record are hashed
to a fingerprint, and the fingerprint selects a declarative mapping that says where the turns, roles and
texts are. All layouts end up as the same array of turns.

The training format marks every turn with control strings. Where a text itself holds a control string,
of this format or of other common ones, an invisible sign (word joiner) is put after its first character,
and signs of that kind already in the text are doubled; so no text can end its turn or pose as another,
and the original can be restored exactly. The text is kept as segments with a flag for the loss: only
what assistants say is learned.

Null texts and roles count as empty. A record that is null, no JSON or of an unknown layout has a null
layout and no turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that chat templates treat as marks.
CONTROL = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]

JOINER = "⁠"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    Either ``turns`` names a list of messages with ``role`` and ``text`` fields, or ``fields`` lists single
    fields with the role that each speaks for; several fields of one role follow each other as one turn.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def shape(self) -> str:
        """The record's field paths as the fingerprint reads them, fields by name."""
        if self.turns:
            return f"OBJECT<{self.turns}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"
        return f"OBJECT<{', '.join(sorted(name for _, names in self.fields for name in names))}>"

    def read(self, record: Column) -> Column:
        """The canonical turns of a record of this layout."""
        if not self.turns:
            return F.array(*[F.struct(
                F.lit(role).alias("role"),
                F.array_join(F.filter(F.array(*[F.try_variant_get(record, f"$.{n}", "string") for n in names]),
                                      lambda t: t != ""), "\n\n").alias("text")) for role, names in self.fields])
        messages = F.try_variant_get(record, f"$.{self.turns}", f"array<struct<{self.role}:string,{self.text}:string>>")

        def canonical(message: Column) -> Column:
            role = reduce(lambda other, pair: F.when(message[self.role] == pair[0], F.lit(pair[1])).otherwise(other),
                          self.roles.items(), message[self.role])
            return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                            F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(messages, canonical)


LAYOUTS = [
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
]


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a record; what the fields hold does not matter."""
    shape = F.schema_of_variant(record)
    return F.xxhash64(F.regexp_replace(shape, r"(?<=[\w`]): (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]+\))?", ""))


def canonical_turns(record: Column, layouts: list[Layout] = LAYOUTS) -> tuple[Column, Column]:
    """The layout's name and the turns (role, text) of a JSON record."""
    parsed = F.try_parse_json(record)
    own = fingerprint(parsed)
    known = [(own == F.xxhash64(F.lit(layout.shape())), layout) for layout in layouts]
    name = F.coalesce(*[F.when(same, F.lit(layout.name)) for same, layout in known])
    turns = F.coalesce(*[F.when(same, layout.read(parsed).cast(TURNS)) for same, layout in known],
                       F.array().cast(TURNS))
    return name, turns


def escape(text: Column) -> Column:
    """The text with its control strings broken up."""
    text = F.replace(text, F.lit(JOINER), F.lit(JOINER * 2))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + JOINER + c[1:])), CONTROL, text)


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    text = reduce(lambda t, c: F.replace(t, F.lit(c[0] + JOINER + c[1:]), F.lit(c)), CONTROL, text)
    return F.replace(text, F.lit(JOINER * 2), F.lit(JOINER))


def segments(turns: Column) -> Column:
    """The formatted conversation as pieces (text, loss) that follow each other without gaps."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))


def formatted(pieces: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(TURN) + 1, 2 ** 31 - 1), r"<\|text\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(marked, read)


def learned_text(pieces: Column) -> Column:
    """What the loss covers: the original texts, joined without anything between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
