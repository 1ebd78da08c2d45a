"""Chat records of different layouts as canonical turns and training text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role string, text string>>"

# Strings that steer a model or this template; inside texts they are broken up by a backslash.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BREAKS = re.compile("|".join(["\\\\", *(f"(?<={re.escape(x[0])})(?={re.escape(x[1:])})" for x in CONTROL)]))
END = "</s>"


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``turns`` lists (role, fields); the texts of several fields are joined by an
    empty line.  Or ``messages`` names a list of messages with fields ``role``
    and ``text``.  Fields in ``optional`` may be missing or null.
    """
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        own = {f for _, fields in self.turns for f in fields}
        return own | ({f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"} if self.messages else set())


LAYOUTS = (
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="messages", role="role", text="text"),
    Layout(messages="conversations", role="from", text="value"),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout((("user", ("question",)), ("assistant", ("answer",)))),
    Layout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
)

# Other names of the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: StructType, before: str = "") -> dict[str, str]:
    """All leaf fields of a schema, with ``[]`` for lists, and the column that tells whether a record has them."""
    out = {}
    for field in schema:
        path, kind = before + field.name, field.dataType
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            out |= {f"{path}[].{x.name}": path for x in kind.elementType}
        elif isinstance(kind, StructType):
            out |= field_paths(kind, f"{path}.")
        else:
            out[path] = path
    return out


def quoted(path: str) -> str:
    return ".".join(f"`{x}`" for x in path.split("."))


def fingerprint(paths: Column) -> Column:
    """Hash of a record's field paths."""
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, into: str = "turns") -> DataFrame:
    """Add the turns (role, text) of records that may each have another layout.

    A record's fingerprint is the hash of those of its field paths that are not
    null and that some layout knows; it selects the layout.  Fields of no layout
    are ignored.  Records of no known layout get null.  Null texts count as
    empty.  A column named ``into`` is replaced.
    """
    there = field_paths(records.schema)
    known = sorted({p for x in layouts for p in x.paths()} & there.keys())
    if not known:
        return records.withColumn(into, F.lit(None).cast(TURNS))
    has = [F.when(F.col(quoted(there[p])).isNotNull(), F.lit(p)) for p in known]
    mine = fingerprint(F.array_compact(F.array(*has)))
    chosen = F.lit(None).cast(TURNS)
    for layout in reversed([x for x in layouts if x.paths() - set(x.optional) <= there.keys()]):
        must, may = sorted(layout.paths() - set(layout.optional)), [x for x in layout.optional if x in there]
        for present in product((False, True), repeat=len(may)):
            paths = {*must, *(x for x, yes in zip(may, present) if yes)}
            # Lists of messages share one column: all of its fields that any layout knows are there together.
            paths |= {p for p in known if layout.messages and there[p] == layout.messages}
            wanted = fingerprint(F.array(*map(F.lit, sorted(paths))))
            chosen = F.when(mine == wanted, turns_of(layout, paths).cast(TURNS)).otherwise(chosen)
    return records.withColumn(into, chosen)


def turns_of(layout: Layout, present: set[str]) -> Column:
    def turn(role: Column, text: Column) -> Column:
        name = reduce(lambda c, x: F.when(role == x[0], F.lit(x[1])).otherwise(c), ROLES.items(), role)
        return F.struct(F.coalesce(name, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if layout.messages:
        return F.transform(F.col(quoted(layout.messages)), lambda m: turn(m[layout.role], m[layout.text]))
    parts = [(role, [f for f in fields if f in present]) for role, fields in layout.turns]
    return F.array(*(turn(F.lit(role), F.concat_ws("\n\n", *(F.col(quoted(f)) for f in fields))) for role, fields in parts if fields))


def escape(text: str) -> str:
    return BREAKS.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\\\|\\", lambda m: "\\" * (len(m[0]) - 1), text)


def render(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """Training text of a conversation, and the ranges of characters that count towards the loss."""
    out, spans, at = [], [], 0
    for turn in turns:
        head, text = f"<{escape(f'|{turn["role"]}|')}>", escape(turn["text"])  # with its bars: they may complete a control string
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(out), spans


def parse(text: str) -> list[dict[str, str]]:
    """The turns of a training text."""
    turns = (x.split("|>", 1) for x in text.split("<|")[1:])
    return [{"role": unescape(role), "text": unescape(said[:-len(END)])} for role, said in turns]


def format_chats(records: DataFrame, turns: str = "turns", into: str = "chat") -> DataFrame:
    """Add a struct column with the training ``text`` and its ``loss`` ranges (assistant texts); null turns have neither."""
    loss = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("struct<text string, loss array<struct<start int, end int>>>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            made = [(None, None) if x is None else render(x) for x in column.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in made], pa.string()), pa.array([x[1] for x in made], loss)],
                                             ["text", "loss"])

    return records.withColumn(into, run(F.col(turns)))


def read_chats(records: DataFrame, chat: str = "chat", into: str = "read") -> DataFrame:
    """Add a struct column with the ``turns`` of a training text and its ``learned`` texts (those under the loss ranges)."""
    kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])

    @F.arrow_udf(f"struct<turns {TURNS}, learned array<string>>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([{"turns": parse(x["text"]), "learned": [unescape(x["text"][s["start"]:s["end"]]) for s in x["loss"]]}
                            if x and x["text"] is not None else None for x in column.to_pylist()], kind)

    return records.withColumn(into, run(F.col(chat)))
