"""Chat formatting of records that come in many layouts.

Prompt, instruction and message records differ in the fields they fill.  A
table of declarative mappings names nested field paths (``data.prompt``,
``messages[].role``).  Those of them that a record fills, sorted and hashed,
are its fingerprint, which tells how to read the record as turns of (role,
text); fields that no mapping names make no difference.  New layouts need an
entry in the table and no code.

Turns are written as

    <|im_start|>ROLE
    TEXT<|im_end|>

with a line feed after each.  Control strings inside roles and texts are
escaped: ``<``, any number of backslashes and ``|`` get one backslash more, so
``<|`` marks nothing but turns, and taking one away restores the text.  Line
feeds and backslashes in roles are written as ``\\n`` and ``\\\\``.

Null texts and roles are empty.  A record whose fingerprint no mapping knows
keeps its row, with null turns and null output.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catbayes.sources.storage import run_folder, written

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Mapping:
    """How one layout becomes turns.

    ``turns`` lists single turns as (role, path); ``messages`` instead names
    an array with its role and text fields.  Paths in ``optional`` may be
    missing; all others must be filled."""

    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            array, role, text = self.messages
            return [f"{array}[].{role}", f"{array}[].{text}", *(p for _, p in self.turns)]
        return [p for _, p in self.turns]

    def fingerprints(self) -> list[str]:
        return [fingerprint(set(self.paths()) - set(gone))
                for n in range(len(self.optional) + 1) for gone in combinations(self.optional, n)]


MAPPINGS = (
    Mapping(messages=("messages", "role", "content")),
    Mapping(messages=("messages", "role", "text")),
    Mapping(messages=("conversations", "from", "value")),
    Mapping(messages=("messages", "role", "content"), turns=(("system", "system"),)),
    Mapping(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Mapping(turns=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(turns=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Mapping(turns=(("user", "question"), ("assistant", "answer"))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def leaf_paths(schema: T.StructType) -> list[str]:
    """Paths of all fields that hold no further fields: ``.`` leads into a
    struct and ``[].`` into the structs of an array."""
    found = []
    for field in schema:
        inner, step = field.dataType, "."
        if isinstance(inner, T.ArrayType):
            inner, step = inner.elementType, "[]."
        if isinstance(inner, T.StructType):
            found += [f"{field.name}{step}{path}" for path in leaf_paths(inner)]
        else:
            found.append(field.name)
    return found


def value_at(column: Column, path: str) -> Column:
    for name in path.split("."):
        column = column[name]
    return column


def is_filled(column: Column, path: str) -> Column:
    """Whether a row fills a path.  Inside arrays one filled element is enough."""
    outer, _, inner = path.partition("[].")
    value = value_at(column, outer)
    return F.exists(value, lambda element: is_filled(element, inner)) if inner else value.isNotNull()


def record_fingerprint(schema: T.StructType, record: str, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    named = {path for mapping in mappings for path in mapping.paths()}
    names = [F.when(F.coalesce(is_filled(F.col(record), path), F.lit(False)), F.lit(path))
             for path in sorted(named.intersection(leaf_paths(schema)))]
    return F.sha2(F.array_join(F.array(*names).cast("array<string>"), "\n"), 256)


def as_turns(mapping: Mapping, record: str) -> Column:
    """The turns of a record in the mapping's layout."""
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"),
                                       F.coalesce(text, F.lit("")).alias("text"))
    single = F.filter(F.array(*(
        F.when(value_at(F.col(record), path).isNotNull(),
               turn(F.lit(role), value_at(F.col(record), path).cast("string")))
        for role, path in mapping.turns)), lambda t: t.isNotNull()) if mapping.turns else None
    if not mapping.messages:
        return single
    array, role, text = mapping.messages
    named = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    many = F.transform(value_at(F.col(record), array), lambda m: turn(
        F.coalesce(named[value_at(m, role)], value_at(m, role)), value_at(m, text).cast("string")))
    return many if single is None else F.concat(single, many)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    lines = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(lines, F.lit("\\\\"), F.lit("\\"))


def format_chats(records: DataFrame, record: str = "record", mappings: tuple[Mapping, ...] = MAPPINGS,
                 learn_from: str = "assistant") -> DataFrame:
    """``records`` with ``layout`` (the fingerprint), ``formatted`` (the whole
    chat as one string) and ``loss_spans``: (start, length) in code points of
    the texts of ``learn_from``, whose tokens carry the training loss."""
    schema = records.schema[record].dataType
    present = set(leaf_paths(schema))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for mapping in mappings:
        if set(mapping.paths()) - set(mapping.optional) <= present:
            usable = Mapping(tuple(t for t in mapping.turns if t[1] in present), mapping.messages)
            turns = F.when(F.col("layout").isin(mapping.fingerprints()), as_turns(usable, record)).otherwise(turns)
    pieces = F.transform("_turns", lambda t: F.struct(
        (t["role"] == learn_from).alias("learn"),
        F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body")))
    # Each turn adds a head, a body and an end mark to what stands before it.
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    add = lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["learn"], F.array_append(done["spans"], F.struct(
            (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
        .otherwise(done["spans"]).alias("spans"))
    return (records.withColumn("layout", record_fingerprint(schema, record, mappings))
            .withColumn("_turns", turns).withColumn("_pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform(
                "_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("_pieces", empty, add, lambda done: done["spans"]))
            .drop("_turns", "_pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted chat."""
    written_turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(written_turns, lambda t: F.struct(
        unescape_role(F.substring(F.substring_index(t, "\n", 1), len(START) + 1, 1 << 30)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def read_learned(formatted: str, spans: str) -> Column:
    """All text under the loss mask, unescaped, nothing in between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def conversation_records(turn_rows: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as one record for each
    conversation, in the order of ``turn``; rows with the same turn by role and
    text.  Null roles and texts become empty."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(row))
    messages = F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return turn_rows.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def formatted_chat_report(turn_rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Format conversations, write them and describe what the files hold:
    turns and learned text of each conversation as counts and digests."""
    path = f"{out_dir or run_folder(turn_rows.sparkSession, 'formatted-chats')}/chats"
    chats = written(format_chats(conversation_records(turn_rows)).drop("record"), path)
    turns, learned = read_turns(F.col("formatted")), read_learned("formatted", "loss_spans")
    as_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(as_lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
