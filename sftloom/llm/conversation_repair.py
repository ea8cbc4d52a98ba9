"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. Each
turn is kept (K, free), given to the user or the assistant instead (R, 2) or deleted (D, 3), and empty turns of either
are inserted anywhere (I, 2). Blank turns and repeats of an earlier one must go; a turn that ends without a full stop,
question or exclamation mark costs 1 unless it is deleted. Of equally cheap repairs, the one whose letters come first in
the alphabet counts.

This is weighted interval parsing with a grammar in Chomsky normal form. Its symbols ``(p, q)`` stand for a span of
turns that takes a conversation from state ``p`` to state ``q``, with rules ``(p, q) -> (p, r) (r, q)``. A span's cell
holds the least (cost, letters) of each symbol, insertions included. Cells are combined bottom-up by span length. Any
path through a span has some state at its middle, so one split of each span is enough, and the work grows in proportion
to the turns. Turns are sorted over all tasks and parsed in spans of up to 1,024; what a conversation brings to one
place is its spans' letters, never its texts.

Defined results for unusual rows: turns without a conversation id take no part; a null turn number comes first; a null
text is blank, and a null role is none of the three; only the first letter of a role counts; turns of equal number are
ordered by role and a hash of their text. Other columns are left behind.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftloom.sources.storage import job_dir

SPAN_BITS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
# States: nothing said yet, after the system's turn, after a user's, after an assistant's.
STATES = range(4)
MOVES = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)], "x": []}
SOUND_ENDS = (0, 3)

Cell = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    """``report``: one row per conversation; ``turns``: the repaired conversations' turns."""

    report: DataFrame
    turns: DataFrame


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, r), (cost, letters) in left.items():
        for q in STATES:
            follow = right.get((r, q))
            if follow:
                found = (cost + follow[0], letters + follow[1])
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """Closure of insertions between turns: two reach every state that any number reaches."""
    one: Cell = {(p, p): (0, "") for p in STATES} | {move: (2, "I") for role in "ua" for move in MOVES[role]}
    return combine(one, one)


def _turn(initial: str, fault: str) -> Cell:
    cell: Cell = {(p, p): (3, "D") for p in STATES}
    if fault not in "bd":
        extra = fault == "t"
        cell |= {move: (2 + extra, "R") for role in "ua" for move in MOVES[role]}
        cell |= {move: (0 + extra, "K") for move in MOVES[initial]}
    return combine(combine(_insertions(), cell), _insertions())


@functools.lru_cache(200_000)
def parse(initials: str, faults: str) -> Cell:
    """The cell of a span: per turn its role's initial (s, u, a, or x for others) and its fault (b, d, t or a dot)."""
    if len(initials) == 1:
        return _turn(initials, faults)
    half = 1 << (len(initials) - 1).bit_length() - 1
    return combine(parse(initials[:half], faults[:half]), parse(initials[half:], faults[half:]))


def _combine_all(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [combine(*pair) if len(pair) == 2 else pair[0] for pair in (cells[i:i + 2] for i in range(0, len(cells), 2))]
    return cells[0]


def _span_cells(initials: pd.Series, faults: pd.Series) -> pd.Series:
    """Each span's cell, one entry per symbol: the cost, then the letters."""
    def written(cell: Cell) -> list[str | None]:
        return ["%d%s" % cell[p, q] if (p, q) in cell else None for p in STATES for q in STATES]

    return pd.Series([written(parse(i, f)) for i, f in zip(initials, faults)])


def _read_cell(entries: list[str | None]) -> Cell:
    cell = {}
    for at, entry in enumerate(entries):
        if entry is not None:
            letters = entry.lstrip("0123456789")
            cell[divmod(at, len(STATES))] = (int(entry[:len(entry) - len(letters)]), letters)
    return cell


PARSED = "conv_id {}, place long, letters string, said long, with_system boolean, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the spans in order, every conversation's cheapest edits, dealt back to its spans; the first also has the report."""
    rows = ((batch.schema, row) for batch in batches for row in batch.to_pylist())
    out = []
    for _, group in itertools.groupby(rows, key=lambda r: r[1]["conv_id"]):
        spans = [row for _, row in group]
        cell = _combine_all([_read_cell(s["cells"]) for s in spans])
        cost, audit = min(cell[0, end] for end in SOUND_ENDS if (0, end) in cell)
        initials, faults = ("".join(s[c] for s in spans) for c in ("initials", "faults"))
        numbered = [s for s in spans if s["n_turns"]]
        gaps = 0
        if numbered:
            shared = sum(a["last"] == b["first"] for a, b in itertools.pairwise(numbered))
            gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(s["n_turns"] for s in numbered) + shared
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        report = (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit)
        # Only a turn that is kept can be the system's, and only as the first that is said.
        kept = [i for letter, i in zip(audit.replace("I", ""), initials) if letter != "D"] if audit.lstrip("D")[:1] == "K" else []
        with_system, begin, said = kept[:1] == ["s"], 0, 0
        for number, span in enumerate(spans):
            end, left = begin, len(span["initials"])
            while left:
                left -= audit[end] != "I"
                end += 1
            letters = audit[begin:end] if number < len(spans) - 1 else audit[begin:]
            out.append((span["conv_id"], span["place"], letters, said, with_system, *(report if number == 0 else [None] * len(report))))
            begin, said = end, said + len(letters) - letters.count("D")
        if len(out) > 10_000:
            yield _parsed_batch(out)
            out = []
    if out:
        yield _parsed_batch(out)


def _parsed_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PARSED.split(", ")]
    texts = {"letters": pa.string(), "audit": pa.string(), "with_system": pa.bool_()}
    columns = [pa.array(c, None if n == "conv_id" else texts.get(n, pa.int64())) for n, c in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names)


def _edits(place: pd.Series, letters: pd.Series, said: pd.Series, with_system: pd.Series) -> pd.Series:
    """A span's edits but deletions, each with the place of its turn; an inserted one has a negative place of its own."""
    def edits(place, letters, said, with_system):
        found = []
        for letter in letters:
            if letter != "D":
                role = None if letter == "K" else ("user", "assistant")[(said - with_system) % 2]
                found.append({"place": -place - 1 if letter == "I" else place, "edit": letter, "position": said, "role": role})
                said += 1
            place += letter != "I"
        return found

    return pd.Series([edits(*row) for row in zip(place, letters, said, with_system)])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """Finds the faults of each conversation and repairs it.

    The report has ``conv_id``, ``gaps`` (numbers missing between the first and last turn), turns that are ``blank``,
    ``duplicate`` or ``truncated`` (each counts for the first that holds), ``illegal`` (neighbours that may not follow
    each other), ``cost`` and ``audit``, the edits' letters. The turns have ``conv_id``, ``position`` (from 0), ``role``,
    ``text`` and ``edit`` (K, R or I).
    """
    spark = turns.sparkSession
    folder = job_dir(spark, "conversation_repair")
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    # Ranges follow each other, so these ids rise in the order of all turns, by one within a task.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    ending = F.when(shown == "", "b").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.substring("role", 1, 1)
    signs = placed.select("conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), ending.alias("ending"))
    fault = F.when((F.col("ending") != "b") & F.col("is_first").isNull(), "d").otherwise(F.col("ending"))
    signs = signs.join(first, "place", "left").withColumn("fault", fault)
    # At most 1,024 turns meet in a group.
    spans = signs.groupBy("conv_id", F.shiftright("place", SPAN_BITS).alias("span")).agg(
        F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("s"), F.min("place").alias("place"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("n_turns"))
    spans = spans.select("conv_id", "place", "first", "last", "n_turns", F.array_join("s.initial", "").alias("initials"), F.array_join("s.fault", "").alias("faults"))
    spans = spans.withColumn("cells", F.pandas_udf(_span_cells, "array<string>")("initials", "faults")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    spans.mapInArrow(_choose_edits, PARSED.format(rows.schema["conv_id"].dataType.simpleString())).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")

    report = parsed.where(F.col("audit").isNotNull()).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    listed = F.pandas_udf(_edits, "array<struct<place: long, edit: string, position: long, role: string>>")("place", "letters", "said", "with_system")
    edits = parsed.select("conv_id", F.inline(listed)).withColumnRenamed("role", "new_role")
    texts = placed.select("place", "role", "text")
    repaired = edits.join(texts, "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repair(report, repaired)
