"""Reads large JSON-array files in parallel: one row per element, wherever the file is cut.

Spark reads a file in blocks and splits each at closing braces, so an element is one piece or a few. Whether a brace
closes an element depends on all text before it: it may stand in a string or close an inner object. So the file is
read twice:

1. Each block is summed up without that knowledge: for both cases, that it begins outside or inside a string, the
   summary tells how many brackets stay open and how deep each closing brace leaves the text. A file's summaries,
   one row per block, are then followed in order, which gives every block its true beginning.
2. Each block is cut into elements. Only elements that lie across a border between blocks are put together again.

The elements are written to the shared folder, so later steps neither parse the files again nor depend on them.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from sftloom.sources.storage import job_dir

# Functions that run in tasks carry this module's code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QA_SOURCE_SCHEMA = StructType([StructField("Question", StringType()), StructField("Response", StringType()),
                               StructField("Reasoning", StringType())])

_SPACE = "[ \t\n\r]*"
_BEFORE_FIRST = re.compile(rf"{_SPACE}\[{_SPACE}")
_BEFORE_NEXT = re.compile(rf"{_SPACE},{_SPACE}")
_AFTER_LAST = re.compile(rf"{_SPACE}\]{_SPACE}")
_NO_ELEMENTS = re.compile(rf"{_SPACE}\[{_SPACE}\]{_SPACE}")


_SUMMARY = pa.schema([("file", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("n_bytes", pa.int64()), ("turns", pa.bool_()),
                      ("opened", pa.list_(pa.int64())), ("depths", pa.list_(pa.list_(pa.int64()))), ("counts", pa.list_(pa.list_(pa.int64())))])
_ELEMENTS = pa.schema([("file", pa.string()), ("idx", pa.int64()), ("block", pa.int64()), ("whole", pa.bool_()), ("json", pa.string())])


def _brackets(text: str) -> int:
    return text.count("{") + text.count("[") - text.count("]")


def _scan(piece: str) -> tuple[bool, int, int]:
    """Whether a piece changes between outside and inside a string, and the brackets it opens if it begins outside or inside."""
    if "\\" in piece:
        piece = re.sub(r"\\.", "", piece, flags=re.DOTALL)
    parts = piece.split('"')
    return len(parts) % 2 == 0, _brackets("".join(parts[::2])), _brackets("".join(parts[1::2]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict]]:
    """Each block's key with its rows in order."""
    rows = (row for batch in batches for row in batch.append_column("n_bytes", pc.binary_length(batch.column("value"))).to_pylist())
    return itertools.groupby(rows, key=lambda r: (r["file"], r["block"]))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: for each way to begin, ``opened`` brackets, and ``depths`` after closing braces with their counts."""
    found = []
    for (file, block), rows in _pieces(batches):
        inside, opened, closed, n_bytes, size = [False, True], [0, 0], [Counter(), Counter()], 0, 0
        for row in rows:
            turns, outside_first, inside_first = _scan(row["value"])
            n_bytes, size = n_bytes + row["n_bytes"] + 1, row["size"]
            for case in (0, 1):
                opened[case] += inside_first if inside[case] else outside_first
                inside[case] ^= turns
                if not inside[case]:
                    opened[case] -= 1
                    closed[case][opened[case]] += 1
        found.append({"file": file, "block": block, "size": size, "n_bytes": n_bytes, "turns": inside[0], "opened": opened,
                      "depths": [sorted(c) for c in closed], "counts": [[c[d] for d in sorted(c)] for c in closed]})
    if found:
        yield pa.RecordBatch.from_pylist(found, _SUMMARY)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a file's summaries in order, how each block begins: in a string or not, how deep, and in which element."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for file, blocks in itertools.groupby(rows, key=lambda r: r["file"]):
        inside, depth, index, n_bytes, lowest, found = False, 0, 0, 0, Counter(), []
        for b in blocks:
            found.append({"file": file, "block": b["block"], "inside": inside, "depth": depth, "first": index})
            for relative, count in zip(b["depths"][inside], b["counts"][inside]):
                index += count if depth + relative == 1 else 0
                if depth + relative < 1:
                    lowest[depth + relative] += count
            depth += b["opened"][inside]
            inside, n_bytes = inside ^ b["turns"], n_bytes + b["n_bytes"]
        # A brace was counted after the text's last piece too, although none stands there.
        if inside or depth != -1 or lowest != {-1: 1} or n_bytes != b["size"] + 1:
            raise ValueError(f"not a single JSON array: {file}")
        yield pa.RecordBatch.from_pylist(found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each block; one that began before the block or ends after it comes in parts that are not ``whole``."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _ELEMENTS)], schema=_ELEMENTS)

    found, size = [], 0
    for (file, block), rows in _pieces(batches):
        parts: list[str] = []
        index = None
        for row in rows:
            piece = row["value"]
            if index is None:
                inside, depth, index = row["inside"], row["depth"], row["first"]
                whole = depth <= 1 and not inside
            turns, *brackets = _scan(piece)
            if depth <= 1 and not inside:
                begin = piece.find("{")
                between = piece if begin < 0 else piece[:begin]
                allowed = (_BEFORE_NEXT if index else _BEFORE_FIRST) if begin >= 0 else (_AFTER_LAST if index else _NO_ELEMENTS)
                if not allowed.fullmatch(between):
                    raise ValueError(f"JSON array element is not an object in {file} at index {index}: {between[:100]!r}")
                if begin < 0:
                    break
                piece = piece[begin:]
            depth += brackets[inside]
            inside ^= turns
            depth -= not inside
            parts.append(piece + "}")
            if depth == 1 and not inside:
                found.append((file, index, block, whole, "".join(parts)))
                size += len(found[-1][-1])
                parts, whole, index = [], True, index + 1
                if size > 1 << 24:
                    yield batch()
                    found, size = [], 0
        if parts:
            found.append((file, index, block, False, "".join(parts)))
    if found:
        yield batch()


def read_json_array(spark: SparkSession, paths, schema: StructType = QA_SOURCE_SCHEMA, raw: bool = False, out_dir: str | None = None) -> DataFrame:
    """One row per element of JSON-array files: ``src_file, idx, <schema fields>``.

    Fields are read by exact-case key; absent keys and JSON nulls give null, and non-string values arrive as their JSON
    text. With ``raw`` the rows are ``src_file, idx, json`` with each element's text as it stands in the file. A missing
    or empty file, a truncated array, anything beside one array, or an element that is not an object raises an error.
    Files may be of any size; one element must fit in a cell. The elements are kept under ``out_dir``.
    """
    folder = out_dir or job_dir(spark, "json_arrays")
    text = spark.read.option("lineSep", "}").text([paths] if isinstance(paths, str) else list(paths))
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.col("_metadata.file_size").alias("size"), "value")
    summaries = pieces.mapInArrow(_sum_up, from_arrow_schema(_SUMMARY)).repartition("file").sortWithinPartitions("file", "block")
    summaries.mapInArrow(_follow, "file string, block long, inside boolean, depth long, first long").write.mode("overwrite").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    listed, read = len(set(text.inputFiles())), blocks.select("file").distinct().count()
    if read < listed:
        raise ValueError(f"{listed - read} of {listed} files are empty, which is no JSON array")

    # One small row per block of input, some hundred bytes for each 128 MB. The join keeps the order of the pieces.
    cut = pieces.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "inside", "depth", "first", "value")
    cut.mapInArrow(_cut, from_arrow_schema(_ELEMENTS)).write.mode("overwrite").parquet(f"{folder}/elements")
    elements = spark.read.parquet(f"{folder}/elements")
    parts = F.array_sort(F.collect_list(F.struct("block", "json")))
    joined = elements.where(~F.col("whole")).groupBy("file", "idx").agg(F.array_join(parts["json"], "").alias("json"))
    name = F.url_decode(F.regexp_replace(F.element_at(F.split("file", "/"), -1), r"\+", "%2B")).alias("src_file")
    read = elements.where("whole").select("file", "idx", "json").union(joined).select(
        name, "idx", "json", F.from_json("json", schema, {"mode": "FAILFAST"}).alias("r"))
    if raw:
        return read.select("src_file", "idx", F.when(F.col("r").isNotNull(), F.col("json")).alias("json"))
    return read.select("src_file", "idx", *[F.col(f"r.`{f.name}`").alias(f.name.lower()) for f in schema.fields])
