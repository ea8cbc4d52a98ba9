"""Fingerprints whose Hamming distance follows the edit distance of the texts.

A randomised edit embedding: a walk reads a text from the left and, at each step, writes the sign it stands on
and then stays or moves on, as a random table shared by all texts decides. After an insertion or deletion two
walks fall out of step, and the random waits soon bring them together again, so texts a few edits apart write
nearly the same sequence. One walk reads a whole text, line ends included, so it also recovers from lines that are
inserted or deleted; all texts of a batch walk together.

A fingerprint keeps 65 to 128 samples of the written sequence (all of a short one), one from each of as many
equal cells. The samples of cells twice as wide are among them, so texts of any lengths can be compared.
Likeness is the share of equal samples.

Defined results for unusual rows: null and empty texts have the fingerprint ``0:``, alike to each other (1)
and to nothing else (0); equal texts have equal fingerprints; repeated rows are fingerprinted each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sftloom.llm import words

SAMPLES = 128
BAND_SAMPLES = 6
BANDS = 24

_random = np.random.default_rng(2024)
_moves = _random.random((256, 256)) < 0.5
_moves[:, 255] = True
# Steps that a walk stays on byte b when it comes there at step t: WAITS[b * 256 + t].
WAITS = np.empty((256, 256), np.int64)
WAITS[:, 255] = 1
for _t in range(254, -1, -1):
    WAITS[:, _t] = np.where(_moves[:, _t], 1, WAITS[:, _t + 1] + 1)
WAITS = WAITS.ravel()
# Which samples make up each band.
BAND_CELLS = np.stack([_random.choice(SAMPLES // 2, BAND_SAMPLES, replace=False) for _ in range(BANDS)])


def _walk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte, the step at which the walk of its text leaves it."""
    order = np.argsort(starts - ends, kind="stable")  # the longest text first
    at, length = starts[order], (ends - starts)[order]
    steps, leave = np.zeros(len(at), np.int64), np.empty(len(data), np.int64)
    still = len(at) - np.searchsorted(length[::-1], np.arange(int(length[0]) if len(length) else 0), side="right")
    row = data.astype(np.int64) * 256
    for i, n in enumerate(still.tolist()):
        here = at[:n] + i
        now = steps[:n]
        now += WAITS[row[here] + (now & 255)]
        leave[here] = now
    return leave


def sample_steps(level: int, count: int) -> np.ndarray:
    """The sampled step in each of the first ``count`` cells of ``2 ** level`` steps."""
    cell = np.arange(count, dtype=np.int64)
    for above in range(level, 0, -1):
        cell = 2 * cell + (words.mix((cell * 64 + above).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
    return cell


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of every text: the level of its cells, a colon, and two hex digits a sample."""
    data, offsets = words.text_bytes(texts)
    if not len(data):
        return ["0:"] * len(texts)
    some = np.diff(offsets) > 0
    starts, ends = offsets[:-1][some], offsets[1:][some]
    leave = _walk(data, starts, ends)
    base = np.append(0, np.cumsum(leave[ends - 1]))
    leave += np.repeat(base[:-1], ends - starts)
    two, three = np.append(data[1:], 0), np.append(data[2:], [0, 0])[:len(data)]
    last = ends - 1  # nothing of the next text counts
    two[last] = three[last] = three[np.maximum(last - 1, 0)] = 0
    grams = (data.astype(np.uint32) * 0x01000193 ^ two) * np.uint32(0x01000193) ^ three
    signs = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    text_base = base[np.searchsorted(starts, offsets)]
    total = np.diff(text_base)
    out, samples = [], []
    for i, steps in enumerate(total.tolist()):
        level = max(0, (max(steps, 1) - 1).bit_length() - SAMPLES.bit_length() + 1)
        out.append(level)
        samples.append(text_base[i] + np.minimum(_sampled(level)[:-(-steps >> level)], max(steps - 1, 0)))
    counts = np.cumsum([len(s) for s in samples])[:-1]
    found = signs[np.searchsorted(leave, np.concatenate(samples), side="right")]
    return [f"{level:x}:{part.tobytes().hex()}" for level, part in zip(out, np.split(found, counts))]


_cells: dict[int, np.ndarray] = {}


def _sampled(level: int) -> np.ndarray:
    if level not in _cells:
        _cells[level] = sample_steps(level, SAMPLES)
    return _cells[level]


def _coarser(samples: np.ndarray, level: int, to: int) -> np.ndarray:
    """The samples of wider cells, which are among those of narrow ones."""
    for above in range(level + 1, to + 1):
        cell = np.arange(-(-len(samples) // 2))
        pick = 2 * cell + (words.mix((cell * 64 + above).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
        samples = samples[np.minimum(pick, len(samples) - 1)]
    return samples


def compare(a: str, b: str) -> tuple[float, int]:
    """Likeness of two fingerprints from 0 to 1, and how many bands of sampled signs they share."""
    if a == b:
        return 1.0, BANDS
    (la, sa), (lb, sb) = ((int(level, 16), np.frombuffer(bytes.fromhex(s), np.uint8)) for level, s in (x.split(":") for x in (a, b)))
    if not len(sa) or not len(sb):
        return 0.0, 0
    to = max(la, lb)
    sa, sb = _coarser(sa, la, to), _coarser(sb, lb, to)
    n = min(len(sa), len(sb))
    same = np.zeros(SAMPLES, bool)
    same[:n] = sa[:n] == sb[:n]
    return float(same.sum() / max(len(sa), len(sb))), int(same[BAND_CELLS].all(axis=1).sum())


def compare_fingerprints(a: str, b: str) -> Column:
    """A struct of ``likeness`` and ``shared_bands`` of two fingerprint columns."""
    def run(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare(x, y) for x, y in zip(left, right)], columns=["likeness", "shared_bands"])

    return F.pandas_udf(run, "likeness double, shared_bands int")(a, b)


def add_fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """All columns of ``docs`` and the fingerprint of a text column; an earlier column of that name is replaced."""
    docs = docs.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text, 4 << 20):
            yield batch.append_column(to, pa.array(fingerprints_of(batch.column(text)), pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(to, StringType())]))


def band_keys(fingerprint: Column) -> Column:
    """Hashes of the bands of a fingerprint's sampled signs; texts that share one are candidates for being near copies."""
    level, signs = F.split_part(fingerprint, F.lit(":"), F.lit(1)), F.split_part(fingerprint, F.lit(":"), F.lit(2))
    bands = [F.xxhash64(F.lit(i), level, *(F.substring(signs, 2 * int(c) + 1, 2) for c in cells)) for i, cells in enumerate(BAND_CELLS)]
    return F.when(signs != "", F.array(*bands)).otherwise(F.array().cast("array<bigint>"))


def near_copies(prints: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint", likeness: float = 0.7) -> DataFrame:
    """``doc_id, near_id, likeness``: for each document, the first documents of its bands that are verified as alike.

    A band's members are each compared with its smallest id only, so a large group of copies costs as many
    comparisons as it has members.
    """
    prints = prints.select(F.col(doc_id).alias("doc_id"), F.col(fingerprint).alias("_print")).where("doc_id is not null")
    banded = prints.select("doc_id", F.explode(band_keys(F.col("_print"))).alias("_band"))
    firsts = banded.groupBy("_band").agg(F.min("doc_id").alias("near_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    pairs = banded.join(firsts, "_band").where("doc_id <> near_id").select("doc_id", "near_id").distinct()
    other = prints.select(F.col("doc_id").alias("near_id"), F.col("_print").alias("_other"))
    found = pairs.join(prints, "doc_id").join(other, "near_id").select("doc_id", "near_id", compare_fingerprints("_print", "_other").alias("_same"))
    return found.select("doc_id", "near_id", F.col("_same.likeness").alias("likeness")).where(F.col("likeness") >= likeness).distinct()
