"""Quality filter by importance resampling with hashed n-gram models.

Two generative models count hashed n-grams: one of target text (documents labelled good), one of the raw
corpus (all documents). A document's log importance weight is the mean log ratio of the two over its n-grams, so
it does not grow with the text's length. Documents are drawn without replacement by Gumbel top-k: each gets its
log weight plus Gumbel noise as key, and those with the largest keys stay. Weights are scaled so that the typical
good and bad document lie ``SPREAD`` apart: chance decides on documents of middling weight only.

The share of documents that is drawn may be stated. By default it is the share that weighs more than the weight that
best separates the labelled good documents from the labelled bad ones.

N-grams are taken over words and over their shapes (letter case, digits, punctuation, repetition of the word
before), so both unusual wording and unusual writing count.

Defined results for unusual rows: null and empty texts have weight 0 and are drawn like others; repeated rows draw the same noise and
share their fate; without good or without bad labels, every document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table

BUCKETS = 1 << 16
# About this many labelled documents at most, chosen by a hash of their ids, shape the target model and the cut.
MAX_LABELLED = 50_000
# Distance of the median good and the median bad labelled document, where the noise has a standard deviation of 1.3.
SPREAD = 16.0
# A text of few n-grams says little: its weight is drawn towards 0 as by this many neutral ones.
NEUTRAL_NGRAMS = 20
# Weights and keys are counted in steps of a hundredth, up to 200 either way.
STEPS, MAX_STEP = 100, 20_000

# Letters become a or A, digits 0; a multi-byte character counts as a lower-case letter; the rest stay.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91], SHAPE[48:58] = ord("A"), ord("0")


@dataclass(frozen=True)
class ImportanceModel:
    """Scaled log ratio of target to raw probability for each bucket of n-grams, the smallest key that stays, and the seed of the noise."""

    log_ratio: np.ndarray
    cut: float
    seed: int = 1


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of words (one and two) and of shapes (one to three), and their texts."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.split_words(data, offsets, words.NOT_SPACE)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = words.hash_words(data, starts, ends)
    shape = SHAPE[data]
    kept = np.append(True, shape[1:] != shape[:-1])  # runs of one kind count once
    kept[starts] = True
    at = np.cumsum(kept) - 1
    shapes = words.hash_words(shape[kept], at[starts], at[ends - 1] + 1)
    text = words.text_of(first)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    shapes = np.where(again, np.uint64(1), shapes)
    parts = [(hashes, text), words.ngrams(hashes, first, 2), (shapes ^ np.uint64(2), text),
             words.ngrams(shapes, first, 2), words.ngrams(shapes, first, 3)]
    grams = words.mix(np.concatenate([p[0] for p in parts]))
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([p[1] for p in parts])


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    """N-grams per bucket: in documents with ``target`` true, and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in words.slices(batches, "_text"):
            buckets, text = _buckets(batch.column("_text"))
            target = batch.column("_target").to_numpy(zero_copy_only=False).astype(bool)
            totals[1] += np.bincount(buckets, minlength=BUCKETS)
            totals[0] += np.bincount(buckets[target[text]], minlength=BUCKETS)
        used = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "target", "raw"])

    counts = docs.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
    rows = counts.toPandas()  # at most one row a bucket
    totals = np.zeros((2, BUCKETS))
    totals[:, rows.bucket.to_numpy(int)] = rows[["target", "raw"]].to_numpy(float).T
    return totals


def importance_keys(docs: DataFrame, log_ratio: np.ndarray, keep: tuple[str, ...], text: str = "text", seed: int = 1) -> DataFrame:
    """Columns ``keep`` of every row, its ``log_weight``, and its ``key``: that plus Gumbel noise seeded by the text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            buckets, text_no = _buckets(batch.column("_text"))
            total, count = np.bincount(text_no, log_ratio[buckets], batch.num_rows), np.bincount(text_no, minlength=batch.num_rows)
            weights = pa.array(total / (count + NEUTRAL_NGRAMS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], weights], [*names, "log_weight"])

    names = [*keep, "_noise"]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    rows = docs.select(*keep, (-F.log(-F.log(uniform))).alias("_noise"), F.col(text).alias("_text"))
    weighed = rows.mapInArrow(weigh, f"{schema}, _noise double, log_weight double")
    return weighed.select(*keep, "log_weight", (F.col("log_weight") + F.col("_noise")).alias("key"))


def _best_cut(step: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The step above which most good and fewest bad documents lie; ``step`` ascends."""
    step, good, bad = (x[good + bad > 0] for x in (step, good, bad))
    lost, gone = np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    best = int(np.argmax(gone - 2 * lost))  # losing a good document costs twice what a bad one that stays costs
    if gone[best] <= 2 * lost[best]:
        return -np.inf
    return float(step[best] + 1 + step[min(best + 1, len(step) - 1)]) / 2  # midway to the next labelled one


def _counts(rows: DataFrame, value: Column) -> np.ndarray:
    """Step of ``value``, documents labelled good, labelled bad, and all, ascending; at most ``2 * MAX_STEP + 1`` columns."""
    step = F.greatest(F.least(F.floor(value * STEPS), F.lit(MAX_STEP)), F.lit(-MAX_STEP)).alias("step")
    found = rows.groupBy(step).agg(F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad"), F.count(F.lit(1)).alias("n"))
    return found.toPandas().sort_values("step").to_numpy(float).T


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
                  max_labelled: int = MAX_LABELLED, share: float | None = None, seed: int = 1) -> ImportanceModel:
    """Models of target and raw text, and the key above which the stated ``share`` of all documents lies, or that which the labels support.

    Raw text is counted over all documents. Labels are sampled down to about ``max_labelled``, so that they go to every
    task and no text moves to meet its label.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id"))
             .agg((F.min(label) > 0).alias("_good")))
    used = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 32)) < int(used * (1 << 32)))
    joined = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(known), "_id", "left")
    target, raw = _count_ngrams(joined.select("_text", F.coalesce("_good", F.lit(False)).alias("_target")))
    if not target.sum():
        return ImportanceModel(np.zeros(BUCKETS), -np.inf)
    log_ratio = np.log((target + 0.5) / (target.sum() + 0.5 * BUCKETS)) - np.log((raw + 0.5) / (raw.sum() + 0.5 * BUCKETS))
    path = f"{job_dir(docs.sparkSession, 'quality')}/weights"
    importance_keys(joined, log_ratio, ("_good",), "_text", seed).write.parquet(path)  # two numbers a document
    weighed = docs.sparkSession.read.parquet(path)
    good, bad = weighed.agg(*(F.percentile_approx(F.when(F.col("_good") == is_good, F.col("log_weight")), 0.5) for is_good in (True, False))).first()
    if bad is None or good <= bad:
        return ImportanceModel(log_ratio, -np.inf, seed)
    scale = SPREAD / (good - bad)
    weight = F.col("log_weight") * scale
    if share is None:
        step, n_good, n_bad, n = _counts(weighed, weight)
        share = n[step >= _best_cut(step, n_good, n_bad)].sum() / n.sum()
    step, _, _, n = _counts(weighed, weight + F.col("key") - F.col("log_weight"))
    from_top = np.cumsum(n[::-1])[::-1]
    drawn = step[from_top <= round(share * n.sum())]
    cut = -np.inf if share >= 1 else float(drawn[0]) / STEPS if len(drawn) else np.inf
    return ImportanceModel(log_ratio * scale, cut, seed)


def resample(docs: DataFrame, model: ImportanceModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, its ``log_weight`` and ``key``, and whether it is ``kept``."""
    keys = importance_keys(docs, model.log_ratio, keep, text, model.seed)
    return keys.withColumn("kept", F.col("key") >= F.lit(model.cut))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether resampling keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resample(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))
