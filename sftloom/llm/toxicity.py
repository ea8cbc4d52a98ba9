"""Toxicity scores from an L1-sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal updates: every feature has its own learning rate, and features without
steady evidence keep weight zero, so the fitted weights are a small table that goes to every task. A text's
score is the logistic function of the summed weights of the distinct features it holds.

Defined results for unusual rows: null and empty texts score as a text without features (the model's base
rate); examples with a null text or label are left out of training; repeated rows are scored each; with no
examples of both classes every score is the share of positive examples, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.sources.tables import read_table

# Training reads at most this many labelled texts, chosen by a hash of their ids; it bounds the training task.
MAX_EXAMPLES = 12_000


@dataclass(frozen=True)
class SparseModel:
    """Feature hashes in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, word pairs and pairs with one or two words between them, and the text each is in."""
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends, first = words.split_words(data, offsets, words.ALPHANUMERIC)
    hashes = words.hash_words(data, starts, ends)
    parts = [(hashes, words.text_of(first)), words.ngrams(hashes, first, 2),
             words.ngrams(hashes, first, 2, skip=1), words.ngrams(hashes, first, 2, skip=2)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def fit_ftrl(documents: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float,
             epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias after FTRL-proximal passes over documents given as arrays of distinct feature numbers."""
    size = 1 + max((int(d.max()) for d in documents if len(d)), default=-1)
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias, which has no penalty

    def weight(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    def bias() -> float:
        return float(-z[size] * alpha / (beta + np.sqrt(n[size])))

    for _ in range(epochs):
        for at, label in zip(documents, labels):
            w, b = weight(at), bias()
            p = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35)))
            g = float(p - label)
            grown = np.sqrt(n[at] + g * g)
            z[at] += g - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            z[size] += g - (np.sqrt(n[size] + g * g) - np.sqrt(n[size])) / alpha * b
            n[size] += g * g
    return weight(np.arange(size)), bias()


def train_toxicity(examples: DataFrame, text: str = "text", label: str = "label", order: str = "doc_id",
                   alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0, epochs: int = 4) -> SparseModel:
    """A model of ``label`` (1 or 0). One task fits it, so ``examples`` must be a sample of bounded size."""
    chosen = (examples.where(F.col(text).isNotNull() & F.col(label).isNotNull())
              .select(F.xxhash64(order, text).alias("at"), F.col(text).alias("text"), F.col(label).cast("double").alias("label")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            hashes, text_no = _features(batch.column("text"))
            hashes = hashes[np.argsort(text_no, kind="stable")].view(np.int64)
            cuts = np.cumsum(np.bincount(text_no, minlength=batch.num_rows))[:-1]
            lists = pa.array([np.unique(x) for x in np.split(hashes, cuts)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("at"), lists, batch.column("label")], ["at", "features", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        rows = pa.Table.from_batches(tables).combine_chunks()
        labels = rows.column("label").to_numpy()
        lists = rows.column("features").combine_chunks()
        cuts = np.asarray(lists.offsets)
        names, numbers, counts = np.unique(np.asarray(lists.values).view(np.uint64), return_inverse=True, return_counts=True)
        numbers = numbers.astype(np.int32)
        order = np.argsort(rows.column("at").to_numpy(), kind="stable")
        seen_again = counts > 1  # a feature of one example says nothing about others
        documents = [(d := numbers[cuts[i]:cuts[i + 1]])[seen_again[d]] for i in order]
        share = labels.mean()
        if 0 < share < 1:
            weights, bias = fit_ftrl(documents, labels[order], alpha, beta, l1, l2, epochs)
        else:
            weights, bias = np.zeros(0), 35.0 if share else -35.0
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(names[kept].view(np.int64), 0)), pa.array(np.append(weights[kept], bias)),
                                          pa.array([False] * len(kept) + [True])], ["feature", "weight", "is_bias"])

    featured = chosen.mapInArrow(extract, "at long, features array<long>, label double")
    rows = featured.repartition(1).mapInArrow(fit, "feature long, weight double, is_bias boolean").toPandas()
    bias = float(rows.weight[rows.is_bias].sum()) if len(rows) else -35.0
    rows = rows[~rows.is_bias] if len(rows) else rows
    keys = rows.feature.to_numpy(np.int64).view(np.uint64)
    order_of = np.argsort(keys)
    return SparseModel(keys[order_of], rows.weight.to_numpy(float)[order_of], bias)


def score_toxicity(docs: DataFrame, model: SparseModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row and its ``score`` between 0 and 1, higher meaning more likely toxic."""
    bits = np.uint64(46)
    near = np.zeros(1 << 18, dtype=bool)
    near[model.features >> bits] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            hashes, text_no = _features(batch.column("_text"))
            maybe = np.flatnonzero(near[hashes >> bits])
            hashes, text_no = hashes[maybe], text_no[maybe]
            at = np.searchsorted(model.features, hashes)
            found = np.flatnonzero(at < len(model.features))
            found = found[model.features[at[found]] == hashes[found]]
            pairs = np.unique(text_no[found] * (len(model.features) + 1) + at[found])
            total = np.bincount(pairs // (len(model.features) + 1), model.weights[pairs % (len(model.features) + 1)], batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.array(scores)], [*keep, "score"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(score, f"{schema}, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted to the labelled documents outside the held-out fold.

    The fold is the fifth of the documents whose id's CRC-32 is divisible by 5. Training takes at most
    ``MAX_EXAMPLES`` labelled documents. Result: ``doc_id, held_out, score, predicted``.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, tables_dir, "labels").where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    model = train_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
