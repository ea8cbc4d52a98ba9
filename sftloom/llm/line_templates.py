"""Removes boilerplate lines: those whose template recurs in many unrelated documents.

Lines are parsed as in a log-template tree of fixed depth: by their number of words, by their leading words, then by the
words of either half of the rest. Fields that vary become wildcards in two ways. Words with digits, such as dates and
versions, are one wildcard wherever they stand, so ``Page 3 of 12`` and ``Page 7 of 9`` share a template. Lines that differ
within one half only, as in a name, share the template that leaves this half open; it counts only if it was seen with
``MIN_FILLERS`` different wordings of that half.

Short everyday sentences recur by chance, and the more so the larger a corpus is. A template must therefore stand in more
documents than the frequencies of its words and the number of documents predict, and in ``min_documents`` at least.

Copies of a document are not boilerplate. Texts of which some nine tenths agree form one family, found by bands of
least hashes of their four-word sequences, and a template counts once for each family that holds it. Unrelated texts
under a long common header stay apart, since all hashes of a band seldom lie in the header.

Defined results for unusual rows: null texts stay null and empty ones empty; repeated rows lose the same lines
and count as one document; a line of fewer than ``FULL_WORDS`` words, which recurs by chance more easily, must stand in
``min_documents`` times as many documents for each word that it lacks; lines without words stay; a document may be left
with no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sftloom.llm import words
from sftloom.operators.components import connect
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table

FULL_WORDS = 3
MIN_DOCUMENTS = 5
MIN_FILLERS = 5
LEADING_WORDS = 2
WORD_BINS = 1 << 16
BROADCAST_TEMPLATES = 1_000_000
# Words of a sentence predict each other: a line is taken to be as rare as a quarter of its words would be if drawn at random.
INDEPENDENT_SHARE = 0.25
CELLS = 64
BANDS = 48
BAND_CELLS = 12
# Kinds of rows in a survey of texts.
WORD, TEXT, BAND = 0, 1, 2

_random = np.random.default_rng(5)
_BAND_OF = np.stack([_random.choice(CELLS, BAND_CELLS, replace=False) for _ in range(BANDS)])


@dataclass(frozen=True)
class Chance:
    """What tells how often a line recurs by chance: the number of texts, and the log frequency of the words of each hashed bin."""

    n_texts: int
    log_share: np.ndarray

    def documents(self, log_shares: np.ndarray) -> np.ndarray:
        """The most documents in which lines are expected by chance, from the summed log frequencies of their words."""
        expected = self.n_texts * np.exp(INDEPENDENT_SHARE * log_shares)
        return np.ceil(expected + 4 * np.sqrt(expected)).astype(np.int64)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, each text's first word, and the hashes again with 0 for words with digits."""
    return _parse(texts)[:3]


def _parse(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_hashed_words`, and the line of every word in its text."""
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends, first = words.split_words(data, offsets, words.NOT_SPACE)
    hashes = words.hash_words(data, starts, ends)
    digits = np.flatnonzero((data >= 48) & (data <= 57))
    masked = hashes.copy()
    masked[np.searchsorted(starts, digits, side="right") - 1] = 0  # digits always stand in words
    newlines = np.flatnonzero(data == 10)
    line = np.searchsorted(newlines, starts) - np.repeat(np.searchsorted(newlines, offsets[:-1]), np.diff(first))
    return hashes, first, masked, line


def _bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WORD_BINS)).astype(np.int64)


def survey_texts(docs: DataFrame) -> DataFrame:
    """What one pass over the texts tells of them, kept in the shared folder: ``kind, key, value``.

    Of kind ``WORD``: how often a task saw the words of a bin. Of kind ``TEXT``: the ``_b`` of a text. Of kind ``BAND``: a band
    of least hashes and the ``_b`` of its text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BINS, np.int64)
        for batch in words.slices(batches, "_text"):
            ids = batch.column("_b").to_numpy()
            hashes, first, masked = _hashed_words(batch.column("_text"))
            total += np.bincount(_bins(masked), minlength=WORD_BINS)
            some, bands = text_bands(hashes, first)
            yield rows(TEXT, ids, np.zeros(len(ids), np.int64))
            yield rows(BAND, bands.ravel().view(np.int64), np.repeat(ids[some], BANDS))
        used = np.flatnonzero(total)
        yield rows(WORD, used, total[used])

    def rows(kind: int, key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int8)), pa.array(key), pa.array(value)], ["kind", "key", "value"])

    path = f"{job_dir(docs.sparkSession, 'line_templates')}/survey"
    docs.select("_b", "_text").mapInArrow(run, "kind byte, key long, value long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def measure_chance(survey: DataFrame) -> Chance:
    """Word frequencies over all texts, in at most ``WORD_BINS`` bins, and the approximate number of distinct texts."""
    counted = survey.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("value").alias("n")).toPandas()
    share = np.ones(WORD_BINS)
    share[counted.key.to_numpy(int)] = counted.n.to_numpy(float) / max(1, counted.n.sum())
    return Chance(survey.where(F.col("kind") == TEXT).agg(F.approx_count_distinct("key", 0.01)).first()[0], np.log(share))


def _line_templates(texts: pa.Array, chance: Chance, min_documents: int) -> tuple[np.ndarray, ...]:
    """The templates of every line with words: its text, its number there, the template, in how many documents that must
    stand, and a bit for the wording that fills its wildcard (all bits where it has none)."""
    _, first, hashes, line = _parse(texts)
    text = words.text_of(first)
    if not len(hashes):
        return *(np.empty(0, np.int64),) * 2, np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2
    begins = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(begins, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(begins, count)
    placed = words.mix(hashes ^ words.mix(place.astype(np.uint64)))
    log_share = chance.log_share[_bins(hashes)]
    middle = np.repeat(LEADING_WORDS + (count - LEADING_WORDS + 1) // 2, count)
    parts = [place < LEADING_WORDS, (place >= LEADING_WORDS) & (place < middle), (place >= LEADING_WORDS) & (place >= middle)]
    lead, *halves = (np.add.reduceat(np.where(part, placed, np.uint64(0)), begins) for part in parts)
    sizes, logs = ([np.add.reduceat(np.where(part, x, 0), begins) for part in parts] for x in (np.ones(len(place), np.int64), log_share))
    leaf = words.combine(count.astype(np.uint64), lead)
    found = []
    for open_half in (None, 0, 1):
        fixed = [i for i in (0, 1) if i != open_half]
        template = words.combine(leaf, *(words.mix(halves[i] + np.uint64(i + 1)) for i in fixed))
        lacks = np.maximum(FULL_WORDS - sizes[0] - sum(sizes[i + 1] for i in fixed), 0)
        needed = np.maximum(min_documents ** (lacks + 1), chance.documents(logs[0] + sum(logs[i + 1] for i in fixed)))
        use = needed <= max(chance.n_texts * 1.1, min_documents)  # the others cannot recur often enough
        if open_half is None:
            filler = np.full(len(begins), -1)
        else:
            use &= (sizes[1] > 0) & (sizes[2] > 0)
            filler = (np.uint64(1) << (words.mix(halves[open_half]) & np.uint64(63))).view(np.int64)
        found.append([x[use] for x in (text[begins], line[begins], template, needed, filler)])
    return tuple(np.concatenate(x) for x in zip(*found))


def _templates(docs: DataFrame, chance: Chance, min_documents: int) -> DataFrame:
    """``line, template, needed, filler`` of every line, after the other columns of ``docs``, which has its texts in ``_text``."""
    keys = [c for c in docs.columns if c != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            text, line, template, needed, filler = _line_templates(batch.column("_text"), chance, min_documents)
            rows = batch.select(keys).take(pa.array(text))
            found = [pa.array(line.astype(np.int32)), pa.array(template.view(np.int64)), pa.array(needed), pa.array(filler)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *found], [*keys, "line", "template", "needed", "filler"])

    return docs.mapInArrow(run, ", ".join([*(f"{c} long" for c in keys), "line int, template long, needed long, filler long"]))


def text_bands(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of four words or more, and a row of band hashes for each, from the word hashes and each text's first word."""
    some = np.flatnonzero(np.diff(first) >= 4)
    if not len(some):
        return some, np.empty((0, BANDS), np.uint64)
    grams, text = words.ngrams(hashes, first, 4)
    none = np.iinfo(np.uint64).max
    least = np.full((len(first) - 1) * CELLS, none)
    np.minimum.at(least, text * CELLS + (grams % np.uint64(CELLS)).astype(np.int64), grams)
    least = least.reshape(-1, CELLS)[some]
    while (empty := least == none).any():  # an empty cell takes the hash of the next one that has any
        least = np.where(empty, np.roll(least, -1, axis=1), least)
    return some, np.stack([words.combine(np.full(len(some), i, np.uint64), *least[:, cells].T) for i, cells in enumerate(_BAND_OF)], axis=1)


def _families(survey: DataFrame) -> DataFrame:
    """``id, root`` for the ``_b`` of every text that is nearly another one: the least ``_b`` of its family."""
    bands = survey.where(F.col("kind") == BAND).select(F.col("key").alias("band"), F.col("value").alias("id"))
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("last > leader").drop("last")
    return connect(bands.join(leaders, "band").select(F.col("id").alias("a"), F.col("leader").alias("b")))


def recurring_templates(texts: DataFrame, survey: DataFrame, chance: Chance, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates that stand in more unrelated documents than chance explains, and in ``min_documents`` at least: ``template, n_documents``."""
    seen = [F.max("needed").alias("needed"), F.bit_or("filler").alias("filler")]
    held = _templates(texts.select("_b", "_text"), chance, min_documents).groupBy("template", "_b").agg(*seen)
    unrelated = held.join(_families(survey), F.col("_b") == F.col("id"), "left").groupBy("template", F.coalesce("root", "_b").alias("root")).agg(*seen)
    counted = unrelated.groupBy("template").agg(F.count(F.lit(1)).alias("n_documents"), *seen)
    return counted.where((F.col("n_documents") >= F.col("needed")) & (F.bit_count("filler") >= MIN_FILLERS)).select("template", "n_documents")


def _cut_in_place(docs: DataFrame, templates: np.ndarray, chance: Chance, text: str, min_documents: int) -> DataFrame:
    """``docs`` without the lines of the sorted ``templates``, and ``_dropped``, their number; no row moves."""
    known = docs.sparkSession.sparkContext.broadcast((templates, chance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, chance = known.value
        for batch in words.slices(batches, text):
            column = batch.schema.get_field_index(text)
            row, line, template, *_ = _line_templates(batch.column(column), chance, min_documents)
            found = templates[np.minimum(np.searchsorted(templates, template), len(templates) - 1)] == template
            lines = np.unique(np.stack([row[found], line[found]]), axis=1)
            dropped = np.bincount(lines[0], minlength=batch.num_rows)
            hit, begins = np.unique(lines[0], return_index=True)
            texts = batch.column(column).to_pylist() if len(hit) else []
            for i, gone in zip(hit.tolist(), np.split(lines[1], begins[1:])):
                gone = set(gone.tolist())
                texts[i] = "\n".join(part for k, part in enumerate(texts[i].split("\n")) if k not in gone)
            left = pa.array(texts, batch.schema.field(column).type) if len(hit) else batch.column(column)
            yield batch.set_column(column, batch.schema.field(column), left).append_column("_dropped", pa.array(dropped.astype(np.int32)))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_dropped", IntegerType())]))


def _cut_by_join(docs: DataFrame, templates: DataFrame, chance: Chance, text: str, doc_id: str, min_documents: int) -> DataFrame:
    """As :func:`_cut_in_place`, for more templates than every task can hold: lines meet them in a join."""
    keyed = docs.withColumns({"_a": F.xxhash64(doc_id, text), "_b": F.xxhash64(text)})
    lines = _templates(keyed.select("_a", "_b", F.col(text).alias("_text")), chance, min_documents).drop("needed", "filler")
    found = lines.join(templates, "template").groupBy("_a", "_b").agg(F.collect_set("line").alias("_lines"))
    joined = keyed.join(found, ["_a", "_b"], "left").drop("_a", "_b")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    out = joined.withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(kept))
    return out.withColumn("_dropped", F.coalesce(F.size("_lines"), F.lit(0))).drop("_lines")


def drop_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_documents: int = MIN_DOCUMENTS,
                         dropped: str | None = None, in_place: int = BROADCAST_TEMPLATES) -> DataFrame:
    """All rows and columns of ``docs``, the text without its boilerplate lines; with ``dropped``, also their number.

    Up to ``in_place`` recurring templates go to every task, so that no text moves; more of them are joined.
    """
    texts = docs.select(F.xxhash64(text).alias("_b"), F.col(text).alias("_text"))
    survey = survey_texts(texts)
    chance = measure_chance(survey)
    path = f"{job_dir(docs.sparkSession, 'line_templates')}/recurring"
    recurring_templates(texts, survey, chance, min_documents).select("template").write.parquet(path)
    templates = docs.sparkSession.read.parquet(path)
    n_templates = templates.count()
    if not n_templates:
        out = docs.withColumn("_dropped", F.lit(0))
    elif n_templates <= in_place:
        known = np.sort(templates.toPandas().template.to_numpy(np.int64).view(np.uint64))
        out = _cut_in_place(docs, known, chance, text, min_documents)
    else:
        out = _cut_by_join(docs, templates, chance, text, doc_id, min_documents)
    if dropped:
        out = out.withColumn(dropped, F.col("_dropped"))
    return out.select(*docs.columns, *([dropped] if dropped and dropped not in docs.columns else []))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many it lost."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), dropped="n_dropped")
