"""The most similar sets of words for each of many queries, by exact comparison in blocks."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The search runs in tasks with this module's code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sets in a block that travels to a task, if they have 32 words on average, and in the tiles compared at once there.
QUERY_BLOCK, SET_BLOCK, QUERY_TILE, SET_TILE = 8192, 32768, 512, 4096
# Common words compared in one matrix product, and pairs of sets listed at once for the others.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 2048, 1 << 20


def word_set(text: str) -> Column:
    """Sorted distinct runs of ASCII letters and digits, without regard to case."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit("[a-z0-9]+"), F.lit(0))))


@dataclass
class Tile:
    """Some sets: their ids and sizes, and for every known word, in order of its place, the rows of the sets that hold it."""

    id: np.ndarray
    size: np.ndarray
    row: np.ndarray
    place: np.ndarray
    start: np.ndarray

    def matrix(self, places: np.ndarray) -> np.ndarray:
        """1 where a set (row) holds the word of a place (column)."""
        column = np.full(len(self.start) - 1, -1)
        column[places] = np.arange(len(places))
        column = column[self.place]
        found = np.zeros((len(self.size), len(places)), np.float32)
        found[self.row[column >= 0], column[column >= 0]] = 1
        return found


def _tiles(sets: pa.Table, vocabulary: np.ndarray, rows: int) -> list[Tile]:
    tiles = []
    for begin in range(0, len(sets), rows):
        part = sets.slice(begin, rows)
        words = part.column("words").combine_chunks()
        size, flat = words.value_lengths().to_numpy(), words.flatten().to_numpy()
        place = np.minimum(np.searchsorted(vocabulary, flat), len(vocabulary) - 1)
        known = vocabulary[place] == flat
        row, place = np.repeat(np.arange(len(size)), size)[known], place[known]
        order = np.argsort(place, kind="stable")
        start = np.searchsorted(place[order], np.arange(len(vocabulary) + 1))
        tiles.append(Tile(part.column("id").to_numpy(), size, row[order], place[order], start))
    return tiles


def _common(a: Tile, b: Tile) -> np.ndarray:
    """How many words each set of ``a`` shares with each of ``b``.

    Words that many sets hold are compared by matrix products; for each of the others the pairs of sets that share it
    are listed, which are few.
    """
    common = np.zeros((len(a.size), len(b.size)), np.float32)
    in_b = np.diff(b.start)
    often = np.diff(a.start) * in_b > common.size / 512
    places = np.flatnonzero(often)
    for begin in range(0, len(places), WORDS_AT_ONCE):
        part = places[begin:begin + WORDS_AT_ONCE]
        common += a.matrix(part) @ b.matrix(part).T
    rare = np.flatnonzero(~often[a.place] & (in_b[a.place] > 0))
    row, first, times = a.row[rare], b.start[a.place[rare]], in_b[a.place[rare]]
    end = np.cumsum(times)
    cuts = [*np.searchsorted(end, np.arange(0, times.sum(), PAIRS_AT_ONCE)), len(rare)]
    for part in map(slice, cuts, cuts[1:]):
        n = times[part]
        at = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
        np.add.at(common.reshape(-1), np.repeat(row[part] * len(b.size), n) + b.row[at], np.float32(1))
    return common


def _best(row: np.ndarray, match: np.ndarray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` most similar matches of each row, ties to the smaller id."""
    order = np.lexsort((match, -similarity, row))
    row = row[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], match[order][best], similarity[order][best]


def _search(queries: pa.Table, sets: pa.Table, k: int, schema: pa.Schema) -> pa.Table:
    if not len(queries) or not len(sets):
        return schema.empty_table()
    vocabulary = np.unique(queries.column("words").combine_chunks().flatten().to_numpy())
    set_tiles, found = _tiles(sets, vocabulary, SET_TILE), []
    for a in _tiles(queries, vocabulary, QUERY_TILE):
        least = np.full(len(a.size), np.finfo(np.float32).tiny)  # what a set needs to be among the best so far
        best = np.empty(0, int), np.empty(0, int), np.empty(0)
        for b in set_tiles:
            common = _common(a, b)
            # Rounding keeps the order of similarities, so the exact ones are needed only for what passes.
            rough = np.add.outer(a.size.astype(np.float32), b.size.astype(np.float32))
            rough -= common
            np.divide(common, rough, out=rough)
            rough[rough == 1] = 0  # an equal set is no example
            width = len(b.size) // (8 * k)
            if width:
                peaks = rough[:, :8 * k * width].reshape(len(a.size), 8 * k, width).max(axis=2)
                least = np.maximum(least, np.partition(peaks, -k, axis=1)[:, -k])
            row, column = np.divmod(np.flatnonzero(rough >= least[:, None]), len(b.size))
            shared = common[row, column].astype(float)
            new = row, b.id[column], shared / (a.size[row] + b.size[column] - shared)
            best = _best(*map(np.concatenate, zip(best, new)), k)
            full = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
            least[best[0][full]] = best[2][full]
        found.append((a.id[best[0]], *best[1:]))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)


def most_similar_sets(queries: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """``id, rank, match, similarity``: for each query the ``k`` sets that share the largest part of all words of both.

    Both tables have ``id, words``. Sets that equal the query's or share no word with it are left out; ties go to the
    smaller id. Every query meets every set, in blocks of bounded size, so common words gather in no place.
    """
    hashed = F.transform("words", lambda w: F.xxhash64(w)).alias("words")
    queries, sets = (t.where(F.size("words") > 0).select("id", hashed) for t in (queries, sets))

    def blocks(t: DataFrame, size: int) -> int:
        n, words = t.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
        return max(1, -(-n // size), -(-words // (32 * size)))

    query_blocks, set_blocks = blocks(queries, QUERY_BLOCK), blocks(sets, SET_BLOCK)
    tasks = min(4 * query_blocks * set_blocks, 2000)  # few tasks get two pairs of blocks

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    schema = pa.schema([("id", pa.int64()), ("match", pa.int64()), ("similarity", pa.float64())])
    left = queries.withColumn("q", own(query_blocks)).withColumn("s", each(set_blocks)).repartition(tasks, "q", "s").groupBy("q", "s")
    right = sets.withColumn("s", own(set_blocks)).withColumn("q", each(query_blocks)).repartition(tasks, "q", "s").groupBy("q", "s")

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return _search(a, b, k, schema)

    found = left.cogroup(right).applyInArrow(search, "id long, match long, similarity double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "match"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
