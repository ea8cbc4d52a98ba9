"""Hard negatives for contrastive training: rows of another label that an anchor almost takes for its own.

For every anchor, the rows of its label with the highest inner products are its positives. A positive's hard
negatives are the best rows of other labels whose product lies between two shares of the positive's.

Products are looked up, not multiplied. A candidate's whole numbers are packed as bit planes: each byte holds one
bit of eight neighbouring dimensions. For the same eight dimensions of an anchor, a table of 256 entries holds the
sum of every subset. A plane adds up its bytes' entries, and the planes are joined by doubling, which gives the exact
product. Anchors and candidates meet in blocks of bounded size, dealt by hash, so a common label is spread out too.

Defined results for unusual rows: rows whose id, label or vector is null, or whose vector holds a null, take no part;
shorter vectors count as if filled up with zeros; rows that share the anchor's id are left out of its results;
repeated anchor rows are answered once, repeated candidates are results each, and ties go to the smaller id. An
anchor without positives or a positive without negatives has no row. Products are exact while they fit in 48 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftloom.sources.storage import job_dir

ANCHOR_BLOCK = 8192
CANDIDATE_BLOCK = 8192
ANCHORS_AT_ONCE = 128
CANDIDATES_AT_ONCE = 2048
NONE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Rows whose vector is complete and finite, with its components scaled and rounded down to whole numbers."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def to_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Arrays of whole numbers as the rows of a matrix, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy()
    return out


def pack_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of shape (rows, bits, groups of eight columns): every bit of the two's complement, lowest first."""
    return np.stack([np.packbits((numbers >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables of shape (groups, 256, anchors): the sum over each subset of a group's eight columns."""
    groups = -(-anchors.shape[1] // 8)
    columns = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    columns[:anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for i in range(8):
        tables[:, 1 << i:2 << i] = tables[:, :1 << i] + columns[i::8, None]
    return tables


def look_up_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of shape (candidates, anchors), from subset sums and bit planes."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for b in reversed(range(planes.shape[1])):
        plane = np.zeros_like(total)
        for group, table in enumerate(tables):
            plane += table[planes[:, b, group]]
        # The highest bit of a two's complement counts negative.
        total = -plane if b == planes.shape[1] - 1 else 2 * total + plane
    return total


def _block_products(anchors: np.ndarray, planes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For some anchors at a time, their products with all candidates: shape (anchors, candidates)."""
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << planes.shape[1]
    anchors = anchors.astype(np.int32 if largest < 2 ** 31 else np.int64)
    for begin in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = slice(begin, begin + ANCHORS_AT_ONCE)
        tables = subset_sums(anchors[part])
        found = [look_up_products(tables, planes[i:i + CANDIDATES_AT_ONCE]) for i in range(0, len(planes), CANDIDATES_AT_ONCE)]
        yield part, np.ascontiguousarray(np.concatenate(found).T, np.int64)


def _best(products: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor row, candidate column and product of each anchor's ``k`` best allowed candidates; ties go to the first."""
    n = products.shape[1]
    keys = np.where(allowed, products * n + np.arange(n)[::-1], NONE)
    keys = np.partition(keys, n - min(k, n), axis=1)[:, n - min(k, n):]
    row, at = np.nonzero(keys != NONE)
    keys = keys[row, at]
    return row, n - 1 - keys % n, keys // n


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90,
                        row_id: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: each positive's hard negatives.

    A negative's score lies between ``low`` and ``high`` percent of the positive's. ``anchors`` and ``rows`` hold
    vectors of whole numbers.
    """
    spark = rows.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        known = F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
        return table.where(known).select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                                         F.col(vector).cast("array<bigint>").alias("vector"))

    rows, anchors = usable(rows), usable(anchors).distinct()
    size = F.max(F.size("vector"))
    n_rows, width, least, most = rows.agg(F.count(F.lit(1)), size, F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    n_anchors, anchor_width = anchors.agg(F.count(F.lit(1)), size).first()
    width = max(width or 0, anchor_width or 0, 1)
    bits = max((most or 0).bit_length(), (~(least or 0)).bit_length() if (least or 0) < 0 else 0) + 1
    anchor_blocks, row_blocks = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_rows // CANDIDATE_BLOCK) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = pack_planes(to_matrix(batch.column("vector"), width), bits).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([r.tobytes() for r in planes], pa.binary())],
                                             ["id", "label", "planes"])

    # Both searches read the packed rows, which are far smaller than the vectors.
    folder = job_dir(spark, "hard_negatives")
    rows.mapInArrow(pack, "id long, label string, planes binary").write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        left = asked.withColumn("a", F.pmod("row", F.lit(anchor_blocks))).withColumn("r", spread(row_blocks))
        right = packed.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(row_blocks))).withColumn("a", spread(anchor_blocks))
        return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(search, schema)

    def opened(left: pa.Table, right: pa.Table) -> tuple:
        right = right.sort_by("id")
        planes = np.frombuffer(b"".join(right.column("planes").to_pylist()), np.uint8).reshape(len(right), bits, -1)
        labels = [t.column("label").to_numpy() for t in (left, right)]
        codes = np.unique(np.concatenate(labels).astype(str), return_inverse=True)[1]
        return to_matrix(left.column("vector"), width), planes, *np.split(codes, [len(left)]), left.column("id").to_numpy(), right.column("id").to_numpy()

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("row", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
        if not len(left) or not len(right):
            return schema.empty_table()
        vectors, planes, own, other, ids, row_ids = opened(left, right)
        rows_of, out = left.column("row").to_numpy(), []
        for part, products in _block_products(vectors, planes):
            at, column, score = _best(products, (own[part, None] == other) & (ids[part, None] != row_ids), n_positives)
            out.append(np.stack([rows_of[part][at], row_ids[column], score]))
        return pa.table(list(np.concatenate(out, axis=1)), schema=schema)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([(c, pa.int64()) for c in ("row", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")])
        if not len(left) or not len(right):
            return schema.empty_table()
        vectors, planes, own, other, ids, row_ids = opened(left, right)
        positive_ids, positive_scores = (to_matrix(left.column(c), n_positives) for c in ("positive_ids", "positive_scores"))
        held = left.column("positive_ids").combine_chunks().value_lengths().to_numpy()
        rows_of, out = left.column("row").to_numpy(), []
        for part, products in _block_products(vectors, planes):
            foreign = (own[part, None] != other) & (ids[part, None] != row_ids)
            for place in range(n_positives):
                limit = positive_scores[part, place, None]
                within = (held[part, None] > place) & (low * limit <= 100 * products) & (100 * products <= high * limit)
                at, column, score = _best(products, foreign & within, n_negatives)
                out.append(np.stack([rows_of[part][at], ids[part][at], np.full(len(at), place), positive_ids[part][at, place],
                                     positive_scores[part][at, place], row_ids[column], score]))
        return pa.table(list(np.concatenate(out, axis=1)), schema=schema)

    asked = anchors.withColumn("row", F.xxhash64("id", "label", "vector"))
    first = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    positives = meet(asked, find_positives, "row long, positive_id long, positive_score long").withColumn("place", F.row_number().over(first))
    best = F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score")))
    positives = positives.where(F.col("place") <= n_positives).groupBy("row").agg(best.alias("best"))
    asked = asked.join(positives, "row").select("row", "id", "label", "vector", F.col("best.positive_id").alias("positive_ids"),
                                                F.col("best.positive_score").alias("positive_scores"))
    found = meet(asked, find_negatives, "row long, anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
