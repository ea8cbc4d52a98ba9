"""Exact search for the vectors with the largest inner products.

Queries and vectors meet in blocks of bounded size. Within a block the vectors come in order of descending
length. A rotation from the data's singular vectors gathers most of every vector's length in its first
coordinates, so a product's first few terms plus the Cauchy-Schwarz bound on the rest (the product of the two
remaining lengths) rule most vectors out; only those whose bound reaches a query's k-th best score so far are
multiplied in full, in whole numbers. The best of every block are then merged.

Defined results for unusual rows: vectors that are null or hold a null take no part; shorter vectors count as
if filled up with zeros; rows that share the query's id are left out of its results; repeated query rows are
answered once, and repeated vectors are results each; ties go to the smaller id; with fewer than ``k`` other
vectors, all are returned. Scores are exact while they fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sftloom.sources.tables import read_table

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
CHUNK = 512
HEAD = 24


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width), np.int64)
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, by descending singular value, from summed products of coordinates."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    rows = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    gram = np.zeros(width * width)
    gram[rows["at"].to_numpy(int)] = rows["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of the ``k`` best vectors of one block for every query."""
    order = np.argsort(-np.square(vectors.astype(float)).sum(axis=1), kind="stable")
    vectors, ids = vectors[order], ids[order]
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    rest_q, rest_v = (np.sqrt(np.square(x[:, HEAD:]).sum(axis=1)) for x in (turned_q, turned_v))
    length_q, length_v = (np.sqrt(np.square(x).sum(axis=1)) for x in (turned_q, turned_v))
    small = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2 ** 52
    least = np.full(len(queries), -np.inf)
    best_q, best_id, best_score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for begin in range(0, len(vectors), CHUNK):
        part = slice(begin, begin + CHUNK)
        slack = 1e-9 * length_q * length_v[begin] + 1e-6  # for rounding in the rotated products
        alive = np.flatnonzero(length_q * length_v[begin] + slack >= least)
        if not len(alive):
            break
        bound = turned_q[alive, :HEAD] @ turned_v[part, :HEAD].T + rest_q[alive, None] * rest_v[part] + slack[alive, None]
        row, column = np.nonzero(bound >= least[alive, None])
        if len(row) * 4 > bound.size and small:
            scores = (queries[alive].astype(float) @ vectors[part].astype(float).T)[row, column].astype(np.int64)
        else:
            scores = np.einsum("ij,ij->i", queries[alive[row]], vectors[begin + column])
        row, found = alive[row], ids[begin + column]
        good = (scores >= least[row]) & (found != query_ids[row])
        best_q, best_id = np.append(best_q, row[good]), np.append(best_id, found[good])
        best_score = np.append(best_score, scores[good])
        order = np.lexsort((best_id, -best_score, best_q))
        best_q, best_id, best_score = best_q[order], best_id[order], best_score[order]
        rank = np.arange(len(best_q)) - np.searchsorted(best_q, best_q)
        last = rank == k - 1
        least[best_q[last]] = best_score[last]
        best_q, best_id, best_score = best_q[rank < k], best_id[rank < k], best_score[rank < k]
    return best_q, best_id, best_score


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products. Vectors are arrays of whole numbers."""
    whole = F.col(vector).isNotNull() & F.col(vec_id).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    vectors = vectors.where(whole).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    queries = queries.where(whole).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<bigint>").alias("vector")).distinct()
    n_vectors, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_queries = queries.count()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rotation = _rotation(vectors, width)
    query_blocks, vector_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_vectors // VECTOR_BLOCK) or 1

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        q_ids, ids = (t.column("id").to_numpy() for t in (left, right))
        if not len(q_ids) or not len(ids):
            return schema.empty_table()
        row, found, score = best_products(_matrix(left.column("vector"), width), q_ids, _matrix(right.column("vector"), width), ids, rotation, k)
        return pa.table([left.column("row").to_numpy()[row], q_ids[row], found, score], schema=schema)

    schema = pa.schema([("row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    
    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = queries.withColumn("row", F.xxhash64("id", "vector")).withColumn("q", F.pmod("row", F.lit(query_blocks))).withColumn("v", spread(vector_blocks))
    held = vectors.withColumn("v", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(vector_blocks))).withColumn("q", spread(query_blocks))
    found = asked.groupBy("q", "v").cogroup(held.groupBy("q", "v")).applyInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five embeddings most like each of every 50th one, by the inner product of components scaled to whole numbers.

    Embeddings with null or non-finite components take no part.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors.where(F.col("vec_id") % every == 0), vectors)
