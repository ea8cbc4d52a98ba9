"""Cleans and packs a corpus: quality filter, boilerplate lines, near copies, repeated passages, packing.

``STAGES`` lists each stage's name and its function of ``(spark, docs, tables_dir)``. A stage takes all
documents that the one before kept, with the columns of the ``documents`` table, and returns what it keeps;
the last returns packed token sequences. ``run`` writes every stage's result as Parquet in the cluster's shared
folder and reads it again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import line_templates, near_duplicates, packing, quality, repeated_text
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table


def _apply(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``change`` to ``doc_id, text`` of the documents; all columns come back, with ``n_chars`` true to the text.

    The other columns travel in one that is named ``others``, so none of their names can clash with an operator's own.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    out = change(docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("others")))
    columns = {c: F.col(f"others.c{i}") for i, c in enumerate(others)} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(columns[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    def kept(rows: DataFrame) -> DataFrame:
        model = quality.train_quality(rows, read_table(spark, tables_dir, "labels"))
        return quality.resample(rows, model, keep=tuple(rows.columns)).where("kept")

    return _apply(docs, kept)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that recur in unrelated ones."""
    return _apply(docs, line_templates.drop_recurring_lines)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _apply(docs, lambda rows: near_duplicates.drop_near_copies(rows, percent=80))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; of a passage that stands more than once, one occurrence stays."""
    return _apply(docs, lambda rows: repeated_text.drop_repeats(rows, keep_first=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids, as pieces of documents with their places."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate lines", drop_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
