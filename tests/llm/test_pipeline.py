"""The pipeline's stages in order, on documents with odd rows and columns that share names with the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["key", "kept", "_a", "_lines", "n_bytes", "log_weight", "_near_t", "others", "doc.id", "id"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeost") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_all_columns(spark, tables, scratch, empty):
    # Made-up documents: good prose, junk, a repeated row, copies, nulls and an empty text.
    texts = [prose(i, 120) if i % 2 else "$$ !! 7 " * 30 for i in range(40)]
    rows = [*enumerate(texts), (1, texts[1]), (50, texts[3]), (51, None), (52, ""), (None, texts[5])]
    docs = spark.createDataFrame([] if empty else rows, "doc_id long, text string").withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)))
    for i, name in enumerate(CLASHES):
        docs = docs.withColumn(name, F.concat(F.lit(f"{i} "), F.coalesce("doc_id", F.lit(-1))))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        found = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns, name
            docs = found
            for row in docs.collect():
                assert [row[c] for c in CLASHES] == [f"{i} {-1 if row.doc_id is None else row.doc_id}" for i in range(len(CLASHES))]
                assert row.n_chars == (None if row.text is None else len(row.text))
    ids = [r.doc_id for r in docs.collect()]
    assert len(ids) == len(set(ids)) and (empty or {1, 7, 9} <= set(ids)) and 50 not in ids
    assert (found.count() > 0) != empty
