"""Side outputs of the jobs: quarantine and clean tables, empty datasets and publishing failures."""

import os

from pyspark.sql import functions as F

from sftloom.plans import inference, prepare, records, training
from sftloom.sources.json_files import publish_splits, read_jsonl_splits, write_jsonl_splits
from sftloom.sources.tables import read_table


def test_score_validation_splits_rows_into_quarantine_and_clean(spark, odd, scratch):
    failing = training.eval_score_validation(spark, odd, out_dir=scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    total = read_table(spark, odd, "eval_scores").count()
    assert failing.count() + clean.count() == total
    assert spark.read.parquet(f"{scratch}/quarantine").count() == failing.count()


def test_orphans_are_quarantined_apart_from_matched_rows(spark, odd, scratch):
    summary = inference.orphan_generations(spark, odd, out_dir=scratch)
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    matched = spark.read.parquet(f"{scratch}/matched")
    assert quarantined.count() + matched.count() == read_table(spark, odd, "generations").count()
    assert (summary.agg(F.sum("n_rows")).first()[0] or 0) == quarantined.count()
    known = {r.request_id for r in read_table(spark, odd, "prompts").select("request_id").collect()}
    assert not {r.request_id for r in quarantined.select("request_id").collect()} & known


def test_rejected_records_are_written_to_quarantine(spark, odd, scratch):
    rejected = records.rejected_records(spark, odd, quarantine_dir=f"{scratch}/q")
    kept = prepare.prepare_sft_dataset(spark, odd, out_dir=f"{scratch}/p")
    ids_r = {r.record_id for r in rejected.collect()}
    ids_k = {r.record_id for r in kept.collect()}
    n_current = read_table(spark, odd, "qa_records").select("record_id").distinct().count()
    assert not ids_r & ids_k and len(ids_r | ids_k) == n_current


def test_prepared_datasets_hold_the_examples(spark, sf001, scratch):
    result = prepare.run_preparation(spark, sf001, f"{scratch}/p")
    loaded = read_jsonl_splits(spark, result["paths"])
    want = sorted((r.split, r.text) for r in result["prepared"].collect())
    assert sorted((r.split, r.text) for r in loaded.collect()) == want
    lines = [open(os.path.join(d, f), encoding="utf-8").read() for d in result["paths"].values()
             for f in os.listdir(d) if f.startswith("part-")]
    assert sum(x.count("\n") for x in lines) == len(want)


def test_an_empty_split_is_written_and_read_back_empty(spark, scratch):
    df = spark.createDataFrame([("train", "a"), ("train", "b")], "split string, text string")
    paths = write_jsonl_splits(df, scratch)
    counts = {r.split: r["count"] for r in read_jsonl_splits(spark, paths).groupBy("split").count().collect()}
    assert counts == {"train": 2}
    assert os.path.isdir(paths["eval"])


def test_publishing_goes_on_after_a_failing_split(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([('{"text":"x"}',)], "value string").write.text(src)
    status = {r.split: r for r in publish_splits(spark, {"eval": (f"{scratch}/missing", f"{scratch}/d1"),
                                                          "train": (src, f"{scratch}/d2")}).collect()}
    assert status["eval"].ok is False and status["eval"].error
    assert status["train"].ok is True and status["train"].n_rows == 1 and status["train"].error is None


def test_an_empty_split_is_published_empty(spark, scratch):
    paths = write_jsonl_splits(spark.createDataFrame([("train", "a"), ("train", "a")], "split string, text string"), f"{scratch}/src")
    status = {r.split: tuple(r)[2:] for r in publish_splits(spark, {s: (p, f"{scratch}/dest/{s}") for s, p in paths.items()}).collect()}
    assert status == {"train": (True, 2, None), "eval": (True, 0, None)}


def test_a_malformed_line_fails_the_reload(spark, scratch):
    import pytest

    good = f"{scratch}/train.jsonl"
    # Made-up lines for the test; the second one is cut off.
    spark.createDataFrame([('{"text": "a"}',), ('{"text": "b',)], "value string").coalesce(1).write.text(good)
    with pytest.raises(Exception):
        read_jsonl_splits(spark, {"train": good}).collect()
