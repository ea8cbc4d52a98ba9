"""Splits without ranks, preparation from JSON files and the intake quarantine."""

import json
import logging
import os

import pytest
from pyspark.sql import functions as F

from sftloom.operators import ordering
from sftloom.plans import prepare, tokens
from sftloom.streaming import jobs


@pytest.mark.parametrize("n, test_size, digits", [(2, 0.1, 3), (1000, 0.1, 1), (1000, 0.37, 2), (5000, 0.5, 3), (10, 0.0, 3)])
def test_cut_off_gives_the_split_of_the_ranks(spark, n, test_size, digits):
    ids = spark.range(n).withColumnRenamed("id", "record_id")
    ranked = {tuple(r) for r in ordering.train_eval_split(ids, ["record_id"], test_size).select("record_id", "split").collect()}
    assert {tuple(r) for r in ordering.assign_split(ids, ["record_id"], test_size, digits=digits).collect()} == ranked


@pytest.mark.parametrize("n", [0, 1])
def test_cut_off_needs_a_row_to_train_on(spark, n):
    with pytest.raises(ValueError, match="train split would be empty"):
        ordering.assign_split(spark.range(n), ["id"])


def test_json_files_to_both_datasets_with_chosen_keys(spark, scratch, caplog):
    # Records made up for the test; one lacks its answer, one has a null question.
    files = {"a.json": [{"ask": f"q{i}", "reply": f"r{i}", "Question": "other"} for i in range(18)],
             "b.json": [{"ask": "no reply"}, {"ask": None, "reply": "no question"}]}
    for name, records in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            json.dump(records, f)
    with caplog.at_level(logging.WARNING):
        got = prepare.prepare_source_files(spark, [f"{scratch}/{n}" for n in files], f"{scratch}/out", "ask", "reply").collect()
    assert {(r.src_file, r.idx, r.text) for r in got} == {("a.json", i, f"<s>[INST] q{i} [/INST] r{i} </s>") for i in range(18)}
    split = spark.read.parquet(f"{scratch}/out/split")
    assert split.where("split = 'eval'").count() == 2 and split.count() == 20
    for name in ("train", "eval"):
        written = spark.read.schema("text string").json(f"{scratch}/out/{name}.jsonl")
        assert sorted(r.text for r in written.collect()) == sorted(r.text for r in got if r.split == name)
    assert "'reply' is missing from 1 of 20 records" in caplog.text and "'ask'" not in caplog.text


def test_a_later_complete_load_frees_a_quarantined_record(spark, scratch):
    schema = "record_id long, ingested_at timestamp, record_json string, question string, response string"

    def load(number, rows):
        spark.createDataFrame(rows, schema.replace("timestamp", "string")).withColumn(
            "ingested_at", F.col("ingested_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.record_intake(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out").run()
        return {(r.record_id, r.status) for r in jobs.quarantined_records(spark, f"{scratch}/out").collect()}

    assert load(0, [(1, "2024-01-01", "a", "q", None), (2, "2024-01-01", "b", None, None)]) == {(1, "missing_answer"), (2, "missing_both")}
    assert load(1, [(1, "2024-01-02", "c", "q", "r")]) == {(2, "missing_both")}


def test_ranks_carry_no_token_arrays(spark, sf001):
    for job in (tokens.pad_micro_batches, tokens.build_training_batches, tokens.pack_token_blocks):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        ranks = [line for line in plan.splitlines() if "Window [" in line]
        assert ranks and not any("input_ids" in line for line in ranks)
