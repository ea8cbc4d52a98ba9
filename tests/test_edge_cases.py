"""Edge cases of the record operators, templates, ordering and JSON sources, on small rows built here."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sftloom.functions.templates import format_human_assistant, format_inst, format_prompt
from sftloom.operators import ordering as O
from sftloom.operators import records as R
from sftloom.sources.json_arrays import read_json_array

# Made-up records for the test, including odd values.
RECORDS = [
    {"Question": "q", "Response": "a", "extra": 1},
    {"Question": "q", "Response": "a", "extra": 1},
    {"Question": "q"},
    {"Question": None, "Response": "a"},
    {"question": "q", "Response": "a"},
    {},
    {"Question": "", "Response": ""},
    {"Question": "x [/INST] y", "Response": "é\n😀"},
    {"Question": 7, "Response": True},
]


def _records_df(spark):
    rows = [(i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(RECORDS)]
    df = spark.createDataFrame(rows, "record_id long, record_json string")
    return R.select_qa(df, keep=("record_id",)).withColumnRenamed("answer", "response")


def test_templates_and_completeness(spark):
    df = _records_df(spark)
    out = {r.record_id: r.text for r in R.drop_incomplete(df).select("record_id", format_inst("question", "response").alias("text")).collect()}
    assert out[0] == out[1] == "<s>[INST] q [/INST] a </s>"
    assert out[6] == "<s>[INST]  [/INST]  </s>"
    assert out[7] == "<s>[INST] x [/INST] y [/INST] é\n😀 </s>"
    assert out[8] == "<s>[INST] 7 [/INST] true </s>"
    reasons = {r.record_id: r.reason for r in R.rejected_records(df, keep=("record_id",)).collect()}
    assert reasons == {2: "missing_answer", 3: "missing_question", 4: "missing_question", 5: "missing_both"}


def test_other_templates_are_prefix_and_documented_form(spark):
    df = spark.createDataFrame([("q", "a"), (None, "a")], "q string, a string")
    rows = df.select(format_prompt("q").alias("p"), format_inst("q", "a").alias("t"),
                     format_human_assistant("q", "a").alias("h")).collect()
    assert rows[0].t.startswith(rows[0].p) and rows[0].p == "<s>[INST] q [/INST]"
    assert rows[0].h == "### Human: q\n### Assistant: a"
    assert rows[1].p is None and rows[1].t is None and rows[1].h is None


def test_key_check_counts_null_values_as_present(spark):
    keys = [(i, list(r.keys())) for i, r in enumerate(RECORDS)]
    df = spark.createDataFrame(keys, "record_id long, record_keys array<string>")
    got = {r.key: (r.required, r.n_present, r.n_records, r.n_missing) for r in R.check_record_keys(df).collect()}
    assert got["Question"] == (True, 7, 9, 2)
    assert got["Response"] == (True, 7, 9, 2)
    assert got["question"] == (False, 1, 9, None)


def test_key_check_reports_required_keys_seen_nowhere(spark):
    df = spark.createDataFrame([(1, ["a"])], "record_id long, record_keys array<string>")
    got = {r.key: (r.n_present, r.n_missing) for r in R.check_record_keys(df, ("Question",)).collect()}
    assert got == {"a": (1, None), "Question": (0, 1)}


def test_split_order_for_ids_zero_to_nine(spark):
    df = spark.range(10).withColumnRenamed("id", "record_id")
    out = O.train_eval_split(df, ["record_id"], 0.1, 42).orderBy("shuffle_rank").collect()
    assert [r.record_id for r in out] == [8, 5, 6, 3, 7, 1, 9, 2, 4, 0]
    assert [r.record_id for r in out if r.split == "eval"] == [8]


def test_split_sizes_follow_the_ceiling_rule(spark):
    df = spark.range(24887).withColumnRenamed("id", "record_id")
    counts = {r.split: r["count"] for r in O.train_eval_split(df, ["record_id"]).groupBy("split").count().collect()}
    assert counts == {"train": 22398, "eval": 2489}


@pytest.mark.parametrize("n", [0, 1])
def test_split_fails_when_train_would_be_empty(spark, n):
    with pytest.raises(ValueError):
        O.train_eval_split(spark.range(n).withColumnRenamed("id", "record_id"), ["record_id"])


def test_split_is_independent_of_partitioning(spark):
    base = spark.range(5000).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.shuffle_rank for r in O.train_eval_split(base.repartition(1), ["record_id"]).collect()}
    b = {r.record_id: r.shuffle_rank for r in O.train_eval_split(base.repartition(7), ["record_id"], bucket_digits=2).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_batches_of_ten_rows(spark):
    df = O.shuffle_epochs(spark.range(10).withColumnRenamed("id", "seq_id"), ["seq_id"], 1, 42)
    rows = O.assign_batches(df, 10, 2, 2).collect()
    assert len({r.micro_batch for r in rows}) == 5
    per_step = {}
    for r in rows:
        per_step[r.step] = per_step.get(r.step, 0) + 1
    assert per_step == {1: 4, 2: 4, 3: 2}


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_array_reader(spark, scratch):
    good = os.path.join(scratch, "good.json")
    # Made-up records for the test: a wrong-case key, non-string values and an empty element.
    _write(good, '[{"Question": "q", "Response": "a"}, {"question": "x", "Answer": "y"}, '
                 '{"Question": 7, "Response": [1, "b"]}, {}]')
    rows = read_json_array(spark, good).orderBy("idx").collect()
    assert [(r.src_file, r.idx) for r in rows] == [("good.json", i) for i in range(4)]
    assert (rows[0].question, rows[0].response) == ("q", "a")
    assert (rows[1].question, rows[1].response) == (None, None)
    assert rows[2].question == "7" and json.loads(rows[2].response) == [1, "b"]
    empty = os.path.join(scratch, "empty.json")
    _write(empty, "[]")
    assert read_json_array(spark, empty).count() == 0


@pytest.mark.parametrize("text", ['[{"Question": "q"}, {"Quest', '[{"Question": "q"}, 5]'])
def test_json_array_reader_fails_on_bad_files(spark, scratch, text):
    bad = os.path.join(scratch, "bad.json")
    _write(bad, text)
    with pytest.raises(Exception):
        read_json_array(spark, bad).collect()


def test_json_array_reader_fails_on_missing_file(spark, scratch):
    with pytest.raises(AnalysisException):
        read_json_array(spark, os.path.join(scratch, "missing.json")).collect()


def test_field_profile_counts(spark):
    # Made-up values for the test: blank, edge-space, empty and null.
    df = spark.createDataFrame([(" \t",), (" a",), ("",), (None,), ("b",)], "question string")
    r = R.record_field_profile(df, ["question"]).collect()[0]
    assert (r.n_rows, r.n_null, r.n_empty, r.n_blank, r.n_edge_space, r.max_chars, r.total_chars) == (5, 1, 1, 1, 1, 2, 5)
    assert df.select(F.lit(1)).count() == 5


def test_repeated_keys_take_their_last_value(spark):
    # Made-up record for the test: keys repeated inside one object.
    df = spark.createDataFrame([(1, '{"Question": "a", "Question": 5, "Response": "r", "question": "c"}')],
                               "record_id long, record_json string")
    r = R.select_qa(df).first()
    assert (r.question, r.answer) == ("5", "r")
    assert [(x.key, x.json_type) for x in R.nonstring_values(df).collect()] == [("Question", "number")]


def test_keys_with_spaces_and_case(spark):
    df = spark.createDataFrame([(1, '{"my key": "v", "Key": 1, "key": [2]}')], "record_id long, record_json string")
    r = R.select_qa(df, "my key", "key").first()
    assert r.question == "v" and r.answer == "[2]"


def test_a_record_loaded_very_often_keeps_its_latest_version(spark):
    from sftloom.operators.latest import current_records

    # Made-up loads for the test: one record holds a third of all rows.
    hot = spark.range(30000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 ELSE id END AS record_id",
        "timestamp_seconds(1767225600 + id) AS ingested_at",
        "concat('{\"Question\": \"q', id, '\"}') AS record_json",
        "concat('q', id) AS question")
    cur = current_records(hot, with_load_stats=True)
    row = cur.where("record_id = -1").first()
    assert row.question == "q29997" and row.n_loads == 10000
    assert cur.count() == 20001
