"""Small made-up rows whose right answers are worked out by hand."""

import os

import pytest

from sftloom.operators import records, training_log
from sftloom.sources.json_arrays import read_json_array

LOG = "run_id long, step long, ts timestamp, kind string, epoch double, loss double, learning_rate double, grad_norm double, mean_token_accuracy double, eval_loss double"


def _log(spark, losses):
    rows = [(1, i + 1, None, "train", None, x, None, None, None, None) for i, x in enumerate(losses)]
    return spark.createDataFrame(rows, LOG)


def test_smoothing_never_forgets_an_infinite_or_huge_loss(spark):
    endless = training_log.smoothed_loss_curve(_log(spark, [1.0, 1.0, float("inf"), *[1.0] * 300])).collect()
    assert all(r.smoothed == (1.0 if r.step < 3 else float("inf")) for r in endless)
    last = 1.0
    for loss in (losses := [1.0, 1.0, 1e25, *[1.0] * 200])[1:]:
        last = 0.6 * last + 0.4 * loss
    got = {r.step: r.smoothed for r in training_log.smoothed_loss_curve(_log(spark, losses)).collect()}
    assert got[len(losses)] == pytest.approx(last, rel=1e-12)


@pytest.mark.parametrize("losses, mean", [([1e-19] * 50, 1e-19), ([1.0] * 49 + [float("inf")], float("inf")), ([1e25] + [0.0] * 49, 2e23),
                                          ([1e16, 1.0, -1e16] + [0.0] * 47, 0.02)])
def test_interval_mean_counts_every_value(spark, losses, mean):
    row = training_log.interval_metrics(_log(spark, losses)).first()
    assert row.n_entries == 50 and row.mean_loss == pytest.approx(mean, rel=1e-12)


# Deliberately malformed files.
@pytest.mark.parametrize("text", [" ", "null", "5", '{"Question": "q"}', '[{"Question": "q"}', '[{"Question": "q"}] [{"Question": "r"}]', '[{"Question": "q"}] x',
                                  '["{\\"Question\\": 1}"]', "[7]", "[null]", '[{"Question": "q"}]} []'])
@pytest.mark.parametrize("raw", [False, True])
def test_a_file_that_is_not_one_array_of_objects_fails(spark, scratch, text, raw):
    path = os.path.join(scratch, "bad.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    with pytest.raises(Exception):
        read_json_array(spark, path, raw=raw).collect()


def test_key_check_without_any_key(spark):
    rows = records.check_record_keys(spark.createDataFrame([([],), ([],), (None,)], "record_keys array<string>")).collect()
    assert {tuple(r) for r in rows} == {("Question", True, 0, 3, 3), ("Response", True, 0, 3, 3)}


def test_keys_that_differ_only_in_case(spark):
    df = spark.createDataFrame([(1, '{"question": "a", "Question": "b"}')], "record_id long, record_json string")
    assert tuple(records.select_qa(df, "question", "Question").first()) == (1, "a", "b")


def test_white_space_before_a_line_separator_is_not_at_the_edge(spark):
    df = spark.createDataFrame([("x\t\u0085",), ("  ",), ("x ",)], "question string")
    row = records.record_field_profile(df, ["question"]).first()
    assert (row.n_blank, row.n_edge_space) == (0, 2)


def test_an_object_with_a_repeated_key_is_reported(spark):
    df = spark.createDataFrame([(1, '{"Question": {"a": 1, "a": 2}}'), (2, '{"Question": "{x"}')], "record_id long, record_json string")
    assert [tuple(r) for r in records.nonstring_values(df).collect()] == [(1, "Question", "object")]
