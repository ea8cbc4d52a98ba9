"""Jobs on top of the prepared dataset, against their reference SQL and plain computations."""

import json
import os
import random

import pytest

from sftloom.operators.answer_scores import longest_common_subsequence, rouge
from sftloom.plans import datasets, prepare, training
from tests.oracle import assert_same

CASES = [
    (datasets.eval_generation_pairs, datasets.EVAL_GENERATION_PAIRS_SQL),
    (datasets.build_token_datasets, datasets.TOKEN_DATASETS_SQL),
    (datasets.extend_prepared_dataset, datasets.EXTENDED_DATASET_SQL),
    (training.hyperparameter_effects, training.HYPERPARAMETER_EFFECTS_SQL),
    (training.eval_loss_by_source_file, training.EVAL_LOSS_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), tables, sql)


def test_common_subsequence_equals_the_usual_table():
    rng = random.Random(1)
    for _ in range(100):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for j, y in enumerate(b):
                row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
        assert longest_common_subsequence(a, b) == row[-1]


def test_rouge_of_small_answers(spark):
    # Made-up answers with scores worked out by hand.
    rows = [("The cat, sat!", "the CAT sat"), ("a b c d", "b a d"), ("", "x"), ("é", "?"), ("x x", "x")]
    got = [tuple(r.s) for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(rouge("a", "b").alias("s")).collect()]
    assert got == [(3, 3, 1.0, 1.0, 1.0), (4, 3, pytest.approx(6 / 7), 0.0, pytest.approx(4 / 7)), (0, 1, 0.0, 0.0, 0.0),
                   (0, 0, 0.0, 0.0, 0.0), (2, 1, pytest.approx(2 / 3), 0.0, pytest.approx(2 / 3))]


def test_answer_scores_cover_every_answered_prompt(spark, sf001, scratch):
    scores = datasets.score_eval_answers(spark, sf001, scratch).collect()
    tuned = {r.record_id for r in scores if r.model_tag == "sft-adapter-a"}
    assert tuned == {r.record_id for r in datasets.eval_generation_pairs(spark, sf001).where("answer is not null").collect()}
    assert all(r.rouge_l <= r.rouge1 + 1e-12 for r in scores)
    assert spark.read.parquet(f"{scratch}/means").count() == len({r.model_tag for r in scores})


def test_keys_of_source_files(spark, scratch, caplog):
    # Made-up source files, one of which names its question differently.
    files = {"a.json": '[{"Response": null, "Question": 1, "Response": 2}, {"question": "q"}]', "b.json": '[{}, {"Question": "q", "Response": "r"}]'}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    report = prepare.check_source_file_keys(spark, [os.path.join(scratch, n) for n in files])
    assert json.loads(json.dumps(sorted(tuple(r) for r in report.collect()))) == [["a.json", 2, ["Response", "Question"], 1, 1], ["b.json", 2, [], 1, 1]]
    assert "b.json" in caplog.text and "a.json" not in caplog.text
