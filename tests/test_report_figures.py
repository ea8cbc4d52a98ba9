"""The figures of the published training report, reproduced from its log and settings."""

import datetime as dt

import pytest

from sftloom.operators import training_log as tl


def test_epoch_coverage_of_the_reported_run(spark):
    runs = spark.createDataFrame([(1, 22398, 2, 4, 200, None)],
                                 "run_id long, n_train long, batch_size int, grad_accum int, max_steps int, num_epochs double")
    r = tl.epoch_coverage(runs).first()
    assert r.effective_batch == 8 and r.steps_per_epoch == 2799.75 and r.epochs == pytest.approx(0.0714, abs=1e-4)


def _reported_log(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for step, loss, acc, ev in [(10, 1.6847, 0.6214, None), (50, None, None, 1.3695), (100, 1.3590, 0.6701, 1.3269),
                                (150, None, None, 1.3149), (200, 1.2933, 0.6803, 1.3099)]:
        ts = t0 + dt.timedelta(seconds=step)
        if loss is not None:
            rows.append((1, step, ts, "train", loss, acc, 0.6, None))
        if ev is not None:
            rows.append((1, step, ts, "eval", None, None, None, ev))
    return spark.createDataFrame(rows, "run_id long, step long, ts timestamp, kind string, loss double, "
                                       "mean_token_accuracy double, grad_norm double, eval_loss double")


def test_no_overfitting_and_only_steps_100_and_200_compare(spark):
    rows = tl.overfit_report(_reported_log(spark)).orderBy("step").collect()
    assert [r.step for r in rows] == [100, 200] and not any(r.overfit for r in rows)


def test_first_and_last_loss_of_the_reported_run(spark):
    runs = spark.createDataFrame([(1, 2, 4, 0.3)], "run_id long, batch_size int, grad_accum int, max_grad_norm double")
    r = tl.run_report(_reported_log(spark), runs).first()
    assert (r.first_loss, r.last_loss) == (1.6847, 1.2933)
    assert r.clip_share == 1.0 and r.samples_per_sec == pytest.approx(r.steps_per_sec * 8)
