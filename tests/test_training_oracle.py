"""Training-log and evaluation-score queries against their reference SQL."""

import pytest

from sftloom.plans import training as tr
from tests.oracle import assert_same

CASES = [
    (tr.resolve_restarted_log, tr.RESOLVED_LOG_SQL),
    (tr.training_run_report, tr.RUN_REPORT_SQL),
    (tr.overfit_report, tr.OVERFIT_REPORT_SQL),
    (tr.interval_metrics, tr.INTERVAL_METRICS_SQL),
    (tr.lr_schedule_check, tr.LR_SCHEDULE_SQL),
    (tr.best_eval_checkpoint, tr.BEST_EVAL_SQL),
    (tr.run_leaderboard, tr.RUN_LEADERBOARD_SQL),
    (tr.missing_log_steps, tr.MISSING_LOG_STEPS_SQL),
    (tr.run_config_check, tr.RUN_CONFIG_CHECK_SQL),
    (tr.throughput_by_config, tr.THROUGHPUT_BY_CONFIG_SQL),
    (tr.epoch_coverage, tr.EPOCH_COVERAGE_SQL),
    (tr.smoothed_loss_curve, tr.SMOOTHED_LOSS_SQL),
    (tr.eval_token_loss, tr.EVAL_TOKEN_LOSS_SQL),
    (tr.eval_token_accuracy, tr.EVAL_TOKEN_ACCURACY_SQL),
    (tr.per_example_eval_loss, tr.PER_EXAMPLE_LOSS_SQL),
    (tr.hardest_eval_examples, tr.HARDEST_EXAMPLES_SQL),
    (tr.loss_by_length_bucket, tr.LOSS_BY_LENGTH_SQL),
    (tr.eval_score_validation, tr.SCORE_VALIDATION_SQL),
    (tr.eval_loss_reconciliation, tr.EVAL_LOSS_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), tables, sql)
