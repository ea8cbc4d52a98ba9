"""Jobs over training logs, run configurations and evaluation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.operators import eval_metrics as em
from sftloom.operators import training_log as tl
from sftloom.operators.latest import current_records
from sftloom.operators.loss_curves import fit_loss_curves, loss_at
from sftloom.plans.sql_common import CURRENT_RECORDS_CTE
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def resolve_restarted_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One entry per run, step and kind, the latest write winning; written as a table and read back."""
    resolved = tl.resolve_log(_t(spark, tables_dir, "train_log"), with_count=True)
    cols = ["run_id", "step", "kind", "ts", "epoch", "loss", "learning_rate", "grad_norm", "mean_token_accuracy",
            "eval_loss", "n_entries"]
    path = out_dir or f"{job_dir(spark, 'resolve_restarted_log')}/resolved_log"
    resolved.select(*cols).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: first and last loss, throughput, gradient-norm range and clipping share."""
    return tl.run_report(_t(spark, tables_dir, "train_log"), _t(spark, tables_dir, "runs"))


def overfit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each eval point, the change in train and eval loss and an overfitting flag."""
    return tl.overfit_report(_t(spark, tables_dir, "train_log"))


def interval_metrics(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Mean loss and last gradient norm per complete interval of ``k`` steps."""
    return tl.interval_metrics(_t(spark, tables_dir, "train_log"), k)


def lr_schedule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged learning rates against the configured warm-up and decay schedule."""
    return tl.lr_schedule_check(_t(spark, tables_dir, "train_log"), _t(spark, tables_dir, "runs"))


def best_eval_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the step with the lowest eval loss next to the last evaluation."""
    return tl.best_eval_checkpoint(_t(spark, tables_dir, "train_log"))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked within their dataset tag by last eval loss."""
    best = tl.best_eval_checkpoint(_t(spark, tables_dir, "train_log"))
    return tl.run_leaderboard(best, _t(spark, tables_dir, "runs"))


def hyperparameter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final eval loss by learning rate, effective batch, step limit and epochs, to choose the next runs' settings."""
    return tl.hyperparameter_effects(tl.best_eval_checkpoint(_t(spark, tables_dir, "train_log")), _t(spark, tables_dir, "runs"))


def forecast_training_loss(spark: SparkSession, tables_dir: str, min_points: int = 4) -> DataFrame:
    """Each run's fitted loss curve and the training loss it promises after one full epoch, to choose runs worth training further."""
    runs = read_table(spark, tables_dir, "runs").select("run_id", "n_train", "batch_size", "grad_accum")
    log = resolve_restarted_log(spark, tables_dir).where((F.col("kind") == "train") & (F.col("step") > 0))
    finite = F.col("loss").isNotNull() & ~F.isnan("loss") & (F.abs("loss") != float("inf"))
    points = log.where(finite).select("run_id", "step", "loss").join(runs.select("run_id"), "run_id", "left_semi")
    curves = fit_loss_curves(points).where(F.col("n_points") >= min_points).join(runs, "run_id")
    positive = (F.col("n_train") > 0) & (F.col("batch_size") > 0) & (F.col("grad_accum") > 0)
    epoch = F.when(positive, F.col("n_train") / (F.col("batch_size").cast("double") * F.col("grad_accum")))
    curves = curves.withColumn("epoch_steps", epoch).withColumn("forecast_loss", loss_at(F.col("epoch_steps")))
    return curves.select("run_id", "n_points", "last_step", "floor", "scale", "decay", "rmse", "epoch_steps", "forecast_loss",
                         (loss_at(F.col("last_step")) - F.col("forecast_loss")).alias("gain"))


def missing_log_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logging and evaluation steps a run should have logged but did not."""
    return tl.missing_log_steps(_t(spark, tables_dir, "train_log"), _t(spark, tables_dir, "runs"))


def run_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration problems per run, one row per failed check."""
    return tl.run_config_check(_t(spark, tables_dir, "runs"), _t(spark, tables_dir, "train_log"))


def smoothed_loss_curve(spark: SparkSession, tables_dir: str, weight: float = 0.6) -> DataFrame:
    """Each run's train loss smoothed by an exponential moving average."""
    return tl.smoothed_loss_curve(_t(spark, tables_dir, "train_log"), weight)


def throughput_by_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and best throughput per model and batching configuration."""
    runs = _t(spark, tables_dir, "runs")
    return tl.throughput_by_config(tl.run_report(_t(spark, tables_dir, "train_log"), runs), runs)


def epoch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective batch, steps per epoch and the epochs each run's step budget covers."""
    return tl.epoch_coverage(_t(spark, tables_dir, "runs"))


def eval_token_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-weighted loss of each evaluation pass from per-example scores."""
    return em.eval_token_loss(_t(spark, tables_dir, "eval_scores"))


def eval_token_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token accuracy of each evaluation pass from per-example scores."""
    return em.eval_token_accuracy(_t(spark, tables_dir, "eval_scores"))


def per_example_eval_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per evaluated sequence and pass."""
    return em.per_example_loss(_t(spark, tables_dir, "eval_scores"))


def hardest_eval_examples(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sequences with the highest loss in each pass."""
    return em.hardest_examples(em.per_example_loss(_t(spark, tables_dir, "eval_scores")), k)


def loss_by_length_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pass's loss broken down by sequence length."""
    return em.loss_by_length_bucket(_t(spark, tables_dir, "eval_scores"))


def eval_score_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing score rows with their problem; failing rows go to a quarantine table, passing ones to a clean table."""
    out_dir = out_dir or job_dir(spark, "eval_score_validation")
    classified = em.classify_scores(_t(spark, tables_dir, "eval_scores"), _t(spark, tables_dir, "runs"))
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    classified = spark.read.parquet(f"{out_dir}/classified")
    classified.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    classified.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/quarantine").select("run_id", "step", "seq_id", "problem")


def eval_loss_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged eval loss against the loss recomputed from scores."""
    logged = (tl.eval_entries(_t(spark, tables_dir, "train_log"))
              .select("run_id", "step", tl.value("eval_loss").alias("logged_eval_loss"))
              .where(F.col("logged_eval_loss").isNotNull()))
    return em.loss_reconciliation(logged, em.eval_token_loss(_t(spark, tables_dir, "eval_scores")))


def eval_loss_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per source file of the evaluated examples, to see which files need better data."""
    scores = em.classify_scores(_t(spark, tables_dir, "eval_scores"), _t(spark, tables_dir, "runs")).where("problem is null")
    current = current_records(_t(spark, tables_dir, "qa_records"), columns=["src_file"])
    return em.loss_by_source_file(scores, _t(spark, tables_dir, "token_seqs"), current)


# Reference SQL (DuckDB) for the queries above.
def _resolved(kind: str, prefer: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC,
      CASE WHEN isnan({prefer}) THEN NULL ELSE {prefer} END DESC NULLS LAST, loss DESC NULLS LAST,
      eval_loss DESC NULLS LAST, grad_norm DESC NULLS LAST, learning_rate DESC NULLS LAST,
      mean_token_accuracy DESC NULLS LAST, epoch DESC NULLS LAST) AS rn
    FROM train_log WHERE kind = '{kind}') WHERE rn = 1)"""


def _v(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


RESOLVED_LOG_SQL = """SELECT run_id, step, kind, ts, epoch, loss, learning_rate, grad_norm, mean_token_accuracy, eval_loss,
       n_entries::BIGINT AS n_entries FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, step, kind) AS n_entries,
         row_number() OVER (PARTITION BY run_id, step, kind ORDER BY ts DESC, loss DESC NULLS LAST, eval_loss DESC NULLS LAST,
           grad_norm DESC NULLS LAST, learning_rate DESC NULLS LAST, mean_token_accuracy DESC NULLS LAST,
           epoch DESC NULLS LAST) AS rn
  FROM train_log) WHERE rn = 1"""

RUN_REPORT_SQL = f"""WITH t AS (SELECT t.*, r.batch_size * r.grad_accum AS eff, r.max_grad_norm AS lim
  FROM {_resolved('train', 'loss')} t LEFT JOIN runs r USING (run_id)),
a AS (SELECT run_id, min(step) AS first_step, max(step) AS last_step,
        arg_min({_v('loss')}, CASE WHEN {_v('loss')} IS NOT NULL THEN step END) AS first_loss,
        arg_max({_v('loss')}, CASE WHEN {_v('loss')} IS NOT NULL THEN step END) AS last_loss,
        arg_min(ts, step) AS t0, arg_max(ts, step) AS t1,
        min({_v('grad_norm')}) AS min_grad_norm, max({_v('grad_norm')}) AS max_grad_norm,
        count_if({_v('grad_norm')} > lim) AS n_clip, count({_v('grad_norm')}) AS n_g, max(eff) AS eff, max(lim) AS lim
      FROM t GROUP BY run_id),
b AS (SELECT *, (epoch_us(t1) - epoch_us(t0)) / 1e6 AS secs FROM a)
SELECT run_id, first_step, last_step, first_loss, last_loss,
       CASE WHEN secs <> 0 THEN (last_step - first_step) / secs END AS steps_per_sec,
       CASE WHEN secs <> 0 THEN (last_step - first_step) / secs END * eff AS samples_per_sec,
       min_grad_norm, max_grad_norm,
       CASE WHEN n_g > 0 AND lim IS NOT NULL THEN n_clip / n_g END AS clip_share
FROM b"""

OVERFIT_REPORT_SQL = f"""WITH p AS (
  SELECT t.run_id, t.step, {_v('t.loss')} AS train_loss, {_v('e.eval_loss')} AS eval_loss
  FROM {_resolved('train', 'loss')} t JOIN {_resolved('eval', 'eval_loss')} e USING (run_id, step)
  WHERE {_v('t.loss')} IS NOT NULL AND {_v('e.eval_loss')} IS NOT NULL),
d AS (SELECT *, train_loss - lag(train_loss) OVER w AS d_train, eval_loss - lag(eval_loss) OVER w AS d_eval
      FROM p WINDOW w AS (PARTITION BY run_id ORDER BY step))
SELECT *, coalesce(d_eval > 0 AND d_train < 0, false) AS overfit FROM d"""

INTERVAL_METRICS_SQL = f"""WITH t AS (SELECT * FROM {_resolved('train', 'loss')}),
m AS (SELECT run_id, max(step) AS mx FROM t GROUP BY run_id),
i AS (SELECT run_id, ((step - 1) // 50 + 1) * 50 AS label, step, {_v('loss')} AS l, {_v('grad_norm')} AS g FROM t)
SELECT i.run_id, label::BIGINT AS step, count(*)::BIGINT AS n_entries, avg(l) AS mean_loss,
       arg_max(g, CASE WHEN g IS NOT NULL THEN step END) AS last_grad_norm
FROM i JOIN m USING (run_id) WHERE label <= mx GROUP BY i.run_id, label"""

LR_SCHEDULE_SQL = f"""WITH t AS (SELECT run_id, step, learning_rate FROM {_resolved('train', 'learning_rate')}
                  WHERE learning_rate IS NOT NULL),
j AS (SELECT t.run_id, t.step, t.learning_rate AS logged, r.learning_rate AS R, r.scheduler,
        CASE WHEN r.max_steps > 0 THEN r.max_steps::DOUBLE
             ELSE ceil(r.n_train / (r.batch_size * r.grad_accum)) * r.num_epochs END AS T, r.warmup_ratio
      FROM t JOIN runs r USING (run_id)),
k AS (SELECT *, coalesce(ceil(warmup_ratio * T)::DOUBLE, 0.0) AS W FROM j),
f AS (SELECT *, (step - W) / greatest(1.0, T - W) AS f FROM k),
e AS (SELECT run_id, step, logged, R,
        CASE WHEN step < W THEN R * step / W
             WHEN scheduler = 'cosine' THEN R * 0.5 * (1 + cos(pi() * f))
             WHEN scheduler = 'linear' THEN R * (1 - f) END AS expected FROM f)
SELECT run_id, step, logged, expected, abs(logged - expected) / R AS rel_error FROM e"""

BEST_EVAL_SQL = f"""WITH e AS (SELECT run_id, step, {_v('eval_loss')} AS v FROM {_resolved('eval', 'eval_loss')}
                   WHERE {_v('eval_loss')} IS NOT NULL)
SELECT run_id, count(*)::BIGINT AS n_evals, arg_min(step, (v, step)) AS best_step, min(v) AS best_eval_loss,
       max(step) AS last_step, arg_max(v, step) AS last_eval_loss
FROM e GROUP BY run_id"""

RUN_LEADERBOARD_SQL = f"""WITH b AS ({BEST_EVAL_SQL})
SELECT r.dataset_tag, (row_number() OVER (PARTITION BY r.dataset_tag ORDER BY b.last_eval_loss, b.run_id))::INT AS rank,
       b.run_id, r.base_model, b.last_step, b.last_eval_loss, b.best_eval_loss
FROM b JOIN runs r USING (run_id)"""

MISSING_LOG_STEPS_SQL = """WITH m AS (SELECT run_id, max(step) AS mx FROM train_log WHERE kind = 'train' GROUP BY run_id),
r AS (SELECT runs.run_id, logging_steps, eval_steps, mx FROM runs JOIN m USING (run_id)),
x AS (SELECT run_id, 'train' AS kind, unnest(range(logging_steps, mx + 1, logging_steps)) AS step FROM r
      WHERE logging_steps > 0
      UNION ALL
      SELECT run_id, 'eval', unnest(range(eval_steps, mx + 1, eval_steps)) FROM r WHERE eval_steps > 0)
SELECT run_id, kind, step::BIGINT AS step FROM x
WHERE NOT EXISTS (SELECT 1 FROM train_log l WHERE l.run_id = x.run_id AND l.kind = x.kind AND l.step = x.step)"""

RUN_CONFIG_CHECK_SQL = """WITH s AS (SELECT run_id, count(*) AS n, count_if(kind = 'train') AS nt, count_if(kind = 'eval') AS ne,
                  max(CASE WHEN kind = 'train' THEN step END) AS mt FROM train_log GROUP BY run_id),
j AS (SELECT r.*, coalesce(s.n, 0) AS n, coalesce(s.nt, 0) AS nt, coalesce(s.ne, 0) AS ne, s.mt
      FROM runs r LEFT JOIN s USING (run_id))
SELECT run_id, 'no_step_limit' AS problem FROM j WHERE max_steps <= 0 AND num_epochs IS NULL
UNION ALL SELECT run_id, 'no_log' FROM j WHERE n = 0
UNION ALL SELECT run_id, 'eval_not_run' FROM j WHERE eval_steps IS NOT NULL AND nt > 0 AND ne = 0
UNION ALL SELECT run_id, 'eval_unconfigured' FROM j WHERE eval_steps IS NULL AND ne > 0
UNION ALL SELECT run_id, 'beyond_limit' FROM j WHERE max_steps > 0 AND mt > max_steps"""

THROUGHPUT_BY_CONFIG_SQL = f"""WITH rep AS ({RUN_REPORT_SQL})
SELECT r.base_model, r.batch_size, r.grad_accum, r.max_seq_length, r.packing, count(*)::BIGINT AS n_runs,
       avg(rep.steps_per_sec) AS mean_steps_per_sec, avg(rep.samples_per_sec) AS mean_samples_per_sec,
       max(rep.samples_per_sec) AS max_samples_per_sec
FROM rep JOIN runs r USING (run_id) WHERE rep.steps_per_sec IS NOT NULL
GROUP BY r.base_model, r.batch_size, r.grad_accum, r.max_seq_length, r.packing"""

EPOCH_COVERAGE_SQL = """SELECT run_id, (batch_size * grad_accum)::BIGINT AS effective_batch,
       n_train / (batch_size * grad_accum) AS steps_per_epoch,
       CASE WHEN max_steps > 0 THEN max_steps / (n_train / (batch_size * grad_accum)) ELSE num_epochs END AS epochs
FROM runs"""

# Per-row sums over score arrays, for valid rows only.
_ROW_SCORES = """(SELECT run_id, step, seq_id, len(label_ids) AS width,
    len(list_filter(label_ids, lambda x: x <> -100)) AS nt,
    coalesce(list_sum(list_transform(range(len(label_ids)),
      lambda i: CASE WHEN label_ids[i + 1] <> -100 THEN logprobs[i + 1] ELSE 0.0 END)), 0.0) AS s,
    len(list_filter(range(len(label_ids)), lambda i: label_ids[i + 1] <> -100 AND label_ids[i + 1] = pred_ids[i + 1])) AS nc,
    len(list_filter(range(len(label_ids)), lambda i: label_ids[i + 1] <> -100 AND (logprobs[i + 1] > 0 OR isnan(logprobs[i + 1])))) AS n_bad
  FROM eval_scores
  WHERE label_ids IS NOT NULL AND pred_ids IS NOT NULL AND logprobs IS NOT NULL
    AND len(label_ids) = len(pred_ids) AND len(label_ids) = len(logprobs))"""

EVAL_TOKEN_LOSS_SQL = f"""SELECT run_id, step, sum(nt)::BIGINT AS n_tokens, CASE WHEN sum(nt) > 0 THEN -sum(s) / sum(nt) END AS loss
FROM {_ROW_SCORES} GROUP BY run_id, step"""

EVAL_TOKEN_ACCURACY_SQL = f"""SELECT run_id, step, sum(nt)::BIGINT AS n_tokens, sum(nc)::BIGINT AS n_correct,
       CASE WHEN sum(nt) > 0 THEN sum(nc) / sum(nt) END AS accuracy
FROM {_ROW_SCORES} GROUP BY run_id, step"""

PER_EXAMPLE_LOSS_SQL = f"""SELECT run_id, step, seq_id, count(*)::BIGINT AS n_rows, sum(nt)::BIGINT AS n_tokens,
       CASE WHEN sum(nt) > 0 THEN -sum(s) / sum(nt) END AS loss, CASE WHEN sum(nt) > 0 THEN sum(nc) / sum(nt) END AS accuracy
FROM {_ROW_SCORES} GROUP BY run_id, step, seq_id"""

HARDEST_EXAMPLES_SQL = f"""SELECT run_id, step, rank::INT AS rank, seq_id, loss, n_tokens FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY loss DESC, seq_id) AS rank
  FROM ({PER_EXAMPLE_LOSS_SQL}) WHERE loss IS NOT NULL AND NOT isnan(loss)) WHERE rank <= 10"""

LOSS_BY_LENGTH_SQL = f"""SELECT run_id, step, (width // 128)::INT AS bucket, count(*)::BIGINT AS n_rows, sum(nt)::BIGINT AS n_tokens,
       CASE WHEN sum(nt) > 0 THEN -sum(s) / sum(nt) END AS loss
FROM {_ROW_SCORES} GROUP BY run_id, step, width // 128"""

SCORE_VALIDATION_SQL = """SELECT run_id, step, seq_id, problem FROM (
  SELECT s.run_id, s.step, s.seq_id,
    CASE WHEN s.run_id NOT IN (SELECT run_id FROM runs) THEN 'unknown_run'
         WHEN label_ids IS NULL OR pred_ids IS NULL OR logprobs IS NULL THEN 'null_array'
         WHEN len(label_ids) <> len(pred_ids) OR len(label_ids) <> len(logprobs) THEN 'length_mismatch'
         WHEN len(list_filter(label_ids, lambda x: x <> -100)) = 0 THEN 'no_scored_positions'
         WHEN len(list_filter(range(len(label_ids)), lambda i: label_ids[i + 1] <> -100
              AND (logprobs[i + 1] > 0 OR isnan(logprobs[i + 1])))) > 0 THEN 'bad_logprob' END AS problem
  FROM eval_scores s) WHERE problem IS NOT NULL"""

EVAL_LOSS_RECONCILIATION_SQL = f"""WITH lg AS (SELECT run_id, step, {_v('eval_loss')} AS logged_eval_loss
                    FROM {_resolved('eval', 'eval_loss')} WHERE {_v('eval_loss')} IS NOT NULL),
c AS (SELECT * FROM ({EVAL_TOKEN_LOSS_SQL}) WHERE loss IS NOT NULL AND NOT isnan(loss))
SELECT run_id, step, logged_eval_loss, c.loss AS computed_loss, n_tokens, abs(logged_eval_loss - c.loss) AS abs_diff,
       CASE WHEN c.loss <> 0 THEN abs(logged_eval_loss - c.loss) / c.loss END AS rel_diff
FROM lg JOIN c USING (run_id, step)"""

SMOOTHED_LOSS_SQL = f"""WITH RECURSIVE t AS (
  SELECT run_id, step, {_v('loss')} AS loss, row_number() OVER (PARTITION BY run_id ORDER BY step) AS i
  FROM {_resolved('train', 'loss')} WHERE {_v('loss')} IS NOT NULL),
r AS (SELECT run_id, step, loss, i, loss AS smoothed FROM t WHERE i = 1
      UNION ALL
      SELECT t.run_id, t.step, t.loss, t.i, r.smoothed * 0.6 + t.loss * 0.4 FROM r JOIN t ON t.run_id = r.run_id AND t.i = r.i + 1)
SELECT run_id, step, loss, smoothed FROM r"""

HYPERPARAMETER_EFFECTS_SQL = f"""WITH b AS ({BEST_EVAL_SQL}),
j AS (SELECT r.*, b.last_eval_loss AS v FROM b JOIN runs r ON r.run_id = b.run_id),
s AS (SELECT *, 'learning_rate' AS setting, learning_rate::DOUBLE AS value FROM j
      UNION ALL SELECT *, 'effective_batch', (batch_size * grad_accum)::DOUBLE FROM j
      UNION ALL SELECT *, 'max_steps', max_steps::DOUBLE FROM j
      UNION ALL SELECT *, 'num_epochs', num_epochs::DOUBLE FROM j WHERE num_epochs IS NOT NULL)
SELECT dataset_tag, base_model, setting, value, count(*)::BIGINT AS n_runs, avg(v) AS mean_eval_loss, min(v) AS min_eval_loss,
       arg_min(run_id, (v, run_id)) AS best_run_id
FROM s GROUP BY dataset_tag, base_model, setting, value"""

EVAL_LOSS_BY_SOURCE_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT cur.src_file, count(DISTINCT cur.record_id)::BIGINT AS n_examples, sum(nt)::BIGINT AS n_tokens,
       -sum(s) / sum(nt) AS loss, sum(nc) / sum(nt) AS accuracy
FROM {_ROW_SCORES} x JOIN token_seqs t ON t.seq_id = x.seq_id JOIN cur ON cur.record_id = t.record_id
WHERE nt > 0 AND n_bad = 0 AND x.run_id IN (SELECT run_id FROM runs) GROUP BY cur.src_file"""
