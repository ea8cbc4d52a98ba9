"""Training-log analysis: restart resolution, run summaries, overfitting, schedules and gaps.

A run resumed from a checkpoint logs its later steps again; the entry written
last counts. Resolution is one grouped ``max`` over a struct led by ``ts`` and
is combined map-side, so heavily repeated keys never pile up in one task.
Null and NaN metric values are treated as missing wherever a metric is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sftloom.operators.latest import latest_per_key

METRICS = ["loss", "eval_loss", "grad_norm", "learning_rate", "mean_token_accuracy", "epoch"]


def value(c: str) -> Column:
    """The metric, with NaN read as missing (null)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def stable_mean(values: Column) -> Column:
    """Mean of an array of doubles, summed in ascending order with the rounding errors carried along.

    The result does not depend on row order, and infinite, very large and very small values all count.
    """
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("error"))

    def add(acc: Column, x: Column) -> Column:
        total = acc["sum"] + x
        lost = F.when(F.abs(acc["sum"]) >= F.abs(x), (acc["sum"] - total) + x).otherwise((x - total) + acc["sum"])
        return F.struct(total.alias("sum"), (acc["error"] + F.when(F.abs(total) == float("inf"), 0.0).otherwise(lost)).alias("error"))

    mean = F.aggregate(F.array_sort(values), start, add, lambda acc: (acc["sum"] + acc["error"]) / F.size(values))
    return F.when(F.size(values) > 0, mean)


def resolve_log(log: DataFrame, keys: Sequence[str] = ("run_id", "step", "kind"), prefer: str | None = None,
                with_count: bool = False) -> DataFrame:
    """One entry per ``keys``: the latest ``ts``.

    Ties go to the greatest ``prefer`` metric (null and NaN lowest) when given,
    then to the greatest of loss, eval_loss, grad_norm, learning_rate,
    mean_token_accuracy and epoch in that order (null lowest, NaN highest).
    ``with_count`` adds ``n_entries`` (rows of the key, repeats included).
    """
    order: list = ["ts"]
    if prefer:
        order.append(value(prefer))
    order += [m for m in METRICS if m in log.columns]
    extra = [F.count(F.lit(1)).alias("n_entries")] if with_count else []
    return latest_per_key(log, list(keys), order, extra)


def train_entries(log: DataFrame, prefer: str = "loss") -> DataFrame:
    """Resolved kind 'train' entries, one per run and step."""
    return resolve_log(log.where(F.col("kind") == "train"), ("run_id", "step", "kind"), prefer)


def eval_entries(log: DataFrame, prefer: str = "eval_loss") -> DataFrame:
    """Resolved kind 'eval' entries, one per run and step."""
    return resolve_log(log.where(F.col("kind") == "eval"), ("run_id", "step", "kind"), prefer)


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)


def run_report(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: first/last step and loss, steps and samples per second, grad-norm range and clipping share."""
    t = train_entries(log).join(
        runs.select("run_id", (F.col("batch_size") * F.col("grad_accum")).alias("_eff"), "max_grad_norm"),
        "run_id", "left")
    loss, g = value("loss"), value("grad_norm")
    loss_step = F.when(loss.isNotNull(), F.col("step"))
    agg = t.groupBy("run_id").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"),
        F.min_by(loss, loss_step).alias("first_loss"), F.max_by(loss, loss_step).alias("last_loss"),
        F.min_by("ts", "step").alias("_t0"), F.max_by("ts", "step").alias("_t1"),
        F.min(g).alias("min_grad_norm"), F.max(g).alias("max_grad_norm"),
        F.count_if(g > F.col("max_grad_norm")).alias("_n_clip"), F.count(g).alias("_n_g"),
        F.max("_eff").alias("_eff"), F.max("max_grad_norm").alias("_limit"))
    secs = _seconds_between(F.col("_t0"), F.col("_t1"))
    sps = F.when(secs != 0, (F.col("last_step") - F.col("first_step")) / secs)
    return agg.select(
        "run_id", "first_step", "last_step", "first_loss", "last_loss", sps.alias("steps_per_sec"),
        (sps * F.col("_eff")).alias("samples_per_sec"), "min_grad_norm", "max_grad_norm",
        F.when((F.col("_n_g") > 0) & F.col("_limit").isNotNull(),
               F.col("_n_clip") / F.col("_n_g")).alias("clip_share"))


def overfit_report(log: DataFrame, resolved: bool = False) -> DataFrame:
    """At each eval point, the change in train and eval loss since the previous one, and an overfit flag.

    ``resolved`` says the log already holds one entry per run, step and kind.
    """
    is_train, is_eval = F.col("kind") == "train", F.col("kind") == "eval"
    train_rows = log.where(is_train) if resolved else train_entries(log)
    eval_rows = log.where(is_eval) if resolved else eval_entries(log)
    train = train_rows.select("run_id", "step", value("loss").alias("train_loss"))
    ev = eval_rows.select("run_id", "step", value("eval_loss").alias("eval_loss"))
    points = train.join(ev, ["run_id", "step"]).where(F.col("train_loss").isNotNull() & F.col("eval_loss").isNotNull())
    w = Window.partitionBy("run_id").orderBy("step")
    d_train = F.col("train_loss") - F.lag("train_loss").over(w)
    d_eval = F.col("eval_loss") - F.lag("eval_loss").over(w)
    out = points.select("run_id", "step", "train_loss", "eval_loss", d_train.alias("d_train"), d_eval.alias("d_eval"))
    return out.withColumn("overfit", F.coalesce((F.col("d_eval") > 0) & (F.col("d_train") < 0), F.lit(False)))


def interval_metrics(log: DataFrame, k: int = 50) -> DataFrame:
    """Mean loss and last grad norm per complete interval of ``k`` steps, labelled by its last step.

    An interval holds at most ``k`` resolved entries, whose losses are gathered for the mean.
    """
    t = train_entries(log)
    g = value("grad_norm")
    label = ((F.floor((F.col("step") - 1) / k) + 1) * k).cast("long")
    per = t.groupBy("run_id", label.alias("step")).agg(
        F.count(F.lit(1)).alias("n_entries"), stable_mean(F.collect_list(value("loss"))).alias("mean_loss"),
        F.max_by(g, F.when(g.isNotNull(), F.col("step"))).alias("last_grad_norm"),
        F.max("step").alias("_max_step"))
    # One row per run and interval: the window stays small.
    run_max = F.max("_max_step").over(Window.partitionBy("run_id"))
    return per.withColumn("_run_max", run_max).where(F.col("step") <= F.col("_run_max")).drop("_max_step", "_run_max")


def lr_schedule_check(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Logged learning rate against the configured warm-up plus cosine or linear decay."""
    t = train_entries(log, prefer="learning_rate").where(F.col("learning_rate").isNotNull())
    r = runs.select("run_id", F.col("learning_rate").alias("_base"), "max_steps", "n_train", "batch_size",
                    "grad_accum", "num_epochs", "warmup_ratio", "scheduler")
    j = t.select("run_id", "step", "learning_rate").join(r, "run_id")
    total = F.when(F.col("max_steps") > 0, F.col("max_steps").cast("double")).otherwise(
        F.ceil(F.col("n_train") / (F.col("batch_size") * F.col("grad_accum"))) * F.col("num_epochs"))
    warm = F.coalesce(F.ceil(F.col("warmup_ratio") * F.col("_T")).cast("double"), F.lit(0.0))
    s, W, T, R = F.col("step").cast("double"), F.col("_W"), F.col("_T"), F.col("_base")
    f = (s - W) / F.greatest(F.lit(1.0), T - W)
    decayed = F.when(F.col("scheduler") == "cosine", R * 0.5 * (1 + F.cos(F.lit(math.pi) * f))).when(
        F.col("scheduler") == "linear", R * (1 - f))
    expected = F.when(s < W, R * s / W).otherwise(decayed)
    out = j.withColumn("_T", total).withColumn("_W", warm).withColumn("expected", expected)
    return out.select("run_id", "step", F.col("learning_rate").alias("logged"), "expected",
                      (F.abs(F.col("learning_rate") - F.col("expected")) / R).alias("rel_error"))


def best_eval_checkpoint(log: DataFrame) -> DataFrame:
    """Per run: the step with the lowest eval loss (ties to the earliest) next to the last evaluation."""
    e = eval_entries(log).select("run_id", "step", value("eval_loss").alias("v")).where(F.col("v").isNotNull())
    return e.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_evals"),
        F.min_by("step", F.struct("v", "step")).alias("best_step"),
        F.min("v").alias("best_eval_loss"),
        F.max("step").alias("last_step"),
        F.max_by("v", "step").alias("last_eval_loss"))


def run_leaderboard(best: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs ranked within their dataset tag by last eval loss (ties to the smaller run id)."""
    j = best.join(runs.select("run_id", "dataset_tag", "base_model"), "run_id")
    # One row per run: the per-tag window never holds more than the runs of one tag.
    w = Window.partitionBy("dataset_tag").orderBy("last_eval_loss", "run_id")
    return j.select("dataset_tag", F.row_number().over(w).alias("rank"), "run_id", "base_model", "last_step",
                    "last_eval_loss", "best_eval_loss")


def hyperparameter_effects(best: DataFrame, runs: DataFrame) -> DataFrame:
    """Last eval loss over the runs that share a value of a setting, within each dataset tag and base model."""
    values = {"learning_rate": F.col("learning_rate"), "effective_batch": F.col("batch_size") * F.col("grad_accum"),
              "max_steps": F.col("max_steps"), "num_epochs": F.col("num_epochs")}
    settings = F.array(*(F.struct(F.lit(name).alias("setting"), v.cast("double").alias("value")) for name, v in values.items()))
    each = best.join(runs, "run_id").select("run_id", "dataset_tag", "base_model", "last_eval_loss", F.inline(settings)).where("value is not null")
    return each.groupBy("dataset_tag", "base_model", "setting", "value").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("last_eval_loss").alias("mean_eval_loss"), F.min("last_eval_loss").alias("min_eval_loss"),
        F.min_by("run_id", F.struct("last_eval_loss", "run_id")).alias("best_run_id"))


def missing_log_steps(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Expected logging and evaluation steps up to a run's last train step that have no entry."""
    last = log.where(F.col("kind") == "train").groupBy("run_id").agg(F.max("step").alias("_M"))
    r = runs.select("run_id", "logging_steps", "eval_steps").join(last, "run_id")

    def expected(kind: str, every: str) -> DataFrame:
        steps = F.when(F.col(every).isNotNull() & (F.col(every) > 0) & (F.col("_M") >= F.col(every)),
                       F.sequence(F.col(every).cast("long"), F.col("_M"), F.col(every).cast("long")))
        return r.select("run_id", F.lit(kind).alias("kind"), F.explode(steps).alias("step"))

    wanted = expected("train", "logging_steps").unionByName(expected("eval", "eval_steps"))
    present = log.select("run_id", "kind", "step")
    return wanted.join(present, ["run_id", "kind", "step"], "left_anti")


def run_config_check(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Configuration problems per run: no step limit, no log, eval not run, eval unconfigured, beyond limit."""
    stats = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("kind") == "train").alias("_n_train"),
        F.count_if(F.col("kind") == "eval").alias("_n_eval"),
        F.max(F.when(F.col("kind") == "train", F.col("step"))).alias("_max_train"))
    j = runs.join(stats, "run_id", "left")
    n, n_train, n_eval = (F.coalesce(F.col(c), F.lit(0)) for c in ("_n", "_n_train", "_n_eval"))
    checks = F.array(
        F.when((F.col("max_steps") <= 0) & F.col("num_epochs").isNull(), F.lit("no_step_limit")),
        F.when(n == 0, F.lit("no_log")),
        F.when(F.col("eval_steps").isNotNull() & (n_train > 0) & (n_eval == 0), F.lit("eval_not_run")),
        F.when(F.col("eval_steps").isNull() & (n_eval > 0), F.lit("eval_unconfigured")),
        F.when((F.col("max_steps") > 0) & (F.col("_max_train") > F.col("max_steps")), F.lit("beyond_limit")))
    return j.select("run_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem"))


def smoothed_loss_curve(log: DataFrame, weight: float = 0.6) -> DataFrame:
    """Exponential moving average of each run's train loss in step order, without bias correction.

    ``smoothed_1 = loss_1``, ``smoothed_i = w * smoothed_(i-1) + (1 - w) * loss_i``. Each run's entries come to
    one task in order, which carries the last value from row to row and batch to batch.
    """
    t = train_entries(log).select("run_id", "step", value("loss").alias("loss")).where(F.col("loss").isNotNull())

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, last = object(), 0.0
        for batch in batches:
            out = []
            for run_id, loss in zip(batch.column("run_id").to_pylist(), batch.column("loss").to_pylist()):
                last = weight * last + (1 - weight) * loss if run_id == run else loss
                run = run_id
                out.append(last)
            yield batch.append_column("smoothed", pa.array(out, pa.float64()))

    ordered = t.repartition("run_id").sortWithinPartitions("run_id", "step")
    return ordered.mapInArrow(smooth, StructType([*t.schema.fields, StructField("smoothed", DoubleType())]))


def throughput_by_config(report: DataFrame, runs: DataFrame,
                         config: Sequence[str] = ("base_model", "batch_size", "grad_accum", "max_seq_length", "packing")) -> DataFrame:
    """Mean and best throughput per model and batching configuration, each run weighing the same."""
    j = report.where(F.col("steps_per_sec").isNotNull()).join(runs.select("run_id", *config), "run_id")
    return j.groupBy(*config).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("steps_per_sec").alias("mean_steps_per_sec"),
        F.avg("samples_per_sec").alias("mean_samples_per_sec"), F.max("samples_per_sec").alias("max_samples_per_sec"))


def epoch_coverage(runs: DataFrame) -> DataFrame:
    """Effective batch, unrounded steps per epoch and the epochs a step budget covers."""
    eff = (F.col("batch_size") * F.col("grad_accum")).cast("long")
    spe = F.col("n_train") / eff
    epochs = F.when(F.col("max_steps") > 0, F.col("max_steps") / spe).otherwise(F.col("num_epochs"))
    return runs.select("run_id", eff.alias("effective_batch"), spe.alias("steps_per_epoch"), epochs.alias("epochs"))
