"""Evaluation metrics from per-example score rows.

A score row holds, per predicted position, the label (-100 when masked), the
predicted id and the log-probability of the label. Per-row sums are computed
with higher-order array functions inside the JVM; groups then add them up with
map-side partial aggregation, so a pass with many rows never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IGNORE_INDEX = -100


def is_valid() -> Column:
    """Arrays present and of equal size."""
    return (F.col("label_ids").isNotNull() & F.col("pred_ids").isNotNull() & F.col("logprobs").isNotNull()
            & (F.size("label_ids") == F.size("pred_ids")) & (F.size("label_ids") == F.size("logprobs")))


def with_row_scores(scores: DataFrame) -> DataFrame:
    """Valid rows with ``_n_tokens`` (scored positions), ``_sum_lp`` and ``_n_correct``."""
    scored = F.filter("label_ids", lambda x: x != IGNORE_INDEX)
    lp = F.zip_with("label_ids", "logprobs", lambda lab, p: F.when(lab != IGNORE_INDEX, p).otherwise(F.lit(0.0)))
    correct = F.zip_with("label_ids", "pred_ids", lambda lab, p: (lab != IGNORE_INDEX) & (lab == p))
    return scores.where(is_valid()).select(
        "*", F.size(scored).cast("long").alias("_n_tokens"),
        F.aggregate(lp, F.lit(0.0), lambda a, x: a + x).alias("_sum_lp"),
        F.size(F.filter(correct, lambda x: x)).cast("long").alias("_n_correct"))


def _loss(n: Column, s: Column) -> Column:
    return F.when(n > 0, -s / n)


def _accuracy(n: Column, c: Column) -> Column:
    return F.when(n > 0, c / n)


def token_metrics(scores: DataFrame, by: Sequence[str], with_rows: bool = False) -> DataFrame:
    """``n_tokens``, ``n_correct``, token-weighted ``loss`` and ``accuracy`` per group of valid rows."""
    rows = [F.count(F.lit(1)).alias("n_rows")] if with_rows else []
    agg = with_row_scores(scores).groupBy(*by).agg(
        *rows, F.sum("_n_tokens").alias("n_tokens"), F.sum("_sum_lp").alias("_s"), F.sum("_n_correct").alias("n_correct"))
    return (agg.withColumn("loss", _loss(F.col("n_tokens"), F.col("_s")))
               .withColumn("accuracy", _accuracy(F.col("n_tokens"), F.col("n_correct"))).drop("_s"))


def token_loss(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Token-weighted cross-entropy ``-sum(logprob) / n_tokens`` over scored positions, per group."""
    return token_metrics(scores, by).select(*by, "n_tokens", "loss")


def mean_token_accuracy(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of scored positions whose predicted id equals the label, per group."""
    return token_metrics(scores, by).select(*by, "n_tokens", "n_correct", "accuracy")


def eval_token_loss(scores: DataFrame) -> DataFrame:
    """Token-weighted loss of each evaluation pass (run and step)."""
    return token_loss(scores, ["run_id", "step"])


def eval_token_accuracy(scores: DataFrame) -> DataFrame:
    """Token accuracy of each evaluation pass (run and step)."""
    return mean_token_accuracy(scores, ["run_id", "step"])


def per_example_loss(scores: DataFrame) -> DataFrame:
    """Loss and accuracy per evaluated sequence and pass, with the number of score rows."""
    return token_metrics(scores, ["run_id", "step", "seq_id"], with_rows=True).select(
        "run_id", "step", "seq_id", "n_rows", "n_tokens", "loss", "accuracy")


def hardest_examples(per_example: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sequences with the highest loss per pass (ties to the smaller seq_id).

    Spark inserts a per-partition group limit below the shuffle for this
    rank-and-filter pattern, so each task sends at most ``k`` rows per pass.
    """
    valid = per_example.where(F.col("loss").isNotNull() & ~F.isnan("loss"))
    w = Window.partitionBy("run_id", "step").orderBy(F.col("loss").desc(), F.col("seq_id"))
    ranked = valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_id", "step", "rank", "seq_id", "loss", "n_tokens")


def loss_by_length_bucket(scores: DataFrame, width: int = 128) -> DataFrame:
    """Loss per pass and length bucket of ``width`` positions."""
    bucketed = scores.withColumn("bucket", F.floor(F.size("label_ids") / width).cast("int"))
    return token_metrics(bucketed, ["run_id", "step", "bucket"], with_rows=True).select(
        "run_id", "step", "bucket", "n_rows", "n_tokens", "loss")


def loss_by_source_file(valid: DataFrame, sequences: DataFrame, current: DataFrame) -> DataFrame:
    """Loss and accuracy of valid score rows per source file of the records that the sequences encode.

    Scores are summed per sequence and per record first, so a file's examples are counted without gathering them.
    """
    sums = [F.sum(c).alias(c) for c in ("_n_tokens", "_sum_lp", "_n_correct")]
    per_sequence = with_row_scores(valid).groupBy("seq_id").agg(*sums)
    per_record = per_sequence.join(sequences.select("seq_id", "record_id"), "seq_id").groupBy("record_id").agg(*sums)
    per_file = per_record.join(current.select("record_id", "src_file"), "record_id").groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_examples"), *sums)
    n = F.col("_n_tokens")
    return per_file.select("src_file", "n_examples", n.alias("n_tokens"), _loss(n, F.col("_sum_lp")).alias("loss"),
                           _accuracy(n, F.col("_n_correct")).alias("accuracy"))


def classify_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``problem``: the first failing check, or null for a valid row."""
    known = runs.select("run_id").distinct().withColumn("_known", F.lit(True))
    j = scores.join(known, "run_id", "left")
    nulls = F.col("label_ids").isNull() | F.col("pred_ids").isNull() | F.col("logprobs").isNull()
    mismatch = (F.size("label_ids") != F.size("pred_ids")) | (F.size("label_ids") != F.size("logprobs"))
    no_scored = ~F.exists("label_ids", lambda x: x != IGNORE_INDEX)
    bad = F.exists(F.zip_with("label_ids", "logprobs", lambda lab, p: (lab != IGNORE_INDEX) & ((p > 0) | F.isnan(p))),
                   lambda x: x)
    problem = (F.when(F.col("_known").isNull(), F.lit("unknown_run"))
               .when(nulls, F.lit("null_array"))
               .when(mismatch, F.lit("length_mismatch"))
               .when(no_scored, F.lit("no_scored_positions"))
               .when(bad, F.lit("bad_logprob")))
    return j.withColumn("problem", problem).drop("_known")


def loss_reconciliation(logged_eval: DataFrame, computed: DataFrame) -> DataFrame:
    """Logged eval loss against the loss recomputed from scores, per run and step present in both."""
    c = computed.where(F.col("loss").isNotNull() & ~F.isnan("loss")).select(
        "run_id", "step", F.col("loss").alias("computed_loss"), "n_tokens")
    j = logged_eval.join(c, ["run_id", "step"])
    diff = F.abs(F.col("logged_eval_loss") - F.col("computed_loss"))
    return j.select("run_id", "step", "logged_eval_loss", "computed_loss", "n_tokens", diff.alias("abs_diff"),
                    F.when(F.col("computed_loss") != 0, diff / F.col("computed_loss")).alias("rel_diff"))
