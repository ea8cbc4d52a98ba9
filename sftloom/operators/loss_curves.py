"""Loss curves of training runs: ``floor + scale * step ** -decay`` by least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftloom.sources.storage import job_dir

LEAST_DECAY, MOST_DECAY = 0.1, 2.0
GRID = 40
ROUNDS = 7


def _line(m: Column) -> Column:
    """Best ``floor`` and ``scale``, neither negative, for a given decay, and the squared error they leave.

    ``m`` holds the mean of losses ``y`` and of powers ``x``, and their central sums of squares and products. The error
    is convex, so the least one lies at the free solution if that is allowed, else where one of the two is 0.
    """
    def option(floor: Column, scale: Column, allowed: Column) -> Column:
        off = m["y"] - floor - scale * m["x"]
        error = m["syy"] - 2 * scale * m["sxy"] + scale * scale * m["sxx"] + m["n"] * off * off
        return F.when(allowed, F.struct(F.greatest(error, F.lit(0.0)).alias("error"), floor.alias("floor"), scale.alias("scale")))

    zero = F.lit(0.0)
    slope = F.coalesce(F.try_divide(m["sxy"], m["sxx"]), zero)
    free = option(m["y"] - slope * m["x"], slope, (slope >= 0) & (m["y"] - slope * m["x"] >= 0))
    through = (m["sxy"] + m["n"] * m["x"] * m["y"]) / (m["sxx"] + m["n"] * m["x"] * m["x"])
    return F.array_min(F.array_compact(F.array(free, option(zero, F.greatest(through, zero), F.lit(True)), option(F.greatest(m["y"], zero), zero, F.lit(True)))))


def fit_loss_curves(points: DataFrame) -> DataFrame:
    """``run_id, n_points, last_step, floor, scale, decay, rmse`` for each run of ``run_id, step, loss``.

    For a given decay the other two follow from sums over the run, which Spark combines before the shuffle, however long
    the run is. So a range of decays is tried at once, then a narrower one around the best, until it is exact.
    """
    spark = points.sparkSession
    folder = job_dir(spark, "loss_curves")
    # Powers of the step over the run's first one stay between 0 and 1.
    runs = points.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_points"), F.min("step").alias("first"), F.max("step").alias("last_step"))
    points.join(runs, "run_id").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    ranges = runs.select("run_id", F.lit(LEAST_DECAY).alias("low"), F.lit(MOST_DECAY).alias("high"))
    for number in range(ROUNDS):
        width = (F.col("high") - F.col("low")) / GRID
        decay = F.explode(F.transform(F.sequence(F.lit(0), F.lit(GRID)), lambda i: F.col("low") + i * width)).alias("decay")
        tried = points.join(ranges, "run_id").select("run_id", "loss", F.log(F.col("step") / F.col("first")).alias("log"), width.alias("width"), decay)
        x, y = F.exp(-F.col("decay") * F.col("log")), F.col("loss")
        sums = F.struct(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"), F.avg(x).alias("x"), F.regr_syy(y, x).alias("syy"),
                        F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"))
        fits = tried.groupBy("run_id", "decay").agg(sums.alias("m"), F.first("width").alias("width")).withColumn("fit", _line(F.col("m")))
        best = fits.groupBy("run_id").agg(F.min(F.struct("fit.error", "decay", "fit.floor", "fit.scale", "width")).alias("b")).select("run_id", "b.*")
        best.write.parquet(f"{folder}/{number}")
        best = spark.read.parquet(f"{folder}/{number}")
        ranges = best.select("run_id", F.greatest(F.col("decay") - F.col("width"), F.lit(LEAST_DECAY)).alias("low"),
                             F.least(F.col("decay") + F.col("width"), F.lit(MOST_DECAY)).alias("high"))
    scale = (F.col("scale") * F.pow("first", "decay")).alias("scale")
    curves = best.join(runs, "run_id").select("run_id", "n_points", "last_step", "floor", scale, "decay")
    off = F.col("loss") - loss_at(F.col("step"))
    error = points.select("run_id", "step", "loss").join(curves, "run_id").groupBy("run_id").agg(F.sqrt(F.avg(off * off)).alias("rmse"))
    return curves.join(error, "run_id")


def loss_at(step: Column) -> Column:
    """The curve of columns ``floor, scale, decay`` at a step."""
    return F.col("floor") + F.col("scale") * F.pow(step.cast("double"), -F.col("decay"))
