"""Exact global positions without a single-partition sort.

``Window.orderBy`` with no partition sends every row to one task. Instead a
row's position is ``offset of its bucket + row_number within the bucket``:

1. Every row gets an order key whose leading part names a bucket. For seeded
   shuffles the key is ``md5(seed:...:id)`` and the bucket is its first hex
   digits (uniform by construction). For orders by a column the buckets are
   approximate quantile ranges of that column.
2. Rows are counted per bucket, a table of at most ``16 ** digits`` (or the
   chosen number of quantile) rows whatever the data size, and an exclusive
   running sum gives each bucket's offset.
3. The small offset table is broadcast back and ``row_number`` runs within
   each bucket, so the work is spread over all buckets.

The positions depend only on the key, never on partitioning or file layout.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DIGITS = 3


def seeded_hash(seed, id_cols: Sequence[str], salt_cols: Sequence[str] = ()) -> Column:
    """``md5("seed:salt...:id...")`` as hex text: a seeded order that depends only on seed, salt and id."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in salt_cols] + [F.col(c).cast("string") for c in id_cols]
    return F.md5(F.concat_ws(":", *parts))


def _rank_in_buckets(df: DataFrame, bucket: Column, order: Sequence[Column], group_cols: Sequence[str],
                     rank_col: str, size_col: str | None, weight: Column | None = None, few_groups: bool = True) -> DataFrame:
    keyed = df.withColumn("_bucket", bucket)
    measure = F.sum(weight) if weight is not None else F.count(F.lit(1))
    counts = keyed.groupBy(*group_cols, "_bucket").agg(measure.alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_cnt")
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    if weight is None:
        local = F.row_number().over(within)
    else:
        local = F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, -1))
        local = F.coalesce(local, F.lit(0))
    ranked = keyed.withColumn("_local", local)
    # One row per group and bucket: with few groups bounded by the bucket count, never by the data. Otherwise the
    # offsets are joined by the keys that the ranks are partitioned by already.
    out = ranked.join(F.broadcast(offsets) if few_groups else offsets, [*group_cols, "_bucket"])
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")).drop("_bucket", "_offset", "_local")


def rank_by_seeded_hash(df: DataFrame, id_cols: Sequence[str], seed, group_cols: Sequence[str] = (),
                        rank_col: str = "rank", size_col: str | None = None,
                        bucket_digits: int = DEFAULT_BUCKET_DIGITS, few_groups: bool = True) -> DataFrame:
    """Adds ``rank_col``: 1..n within each ``group_cols`` group, in ``md5(seed:group:id)`` order.

    ``id_cols`` must be unique and non-null within a group. ``size_col`` adds the
    group's row count. Raise ``bucket_digits`` (4 gives 65,536 buckets) when
    groups hold billions of rows. Unset ``few_groups`` where the number of groups may grow with the data.
    """
    h = seeded_hash(seed, id_cols, group_cols)
    with_h = df.withColumn("_h", h)
    bucket = F.conv(F.substring("_h", 1, bucket_digits), 16, 10).cast("int")
    order = [F.col("_h")] + [F.col(c) for c in id_cols]
    return _rank_in_buckets(with_h, bucket, order, group_cols, rank_col, size_col, few_groups=few_groups).drop("_h")


def _bisect(value: Column, bounds: list, lo: int, hi: int) -> Column:
    """Index of the bucket of ``value`` among sorted ``bounds`` (a balanced tree of comparisons)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value < F.lit(bounds[mid]), _bisect(value, bounds, lo, mid)).otherwise(_bisect(value, bounds, mid + 1, hi))


def quantile_buckets(df: DataFrame, order_col: str, n_buckets: int = 256) -> Column:
    """Bucket expression over approximate quantile ranges of ``order_col``.

    The boundaries come from ``approxQuantile``: a bounded list of
    ``n_buckets - 1`` values, whatever the data size. They only spread the work;
    exactness never depends on them.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))
    return _bisect(F.col(order_col), bounds, 0, len(bounds))


def rank_by_column(df: DataFrame, order_col: str, rank_col: str = "rank", tie_cols: Sequence[str] = (),
                   n_buckets: int = 256) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row in ``order_col`` order (ties by ``tie_cols``)."""
    bucket = quantile_buckets(df, order_col, n_buckets)
    order = [F.col(order_col)] + [F.col(c) for c in tie_cols]
    return _rank_in_buckets(df, bucket, order, (), rank_col, None)


def prefix_sum_by_column(df: DataFrame, order_col: str, weight: Column, start_col: str = "start",
                         tie_cols: Sequence[str] = (), n_buckets: int = 256) -> DataFrame:
    """Adds ``start_col``: the sum of ``weight`` over all rows before this one in ``order_col`` order."""
    bucket = quantile_buckets(df, order_col, n_buckets)
    order = [F.col(order_col)] + [F.col(c) for c in tie_cols]
    return _rank_in_buckets(df, bucket, order, (), start_col, None, weight=weight)


def train_eval_split(df: DataFrame, id_cols: Sequence[str], test_size: float = 0.1, seed=42,
                     bucket_digits: int = DEFAULT_BUCKET_DIGITS, check: bool = True) -> DataFrame:
    """Seeded, unstratified split of exact size.

    Adds ``shuffle_rank`` (a permutation of 1..n in ``md5(seed:id)`` order) and
    ``split``: 'eval' for the first ``ceil(test_size * n)`` ranks (double
    arithmetic), else 'train'. Membership depends only on seed and ids. With
    ``check`` the size is verified first and an error is raised when train would
    be empty (for example n of 0 or 1).
    """
    ranked = rank_by_seeded_hash(df, id_cols, seed, rank_col="shuffle_rank", size_col="_n",
                                 bucket_digits=bucket_digits)
    n_eval = F.ceil(F.lit(float(test_size)) * F.col("_n").cast("double"))
    if check:
        n = df.select(*id_cols).count()
        if n - math.ceil(test_size * n) <= 0:
            raise ValueError(f"train split would be empty: {n} rows with test_size={test_size}")
    return (ranked.withColumn("split", F.when(F.col("shuffle_rank") <= n_eval, F.lit("eval")).otherwise(F.lit("train")))
            .drop("_n"))


def assign_split(df: DataFrame, id_cols: Sequence[str], test_size: float = 0.1, seed=42,
                 digits: int = DEFAULT_BUCKET_DIGITS, check: bool = True) -> DataFrame:
    """Adds the ``split`` of :func:`train_eval_split` without ranks, so that the rows are not shuffled.

    The eval split is every row whose hash is at most a cut-off. The cut-off is found from the ids alone:
    rows are counted per hash prefix (at most ``16 ** digits`` counts reach the driver), then per longer
    prefix inside the one that holds the cut, until the cut falls between two prefixes. With ``check``, an error is
    raised when train would be empty.
    """
    hashes = df.select(seeded_hash(seed, id_cols).alias("h"))
    prefix, left = "", None
    while True:
        longer = F.substring("h", 1, len(prefix) + digits).alias("prefix")
        counts = sorted(hashes.where(F.col("h").startswith(prefix)).groupBy(longer).count().collect())
        if left is None:
            n = sum(c for _, c in counts)
            left = math.ceil(test_size * n)
            if check and n - left <= 0:
                raise ValueError(f"train split would be empty: {n} rows with test_size={test_size}")
            if left <= 0:
                return df.withColumn("split", F.lit("train"))
        for prefix, count in counts:
            if left <= count:
                break
            left -= count
        if left == count or len(prefix) == 32:
            break
    in_eval = F.substring(seeded_hash(seed, id_cols), 1, len(prefix)) <= prefix
    return df.withColumn("split", F.when(in_eval, F.lit("eval")).otherwise(F.lit("train")))


def shuffle_epochs(df: DataFrame, id_cols: Sequence[str], num_epochs: int = 1, seed=42,
                   bucket_digits: int = DEFAULT_BUCKET_DIGITS) -> DataFrame:
    """Every row once per epoch, in a fresh seeded order per epoch.

    Adds ``epoch`` and ``position`` (both from 0). The order of epoch ``e``
    is ``md5(seed:e:id)``, so epochs are drawn independently and reruns on any
    layout give the same rows.
    """
    if num_epochs < 1:
        return df.withColumn("epoch", F.lit(None).cast("int")).withColumn("position", F.lit(None).cast("long")).where(F.lit(False))
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(num_epochs - 1))))
    ranked = rank_by_seeded_hash(per_epoch, id_cols, seed, group_cols=["epoch"], rank_col="position",
                                 bucket_digits=bucket_digits)
    return ranked.withColumn("position", F.col("position") - 1)


def assign_batches(df: DataFrame, n: int, batch_size: int, grad_accum: int, max_steps: int = -1) -> DataFrame:
    """Cuts the ``epoch``/``position`` order of :func:`shuffle_epochs` into micro-batches and steps.

    ``micro_batch = position div batch_size``, ``slot = position mod batch_size``,
    ``step = epoch * ceil(n / (batch_size * grad_accum)) + position div (batch_size * grad_accum) + 1``.
    The last short batch is kept. A positive ``max_steps`` keeps exactly the steps up to it.
    """
    eff = batch_size * grad_accum
    steps_per_epoch = -(-n // eff) if n else 0
    pos = F.col("position")
    out = (df.withColumn("micro_batch", F.floor(pos / batch_size).cast("long"))
             .withColumn("slot", F.pmod(pos, F.lit(batch_size)).cast("int"))
             .withColumn("step", (F.col("epoch").cast("long") * steps_per_epoch + F.floor(pos / eff) + 1).cast("long")))
    if max_steps and max_steps > 0:
        out = out.where(F.col("step") <= max_steps)
    return out


def epochs_needed(n: int, batch_size: int, grad_accum: int, max_steps: int, num_epochs) -> int:
    """Epochs to materialize: enough for ``max_steps`` when positive, else ``num_epochs`` rounded up."""
    eff = batch_size * grad_accum
    steps_per_epoch = -(-n // eff) if n else 0
    if max_steps and max_steps > 0:
        return -(-max_steps // steps_per_epoch) if steps_per_epoch else 0
    return math.ceil(float(num_epochs)) if num_epochs else 0
