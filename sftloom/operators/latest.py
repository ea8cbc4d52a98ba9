"""Latest-version selection for tables that receive the same element more than once.

A reload of a source element gets a new row with a later ``ingested_at``. The
current version is found with one grouped ``max`` over a struct whose leading
fields are the ordering keys. Spark aggregates this partially on the map side,
so a key that is loaded very often collapses before the shuffle instead of
sending all its rows to one task (as a ``row_number`` window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["record_id", "src_file", "pos", "ingested_at", "question", "response",
                  "reasoning", "record_keys", "record_json"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order``, then by its remaining columns.

    ``order`` items are column names or Column expressions; string and array
    columns compare in binary order, nulls lowest and NaN highest. ``extra_aggs``
    are computed over all rows of each key in the same pass.
    """
    rest = [c for c in df.columns if c not in keys]
    leading = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    named = {o for o in order if isinstance(o, str)}
    ordering = F.struct(*leading, *[F.col(c) for c in rest if c not in named])
    picked = df.groupBy(*keys).agg(F.max(ordering).alias("_latest"), *extra_aggs)
    extra_names = [c for c in picked.columns if c not in keys and c != "_latest"]
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest], *extra_names)


def current_records(qa: DataFrame, with_load_stats: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``record_id`` the row with the latest ``ingested_at``; ties go to the greatest ``record_json``.

    With ``with_load_stats`` adds ``n_loads`` (rows of the id, repeats included)
    and ``first_ingested_at``. ``columns`` limits the carried payload to what
    the caller needs: Spark cannot prune fields through the aggregate, so long
    texts a job never reads would otherwise be shuffled.
    """
    if columns is not None:
        keep = ["record_id", "ingested_at", "record_json"] + [c for c in columns if c not in ("record_id", "ingested_at", "record_json")]
        qa = qa.select(*keep)
    extra = [F.count(F.lit(1)).alias("n_loads"), F.min("ingested_at").alias("first_ingested_at")] if with_load_stats else []
    return latest_per_key(qa, ["record_id"], ["ingested_at", "record_json"], extra)


def records_as_of(qa: DataFrame, cutoff) -> DataFrame:
    """Current records as they stood at ``cutoff``: later loads are ignored.

    The filter on ``ingested_at`` is pushed into the Parquet scan.
    """
    cut = F.lit(cutoff).cast("timestamp") if not isinstance(cutoff, Column) else cutoff
    return current_records(qa.where(F.col("ingested_at") <= cut))
