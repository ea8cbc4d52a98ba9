"""Token-array expressions; all run inside the JVM as built-in or higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(ids, max_length: int) -> Column:
    """The first ``max_length`` ids, in order; the whole array when it is not longer."""
    return F.slice(_c(ids), 1, max_length)


def strip_prompt(output_ids, prompt_length) -> Column:
    """Ids after the first ``prompt_length`` (the padded prompt width); empty when none are left."""
    ids, n = _c(output_ids), _c(prompt_length) if not isinstance(prompt_length, int) else F.lit(prompt_length)
    return F.slice(ids, n + 1, F.greatest(F.size(ids) - n, F.lit(0)))


def pad_to(ids, width, pad_id: int, side: str = "right") -> Column:
    """``ids`` extended with ``pad_id`` to ``width`` on the given side."""
    ids = _c(ids)
    pad = F.array_repeat(F.lit(pad_id), (_c(width) - F.size(ids)).cast("int"))
    return F.concat(ids, pad) if side == "right" else F.concat(pad, ids)


def mask_for(ids, width, side: str = "right") -> Column:
    """Attention mask: 1 at each original id, 0 at each added one."""
    ids = _c(ids)
    ones = F.array_repeat(F.lit(1), F.size(ids))
    zeros = F.array_repeat(F.lit(0), (_c(width) - F.size(ids)).cast("int"))
    return F.concat(ones, zeros) if side == "right" else F.concat(zeros, ones)


def causal_labels(ids, mask, ignore_index: int = -100) -> Column:
    """Labels equal to the ids, with every position whose mask is 0 set to ``ignore_index``; not shifted."""
    return F.zip_with(_c(ids), _c(mask), lambda x, m: F.when(m == 1, x).otherwise(F.lit(ignore_index)))


def answer_length(new_ids, eos_id: int) -> Column:
    """Ids before the first end-of-sequence id, or all of them when there is none."""
    ids = _c(new_ids)
    at = F.array_position(ids, F.lit(eos_id))
    return F.when(at > 0, at - 1).otherwise(F.size(ids)).cast("int")
