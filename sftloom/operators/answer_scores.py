"""Model answers to records, and their likeness to reference answers."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftloom.operators.latest import latest_per_key

_WORD = re.compile("[A-Za-z0-9]+")


def newest_answers(outputs: DataFrame) -> DataFrame:
    """``record_id, model_tag, answer``: the successful output of each model and record with the highest attempt.

    Ties go to the output that finished last, then to the greatest text.
    """
    usable = outputs.where((F.col("status") == "ok") & F.col("output_text").isNotNull())
    columns = ["record_id", "model_tag", "attempt", "finished_at", "output_text"]
    newest = latest_per_key(usable.select(*columns), columns[:2], columns[2:])
    return newest.select("record_id", "model_tag", F.col("output_text").alias("answer"))


def longest_common_subsequence(a: list[str], b: list[str]) -> int:
    """Its length. One row of the usual table is kept as the bits of one number, so a word of ``b`` costs a few operations."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for word in b:
        same = row & places.get(word, 0)
        row = ((row + same) | (row - same)) & whole
    return len(a) - row.bit_count()


def _f_measure(common: int, total: int) -> float:
    return 2 * common / total if total else 0.0


def _compare(answer: str, reference: str) -> tuple[int, int, float, float, float]:
    a, b = ([w.lower() for w in _WORD.findall(text)] for text in (answer, reference))
    a_pairs, b_pairs = list(zip(a, a[1:])), list(zip(b, b[1:]))
    return (len(a), len(b), _f_measure((Counter(a) & Counter(b)).total(), len(a) + len(b)),
            _f_measure((Counter(a_pairs) & Counter(b_pairs)).total(), len(a_pairs) + len(b_pairs)),
            _f_measure(longest_common_subsequence(a, b), len(a) + len(b)))


def rouge(answer: str, reference: str) -> Column:
    """ROUGE-1, ROUGE-2 and ROUGE-L of two text columns, as a struct with both word counts.

    Words are runs of ASCII letters and digits in any case. A score is 0 where neither text has a word or pair.
    """
    @F.pandas_udf("n_answer long, n_reference long, rouge1 double, rouge2 double, rouge_l double")
    def score(answers: pd.Series, references: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_compare(a, b) for a, b in zip(answers, references)],
                            columns=["n_answer", "n_reference", "rouge1", "rouge2", "rouge_l"])

    return score(answer, reference)
