"""Hard negatives against a plain loop over all pairs."""

import random

import numpy as np
import pytest

from sftloom.llm import hard_negatives
from sftloom.llm.hard_negatives import look_up_products, mine_hard_negatives, pack_planes, subset_sums

SCHEMA = "vec_id long, label int, vector array<long>, row string, planes int"


def by_loops(anchors, rows, n_positives=5, n_negatives=10, low=30, high=90):
    def usable(r):
        return r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]

    out = set()
    for a in {(r[0], r[1], tuple(r[2])) for r in anchors if usable(r)}:
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows if usable(r) and r[0] != a[0])
        for score, positive, _ in [s for s in scored if s[2] == a[1]][:n_positives]:
            near = [s for s in scored if s[2] != a[1] and low * -score <= 100 * -s[0] <= high * -score][:n_negatives]
            out |= {(a[0], positive, i + 1, s[1], -score, -s[0]) for i, s in enumerate(near)}
    return out


@pytest.mark.parametrize("low, high", [(-7, 5), (-256, 255), (0, 0), (-3000000, 5000000)])
def test_looked_up_products_are_exact(low, high):
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(low, high + 1, (5, 19)), rng.integers(low, high + 1, (40, 19))
    bits = max(abs(low), high + 1).bit_length() + 1
    assert np.array_equal(look_up_products(subset_sums(anchors), pack_planes(rows, bits)), rows @ anchors.T)


@pytest.mark.parametrize("block", [hard_negatives.CANDIDATE_BLOCK, 50])
def test_equals_a_loop_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", max(block // 5, 1))
    rng = random.Random(4)
    # Label 0 holds a third of the rows; made-up odd rows follow.
    rows = [(i, max(0, rng.randint(-2, 4)), [rng.randint(-20, 40) for _ in range(11)], "clash", 1) for i in range(300)]
    rows += [rows[20], rows[21], (400, None, [1] * 11, None, None), (401, 1, None, None, None), (402, 1, [None, 3], None, None), (None, 1, [1], None, None),
             (403, 1, [], None, None), (404, 2, [9, 9], None, None), (405, 2, [30] * 11, None, None), (406, 2, [30] * 11, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    anchors = [r for r in rows if r[0] is None or r[0] % 20 == 0]
    got = [tuple(r) for r in mine_hard_negatives(table.where("vec_id is null or vec_id % 20 = 0"), table).collect()]
    # Row 20 stands twice among the candidates, so equal rows may follow each other in a result.
    assert set(got) == by_loops(anchors, rows) and len({r[0] for r in got}) > 10


def test_empty_tables_and_lone_rows_give_no_rows(spark):
    rows = spark.createDataFrame([(1, 0, [1, 2], "", 0)], SCHEMA)
    assert mine_hard_negatives(rows, rows).count() == 0
    assert mine_hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
