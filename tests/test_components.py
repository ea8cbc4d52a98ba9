"""Components against a plain search."""

import random

import pytest

from sftloom.operators.components import connect


def roots(links):
    root = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_every_id_finds_the_least_it_can_reach(spark, shape):
    rng = random.Random(6)
    ids = rng.sample(range(-10_000, 10_000), 400)
    links = {"chain": list(zip(ids, ids[1:])), "star": [(ids[0], i) for i in ids] * 2, "none": [],
             "random": [(rng.choice(ids), rng.choice(ids)) for _ in range(220)]}[shape]
    found = connect(spark.createDataFrame(links, "a long, b long")).collect()
    want = roots([link for link in links if link[0] != link[1]])
    assert len(found) == len(want) and {r.id: r.root for r in found} == want
