"""Few-shot prompts against a plain loop over all pairs of questions."""

import re

import numpy as np
import pyarrow as pa
import pytest

from sftloom.operators import similar_sets
from sftloom.plans import few_shot, prepare


@pytest.mark.parametrize("which, block", [("sf0.01", 4096), ("sf0.01", 60), ("odd", 4096)])
def test_prompts_show_the_most_similar_examples(spark, data_root, monkeypatch, which, block):
    monkeypatch.setattr(similar_sets, "SET_BLOCK", block)
    monkeypatch.setattr(similar_sets, "QUERY_BLOCK", block // 4)
    monkeypatch.setattr(similar_sets, "WORDS_AT_ONCE", block // 2)
    tables = f"{data_root}/{which}"
    questions = {r.record_id: r.question for r in prepare.current_qa(spark, tables).collect()}
    words = {i: frozenset(w.lower() for w in re.findall("[A-Za-z0-9]+", q or "")) for i, q in questions.items()}
    train = {r.record_id: r.text for r in prepare.prepare_sft_dataset(spark, tables).where("split = 'train'").collect()}
    first = {}
    for i in sorted(train):
        first.setdefault(words[i], i)
    got = {r.record_id: r for r in few_shot.few_shot_eval_prompts(spark, tables).collect()}
    prompts = {r.record_id: r.prompt for r in prepare.eval_prompt_set(spark, tables).collect()}
    assert set(got) == set(prompts)
    for i, prompt in prompts.items():
        scored = sorted((-len(w & words[i]) / len(w | words[i]), j) for w, j in first.items() if w & words[i] and w != words[i])[:3]
        assert got[i].example_ids == [j for _, j in scored] and got[i].similarities == [-s for s, _ in scored]
        assert got[i].prompt == "".join(train[j] + "\n" for _, j in scored) + prompt


def test_only_common_words_are_compared_for_all_pairs(monkeypatch):
    for name, size in ("QUERY_TILE", 64), ("SET_TILE", 200), ("WORDS_AT_ONCE", 7), ("PAIRS_AT_ONCE", 50):
        monkeypatch.setattr(similar_sets, name, size)
    rng, compared, matrix = np.random.default_rng(3), set(), similar_sets.Tile.matrix
    monkeypatch.setattr(similar_sets.Tile, "matrix", lambda tile, places: compared.update(places.tolist()) or matrix(tile, places))
    # Made-up sets for the test: 20 words that many sets hold and 5,000 that few do; some sets are equal.
    sets = [sorted({*rng.integers(0, 20, 4).tolist(), *rng.integers(20, 5020, i % 7).tolist()}) for i in range(700)]
    sets[300:320] = sets[:20]
    table = pa.table([pa.array(range(700)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "words"])
    schema = pa.schema([("id", pa.int64()), ("match", pa.int64()), ("similarity", pa.float64())])
    got = similar_sets._search(table.slice(0, 150), table.slice(150), 3, schema).to_pylist()
    want = []
    for i in range(150):
        a = set(sets[i])
        scored = sorted((-len(a & set(b)) / len(a | set(b)), j) for j, b in enumerate(sets[150:], 150) if a & set(b) and a != set(b))[:3]
        want += [{"id": i, "match": j, "similarity": -s} for s, j in scored]
    assert got == want and 0 < len(compared) < 100
