"""Generation runs that stop and go on."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sftloom.operators import inference as ops
from sftloom.operators.tokenizer import default_tokenizer_spec
from sftloom.plans import inference
from tests.echo_model import PromptEchoModel


def test_a_second_run_answers_only_what_is_left(spark, sf001, scratch, monkeypatch):
    eos = default_tokenizer_spec().eos_id
    generate, asked = ops.generate_answers, []

    def stop_at_the_third(df, *args, **kwargs):
        asked.append({r.request_id for r in df.collect()})
        if len(asked) == 3:
            raise KeyboardInterrupt
        return generate(df, *args, **kwargs)

    monkeypatch.setattr(ops, "generate_answers", stop_at_the_third)
    os.makedirs(f"{scratch}/answers/stopped/_temporary")
    with pytest.raises(KeyboardInterrupt):
        inference.batch_generate_answers(spark, sf001, lambda: PromptEchoModel(eos), answers_dir=f"{scratch}/answers", parts=4)
    first = asked[:2]
    got = inference.batch_generate_answers(spark, sf001, lambda: PromptEchoModel(eos), answers_dir=f"{scratch}/answers", parts=4).collect()
    again = set().union(*asked[3:])
    everyone = set(pq.read_table(f"{sf001}/prompts.parquet")["request_id"].to_pylist())
    assert again == everyone - set().union(*first) and all(first)
    assert sorted(r.request_id for r in got) == sorted(everyone)


@pytest.mark.parametrize("which, batch_size", [("sf0.01", 16), ("sf0.1", 16), ("odd", 3)])
def test_open_requests_fill_batches_of_equal_settings(spark, data_root, which, batch_size):
    tables = f"{data_root}/{which}"
    prompts = {r["request_id"]: r for r in pq.read_table(f"{tables}/prompts.parquet").to_pylist() if r["question"] is not None}
    last, answered = defaultdict(int), set()
    for g in pq.read_table(f"{tables}/generations.parquet").to_pylist():
        last[g["request_id"]] = max(last[g["request_id"]], g["attempt"])
        if g["model_tag"] == "sft-adapter-b" and g["status"] == "ok" and g["output_ids"] is not None:
            answered.add(g["request_id"])
    rows = inference.resume_generation_run(spark, tables, batch_size=batch_size).collect()
    assert sorted(r.request_id for r in rows) == sorted(set(prompts) - answered)
    batches, kinds = defaultdict(list), defaultdict(list)
    for r in rows:
        p = prompts[r.request_id]
        settings = tuple(p[c] if p[c] is not None else d for c, d in ops.DEFAULTS.items()) + (p["do_sample"],)
        assert r.attempt == last[r.request_id] + 1 and r.prompt == f"<s>[INST] {p['question']} [/INST]"
        assert (r.max_new_tokens, r.temperature, r.top_p, r.top_k, r.do_sample) == settings
        batches[r.batch_id].append((r.slot, settings))
        kinds[settings].append(r.batch_id)
    for batch in batches.values():
        assert sorted(s for s, _ in batch) == list(range(len(batch))) and len({s for _, s in batch}) == 1
    assert all(len(set(ids)) == math.ceil(len(ids) / batch_size) for ids in kinds.values())
