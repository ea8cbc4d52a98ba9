"""Properties that tie queries to each other."""

from sftloom.plans import prepare, records
from tests.oracle import rows_of


def test_records_as_of_a_late_cutoff_equal_the_current_table(spark, odd, scratch):
    late = records.records_as_of_job(spark, odd, "2100-01-01T00:00:00Z")
    current = records.refresh_current_records(spark, odd, f"{scratch}/t").drop("n_loads", "first_ingested_at")
    assert sorted(rows_of(late)) == sorted(rows_of(current.select(*late.columns)))


def test_both_templates_give_the_same_split(spark, odd, scratch):
    a = {r.record_id: r.split for r in prepare.prepare_sft_dataset(spark, odd, f"{scratch}/a").collect()}
    b = {r.record_id: r.split for r in prepare.prepare_sft_dataset_human_assistant(spark, odd, f"{scratch}/b").collect()}
    assert a == b


def test_eval_prompts_are_prefixes_of_their_examples(spark, odd, scratch):
    texts = {r.record_id: (r.split, r.text) for r in prepare.prepare_sft_dataset(spark, odd, f"{scratch}/p").collect()}
    prompts = prepare.eval_prompt_set(spark, odd).collect()
    assert len(prompts) == sum(1 for s, _ in texts.values() if s == "eval")
    for p in prompts:
        split, text = texts[p.record_id]
        assert split == "eval" and text.startswith(p.prompt)
