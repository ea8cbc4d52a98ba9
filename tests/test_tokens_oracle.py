"""Token and inference queries against their reference SQL."""

import pytest

from sftloom.plans import inference as inf
from sftloom.plans import tokens as tk
from tests.oracle import assert_same

CASES = [
    (tk.truncate_sequences, tk.TRUNCATE_SQL),
    (tk.pad_micro_batches, tk.PAD_SQL),
    (tk.causal_lm_labels, tk.LABELS_SQL),
    (tk.shuffle_epochs, tk.SHUFFLE_EPOCHS_SQL),
    (tk.pack_token_blocks, tk.PACK_BLOCKS_SQL),
    (tk.approx_token_heavy_hitters, tk.HEAVY_HITTERS_SQL),
    (tk.build_training_batches, tk.TRAINING_BATCHES_SQL),
    (tk.sequence_length_profile, tk.SEQUENCE_LENGTH_PROFILE_SQL),
    (tk.token_frequency_top_k, tk.TOKEN_TOP_K_SQL),
    (tk.special_token_audit, tk.SPECIAL_TOKEN_AUDIT_SQL),
    (tk.tokenization_coverage, tk.TOKENIZATION_COVERAGE_SQL),
    (tk.padding_vs_packing_cost, tk.PADDING_VS_PACKING_SQL),
    (tk.decode_token_seqs, tk.DECODE_TOKEN_SEQS_SQL),
    (inf.inference_requests_prepared, inf.PREPARED_REQUESTS_SQL),
    (inf.strip_prompt_ids, inf.STRIP_PROMPT_SQL),
    (inf.generation_length_stats, inf.GENERATION_LENGTH_SQL),
    (inf.request_outcomes, inf.REQUEST_OUTCOMES_SQL),
    (inf.orphan_generations, inf.ORPHAN_GENERATIONS_SQL),
    (inf.decode_generations, inf.DECODE_GENERATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), tables, sql)
