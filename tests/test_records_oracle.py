"""Record queries against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from sftloom.plans import prepare, records
from tests.oracle import assert_same

CASES = [
    (prepare.prepare_sft_dataset, prepare.PREPARED_EXAMPLES_SQL),
    (prepare.prepare_sft_dataset_human_assistant, prepare.HUMAN_ASSISTANT_EXAMPLES_SQL),
    (prepare.train_eval_split_job, prepare.TRAIN_EVAL_SPLIT_SQL),
    (prepare.split_counts_job, prepare.SPLIT_COUNTS_SQL),
    (prepare.eval_prompt_set, prepare.EVAL_PROMPT_SET_SQL),
    (prepare.split_leakage_check, prepare.SPLIT_LEAKAGE_SQL),
    (prepare.load_training_splits, prepare.LOAD_TRAINING_SPLITS_SQL),
    (prepare.duplicate_training_examples, prepare.DUPLICATE_EXAMPLES_SQL),
    (records.select_qa_by_keys, records.SELECT_QA_DEFAULT_KEYS_SQL),
    (records.rejected_records, records.REJECTED_RECORDS_SQL),
    (records.check_record_keys, records.CHECK_RECORD_KEYS_SQL),
    (records.record_field_profile, records.RECORD_FIELD_PROFILE_SQL),
    (records.nonstring_value_report, records.NONSTRING_VALUES_SQL),
    (records.source_file_quality, records.SOURCE_FILE_QUALITY_SQL),
    (records.reload_changes, records.RELOAD_CHANGES_SQL),
    (records.repeated_questions, records.REPEATED_QUESTIONS_SQL),
    (records.records_as_of_job, records.RECORDS_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), tables, sql)
