"""Jobs over the raw record table: current versions, checks, profiles and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sftloom.operators import records as ops
from sftloom.operators.latest import current_records, records_as_of
from sftloom.sources.current_table import merge_loads, read_current
from sftloom.sources.json_arrays import read_json_array
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table
from sftloom.plans.sql_common import CURRENT_RECORDS_CTE


def _qa(spark, tables_dir):
    return read_table(spark, tables_dir, "qa_records")


def select_qa_by_keys(spark: SparkSession, tables_dir: str, question_key: str = "Question",
                      answer_key: str = "Response") -> DataFrame:
    """The values under the given exact keys of each current record, read from its JSON text."""
    return ops.select_qa(current_records(_qa(spark, tables_dir), columns=[]), question_key, answer_key)


def rejected_records(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Current records the completeness filter drops, with the reason; also written to a quarantine table."""
    rejected = ops.rejected_records(current_records(
        _qa(spark, tables_dir), columns=["src_file", "pos", "record_keys", "question", "response"]))
    path = quarantine_dir or f"{job_dir(spark, 'rejected_records')}/quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def check_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key presence over the current records, with the required keys always reported."""
    return ops.check_record_keys(current_records(_qa(spark, tables_dir), columns=["record_keys"]))


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty, blank and edge-space counts and lengths of the text fields of current records."""
    return ops.record_field_profile(current_records(_qa(spark, tables_dir)))


def nonstring_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records whose question, response or reasoning holds a non-string JSON value."""
    return ops.nonstring_values(current_records(_qa(spark, tables_dir), columns=[]))


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: current, complete, rejected, empty and reloaded element counts."""
    return ops.source_file_quality(current_records(
        _qa(spark, tables_dir), with_load_stats=True, columns=["src_file", "question", "response", "record_keys"]))


def reload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields changed at each reload of a source element."""
    return ops.reload_changes(_qa(spark, tables_dir))


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions held by more than one current record."""
    return ops.repeated_questions(current_records(_qa(spark, tables_dir), columns=["question", "response"]))


def approx_distinct_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct question counts per source file."""
    return ops.approx_distinct_questions(current_records(_qa(spark, tables_dir), columns=["src_file", "question"]))


def records_as_of_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Current records as they stood at ``cutoff``, an ISO instant."""
    return records_as_of(_qa(spark, tables_dir), cutoff)


def refresh_current_records(spark: SparkSession, tables_dir: str, target: str | None = None,
                            load_id: str = "full") -> DataFrame:
    """Merges the record table as one load into a persistent current-records table and returns that table."""
    target = target or f"{job_dir(spark, 'refresh_current_records')}/current_records"
    merge_loads(spark, _qa(spark, tables_dir), target, load_id)
    cols = ["record_id", "src_file", "pos", "ingested_at", "question", "response", "reasoning", "record_keys",
            "record_json", "n_loads", "first_ingested_at"]
    return read_current(spark, target).select(*cols)


def ingest_source_files(spark: SparkSession, paths) -> DataFrame:
    """One row per element of JSON-array source files, with a fixed schema; malformed files fail."""
    return read_json_array(spark, paths)


# Reference SQL (DuckDB) for the queries above, over the raw record table.
SELECT_QA_DEFAULT_KEYS_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT record_id, json_extract_string(record_json, '$.Question') AS question,
       json_extract_string(record_json, '$.Response') AS answer FROM cur"""

REJECTED_RECORDS_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT record_id, src_file, pos, record_keys,
       CASE WHEN question IS NULL AND response IS NULL THEN 'missing_both'
            WHEN question IS NULL THEN 'missing_question' ELSE 'missing_answer' END AS reason
FROM cur WHERE question IS NULL OR response IS NULL"""

CHECK_RECORD_KEYS_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
present AS (SELECT k AS key, count(*) AS n_present
            FROM (SELECT DISTINCT record_id, unnest(record_keys) AS k FROM cur) GROUP BY k),
keys AS (SELECT key FROM present UNION SELECT * FROM (VALUES ('Question'), ('Response')) r(key))
SELECT keys.key, keys.key IN ('Question', 'Response') AS required,
       coalesce(p.n_present, 0)::BIGINT AS n_present, (SELECT count(*) FROM cur)::BIGINT AS n_records,
       CASE WHEN keys.key IN ('Question', 'Response')
            THEN ((SELECT count(*) FROM cur) - coalesce(p.n_present, 0))::BIGINT END AS n_missing
FROM keys LEFT JOIN present p ON p.key = keys.key"""

RECORD_FIELD_PROFILE_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
vals AS (SELECT 'question' AS "column", question AS v FROM cur UNION ALL
         SELECT 'response', response FROM cur UNION ALL
         SELECT 'reasoning', reasoning FROM cur UNION ALL
         SELECT 'record_json', record_json FROM cur)
SELECT "column", count(*)::BIGINT AS n_rows, count_if(v IS NULL)::BIGINT AS n_null,
       count_if(v = '')::BIGINT AS n_empty,
       count_if(regexp_full_match(v, '[ \\t\\n\\r]+'))::BIGINT AS n_blank,
       count_if(v <> '' AND NOT regexp_full_match(v, '[ \\t\\n\\r]+')
                AND regexp_matches(v, '^[ \\t\\n\\r]|[ \\t\\n\\r]$'))::BIGINT AS n_edge_space,
       max(length(v))::BIGINT AS max_chars, sum(length(v))::BIGINT AS total_chars
FROM vals GROUP BY "column\""""

SOURCE_FILE_QUALITY_SQL = """WITH loads AS (SELECT record_id, count(*) AS n_loads FROM qa_records GROUP BY record_id),
""" + CURRENT_RECORDS_CTE + """
SELECT src_file, count(*)::BIGINT AS n_records,
       count_if(question IS NOT NULL AND response IS NOT NULL)::BIGINT AS n_kept,
       count_if(question IS NULL AND response IS NOT NULL)::BIGINT AS n_missing_question,
       count_if(question IS NOT NULL AND response IS NULL)::BIGINT AS n_missing_answer,
       count_if(question IS NULL AND response IS NULL)::BIGINT AS n_missing_both,
       count_if(len(record_keys) = 0)::BIGINT AS n_empty,
       count_if(n_loads > 1)::BIGINT AS n_reloaded
FROM cur JOIN loads USING (record_id) GROUP BY src_file"""

RELOAD_CHANGES_SQL = """WITH d AS (SELECT DISTINCT * FROM qa_records),
p AS (SELECT record_id, ingested_at, question, response, reasoning, record_keys,
             lag(ingested_at) OVER w AS prev_ingested_at, lag(question) OVER w AS pq, lag(response) OVER w AS pr,
             lag(reasoning) OVER w AS pz, lag(record_keys) OVER w AS pk, row_number() OVER w AS k
      FROM d WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at, record_json)),
c AS (SELECT record_id, prev_ingested_at, ingested_at,
             list_filter([CASE WHEN question IS DISTINCT FROM pq THEN 'question' END,
                          CASE WHEN response IS DISTINCT FROM pr THEN 'response' END,
                          CASE WHEN reasoning IS DISTINCT FROM pz THEN 'reasoning' END,
                          CASE WHEN record_keys IS DISTINCT FROM pk THEN 'record_keys' END], lambda x: x IS NOT NULL) AS changed
      FROM p WHERE k > 1)
SELECT * FROM c WHERE len(changed) > 0"""

REPEATED_QUESTIONS_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT question, count(*)::BIGINT AS n_records, count(DISTINCT response)::BIGINT AS n_distinct_responses,
       min(record_id) AS min_record_id
FROM cur WHERE question IS NOT NULL GROUP BY question HAVING count(*) >= 2"""

RECORDS_AS_OF_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, record_json DESC) AS rn
  FROM qa_records WHERE ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rn = 1"""

NONSTRING_VALUES_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
t AS (SELECT record_id, k AS key, json_type(record_json, '$.' || k) AS jt
      FROM cur, (VALUES ('Question'), ('Response'), ('Reasoning')) keys(k))
SELECT record_id, key,
       CASE WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN jt = 'BOOLEAN' THEN 'boolean'
            WHEN jt = 'ARRAY' THEN 'array' ELSE 'object' END AS json_type
FROM t WHERE jt IS NOT NULL AND jt NOT IN ('VARCHAR', 'NULL')"""

REFRESH_CURRENT_RECORDS_SQL = """SELECT record_id, src_file, pos, ingested_at, question, response, reasoning, record_keys, record_json,
       n_loads::BIGINT AS n_loads, first_ingested_at FROM (
  SELECT *, count(*) OVER (PARTITION BY record_id) AS n_loads, min(ingested_at) OVER (PARTITION BY record_id) AS first_ingested_at,
         row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, record_json DESC) AS rn
  FROM qa_records) WHERE rn = 1"""
