"""Shared pieces of the reference SQL that states what the record queries return (DuckDB dialect)."""

# Current version of each record: latest ingested_at, ties to the greatest record_json.
CURRENT_RECORDS_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, record_json DESC) AS rn
    FROM qa_records) WHERE rn = 1)"""

# Exact seeded split of the current records (test_size 0.1, seed 42): rank by md5('42:' || record_id).
SPLIT_CTE = CURRENT_RECORDS_CTE + """,
ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY md5('42:' || record_id::VARCHAR), record_id) AS shuffle_rank
  FROM cur),
split AS (
  SELECT *, CASE WHEN shuffle_rank <= ceil(0.1::DOUBLE * n) THEN 'eval' ELSE 'train' END AS split
  FROM ranked)"""
