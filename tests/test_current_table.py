"""The persistent current-records table: one load or many, merged once or twice, gives the same table."""

from pyspark.sql import functions as F

from sftloom.plans import records
from sftloom.sources.current_table import merge_loads, read_current
from sftloom.sources.tables import read_table
from tests.oracle import assert_same, rows_of


def test_one_load_matches_sql(spark, sf001, scratch):
    assert_same(records.refresh_current_records(spark, sf001, f"{scratch}/t"), sf001, records.REFRESH_CURRENT_RECORDS_SQL)


def test_monthly_loads_and_replays_give_the_same_table(spark, odd, scratch):
    qa = read_table(spark, odd, "qa_records")
    months = [r[0] for r in qa.select(F.date_format("ingested_at", "yyyy-MM")).distinct().collect()]
    target = f"{scratch}/t"
    # Later months first, then one month merged twice: order and replays must not matter.
    for m in sorted(months, reverse=True) + [months[0]]:
        merge_loads(spark, qa.where(F.date_format("ingested_at", "yyyy-MM") == m), target, m, n_buckets=16)
    got = read_current(spark, target).select(*records.refresh_current_records(spark, odd, f"{scratch}/u").columns)
    want = records.refresh_current_records(spark, odd, f"{scratch}/v")
    assert sorted(rows_of(got)) == sorted(rows_of(want))
    assert_same(want, odd, records.REFRESH_CURRENT_RECORDS_SQL)
