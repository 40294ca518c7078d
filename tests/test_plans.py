"""Physical plans: rules reach the Parquet scan, no Python runs on the rows."""

import pytest

from ledgerlight.operators import customers
from ledgerlight.plans import core, insights, reports
from ledgerlight.session import materialize


def _plan(df) -> str:
    # Scan metadata (filters, schema) is shortened in plan strings unless the limit is raised.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_rules_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(core.clean_order_lines(spark, sf0001))
    assert "PushedFilters" in plan
    assert "EqualTo(country,United Kingdom)" in plan
    assert "IsNotNull(customer_id)" in plan
    assert "GreaterThanOrEqual(unit_price,0.01)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.lines_by_country(spark, sf0001))
    assert "ReadSchema: struct<country:string>" in plan


def test_scoring_runs_without_python(spark, sf0001):
    plan = _plan(core.score_customers(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_a_small_price_list_is_sent_to_the_lines(spark, sf0001):
    assert "Exchange hashpartitioning" not in _plan(core.priced_lines(spark, sf0001))


def test_order_gaps_do_not_roll_the_lines_up_again(spark, sf0001):
    assert "total_x" not in _plan(core.order_gaps(spark, sf0001))


@pytest.mark.parametrize("job", [insights.segment_migration])
def test_features_are_not_stored_where_only_scores_count(spark, sf0001, monkeypatch, job):
    stored = []

    def keep(df, name):
        stored.append(df.columns)
        return materialize(df, name)

    monkeypatch.setattr(customers, "materialize", keep)
    job(spark, sf0001)
    assert stored == [["snapshot_date", "customer_id", *customers.RANKED]]
