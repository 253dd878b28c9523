"""Check every report that can be expressed in SQL against its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from plaudit.cli import discover_reports
from tests.helpers import assert_matches_sql, plan_of


def get_reference_sql(report):
    module = f"{report.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), report.__name__.upper(), None
    )


REPORTS_WITH_SQL = [
    pytest.param(report, id=name)
    for name, report in discover_reports().items()
    if get_reference_sql(report)
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_tables(spark, data_root, report):
    data_dir = str(data_root / "sf0.001")
    result = report(spark, data_dir)
    assert_matches_sql(result, get_reference_sql(report), data_dir)
    plan = plan_of(result)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_case_tables(spark, awkward_dir, report):
    assert_matches_sql(
        report(spark, awkward_dir), get_reference_sql(report), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["reviews_with_app_approval", "sentence_sentiment", "upsert_all_columns"]
)
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_report_matches_sql_without_broadcasts(spark, awkward_dir, name):
    report = discover_reports()[name]
    assert_matches_sql(
        report(spark, awkward_dir), get_reference_sql(report), awkward_dir
    )


def test_summary_reads_two_columns_and_registers_temp_view(spark, awkward_dir):
    assert "ReadSchema: struct<app_id:bigint,recommended:boolean>" in plan_of(
        discover_reports()["app_approval_summary"](spark, awkward_dir)
    )
    assert spark.sql("SELECT count(*) FROM app_reviews").first()[0] == 320


def test_approval_join_does_not_shuffle_reviews(spark, awkward_dir):
    plan = plan_of(discover_reports()["reviews_with_app_approval"](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
