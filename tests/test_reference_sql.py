"""Each standard report agrees with its independent DuckDB statement."""

import pytest

from shoplens.plans import jobs
from shoplens.plans.reference_sql import reference_sql, reports_with_sql
from tests.compare import assert_same


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same(df, sf_small, reference_sql(name))


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, reference_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_stagnation_diagnosis_on_folders_with_a_stall(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    df = jobs.stagnation_diagnosis(spark, d)
    assert df.count() >= 1
    assert_same(df, d, reference_sql("stagnation_diagnosis"))
