"""Reports over the stored warehouse tables: same figures as from raw records, without reading those."""

import datetime as dt
import os

import pytest

from aerisk.plans import patients, reports
from aerisk.plans.cycle import refresh_cycle_run, seed_alert_log


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_means_and_counts_join_no_patients_to_events(spark, root):
    """The cohort is counted per location before events meet it."""
    for report in (reports.pollutant_trend, reports.weather_by_location):
        plan = report(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert "final_risk_score" not in plan and "patients#" in plan
