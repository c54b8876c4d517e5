"""Physical plans: built-ins only, pushed-down filters, bounded top-N."""

import os

from tests.conftest import data_root
from tidewater.operators.ranking import top2_changelog
from tidewater.operators.readings import valid_readings
from tidewater.plans import running_jobs
from tidewater.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _base():
    return os.path.join(data_root(), "sf0.001")


def _top2_log(spark, base_dir):
    return top2_changelog(valid_readings(read_table(spark, base_dir, "readings")))


def test_top_n_is_limited_before_the_shuffle(spark):
    p = _plan(running_jobs.top2_per_id(spark, _base()))
    assert "WindowGroupLimit" in p
