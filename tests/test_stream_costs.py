"""Test the overhead of streaming jobs per fix and per state row. All test data is synthetic."""

import re
from tests.town import make_fix
from tripgrid.sources.feeds import read_feed
from tripgrid.streaming.sessions import TripSessions


def get_analyzed_plans(job, landing_dir):
    """Return the analyzed logical plan of each step in a job."""
    job.follow = lambda _, schema: read_feed(job.spark, str(landing_dir), schema)
    job.append_to = lambda _, df: df._jdf.queryExecution().analyzed().toString()
    return list(job.steps(read_feed(job.spark, str(landing_dir))))


def assert_plan_is_efficient(plan):
    """Assert that time arithmetic avoids decimals and the stateful operator gets its fields packed in one column."""
    assert "decimal" not in plan
    state_inputs = re.search(r"FlatMapGroupsInPandasWithState \w+\((.*?)\)", plan)[1]
    assert set(re.findall(r"(\w+)#", state_inputs)) <= {"bucket", "leg", "row"}


def test_session_steps_have_efficient_plans(spark, tmp_path):
    for plan in get_analyzed_plans(TripSessions(spark, f"{tmp_path}/job"), tmp_path):
        assert_plan_is_efficient(plan)
