"""Physical plan shapes of the core jobs: what must never appear, and what must."""

import contextlib
import io
import re

import pytest

from learnscope.plans import gold, jobs, silver
from tests.helpers import data_dir

CORE = [silver.activity_windows_job, silver.attributed_video_events_job, silver.attributed_assessment_events_job,
        silver.video_signals_job, silver.assessment_signals_job, silver.video_sessions_job,
        gold.activity_engagement_job, gold.activity_funnel_job, gold.cumulative_engagement_job,
        jobs.study_sessions, jobs.replies_per_window, jobs.daily_active_students, jobs.reply_latency]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_cartesian_nested_loop_or_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "FlatMapGroupsInPandas"):
        assert banned not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), "window without partition"


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(silver.activity_windows_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(direction), EqualTo(direction,outbound)" in plan
    assert "ReadSchema: struct<student_id:string,activity_id:string,message_ts:string,direction:string," \
           "message_type:string>" in plan


def test_stratified_sample_limits_groups_before_the_shuffle(spark):
    plan = plan_of(jobs.stratified_event_sample(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_stratified_sample_ranks_only_the_lowest_draws(spark):
    plan = plan_of(jobs.stratified_event_sample(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan[plan.index("WindowGroupLimit"):]


def test_source_profile_groups_each_column_by_itself(spark):
    assert "Expand" not in plan_of(jobs.source_profile(spark, data_dir("sf0.001")))
