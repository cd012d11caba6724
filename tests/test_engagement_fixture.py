"""The engagement models on a hand-made fixture with values derived by hand from the rules."""

from datetime import datetime

import pytest

from learnscope.plans import gold, silver
from tests.fixture_tables import fixture_sources


def t(md_hm):
    day, clock = md_hm.split(" ")
    month, d = day.split("-")
    hh, mm = clock.split(":")
    return datetime(2025, int(month), int(d), int(hh), int(mm))


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


def by_pair(df, *cols):
    return {(r["student_id"], r["activity_id"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_windows(src):
    w = by_pair(silver.activity_windows(src.messages), "window_start_ts", "window_end_ts")
    assert w == {
        ("S1", "A1"): (t("03-01 09:00"), t("03-11 09:00")),
        ("S1", "A2"): (t("03-11 09:00"), t("03-18 09:00")),
        ("S4", "A1"): (t("03-01 09:00"), t("03-08 09:00")),
    }


def test_attribution_and_counts(src):
    windows = silver.activity_windows(src.messages)
    assert silver.attributed_video_events(src.video, windows).count() == 9
    assert silver.attributed_assessment_events(src.assessments, windows).count() == 6
    assert silver.activity_spine(src.messages, src.video, src.assessments).count() == 5
    assert silver.message_signals(src.messages).count() == 4


def test_message_signals(src):
    m = by_pair(silver.message_signals(src.messages), "total_messages", "outbound_message_count",
                "inbound_message_count", "video_link_count", "project_prompt_count", "help_message_count",
                "is_reached", "quiz_prompt_count", "text_message_count")
    assert m[("S1", "A1")] == (3, 2, 1, 1, 1, 1, 1, 0, 0)
    assert m[("S2", "A1")][6] == 1 and m[("S2", "A1")][3:6] == (0, 0, 0)


def test_video_signals(src):
    windows = silver.activity_windows(src.messages)
    v = by_pair(silver.video_signals(silver.attributed_video_events(src.video, windows)),
                "video_started_ts", "video_completed_ts", "video_max_progress", "video_session_count",
                "best_session_max_progress", "has_video_started", "has_video_completed")
    assert v == {
        ("S1", "A1"): (t("03-01 09:00"), None, 80.0, 2, 20.0, 1, 0),
        ("S1", "A2"): (t("03-11 09:00"), t("03-11 09:10"), 90.0, 2, 0.0, 1, 1),
        ("S4", "A1"): (t("03-01 09:01"), None, 0.0, 1, 0.0, 1, 0),
    }


def test_assessment_signals(src):
    windows = silver.activity_windows(src.messages)
    a = by_pair(silver.assessment_signals(silver.attributed_assessment_events(src.assessments, windows)),
                "quiz_started_ts", "quiz_completed_ts", "quiz_is_started", "quiz_is_completed", "quiz_score",
                "quiz_max_score", "project_started_ts", "project_completed_ts", "project_is_started",
                "project_is_completed", "project_score", "project_max_score")
    none6 = (None,) * 6
    assert a[("S1", "A1")] == (t("03-01 10:00"), t("03-01 10:10"), 1, 1, 4.0, 10.0) + none6
    assert a[("S1", "A2")] == none6 + (None, t("03-12 10:00"), 0, 1, None, None)
    assert a[("S4", "A1")] == (None, t("03-02 10:00"), 0, 1, None, None) + none6


def test_engagement_funnel_and_cohort(src):
    e = gold.engagement_from_sources(src)
    got = by_pair(e, *gold.ENGAGEMENT_COLUMNS[2:])
    assert got == {
        ("S1", "A1"): (1, t("03-01 09:00"), 1, 80.0, 0, 1, 0, t("03-02 09:00")),
        ("S1", "A2"): (1, t("03-11 09:00"), 0, 90.0, 1, 0, 1, t("03-12 10:00")),
        ("S1", "A9"): (0, None, 0, None, 0, 0, 0, None),
        ("S2", "A1"): (1, t("03-01 09:00"), 0, None, 0, 0, 0, t("03-01 09:00")),
        ("S4", "A1"): (1, t("03-01 09:00"), 0, 0.0, 0, 1, 0, t("03-02 10:00")),
    }
    f = {r["activity_id"]: tuple(r)[1:] for r in gold.activity_funnel(e).collect()}
    assert f["A1"][:5] == (3, 1, 2, 2, 0)
    assert f["A1"][5:] == pytest.approx((1 / 3, 2.0, 1.0, 0.0))
    assert f["A2"] == (1, 1, 0, 0, 1, 1.0, 0.0, None, None)
    assert f["A9"] == (0, 0, 0, 0, 0, None, None, None, None)
    c = {r["student_id"]: tuple(r)[1:] for r in gold.cumulative_engagement(e, src.students).collect()}
    assert c == {"S1": (2, 1, 1), "S2": (0, 0, 0), "S3": (None, None, None)}
