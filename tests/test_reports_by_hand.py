"""Reports over the hand-made tables, run as scheduled jobs, with every row worked out by hand.

S1 has the windows A1 (1 to 11 March, 9:00) and A2 (11 to 18 March), S4 has A1 (1 to 8 March);
S2's only message is of a type that opens none, and S3 never appears.
"""

from collections import Counter
from datetime import date, datetime
from uuid import uuid4

import pytest

from learnscope.plans import jobs, silver
from learnscope.sources.schemas import SOURCE_SCHEMAS
from tests.fixture_tables import ASSESSMENTS, MESSAGES, STUDENTS, VIDEO


def at(day, hour=9, minute=0):
    return datetime(2025, 3, day, hour, minute)


def written(spark, *tables):
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/made-up-{uuid4().hex}"
    for (name, schema), rows in zip(SOURCE_SCHEMAS.items(), tables):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return written(spark, STUDENTS, MESSAGES, VIDEO, ASSESSMENTS)


EXPECTED = {
    # A1: 240 and 168 hours; only the former is longer than seven days.
    "window_length_stats": [("A1", 2, 0, 1, 204.0, 240.0), ("A2", 1, 0, 0, 168.0, 168.0)],
    "time_to_first_view": [("S1", "A1", at(1), 0, 0), ("S1", "A2", at(11), 0, 0), ("S4", "A1", at(1), 60, 60)],
    # S1 peaks at 80 in A1 and at 90 in A2, S4 never gets beyond 0.
    "video_dropoff_curve": [("A1", 0, 2, 1.0), *(("A1", t, 1, 0.5) for t in range(10, 90, 10)), ("A1", 90, 0, 0.0), ("A1", 100, 0, 0.0),
                            *(("A2", t, 1, 1.0) for t in range(0, 100, 10)), ("A2", 100, 0, 0.0)],
    # In A1 S1 falls from 20 to 10 after three events; in A2 an unknown progress ends the first session.
    "rewatch_rate": [("A1", 2, 1, 0.5, 1, 1.5), ("A2", 1, 1, 1.0, 1, 2.0)],
    "completion_without_start": [("S1", "A2", "project", at(12, 10)), ("S4", "A1", "quiz", at(2, 10))],
    "help_request_rate": [("A1", 3, 1, 1, 1 / 3), ("A2", 1, 0, 0, 0.0)],
    "activity_catalog": [("A1", at(1), at(2), 2, 3, 2, 0, 1), ("A2", at(11), at(11), 1, 1, 0, 1, 0)],
    "activity_daily_funnel": [("A1", date(2025, 3, 1), 2, 1, 0, 2, 0), ("A2", date(2025, 3, 11), 1, 1, 1, 0, 1)],
    "cohort_engagement_by_grade": [(6, 1, 1, 0, 1, 0), (7, 3, 2, 2, 1, 1)],
    "student_engagement_profile": [("S1", 3, 2, 1, 2, 1, 1, 1, 85.0, at(12, 10)), ("S2", 1, 1, 0, 0, 0, 0, 0, None, at(1)), ("S4", 1, 1, 0, 0, 0, 1, 0, 0.0, at(2, 10))],
    "unattributed_video_events": [("S1", "after_windows", 1), ("S1", "before_first", 1), ("S2", "no_window", 1)],
    # S1's event of 11 March, 9:00 is labelled A1 and lands in A2, that labelled A9 in A1.
    "activity_label_drift": [("assessment", "A1", 5, 5, 0, 0), ("assessment", "A2", 1, 1, 0, 0), ("video", "A1", 7, 6, 1, 2), ("video", "A2", 2, 2, 0, 1), ("video", "A9", 1, 0, 1, 0)],
    "longest_active_streak": [("S1", 5, 3, date(2025, 3, 10), date(2025, 3, 18)), ("S2", 1, 1, date(2025, 3, 1), date(2025, 3, 1)), ("S4", 2, 2, date(2025, 3, 1), date(2025, 3, 2))],
    # A gap of exactly 30 minutes, from 9:30 to 10:00, parts two sessions.
    "study_sessions": [("S1", at(1, 8, 59), at(1, 9, 30), 6, 1860), ("S1", at(1, 10), at(1, 10, 11), 3, 660), ("S1", at(1, 11), at(1, 11), 1, 0), ("S1", at(10), at(10), 1, 0),
                       ("S1", at(11), at(11, 9, 10), 3, 600), ("S1", at(12, 10), at(12, 10), 1, 0), ("S1", at(18), at(18), 1, 0), ("S2", at(1, 10), at(1, 10), 1, 0),
                       ("S4", at(1, 9, 1), at(1, 9, 1), 1, 0), ("S4", at(2, 10), at(2, 10), 1, 0)],
    # 1 and 2 March belong to the week of 24 February; nobody is active in the week after.
    "weekly_retention_cohorts": [(date(2025, 2, 24), 0, 3, 3, 1.0), (date(2025, 2, 24), 2, 3, 1, 1 / 3), (date(2025, 2, 24), 3, 3, 1, 1 / 3)],
    "reminder_effect": [("repeated", 1, 1, 0, 1, 0, 1.0, 0.0, 1.0, 0.0), ("single", 2, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5)],
    "inactive_students": [("S1", "SCH1", 7, at(18)), ("S2", "SCH1", 7, at(1, 10)), ("S3", "SCH2", 7, None), ("S4", "SCH2", 6, at(2, 10))],
    "source_freshness": [("bq_assessment_events", at(12, 10), 1934.0, True), ("bq_messages", at(11), 1959.0, True), ("bq_video_events", at(18), 1791.0, True)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    assert Counter(map(tuple, getattr(jobs, name)(spark, folder).collect())) == Counter(EXPECTED[name])


def test_video_session_stats(spark, folder):
    assert Counter(map(tuple, silver.video_session_stats_job(spark, folder).collect())) == Counter([
        ("S1", "A1", 1, 3, at(1), at(1, 9, 10), 20.0, 1), ("S1", "A1", 2, 2, at(1, 9, 15), at(10), 80.0, 0),
        ("S1", "A2", 1, 2, at(11), at(11, 9, 5), 0.0, 1), ("S1", "A2", 2, 1, at(11, 9, 10), at(11, 9, 10), 90.0, 0), ("S4", "A1", 1, 1, at(1, 9, 1), at(1, 9, 1), 0.0, 1)])


def test_reports_on_dirty_rows(spark):
    """A repeated and a conflicting roster row, messages of nobody and of an unknown id, and a score given twice."""
    unknown = ("s1", "A1", "2025-03-01 09:00:00", "inbound", "text", None)
    folder = written(spark, [*STUDENTS, STUDENTS[0], ("S2", "SCH1", 8, "Town", None, "male")], [*MESSAGES, (None, *unknown[1:]), unknown, unknown], VIDEO,
                     [*ASSESSMENTS, ("S1", "A9", "2025-03-01 10:11:00", "quiz", "scored", 5.0, 10.0)])

    def rows(name):
        return set(map(tuple, getattr(jobs, name)(spark, folder).collect()))

    assert rows("roster_duplicates") == {("S1", 2, 1, 1, False), ("S2", 2, 2, 2, True)}
    assert {(r[0], r[2], r[-1]) for r in rows("roster_current")} == {("S1", 7, 2), ("S2", 8, 2), ("S3", 7, 1), ("S4", 6, 1)}
    assert rows("orphan_student_events") == {("bq_assessment_events", 7, 0, 0, 0), ("bq_messages", 9, 2, 1, 1), ("bq_video_events", 13, 0, 0, 0)}
    assert rows("exact_duplicate_report") == {("bq_assessment_events", 7, 7, 0, 1), ("bq_messages", 9, 8, 1, 2), ("bq_video_events", 13, 13, 0, 1), ("crm_students", 6, 5, 1, 2)}
    assert rows("conflicting_assessment_scores") == {("S1", at(1, 10, 11), "quiz", "scored", 2, 2, 5.0, 9.0)}
