"""Reports on made-up rows, with results worked out by hand from the rules."""

from datetime import date

import pytest

from learnscope.plans import gold, quality, reports, silver
from learnscope.sources.schemas import SOURCE_SCHEMAS
from tests.fixture_tables import fixture_sources


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def messages(spark, payloads, kind="text"):
    return spark.createDataFrame([("S1", "A1", "2025-03-01 09:00:00", "inbound", kind, p) for p in payloads], SOURCE_SCHEMAS["bq_messages"])


def test_payload_fields(spark):
    cases = {
        '{"url":"x"}': (True, "x", None), '{"url":"x"} trailing': (False, None, None), '{"url":"x","url":"y"}': (True, "y", None),
        '{"url":5}': (True, None, None), '{"text":" \\u00e9\\n "}': (True, None, " é\n "), None: (False, None, None), "[1]": (False, None, None),
        '{"url":"x"': (False, None, None), '{"url":null}': (True, None, None), "{}": (True, None, None), "": (False, None, None),
        "{'url':'x'}": (False, None, None), '{"url":"x"}] junk': (False, None, None), '{"url":"x"}} junk': (False, None, None), '{"n":NaN,"url":"x"}': (False, None, None),
        '{"n":{"url":"z"},"url":"x"}': (True, "x", None), '{"url":"x"},{"url":"y"}': (False, None, None),
    }
    for payload, expected in cases.items():
        r = reports.payload_fields(messages(spark, [payload])).first()
        assert (r.is_valid_json, r.url, r.text) == expected, payload


def test_range_violations_skip_nulls(spark):
    video = spark.createDataFrame([("S", "A", "t", "e", p) for p in (-1.0, 0.0, 100.0, 100.5, None)], SOURCE_SCHEMAS["bq_video_events"])
    scores = [("scored", -1.0, 5.0), ("scored", 6.0, 5.0), ("scored", None, 5.0), (None, 3.0, 5.0), ("started", 3.0, None)]
    assessments = spark.createDataFrame([("S", "A", "t", "quiz", *x) for x in scores], SOURCE_SCHEMAS["bq_assessment_events"])
    assert rows(quality.range_violations(video, assessments), "rule", "rows") == {
        ("progress_out_of_range", 2), ("score_negative", 1), ("score_above_max", 1), ("score_on_unscored", 1), ("scored_without_score", 1)}


def test_times_with_a_final_newline_do_not_parse(spark):
    from learnscope.functions import parse_ts
    df = spark.createDataFrame([("2025-03-01 09:00:00",), ("2025-03-01 09:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_ts("t")).collect()] == [False, True]


def test_reply_sentiment_mix(spark):
    # Made-up replies of one activity: a help request that is also a question, a question, two acknowledgements and three others.
    said = ["Help, what is this", "really?", "OK", "fine. yes!", "helpful", "hello"]
    df = messages(spark, ['{"text":"%s"}' % x for x in said] + [None])
    r = reports.reply_sentiment_mix(df).first()
    assert (r.replies, r.help_share, r.question_share, r.acknowledgement_share) == (7, 1 / 7, 1 / 7, 2 / 7)


def test_school_weekly_engagement_trend(src):
    trend = reports.school_weekly_engagement_trend(gold.engagement_from_sources(src), src.students)
    # S1 is reached for A1 and S2 for A1 in the week of 24 February, S1 for A2 in that of 10 March; S4 belongs to SCH2.
    assert rows(trend, *trend.columns) == {
        ("SCH1", date(2025, 2, 24), 2, 0.5, 0.5, None, None), ("SCH1", date(2025, 3, 10), 1, 1.0, 0.0, 0.5, 0.5),
        ("SCH2", date(2025, 2, 24), 1, 0.0, 1.0, None, None)}


def test_quiz_score_summary_uses_the_latest_score(src):
    windows = silver.activity_windows(src.messages)
    summary = reports.quiz_score_summary(silver.assessment_signals(silver.attributed_assessment_events(src.assessments, windows)))
    found = [r for r in summary.collect() if r.activity_id == "A1"]
    assert len(found) == 1 and 0.4 in tuple(found[0])


def test_funnel_by_school(src):
    found = reports.funnel_by(gold.engagement_from_sources(src), src.students, "school_id")
    counts = {r.school_id: (r.students_reached, r.students_watched_video, r.students_quiz_completed, r.students_project_submitted) for r in found.collect()}
    assert counts["SCH1"] == (3, 2, 1, 1) and counts["SCH2"] == (1, 0, 1, 0)


def test_reply_latency(src):
    found = {(r.student_id, r.activity_id): r.reply_seconds for r in reports.reply_latency(src.messages).collect()}
    assert found["S1", "A1"] == 1800
    assert all(v is None for k, v in found.items() if k != ("S1", "A1"))
