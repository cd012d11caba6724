"""Tie and NULL rules of the engagement model on made-up rows."""

import re
from datetime import datetime

from learnscope.operators.attribution import attribute, bucketed_windows
from learnscope.plans import silver
from learnscope.plans.reports import activity_subjects
from learnscope.sources.schemas import SOURCE_SCHEMAS
from learnscope.sources.tables import load_sources
from tests.helpers import data_dir


def msgs(spark, rows):
    return spark.createDataFrame([(s, a, ts, "outbound", "video_link", None) for s, a, ts in rows],
                                 SOURCE_SCHEMAS["bq_messages"])


def video(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["bq_video_events"])


def test_tied_anchors_give_the_greatest_id_the_window(spark):
    w = {r.activity_id: (r.window_start_ts, r.window_end_ts) for r in silver.activity_windows(
        msgs(spark, [("S", "A2", "2025-03-01 09:00:00"), ("S", "A1", "2025-03-01 09:00:00")])).collect()}
    start = datetime(2025, 3, 1, 9)
    assert w["A1"] == (start, start)
    assert w["A2"] == (start, datetime(2025, 3, 8, 9))


def test_null_start_window_affects_no_other(spark):
    w = {r.activity_id: (r.window_start_ts, r.window_end_ts) for r in silver.activity_windows(
        msgs(spark, [("S", "A1", "2025-03-01 09:00:00"), ("S", "A2", "bad time")])).collect()}
    assert w["A1"] == (datetime(2025, 3, 1, 9), datetime(2025, 3, 8, 9))
    assert w["A2"] == (None, None)


def test_null_progress_stays_and_null_peak_wins_a_tie(spark):
    m = msgs(spark, [("S", "A", "2025-03-01 09:00:00")])
    v = video(spark, [
        ("S", "A", "2025-03-01 09:01:00", "video_progress", 50.0),
        ("S", "A", "2025-03-01 09:02:00", "video_progress", 10.0),
        ("S", "A", "2025-03-01 09:03:00", "video_progress", None),
    ])
    ev = silver.attributed_video_events(v, silver.activity_windows(m))
    sig = silver.video_signals(ev).collect()[0]
    # 50 | 10, NULL: the NULL after 10 stays in the second session, which is longest.
    assert sig.video_session_count == 2
    assert sig.best_session_max_progress == 10.0
    v2 = video(spark, [
        ("S", "A", "2025-03-01 09:01:00", "video_progress", None),
        ("S", "A", "2025-03-01 09:02:00", "video_progress", 50.0),
    ])
    # NULL | 50: two one-event sessions tie and the NULL peak ranks highest.
    sig2 = silver.video_signals(silver.attributed_video_events(v2, silver.activity_windows(m))).collect()[0]
    assert sig2.video_session_count == 2
    assert sig2.best_session_max_progress is None


def test_minus_one_beats_null_under_one_key(spark):
    m = msgs(spark, [("S", "A", "2025-03-01 09:00:00")])
    v = video(spark, [
        ("S", "A", "2025-03-01 09:01:00", "video_progress", None),
        ("S", "A", "2025-03-01 09:01:00", "video_progress", -1.0),
    ])
    rows = silver.attributed_video_events(v, silver.activity_windows(m)).collect()
    assert [r.progress_percent for r in rows] == [-1.0]


def test_conflicting_scores_keep_the_highest(spark):
    m = msgs(spark, [("S", "A", "2025-03-01 09:00:00")])
    a = spark.createDataFrame([
        ("S", "A", "2025-03-01 10:00:00", "quiz", "scored", 3.0, 10.0),
        ("S", "A", "2025-03-01 10:00:00", "quiz", "scored", 7.0, None),
        ("S", "A", "2025-03-01 10:00:00", "quiz", "scored", 7.0, 10.0),
        ("S", "A", "2025-03-01 10:00:00", "quiz", "scored", None, 10.0),
    ], SOURCE_SCHEMAS["bq_assessment_events"])
    rows = silver.attributed_assessment_events(a, silver.activity_windows(m)).collect()
    assert [(r.score, r.max_score) for r in rows] == [(7.0, 10.0)]


def test_null_activity_reports_no_sessions(spark):
    m = spark.createDataFrame([("S", None, "2025-03-01 09:00:00", "outbound", "video_link", None)],
                              SOURCE_SCHEMAS["bq_messages"])
    v = video(spark, [("S", "A", "2025-03-01 09:01:00", "video_progress", 40.0)])
    sig = silver.video_signals(silver.attributed_video_events(v, silver.activity_windows(m))).collect()[0]
    assert sig.activity_id is None
    assert sig.video_session_count == 0 and sig.best_session_max_progress is None
    assert sig.video_max_progress == 40.0


def test_times_parse_only_in_the_exact_layout(spark):
    from learnscope.functions import parse_ts
    rows = [("2025-02-30 10:00:00",), ("2025-01-06 00:13:47",), ("2025-1-6 00:13:47",), ("2/5/2025 3:16",),
            ("2025-01-06 24:00:00",), ("2025-01-06T00:13:47",), (" 2025-01-06 00:13:47",), (None,),
            ("1970-01-01 00:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_ts("s")).collect()]
    assert got == [None, datetime(2025, 1, 6, 0, 13, 47), None, None, None, None, None, None, datetime(1970, 1, 1)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from learnscope.plans import jobs
    from tests.helpers import data_dir, spark_rows
    folder = data_dir("sf0.001")
    before = spark_rows(jobs.inactive_students(spark, folder)), spark_rows(jobs.source_freshness(spark, folder))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = spark_rows(jobs.inactive_students(spark, folder)), spark_rows(jobs.source_freshness(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_lower_median_takes_the_lower_middle(spark):
    from learnscope.plans.reports import lower_median
    rows = [("even", 4), ("even", 1), ("even", 3), ("even", 2), ("odd", 5), ("odd", 5), ("odd", 9),
            ("repeats", 7), ("repeats", 7), ("repeats", 7), ("repeats", 1), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in lower_median(df, "g", "v", "m").collect()}
    assert got == {"even": 2, "odd": 5, "repeats": 7}


def test_video_signals_shuffle_the_events_once(spark):
    src = load_sources(spark, data_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # plan for tables too large to be sent to every task

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    try:
        windows = silver.activity_windows(src.messages)
        placed = attribute(silver.typed_video(src.video), windows, keep_bucket=True)
        signals = silver.video_signals(silver.attributed_video_events(src.video, windows, keep_bucket=True))
        assert shuffles(signals) == shuffles(placed) + 1  # that of the sessions' summaries
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_signals_order_sessions_only_if_these_are_asked_for(spark):
    src = load_sources(spark, data_dir("sf0.001"))
    signals = silver.video_signals(silver.attributed_video_events(src.video, silver.activity_windows(src.messages), keep_bucket=True))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (signals, signals.select("student_id", "activity_id", "video_max_progress"))]
    assert ["_opened" in plan for plan in plans] == [True, False]


def test_signals_of_stored_events_shuffle_once(spark):
    src = load_sources(spark, data_dir("sf0.001"))
    plan = silver.video_signals(silver.typed_video(src.video))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_windows_of_two_weeks_are_listed_twice_at_most(spark):
    windows = spark.sql("""SELECT 'S1' AS student_id, 'A1' AS activity_id, t AS window_start_ts, t + INTERVAL 13 DAYS AS window_end_ts
        FROM (SELECT explode(sequence(TIMESTAMP_NTZ '2025-03-01 10:00:00', TIMESTAMP_NTZ '2025-03-14 10:00:00', INTERVAL 1 DAY)) AS t)""")
    assert max(r["count"] for r in bucketed_windows(windows).groupBy("window_start_ts").count().collect()) == 2


def test_equal_payloads_are_parsed_once_and_counted_each(spark):
    # Made-up prompts: Maths is sent three times with one payload, Art twice with two, and one payload isn't JSON.
    sent = ['{"topic": "Maths"}'] * 3 + ['{"topic": "Art"}', '{"subject": "Art"}', "Art", None]
    messages = spark.createDataFrame([("S1", "A1", "2025-03-01 09:00:00", "outbound", "video_link", p) for p in sent], SOURCE_SCHEMAS["bq_messages"])
    subjects = activity_subjects(messages)
    assert [tuple(r) for r in subjects.collect()] == [("A1", "Maths")]
    plan = subjects._jdf.queryExecution().optimizedPlan().toString()
    counted = re.search(r"Aggregate \[activity_id#\d+, payload#\d+\]", plan)
    below = plan[counted.end():].partition("\n")[2]
    assert "json" in plan.lower() and "json" not in below.lower()


def test_long_and_short_windows_hold_the_events_between_their_times(spark):
    windows = spark.sql("""SELECT * FROM VALUES ('S1', 'A1', TIMESTAMP_NTZ '1970-01-01 00:00:00', TIMESTAMP_NTZ '2025-03-01 10:00:00'),
        ('S1', 'A2', TIMESTAMP_NTZ '2025-03-01 10:00:00', TIMESTAMP_NTZ '2025-03-08 10:00:00') AS t(student_id, activity_id, window_start_ts, window_end_ts)""")
    events = spark.sql("""SELECT student_id, CAST(NULL AS STRING) AS activity_id, CAST(ts AS TIMESTAMP_NTZ) AS event_ts FROM VALUES ('S1', '1999-05-05 00:00:00'),
        ('S1', '2025-03-01 09:59:59'), ('S1', '2025-03-01 10:00:00'), ('S1', '2025-03-08 10:00:00'), ('S2', '2025-03-02 00:00:00'), (NULL, '2025-03-02 00:00:00') AS t(student_id, ts)""")
    found = attribute(events, windows, how="left").select("student_id", "event_ts", "activity_id", "_attributed").collect()
    assert sorted((str(r[0]), str(r[1])[:16], r[2], r[3]) for r in found) == [
        ("None", "2025-03-02 00:00", None, False), ("S1", "1999-05-05 00:00", "A1", True), ("S1", "2025-03-01 09:59", "A1", True),
        ("S1", "2025-03-01 10:00", "A2", True), ("S1", "2025-03-08 10:00", None, False), ("S2", "2025-03-02 00:00", None, False)]
