"""Laws of the engagement model that hold for any input."""

import pytest
from pyspark.sql import functions as F

from learnscope.plans import gold, silver
from learnscope.sources.tables import Sources, load_sources
from tests.helpers import data_dir, spark_rows


@pytest.fixture(scope="module")
def src(spark):
    return load_sources(spark, data_dir("odd"))


def test_windows_tile_without_overlap(src):
    w = silver.activity_windows(src.messages).where(F.col("window_start_ts").isNotNull())
    rows = sorted(((r.student_id, r.window_start_ts, r.activity_id or "￿", r.window_end_ts)
                   for r in w.collect()), key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[3] == b[1], "a window ends where the student's next one starts"
            assert a[1] <= a[3]


def test_repeated_and_relabelled_events_change_nothing(spark, src):
    doubled = Sources(src.students, src.messages, src.video.unionByName(src.video),
                      src.assessments.unionByName(src.assessments))
    relabelled = Sources(src.students, src.messages, src.video.withColumn("activity_id", F.lit("ACT-X")),
                         src.assessments.withColumn("activity_id", F.lit("ACT-Y")))
    windows = silver.activity_windows(src.messages)
    base_v = spark_rows(silver.video_signals(silver.attributed_video_events(src.video, windows)))
    base_a = spark_rows(silver.assessment_signals(silver.attributed_assessment_events(src.assessments, windows)))
    for other in (doubled, relabelled):
        assert spark_rows(silver.video_signals(silver.attributed_video_events(other.video, windows))) == base_v
        assert spark_rows(silver.assessment_signals(
            silver.attributed_assessment_events(other.assessments, windows))) == base_a


def test_row_order_and_partitioning_change_nothing(spark, src):
    shuffled = Sources(src.students, src.messages.repartition(7).sortWithinPartitions(F.rand(3)),
                       src.video.repartition(5, "event_type"), src.assessments.repartition(3))
    assert spark_rows(gold.engagement_from_sources(shuffled)) == spark_rows(gold.engagement_from_sources(src))


def test_engagement_has_exactly_the_spine(src):
    e = gold.engagement_from_sources(src)
    spine = silver.activity_spine(src.messages, src.video, src.assessments)
    assert spark_rows(e.select("student_id", "activity_id")) == spark_rows(spine)


def test_best_session_never_exceeds_peak(src):
    v = silver.video_signals(silver.attributed_video_events(src.video, silver.activity_windows(src.messages)))
    assert v.where(F.col("best_session_max_progress") > F.col("video_max_progress")).count() == 0
    assert v.where(F.col("activity_id").isNotNull() & (F.col("video_session_count") < 1)).count() == 0


def test_chunk_width_does_not_change_sessions(spark, src):
    from learnscope.operators.sessionize import drop_rule, number_sessions
    ev = silver.attributed_video_events(src.video, silver.activity_windows(src.messages))
    order = [F.col("event_ts"), F.col("progress_percent").asc_nulls_last(), F.col("event_type").asc_nulls_last()]
    hourly = number_sessions(ev, silver.PAIR, "event_ts", order, "progress_percent", drop_rule, 1)
    daily = number_sessions(ev, silver.PAIR, "event_ts", order, "progress_percent", drop_rule, 24)
    assert spark_rows(hourly) == spark_rows(daily)
