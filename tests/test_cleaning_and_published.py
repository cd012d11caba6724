"""Clean copies of the sources, and tests of the published models."""

import tempfile

from learnscope.constants import SOURCE_TABLES
from learnscope.plans import build, published
from learnscope.sources.cleaning import clean_sources
from learnscope.sources.schemas import SOURCE_SCHEMAS
from learnscope.sources.tables import load_sources


def sources(spark, **rows):
    """Made-up source tables; those not named are empty."""
    folder = tempfile.mkdtemp(prefix="run-sources-", dir="/tmp")
    for name in SOURCE_TABLES:
        spark.createDataFrame(rows.get(name, []), SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return load_sources(spark, folder)


MESSAGES = [
    (" s1\t", "act-é", "2025-03-01 09:00:00", "Outbound ", "video_link", " Kept "),
    ("S1", "ACT-é", "2025-03-01 09:00:00", "outbound", "VIDEO_LINK", None),
    ("S1", " \n", None, None, "text", None),
    ("S1", " \n", None, None, "text", None),
    ("\u00a0S1", None, None, "inbound", "text", None),
]


def test_ids_and_categories_are_written_in_one_way(spark):
    src, folder = sources(spark, bq_messages=MESSAGES), tempfile.mkdtemp(prefix="run-clean-", dir="/tmp")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in clean_sources(src, folder).collect()}
    assert report["bq_messages", "student_id"] == (1, 3, 2)  # a no-break space is none of the white space removed
    assert report["bq_messages", "activity_id"] == (3, 3, 1)
    assert report["bq_messages", "direction"] == (1, 3, 2)
    assert report["bq_messages", "message_type"] == (1, 3, 2)
    assert report["crm_students", "gender"] == (0, 0, 0)
    clean = load_sources(spark, folder)
    assert clean.messages.schema == src.messages.schema
    key = str
    assert sorted(map(tuple, clean.messages.collect()), key=key) == sorted([
        ("S1", "ACT-é", "2025-03-01 09:00:00", "outbound", "video_link", " Kept "),
        ("S1", "ACT-é", "2025-03-01 09:00:00", "outbound", "video_link", None),
        ("S1", None, None, None, "text", None), ("S1", None, None, None, "text", None),
        ("\u00a0S1", None, None, "inbound", "text", None)], key=key)
    again = clean_sources(clean, tempfile.mkdtemp(prefix="run-clean-", dir="/tmp")).collect()
    assert all(r.changed_rows == 0 and r.distinct_before == r.distinct_after for r in again)


def test_faults_of_published_models_are_counted(spark):
    src = sources(
        spark,
        crm_students=[("S1", "SCH-1", 7, None, None, None), ("S1", "SCH-1", 8, None, None, None), (None, "SCH-1", 7, None, None, None)],
        bq_messages=[("S1", "A1", "2025-03-01 09:00:00", "outbound", "video_link", None), ("S2", "A1", "2025-03-01 09:00:00", "outbound", "video_link", None)],
        bq_video_events=[("S1", "A1", "2025-03-01 10:00:00", "video_started", 0.0), ("S1", "A1", "2025-03-01 10:01:00", "Video_Progress", 101.0),
                         ("S2", None, "2025-03-01 10:02:00", None, None), ("S2", "A1", "2025-03-01 10:03:00", "video_progress", -1.0)],
        bq_assessment_events=[("S1", "A1", "2025-03-01 11:00:00", "quiz", "scored", 11.0, 10.0), ("S1", "A1", "2025-03-01 12:00:00", "quiz", "scored", 9.0, None)])
    build.full_build(spark, src)
    rows = published.model_tests(spark.newSession()).collect()
    found = {(r.name, r.test, r.column_name): r.failures for r in rows}
    assert len(found) == len(rows) and all(r.passed == (r.failures == 0) for r in rows)
    assert {r.name for r in rows} == {*build.SILVER_MODELS, *build.GOLD_MODELS, *map(build.bronze_name, SOURCE_TABLES)}
    assert found["bronze_crm_students", "unique", "student_id"] == 1
    assert found["bronze_crm_students", "not_null", "student_id"] == 1
    assert ("bronze_crm_students", "relationship", "student_id") not in found
    assert found["bronze_bq_messages", "relationship", "student_id"] == 1
    assert found["bronze_bq_video_events", "relationship", "student_id"] == 2
    assert found["bronze_bq_video_events", "not_null", "activity_id"] == 1
    assert found["silver_video_events", "accepted_values", "event_type"] == 1
    assert found["silver_video_events", "range", "progress_percent"] == 2
    assert found["silver_assessment_events", "range", "score"] == 1
    assert found["gold_activity_engagement", "unique", "student_id,activity_id"] == 0
    assert found["gold_activity_funnel", "unique", "activity_id"] == 0
