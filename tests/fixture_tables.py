"""A small hand-made learner dataset covering the engagement model's edge cases.

All rows are made up for the tests. Times are in 2025; S1 to S4 are students,
A1, A2 and A9 activities.
"""

from learnscope.sources.schemas import SOURCE_SCHEMAS
from learnscope.sources.tables import Sources


def _ts(md_hm: str) -> str:
    day, clock = md_hm.split(" ")
    return f"2025-{day} {clock}:00"


STUDENTS = [
    ("S1", "SCH1", 7, "Town", None, "female"),
    ("S2", "SCH1", 7, "Town", None, "male"),
    ("S3", "SCH2", 7, None, None, None),
    ("S4", "SCH2", 6, "Town", None, "other"),
]

MESSAGES = [
    ("S1", "A1", _ts("03-01 09:00"), "outbound", "video_link", None),
    ("S1", "A1", _ts("03-01 09:30"), "inbound", "help", None),
    ("S1", "A1", _ts("03-02 09:00"), "outbound", "project_prompt", None),
    ("S1", "A2", _ts("03-11 09:00"), "outbound", "quiz_start_prompt", None),
    ("S2", "A1", _ts("03-01 09:00"), "outbound", "quiz_start", None),
    ("S4", "A1", _ts("03-01 09:00"), "outbound", "video_link", None),
]

VIDEO = [
    ("S1", "A1", _ts("03-01 08:59"), "video_started", 0.0),
    ("S1", "A1", _ts("03-01 09:00"), "video_started", 0.0),
    ("S1", "A1", _ts("03-01 09:05"), "video_progress", 20.0),
    ("S1", "A9", _ts("03-01 09:05"), "video_progress", 20.0),
    ("S1", "A1", _ts("03-01 09:10"), "video_progress", 20.0),
    ("S1", "A1", _ts("03-01 09:15"), "video_progress", 10.0),
    ("S1", "A1", _ts("03-10 09:00"), "video_progress", 80.0),
    ("S1", "A1", _ts("03-11 09:00"), "video_started", 0.0),
    ("S1", "A2", _ts("03-11 09:05"), "video_progress", None),
    ("S1", "A2", _ts("03-11 09:10"), "video_completed", 90.0),
    ("S1", "A2", _ts("03-18 09:00"), "video_progress", 100.0),
    ("S2", "A1", _ts("03-01 10:00"), "video_completed", 100.0),
    ("S4", "A1", _ts("03-01 09:01"), "video_started", 0.0),
]

ASSESSMENTS = [
    ("S1", "A1", _ts("03-01 10:00"), "quiz", "started", None, None),
    ("S1", "A1", _ts("03-01 10:10"), "quiz", "completed", None, 10.0),
    ("S1", "A1", _ts("03-01 10:11"), "quiz", "scored", 9.0, 10.0),
    ("S1", "A1", _ts("03-01 11:00"), "quiz", "scored", 4.0, 10.0),
    ("S1", "A2", _ts("03-12 10:00"), "project", "completed", None, 5.0),
    ("S4", "A1", _ts("03-02 10:00"), "quiz", "completed", None, None),
]


def fixture_sources(spark) -> Sources:
    return Sources(
        spark.createDataFrame(STUDENTS, SOURCE_SCHEMAS["crm_students"]),
        spark.createDataFrame(MESSAGES, SOURCE_SCHEMAS["bq_messages"]),
        spark.createDataFrame(VIDEO, SOURCE_SCHEMAS["bq_video_events"]),
        spark.createDataFrame(ASSESSMENTS, SOURCE_SCHEMAS["bq_assessment_events"]),
    )
