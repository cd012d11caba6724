"""Gold models: the engagement fact, the per-activity funnel and the cohort rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.constants import COHORT_GRADE, WATCHED_PROGRESS
from learnscope.functions import count_when, safe_ratio
from learnscope.plans import silver
from learnscope.sources.tables import Sources, load_sources

PAIR = silver.PAIR

ENGAGEMENT_COLUMNS = [
    "student_id", "activity_id", "is_reached", "first_outbound_ts", "has_any_inbound", "video_max_progress",
    "has_video_completed", "quiz_is_completed", "project_is_completed", "activity_last_engagement_ts",
]


def activity_engagement(spine: DataFrame, msg_signals: DataFrame, vid_signals: DataFrame,
                        assess_signals: DataFrame) -> DataFrame:
    """One row per spine pair with reach, reply, video, quiz and project outcomes.

    The spine is left-joined to the three signal tables on plain equality, so a
    NULL id never matches. All four inputs are aggregates keyed by the pair, so
    the joins reuse their hash partitioning. Flags default to 0; the last
    engagement is the latest of seven times (NULL when all are).
    """
    m = msg_signals.select(*PAIR, "is_reached", "has_any_inbound", "first_outbound_ts", "last_message_ts")
    v = vid_signals.select(*PAIR, "video_max_progress", "has_video_completed", "video_started_ts",
                           "video_completed_ts")
    a = assess_signals.select(*PAIR, "quiz_is_completed", "project_is_completed", "quiz_started_ts",
                              "quiz_completed_ts", "project_started_ts", "project_completed_ts")
    joined = spine.select(*PAIR).join(m, PAIR, "left").join(v, PAIR, "left").join(a, PAIR, "left")
    zero = F.lit(0)
    return joined.select(
        *PAIR,
        F.coalesce("is_reached", zero).cast("int").alias("is_reached"),
        "first_outbound_ts",
        F.coalesce("has_any_inbound", zero).cast("int").alias("has_any_inbound"),
        "video_max_progress",
        F.coalesce("has_video_completed", zero).cast("int").alias("has_video_completed"),
        F.coalesce("quiz_is_completed", zero).cast("int").alias("quiz_is_completed"),
        F.coalesce("project_is_completed", zero).cast("int").alias("project_is_completed"),
        F.greatest("last_message_ts", "video_started_ts", "video_completed_ts", "quiz_started_ts",
                   "quiz_completed_ts", "project_started_ts", "project_completed_ts")
        .alias("activity_last_engagement_ts"),
    )


def engagement_from_sources(src: Sources) -> DataFrame:
    """The engagement fact computed from the four raw sources."""
    windows = silver.activity_windows(src.messages)
    spine = silver.activity_spine(src.messages, src.video, src.assessments)
    msg = silver.message_signals(src.messages)
    vid = silver.video_signals(silver.attributed_video_events(src.video, windows, keep_bucket=True))
    ass = silver.assessment_signals(silver.attributed_assessment_events(src.assessments, windows))
    return activity_engagement(spine, msg, vid, ass)


def activity_funnel(engagement: DataFrame) -> DataFrame:
    """Per activity: independent stage counts and the conversion rates between them.

    Quiz attempts are counted from completions, as the engagement model defines
    them, so attempted equals completed and rates can exceed 1.
    """
    f = engagement.groupBy("activity_id").agg(
        F.sum("is_reached").cast("bigint").alias("students_reached"),
        count_when(F.col("video_max_progress") > 0).alias("students_watched_video"),
        F.sum("quiz_is_completed").cast("bigint").alias("students_quiz_attempted"),
        F.sum("quiz_is_completed").cast("bigint").alias("students_quiz_completed"),
        F.sum("project_is_completed").cast("bigint").alias("students_project_submitted"),
    )
    return f.select(
        "*",
        safe_ratio("students_watched_video", "students_reached").alias("cr_reached_to_video"),
        safe_ratio("students_quiz_attempted", "students_watched_video").alias("cr_video_to_quiz_attempt"),
        safe_ratio("students_quiz_completed", "students_quiz_attempted").alias("cr_quiz_attempt_to_complete"),
        safe_ratio("students_project_submitted", "students_quiz_completed").alias("cr_quiz_complete_to_project"),
    )


def student_totals(engagement: DataFrame, min_progress: float = WATCHED_PROGRESS) -> DataFrame:
    """Per student: activities watched to `min_progress`, quizzes completed, projects submitted."""
    return engagement.groupBy("student_id").agg(
        count_when(F.col("video_max_progress") >= min_progress).alias("activities_video_80_plus"),
        count_when(F.col("quiz_is_completed") == 1).alias("activities_quiz_completed"),
        count_when(F.col("project_is_completed") == 1).alias("activities_project_submitted"),
    )


def cumulative_engagement(engagement: DataFrame, students: DataFrame, grade: int = COHORT_GRADE,
                          min_progress: float = WATCHED_PROGRESS) -> DataFrame:
    """Totals for each roster row of one grade; repeated roster rows are kept.

    A student without engagement rows gets NULLs; one with rows but no
    achievement gets zeros. Totals are aggregated before the join so the roster
    meets one row per student.
    """
    totals = student_totals(engagement, min_progress)
    return (students.where(F.col("grade") == grade).select("student_id")
            .join(totals, "student_id", "left")
            .select("student_id", "activities_video_80_plus", "activities_quiz_completed",
                    "activities_project_submitted"))


# ---------------------------------------------------------------- jobs over a source folder

def activity_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_from_sources(load_sources(spark, folder))


def activity_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_funnel(activity_engagement_job(spark, folder))


def cumulative_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return cumulative_engagement(engagement_from_sources(src), src.students)
