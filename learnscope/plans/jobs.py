"""Runnable jobs: each takes (spark, folder of source tables) and returns a DataFrame.

These wire the sources to the models and reports with the default parameters a
scheduled run uses. Jobs that also store tables (typed copies, quarantine)
write them into the session's current catalog database.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.constants import LOG_TIME_COLUMNS
from learnscope.operators import sketches
from learnscope.plans import activity, build, difficulty, export, gold, published, quality, reminders, reports, roster, silver
from learnscope.plans import models as learned
from learnscope.sources.catalog import replace_table
from learnscope.sources.cleaning import clean_sources
from learnscope.sources.shared import new_folder
from learnscope.sources.tables import Sources, load_sources

# Default check times for the time-relative reports: the logs cover January to
# June 2025, so these fall inside and at the end of that span.
INACTIVE_AS_OF = datetime(2025, 5, 1)
FRESHNESS_AS_OF = datetime(2025, 6, 1)
OPEN_AS_OF = datetime(2025, 3, 15, 9)


class Models:
    """Lazily built models of one set of sources, so reports share one plan per model."""

    def __init__(self, src: Sources):
        self.src = src
        self.windows = silver.activity_windows(src.messages)
        self.video_events = silver.attributed_video_events(src.video, self.windows)
        self.assessment_events = silver.attributed_assessment_events(src.assessments, self.windows)
        self.spine = silver.activity_spine(src.messages, src.video, src.assessments)
        self.message_signals = silver.message_signals(src.messages)
        self.video_signals = silver.video_signals(silver.attributed_video_events(src.video, self.windows, keep_bucket=True))
        self.assessment_signals = silver.assessment_signals(self.assessment_events)
        self.engagement = gold.activity_engagement(self.spine, self.message_signals, self.video_signals,
                                                   self.assessment_signals)
        self.roster = roster.roster_current(src.students)

    def logs(self) -> dict[str, DataFrame]:
        return {"bq_messages": self.src.messages, "bq_video_events": self.src.video,
                "bq_assessment_events": self.src.assessments}


def models(spark: SparkSession, folder: str) -> Models:
    return Models(load_sources(spark, folder))


def quiz_score_summary(spark, folder):
    return reports.quiz_score_summary(models(spark, folder).assessment_signals)


def longest_active_streak(spark, folder):
    return activity.longest_active_streak(load_sources(spark, folder))


def study_sessions(spark, folder):
    return activity.study_sessions(load_sources(spark, folder))


def reminder_effect(spark, folder):
    m = models(spark, folder)
    return reports.reminder_effect(m.src.messages, m.engagement)


def completion_without_start(spark, folder):
    m = models(spark, folder)
    return reports.completion_without_start(m.video_signals, m.assessment_signals)


def inactive_students(spark, folder, as_of: datetime = INACTIVE_AS_OF):
    m = models(spark, folder)
    return reports.inactive_students(m.roster, reports.activity_for(m.src), as_of)


def unified_event_log(spark, folder):
    src = load_sources(spark, folder)
    return reports.unified_event_log(src.messages, src.video, src.assessments)


def payload_fields(spark, folder):
    return reports.payload_fields(load_sources(spark, folder).messages)


def engagement_by_subject(spark, folder):
    m = models(spark, folder)
    return reports.engagement_by_subject(m.src.messages, m.engagement)


def window_length_stats(spark, folder):
    return reports.window_length_stats(models(spark, folder).windows)


def daily_active_students(spark, folder):
    return activity.daily_active_students(load_sources(spark, folder))


def weekly_retention_cohorts(spark, folder):
    src = load_sources(spark, folder)
    return reports.weekly_retention_cohorts(src.messages, reports.activity_for(src))


def time_to_first_view(spark, folder):
    m = models(spark, folder)
    return reports.time_to_first_view(m.windows, m.video_events)


def reply_latency(spark, folder):
    return reports.reply_latency(load_sources(spark, folder).messages)


def hourly_reply_rate(spark, folder):
    return reports.hourly_reply_rate(reply_latency(spark, folder))


def help_request_rate(spark, folder):
    return reports.help_request_rate(models(spark, folder).message_signals)


def video_dropoff_curve(spark, folder):
    return reports.video_dropoff_curve(models(spark, folder).video_signals)


def rewatch_rate(spark, folder):
    return reports.rewatch_rate(models(spark, folder).video_signals)


def activity_catalog(spark, folder):
    return reports.activity_catalog(load_sources(spark, folder).messages)


def replies_per_window(spark, folder):
    m = models(spark, folder)
    return reports.replies_per_window(m.src.messages, m.windows)


def cohort_engagement_by_grade(spark, folder):
    m = models(spark, folder)
    return reports.cohort_engagement_by_grade(m.roster, m.engagement)


def funnel_by_school(spark, folder):
    m = models(spark, folder)
    return reports.funnel_by(m.engagement, m.roster, "school_id")


def funnel_by_grade(spark, folder):
    m = models(spark, folder)
    return reports.funnel_by(m.engagement, m.roster, "grade")


def student_engagement_profile(spark, folder):
    return reports.student_engagement_profile(models(spark, folder).engagement)


def activity_daily_funnel(spark, folder):
    m = models(spark, folder)
    return reports.activity_daily_funnel(m.windows, m.engagement)


def school_leaderboard(spark, folder):
    return reports.school_leaderboard(funnel_by_school(spark, folder))


def top_activities_by_completion(spark, folder):
    return reports.top_activities_by_completion(models(spark, folder).engagement)


def event_volume_outliers(spark, folder):
    return reports.event_volume_outliers(load_sources(spark, folder).video)


def roster_current(spark, folder):
    return roster.roster_current(load_sources(spark, folder).students)


def roster_duplicates(spark, folder):
    return roster.roster_duplicates(load_sources(spark, folder).students)


def _table_writer(spark: SparkSession, prefix: str):
    def write(name: str, df: DataFrame) -> None:
        replace_table(df, f"{prefix}{name}")
    return write


def typed_sources(spark, folder):
    src = load_sources(spark, folder)
    logs = {name: df for name, df in src.as_dict().items() if name in LOG_TIME_COLUMNS}
    return quality.typed_sources(logs, _table_writer(spark, "typed_"))


def source_cleaning(spark, folder):
    return clean_sources(load_sources(spark, folder), new_folder(spark, "clean-sources"))


def published_model_tests(spark, folder):
    """Publish all layers, then test them from a session of its own."""
    build.full_build(spark, load_sources(spark, folder))
    return published.model_tests(spark.newSession())


def source_profile(spark, folder):
    return quality.source_profile(load_sources(spark, folder).as_dict())


def accepted_values_check(spark, folder):
    return quality.accepted_values_check(load_sources(spark, folder).as_dict())


def orphan_student_events(spark, folder):
    m = models(spark, folder)
    return quality.orphan_student_events(m.src.students, m.logs())


def range_violations(spark, folder):
    src = load_sources(spark, folder)
    return quality.range_violations(src.video, src.assessments)


def source_freshness(spark, folder, as_of: datetime = FRESHNESS_AS_OF, max_age_hours: float = 24.0):
    return quality.source_freshness(models(spark, folder).logs(), as_of, max_age_hours)


def quarantine_bad_rows(spark, folder):
    def write(name, clean, bad):
        replace_table(clean, f"clean_{name}")
        replace_table(bad, f"quarantine_{name}")
    return quality.quarantine_bad_rows(models(spark, folder).logs(), write)


def exact_duplicate_report(spark, folder):
    return quality.exact_duplicate_report(load_sources(spark, folder).as_dict())


def conflicting_assessment_scores(spark, folder):
    return quality.conflicting_assessment_scores(load_sources(spark, folder).assessments)


def unattributed_video_events(spark, folder):
    m = models(spark, folder)
    return quality.unattributed_video_events(m.src.video, m.windows)


def activity_label_drift(spark, folder):
    m = models(spark, folder)
    return quality.activity_label_drift(m.src.video, m.src.assessments, m.windows)


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_students_per_activity(spark, folder):
    src = load_sources(spark, folder)
    rows = (src.messages.select("activity_id", "student_id")
            .unionByName(src.video.select("activity_id", "student_id"))
            .unionByName(src.assessments.select("activity_id", "student_id"))
            .where(F.col("activity_id").isNotNull()))
    return (sketches.approx_distinct(rows, ["activity_id"], "student_id")
            .withColumnRenamed("estimate", "students_estimate"))


def approx_daily_active(spark, folder):
    rows = activity.activity_rows(load_sources(spark, folder)).select(
        F.to_date("ts").alias("activity_date"), "student_id")
    return (sketches.approx_distinct(rows, ["activity_date"], "student_id")
            .withColumnRenamed("estimate", "active_students"))


def approx_progress_quantiles(spark, folder):
    v = models(spark, folder).video_signals.where(F.col("activity_id").isNotNull())
    q = sketches.approx_quantiles(v, ["activity_id"], "video_max_progress", {"p50": 0.5, "p90": 0.9})
    return q.withColumnRenamed("n", "pairs")


def approx_reply_latency_percentiles(spark, folder):
    messages = load_sources(spark, folder).messages
    latency = reports.reply_latency(messages).where(F.col("reply_seconds").isNotNull())
    first_type = reports.first_prompt_type(messages)
    joined = latency.join(first_type, (latency["student_id"].eqNullSafe(first_type["_s"])
                                       & latency["activity_id"].eqNullSafe(first_type["_a"])), "left")
    q = sketches.approx_quantiles(joined, ["first_prompt_type"], "reply_seconds",
                                  {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("first_prompt_type", F.col("n").alias("replies"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])


def heavy_hitter_students(spark, folder):
    return sketches.heavy_hitters(load_sources(spark, folder).video, "student_id", support=0.005)


SAMPLE_SEED = 20250106


def stratified_event_sample(spark, folder, seed: int = SAMPLE_SEED, k: int = 50):
    video = load_sources(spark, folder).video
    placed = video.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return sketches.stratified_sample(placed, "activity_id", k, seed, ["_file", "_row"])


def reply_sentiment_mix(spark, folder):
    return reports.reply_sentiment_mix(load_sources(spark, folder).messages)


def school_weekly_engagement_trend(spark, folder):
    m = models(spark, folder)
    return reports.school_weekly_engagement_trend(m.engagement, m.roster)


def completion_survival(spark, folder, as_of: datetime = OPEN_AS_OF):
    src = load_sources(spark, folder)
    return reports.completion_survival(src.messages, src.video, src.assessments, as_of)


def reminder_worklist(spark, folder, as_of: datetime = OPEN_AS_OF):
    src = load_sources(spark, folder)
    return reminders.reminder_worklist(src.messages, src.video, src.assessments, as_of)


def matched_reminder_effect(spark, folder):
    src = load_sources(spark, folder)
    return reminders.matched_reminder_effect(src.messages, src.video)


# ---------------------------------------------------------------- households

def household_components(spark, folder):
    return roster.households(load_sources(spark, folder).students)


# ---------------------------------------------------------------- models

def completion_propensity(spark, folder):
    m = models(spark, folder)
    ex = learned.propensity_features(m.engagement, m.message_signals, m.video_signals, m.assessment_signals)
    return learned.completion_propensity(ex)


def student_clusters(spark, folder, k: int = 4):
    m = models(spark, folder)
    return learned.student_clusters(m.engagement, m.roster, k)


def dropout_risk(spark, folder, as_of: datetime = INACTIVE_AS_OF):
    """A fixed time, because a few stragglers after the last lessons would make everybody look inactive."""
    src = load_sources(spark, folder)
    return learned.dropout_risk(activity.activity_rows(src), roster.roster_current(src.students), as_of)


def activity_difficulty(spark, folder):
    return difficulty.activity_difficulty(models(spark, folder).assessment_signals)


# ---------------------------------------------------------------- exports

def research_export(spark, folder, secret: str = "test-secret", min_group: int = 5):
    """Exports that leave the house need a secret of their own; the default only serves trials."""
    m = models(spark, folder)
    path = new_folder(spark, "research-export")
    export.research_export(m.engagement, m.roster, secret, min_group).write.parquet(path)
    return spark.read.parquet(path)


def activity_recommendation(spark, folder, k: int = 5):
    return learned.activity_recommendation(models(spark, folder).engagement, k)


# ---------------------------------------------------------------- layered build and publishing

def bronze_snapshot(spark, folder):
    return build.bronze_snapshot(spark, load_sources(spark, folder))


def engagement_full_build(spark, folder):
    return build.full_build(spark, load_sources(spark, folder))


def layer_publish(spark, folder, silver_as_tables: bool = False):
    run = build.Build(spark, load_sources(spark, folder), silver_as_tables=silver_as_tables, resume=False)
    run.run()
    return run.layer_report()


def assessment_completion_latency(spark, folder):
    m = models(spark, folder)
    return reports.assessment_completion_latency(m.windows, m.assessment_events)
