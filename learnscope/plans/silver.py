"""Silver models: activity windows, attributed events and per-activity signals.

Each function is lazy and returns a DataFrame; nothing is collected. Ids and
categories are compared exactly as stored, and text times go through
`parse_ts`, so unparseable times become NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscope.constants import (
    ANCHOR_TYPES,
    ASSESSMENT_TYPES,
    COMPLETED,
    INBOUND,
    OUTBOUND,
    SCORED,
    STARTED,
    VIDEO_COMPLETED,
    VIDEO_STARTED,
    WINDOW_TAIL,
)
from learnscope.functions import any_flag, count_when, parse_ts
from learnscope.operators.attribution import attribute
from learnscope.operators.sessionize import drop_rule, number_sessions, session_parts, session_summaries
from learnscope.sources.tables import load_sources

PAIR = ["student_id", "activity_id"]


# ---------------------------------------------------------------- typed logs

def typed_messages(messages: DataFrame) -> DataFrame:
    """Messages with `message_ts` parsed to timestamp_ntz (NULL when unparseable)."""
    return messages.withColumn("message_ts", parse_ts("message_ts"))


def typed_video(video: DataFrame) -> DataFrame:
    """Video events with `event_ts` parsed and progress as double."""
    return (video.withColumn("event_ts", parse_ts("event_ts"))
                 .withColumn("progress_percent", F.col("progress_percent").cast("double")))


def typed_assessments(assessments: DataFrame) -> DataFrame:
    """Assessment events with `event_ts` parsed and scores as doubles."""
    return (assessments.withColumn("event_ts", parse_ts("event_ts"))
                       .withColumn("score", F.col("score").cast("double"))
                       .withColumn("max_score", F.col("max_score").cast("double")))


# ---------------------------------------------------------------- windows

def anchors(messages: DataFrame, anchor_types=ANCHOR_TYPES) -> DataFrame:
    """Outbound lesson prompts: the messages that open activity windows."""
    return messages.where((F.col("direction") == OUTBOUND) & F.col("message_type").isin(*anchor_types))


def activity_windows(messages: DataFrame, anchor_types=ANCHOR_TYPES, tail=WINDOW_TAIL) -> DataFrame:
    """One window per prompted (student, activity).

    The window starts at the pair's earliest anchor and ends at the start of the
    student's next window (ordered by start, NULL last, then activity id, NULL
    last), or `tail` after its start for the student's last window. A NULL start
    gives a NULL end and affects no other window. The window function is
    partitioned by student over at most one row per prompted activity, so its
    partitions are bounded by the activity catalogue, not by event volume.
    """
    starts = (anchors(messages, anchor_types)
              .groupBy("student_id", "activity_id")
              .agg(F.min(parse_ts("message_ts")).alias("window_start_ts")))
    w = Window.partitionBy("student_id").orderBy(F.col("window_start_ts").asc_nulls_last(),
                                                 F.col("activity_id").asc_nulls_last())
    tail_end = F.col("window_start_ts") + F.make_dt_interval(F.lit(tail.days), F.lit(0), F.lit(0),
                                                           F.lit(tail.seconds))
    return starts.select(
        "student_id", "activity_id", "window_start_ts",
        F.coalesce(F.lead("window_start_ts").over(w), tail_end).alias("window_end_ts"),
    )


# ---------------------------------------------------------------- attribution

def attributed_video_events(video: DataFrame, windows: DataFrame, keep_bucket: bool = False) -> DataFrame:
    """Video events moved to the window they fall in, then deduplicated.

    The event's own activity label is replaced by the window's. One row survives
    per (student, time, type, progress with NULL read as -1); a -1 beats a NULL
    under that key. The dedup is a hash aggregate over the rows where attribution
    left them, by student and time bucket. With `keep_bucket` that bucket stays, as
    `_bucket`, so that video_signals() needn't shuffle the events again.
    """
    ev = typed_video(video).select("student_id", "activity_id", "event_ts", "event_type", "progress_percent")
    att = attribute(ev.where(F.col("student_id").isNotNull()), windows, keep_bucket=True)
    return (att.groupBy("student_id", "_bucket", "activity_id", "event_ts", "event_type",
                        F.coalesce(F.col("progress_percent"), F.lit(-1.0)).alias("_progress_key"))
               .agg(F.max("progress_percent").alias("progress_percent"))
               .select("student_id", "activity_id", "event_ts", "event_type", "progress_percent", *["_bucket"] * keep_bucket))


def attributed_assessment_events(assessments: DataFrame, windows: DataFrame) -> DataFrame:
    """Assessment events moved to their window, one row per (student, time, type, event).

    Among rows sharing that key the survivor has the highest score, then the
    highest max_score, NULLs lowest (a struct maximum).
    """
    ev = typed_assessments(assessments).select("student_id", "activity_id", "event_ts", "assessment_type",
                                               "event_type", "score", "max_score")
    att = attribute(ev.where(F.col("student_id").isNotNull()), windows, keep_bucket=True)
    return (att.groupBy("student_id", "_bucket", "activity_id", "event_ts", "assessment_type", "event_type")
               .agg(F.max(F.struct("score", "max_score")).alias("_best"))
               .select("student_id", "activity_id", "event_ts", "assessment_type", "event_type",
                       F.col("_best.score").alias("score"), F.col("_best.max_score").alias("max_score")))


# ---------------------------------------------------------------- spine

def activity_spine(messages: DataFrame, video: DataFrame, assessments: DataFrame) -> DataFrame:
    """Every distinct raw (student_id, activity_id) of the three logs, NULLs included."""
    return (messages.select(*PAIR).unionByName(video.select(*PAIR)).unionByName(assessments.select(*PAIR))
            .distinct())


# ---------------------------------------------------------------- signals

def message_signals(messages: DataFrame) -> DataFrame:
    """Counts, reach and reply flags and first/last times per raw message pair."""
    ts = parse_ts("message_ts")
    out = F.col("direction") == OUTBOUND
    inb = F.col("direction") == INBOUND
    mtype = F.col("message_type")
    return messages.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("total_messages"),
        count_when(out).alias("outbound_message_count"),
        count_when(inb).alias("inbound_message_count"),
        any_flag(out).alias("is_reached"),
        any_flag(inb).alias("has_any_inbound"),
        F.min(F.when(out, ts)).alias("first_outbound_ts"),
        F.min(ts).alias("first_message_ts"),
        F.max(ts).alias("last_message_ts"),
        count_when(mtype == "video_link").alias("video_link_count"),
        count_when(mtype == "quiz_start_prompt").alias("quiz_prompt_count"),
        count_when(mtype == "project_prompt").alias("project_prompt_count"),
        count_when(mtype == "help").alias("help_message_count"),
        count_when(mtype == "text").alias("text_message_count"),
    )


def video_sessions(video_events: DataFrame) -> DataFrame:
    """Each attributed video event with its viewing session number.

    A session opens where the previous event's progress is NULL (or there is
    none) or progress strictly drops; order is time, progress (NULL last), type.
    """
    return number_sessions(video_events, PAIR, "event_ts", _viewing_order(), "progress_percent", drop_rule)


def _viewing_order():
    """Order of a pair's video events: time, then progress (NULL last), then type (NULL last)."""
    return [F.col("event_ts").asc(), F.col("progress_percent").asc_nulls_last(),
            F.col("event_type").asc_nulls_last()]


def _session_aggs() -> dict:
    """Per-session measures: (merge across chunks, partial expression)."""
    return {
        "event_count": ("sum", F.count(F.lit(1))),
        "session_start_ts": ("min", F.min("event_ts")),
        "session_end_ts": ("max", F.max("event_ts")),
        "session_max_progress": ("max", F.max("progress_percent")),
        "_started_ts": ("min", F.min(F.when(F.col("event_type") == VIDEO_STARTED, F.col("event_ts")))),
        "_completed_ts": ("max", F.max(F.when(F.col("event_type") == VIDEO_COMPLETED, F.col("event_ts")))),
        "_has_started": ("max", any_flag(F.col("event_type") == VIDEO_STARTED)),
        "_has_completed": ("max", any_flag(F.col("event_type") == VIDEO_COMPLETED)),
    }


def _sessions(video_events: DataFrame, summaries: Callable[..., DataFrame] = session_summaries) -> DataFrame:
    """Viewing sessions, or their parts. Events that aren't distributed yet are dealt by pair, which serves all later steps."""
    if "_bucket" not in video_events.columns:
        video_events = video_events.repartition(*PAIR)
    return summaries(video_events, PAIR, "event_ts", _viewing_order(), "progress_percent", drop_rule,
                     _session_aggs(), within=tuple(c for c in video_events.columns if c == "_bucket"))


def _best_key(with_number: bool, peak: str = "session_max_progress"):
    """Struct whose maximum picks the best session: most events, then the higher
    peak with a NULL peak highest, then (optionally) the lower session number."""
    fields = [F.col("event_count").alias("events"), F.col(peak).isNull().alias("peak_unknown"),
              F.col(peak).alias("peak")]
    if with_number:
        fields.append((-F.col("session_number")).alias("neg_number"))
    return F.struct(*fields)


def video_session_stats(video_events: DataFrame) -> DataFrame:
    """One row per viewing session with its size, time span, peak and best flag."""
    sessions = _sessions(video_events)
    best = (sessions.groupBy(*PAIR).agg(F.max(_best_key(True)).alias("_k"))
            .select(F.col("student_id").alias("_b_student"), F.col("activity_id").alias("_b_activity"),
                    (-F.col("_k.neg_number")).alias("_best_number")))
    cond = (F.col("student_id").eqNullSafe(F.col("_b_student"))
            & F.col("activity_id").eqNullSafe(F.col("_b_activity")))
    return sessions.join(best, cond, "inner").select(
        "student_id", "activity_id", "session_number",
        F.col("event_count").cast("bigint").alias("event_count"), "session_start_ts", "session_end_ts",
        "session_max_progress",
        F.when(F.col("session_number") == F.col("_best_number"), 1).otherwise(0).alias("is_best"),
    )


def video_signals(video_events: DataFrame) -> DataFrame:
    """Per attributed pair: start, completion, peak progress, sessions and best session peak.

    Pair values are merged from the sessions' parts, so no event-level self-join is
    needed, and a caller that uses no session's size or number doesn't pay for them.
    A NULL activity id reports 0 sessions and a NULL best session.
    """
    session = Window.partitionBy(*PAIR, "session_number")
    parts = _sessions(video_events, session_parts)
    sizes = {"event_count": F.sum("event_count").over(session), "_session_peak": F.max("session_max_progress").over(session)}
    pair = parts.withColumns(sizes).groupBy(*PAIR).agg(
        F.min("_started_ts").alias("video_started_ts"),
        F.max("_completed_ts").alias("video_completed_ts"),
        F.max("session_max_progress").alias("video_max_progress"),
        F.max("session_number").alias("_sessions"),
        F.max(_best_key(False, "_session_peak")).alias("_best"),
        F.max("_has_started").alias("has_video_started"),
        F.max("_has_completed").alias("has_video_completed"),
    )
    known = F.col("activity_id").isNotNull()
    return pair.select(
        *PAIR, "video_started_ts", "video_completed_ts", "video_max_progress",
        F.when(known, F.col("_sessions")).otherwise(F.lit(0)).cast("bigint").alias("video_session_count"),
        F.when(known, F.col("_best.peak")).alias("best_session_max_progress"),
        F.col("has_video_started").cast("int").alias("has_video_started"),
        F.col("has_video_completed").cast("int").alias("has_video_completed"),
    )


def assessment_signals(assessment_events: DataFrame, types=ASSESSMENT_TYPES) -> DataFrame:
    """Quiz and project lifecycle per attributed pair, side by side.

    For each type: earliest start, latest completion, start and completion flags,
    and score and max_score of the latest scored row. A pair with no row of a
    type gets NULL in all six of its columns, flags included. Scores are NULL
    when the activity id is NULL.
    """
    ts = F.col("event_ts")
    atype, etype = F.col("assessment_type"), F.col("event_type")
    aggs, cols = [], []
    for t in types:
        is_t = atype == t
        aggs += [
            any_flag(is_t).alias(f"_has_{t}"),
            F.min(F.when(is_t & (etype == STARTED), ts)).alias(f"{t}_started_ts"),
            F.max(F.when(is_t & (etype == COMPLETED), ts)).alias(f"{t}_completed_ts"),
            any_flag(is_t & (etype == STARTED)).alias(f"_{t}_started"),
            any_flag(is_t & (etype == COMPLETED)).alias(f"_{t}_completed"),
            F.max_by(F.struct("score", "max_score"), F.when(is_t & (etype == SCORED), ts)).alias(f"_{t}_latest"),
        ]
        has = F.col(f"_has_{t}") == 1
        known = F.col("activity_id").isNotNull()
        cols += [
            f"{t}_started_ts", f"{t}_completed_ts",
            F.when(has, F.col(f"_{t}_started")).alias(f"{t}_is_started"),
            F.when(has, F.col(f"_{t}_completed")).alias(f"{t}_is_completed"),
            F.when(has & known, F.col(f"_{t}_latest.score")).alias(f"{t}_score"),
            F.when(has & known, F.col(f"_{t}_latest.max_score")).alias(f"{t}_max_score"),
        ]
    return assessment_events.groupBy(*PAIR).agg(*aggs).select(*PAIR, *cols)


# ---------------------------------------------------------------- jobs over a source folder

def activity_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_windows(load_sources(spark, folder).messages)


def attributed_video_events_job(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return attributed_video_events(src.video, activity_windows(src.messages))


def attributed_assessment_events_job(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return attributed_assessment_events(src.assessments, activity_windows(src.messages))


def activity_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return activity_spine(src.messages, src.video, src.assessments)


def message_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    return message_signals(load_sources(spark, folder).messages)


def video_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return video_sessions(attributed_video_events_job(spark, folder))


def video_session_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return video_session_stats(attributed_video_events_job(spark, folder))


def video_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return video_signals(attributed_video_events(src.video, activity_windows(src.messages), keep_bucket=True))


def assessment_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    return assessment_signals(attributed_assessment_events_job(spark, folder))
