"""Reports over the engagement models: funnels by dimension, rates, catalogues and rankings.

All are aggregates over the silver and gold models; none is ordered unless the
ranking is the point of the report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscope.constants import ANCHOR_TYPES, ASSESSMENT_TYPES, COMPLETED, INBOUND, OUTBOUND, VIDEO_COMPLETED, WINDOW_TAIL
from learnscope.functions import count_when, ntz_literal, parse_ts, safe_ratio, seconds_between
from learnscope.operators.attribution import attribute
from learnscope.plans import silver
from learnscope.plans.activity import activity_rows, week_start

PAIR = silver.PAIR


def quiz_score_summary(assess_signals: DataFrame) -> DataFrame:
    """Per activity and assessment type: scored pairs and the latest score as a share of its maximum."""
    known = assess_signals.where(F.col("activity_id").isNotNull())
    parts = []
    for t in ASSESSMENT_TYPES:
        s, m = F.col(f"{t}_score"), F.col(f"{t}_max_score")
        parts.append(known.where(s.isNotNull() & m.isNotNull() & (m > 0))
                     .select("activity_id", F.lit(t).alias("assessment_type"), (s / m).alias("ratio")))
    scored = parts[0].unionByName(parts[1])
    return scored.groupBy("activity_id", "assessment_type").agg(
        F.count(F.lit(1)).alias("scored_pairs"),
        F.avg("ratio").alias("mean_ratio"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
        safe_ratio(count_when(F.col("ratio") >= 0.8), F.count(F.lit(1))).alias("share_at_least_80"),
    )


def reminder_effect(messages: DataFrame, engagement: DataFrame) -> DataFrame:
    """Outcomes of pairs prompted once against pairs prompted repeatedly."""
    prompts = silver.anchors(messages).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_prompts"))
    e = engagement.select(*PAIR, "video_max_progress", "has_video_completed", "quiz_is_completed",
                          "project_is_completed")
    joined = prompts.join(e, PAIR, "left").withColumn(
        "prompt_group", F.when(F.col("_prompts") == 1, "single").otherwise("repeated"))
    g = joined.groupBy("prompt_group").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_when(F.col("video_max_progress") > 0).alias("watched"),
        count_when(F.col("has_video_completed") == 1).alias("video_completed"),
        count_when(F.col("quiz_is_completed") == 1).alias("quiz_completed"),
        count_when(F.col("project_is_completed") == 1).alias("project_submitted"),
    )
    return g.select("*", *[safe_ratio(c, "pairs").alias(f"{c}_share")
                           for c in ("watched", "video_completed", "quiz_completed", "project_submitted")])


def completion_without_start(vid_signals: DataFrame, assess_signals: DataFrame) -> DataFrame:
    """Pairs whose video, quiz or project was completed with no start recorded."""
    video = (vid_signals.where((F.col("has_video_completed") == 1) & (F.col("has_video_started") == 0))
             .select(*PAIR, F.lit("video").alias("kind"), F.col("video_completed_ts").alias("completed_ts")))
    parts = [video]
    for t in ASSESSMENT_TYPES:
        parts.append(assess_signals.where((F.col(f"{t}_is_completed") == 1) & (F.col(f"{t}_is_started") == 0))
                     .select(*PAIR, F.lit(t).alias("kind"), F.col(f"{t}_completed_ts").alias("completed_ts")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def inactive_students(roster: DataFrame, activity: DataFrame, as_of: datetime,
                      idle: timedelta = timedelta(days=14)) -> DataFrame:
    """Current roster students with no activity in the `idle` period before `as_of`.

    `activity` holds (student_id, ts) rows; activity after `as_of` is ignored.
    """
    cutoff = ntz_literal(as_of)
    last = (activity.where(F.col("ts") <= cutoff).groupBy("student_id")
            .agg(F.max("ts").alias("last_active_ts")))
    since = cutoff - F.make_dt_interval(F.lit(idle.days), F.lit(0), F.lit(0), F.lit(idle.seconds))
    return (roster.select("student_id", "school_id", "grade").join(last, "student_id", "left")
            .where(F.col("last_active_ts").isNull() | (F.col("last_active_ts") < since)))


def unified_event_log(messages: DataFrame, video: DataFrame, assessments: DataFrame) -> DataFrame:
    """All rows of the three logs in one typed table, raw labels and text times kept."""
    m = messages.select(F.lit("message").alias("source"), "student_id", "activity_id",
                        parse_ts("message_ts").alias("event_ts"), F.col("message_type").alias("kind"),
                        F.col("direction").alias("detail"), F.lit(None).cast("double").alias("value"),
                        F.col("message_ts").alias("raw_time"))
    v = video.select(F.lit("video").alias("source"), "student_id", "activity_id",
                     parse_ts("event_ts").alias("event_ts"), F.col("event_type").alias("kind"),
                     F.lit(None).cast("string").alias("detail"), F.col("progress_percent").cast("double")
                     .alias("value"), F.col("event_ts").alias("raw_time"))
    a = assessments.select(F.lit("assessment").alias("source"), "student_id", "activity_id",
                           parse_ts("event_ts").alias("event_ts"), F.col("event_type").alias("kind"),
                           F.col("assessment_type").alias("detail"), F.col("score").cast("double").alias("value"),
                           F.col("event_ts").alias("raw_time"))
    return m.unionByName(v).unionByName(a)


PAYLOAD_FIELDS = ("url", "topic", "quiz_id", "project_id", "subject", "text")


def payload_fields(messages: DataFrame, keep: Sequence[str] = ("student_id", "activity_id", "message_type")) -> DataFrame:
    """Message payload JSON parsed into its known top-level text fields, beside the columns `keep`.

    A payload is valid when its whole text is one JSON object; of a repeated key the last
    value counts. Fields that hold something else than text are NULL, as are all fields of
    an invalid payload.
    """
    # As the only item of an array and as the only field of an object: text after the payload's object, whatever it closes, spoils one of them.
    listed = F.concat(F.lit("["), "payload", F.lit("]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit('{"p":'), "payload", F.lit("}")), "p struct<url:string>, _corrupt_record string", strict)
    typed = F.try_parse_json(listed)  # NULL also when a key is repeated
    plain = F.from_json(listed, "array<struct<" + ",".join(f"{name}:string" for name in PAYLOAD_FIELDS) + ">>", strict)
    parsed = messages.select(*keep, typed.alias("_typed"), plain.alias("_plain"), wrapped.alias("_wrapped"))
    only = F.get("_plain", F.lit(0))
    is_object = F.coalesce((F.size("_plain") == 1) & only.isNotNull() & F.col("_wrapped")["_corrupt_record"].isNull(), F.lit(False))

    def text(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("_typed", f"$[0].{name}", "variant"))
        known = F.col("_typed").isNull() | (kind == "STRING")
        return F.when(is_object & known, only[name]).alias(name)

    return parsed.select(*keep, is_object.alias("is_valid_json"), *(text(name) for name in PAYLOAD_FIELDS))


REPLY_WORDS = {  # kind of reply -> words that mark it
    "help": ("help", "madad", "मदद"),
    "question": ("what", "why", "how", "when", "where", "who", "kya", "kaise", "kyun", "क्या", "कैसे", "क्यों"),
    "acknowledgement": ("ok", "okay", "yes", "done", "thanks", "haan", "धन्यवाद", "👍", "🙏"),
}


def reply_sentiment_mix(messages: DataFrame, words: dict[str, tuple[str, ...]] = REPLY_WORDS) -> DataFrame:
    """Per activity, text replies and the shares that ask for help, ask a question or acknowledge.

    A reply counts for the first kind that fits, so the shares add up to 1 at most.
    """
    replies = payload_fields(messages.where((F.col("direction") == INBOUND) & (F.col("message_type") == "text")))
    said = F.split(F.lower("text"), r"[ \t\r\n.,!?;:]+")

    def has(kind: str) -> Column:
        return F.coalesce(F.arrays_overlap(said, F.array(*map(F.lit, words[kind]))), F.lit(False))

    kind = (F.when(has("help"), "help").when(has("question") | F.coalesce(F.contains("text", F.lit("?")), F.lit(False)), "question")
            .when(has("acknowledgement"), "acknowledgement"))
    counted = replies.select("activity_id", kind.alias("_kind")).groupBy("activity_id")
    return counted.agg(F.count(F.lit(1)).alias("replies"), *(
        (count_when(F.col("_kind") == k) / F.count(F.lit(1))).alias(f"{k}_share") for k in ("help", "question", "acknowledgement")))


def school_weekly_engagement_trend(engagement: DataFrame, roster: DataFrame) -> DataFrame:
    """Per school and week of first reach: reached pairs, watch and quiz rates, and the school's rates of its week before.

    Students without a roster row or school form the NULL school.
    """
    reached = engagement.where(F.col("is_reached") == 1).join(roster.select("student_id", "school_id"), "student_id", "left")
    n = F.count(F.lit(1))
    weekly = reached.groupBy("school_id", F.to_date(F.date_trunc("week", "first_outbound_ts")).alias("week_start")).agg(
        n.alias("reached_pairs"), (count_when(F.col("video_max_progress") > 0) / n).alias("watch_rate"),
        (count_when(F.col("quiz_is_completed") == 1) / n).alias("quiz_completion_rate"))
    before = Window.partitionBy("school_id").orderBy(F.col("week_start").asc_nulls_last())
    return weekly.select("*", *(F.when(F.col("week_start").isNotNull(), F.lag(c).over(before)).alias(f"previous_{c}")
                                for c in ("watch_rate", "quiz_completion_rate")))


def activity_subjects(messages: DataFrame) -> DataFrame:
    """Each activity's subject: the most frequent topic or subject of its outbound payloads.

    Ties go to the smallest text. A prompt goes to many students with the same
    payload, so equal payloads are counted first and parsed once. Payloads without a
    subject are left out only at the end: Spark would move a filter on the parsed
    text before the count. The window runs over an activity's distinct subjects,
    which are few.
    """
    sent = messages.where(F.col("direction") == OUTBOUND).groupBy("activity_id", "payload").agg(F.count(F.lit(1)).alias("_sent"))
    p = payload_fields(sent, ("activity_id", "_sent"))
    named = p.select("activity_id", F.when(F.col("is_valid_json"), F.coalesce("topic", "subject")).alias("subject"), "_sent")
    counts = named.groupBy("activity_id", "subject").agg(F.sum("_sent").alias("_n"))
    w = Window.partitionBy("activity_id").orderBy(F.col("subject").isNull(), F.col("_n").desc(), F.col("subject").asc())
    first = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return first.where(F.col("subject").isNotNull()).select("activity_id", "subject")


def engagement_by_subject(messages: DataFrame, engagement: DataFrame) -> DataFrame:
    """Funnel counts per subject, summing the engagement rows of each subject's activities."""
    per_activity = engagement.groupBy("activity_id").agg(
        F.sum("is_reached").alias("_reached"),
        count_when(F.col("video_max_progress") > 0).alias("_watched"),
        F.sum("quiz_is_completed").alias("_quiz"),
        F.sum("project_is_completed").alias("_project"),
    )
    subj = activity_subjects(messages).withColumnRenamed("activity_id", "_s_activity")
    joined = per_activity.join(subj, per_activity["activity_id"].eqNullSafe(subj["_s_activity"]), "left")
    return joined.groupBy("subject").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum("_reached").cast("bigint").alias("students_reached"),
        F.sum("_watched").cast("bigint").alias("students_watched_video"),
        F.sum("_quiz").cast("bigint").alias("students_quiz_completed"),
        F.sum("_project").cast("bigint").alias("students_project_submitted"),
    )


def window_length_stats(windows: DataFrame, tail: timedelta = WINDOW_TAIL) -> DataFrame:
    """Per activity: windows, empty ones, ones longer than `tail`, mean and max length in hours."""
    w = windows.where(F.col("window_start_ts").isNotNull())
    hours = seconds_between("window_start_ts", "window_end_ts") / 3600.0
    return w.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("windows"),
        count_when(F.col("window_end_ts") == F.col("window_start_ts")).alias("empty_windows"),
        count_when(hours > tail.total_seconds() / 3600.0).alias("long_windows"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def weekly_retention_cohorts(messages: DataFrame, activity: DataFrame) -> DataFrame:
    """Students by the week they were first reached, and how many were active each later week.

    `activity` holds (student_id, ts). One row per cohort and week offset in
    which any cohort member was active; activity before the cohort week is
    ignored and students never reached are left out.
    """
    first = (messages.where((F.col("direction") == OUTBOUND) & F.col("student_id").isNotNull())
             .select("student_id", parse_ts("message_ts").alias("ts")).where(F.col("ts").isNotNull())
             .groupBy("student_id").agg(week_start(F.to_date(F.min("ts"))).alias("cohort_week")))
    weeks = activity.select("student_id", week_start(F.to_date("ts")).alias("_week")).distinct()
    active = (weeks.join(first, "student_id", "inner")
              .select("cohort_week", "student_id",
                      (F.datediff("_week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .where(F.col("week_offset") >= 0))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_students"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(sizes, "cohort_week", "inner")
            .select("cohort_week", "week_offset", "cohort_size", "active_students",
                    safe_ratio("active_students", "cohort_size").alias("retention")))


def time_to_first_view(windows: DataFrame, video_events: DataFrame) -> DataFrame:
    """Seconds from each window's start to its first video event and first 'video_started'."""
    firsts = video_events.groupBy(*PAIR).agg(
        F.min("event_ts").alias("_first"),
        F.min(F.when(F.col("event_type") == "video_started", F.col("event_ts"))).alias("_started"))
    return (windows.join(firsts, PAIR, "inner")
            .select(*PAIR, "window_start_ts",
                    seconds_between("window_start_ts", "_first").alias("seconds_to_first_event"),
                    seconds_between("window_start_ts", "_started").alias("seconds_to_started")))


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per raw message pair: first outbound time, first inbound at or after it, and the delay.

    The first outbound time is aggregated per pair, then inbound messages are
    joined to that one row per pair (NULL ids matching as a group) and reduced
    with a min.
    """
    typed = messages.select(*PAIR, "direction", parse_ts("message_ts").alias("ts")).where(F.col("ts").isNotNull())
    first_out = (typed.where(F.col("direction") == OUTBOUND).groupBy(*PAIR)
                 .agg(F.min("ts").alias("first_outbound_ts")))
    fo = first_out.select(F.col("student_id").alias("_s"), F.col("activity_id").alias("_a"), "first_outbound_ts")
    inbound = typed.where(F.col("direction") == INBOUND)
    cond = (inbound["student_id"].eqNullSafe(fo["_s"]) & inbound["activity_id"].eqNullSafe(fo["_a"])
            & (inbound["ts"] >= fo["first_outbound_ts"]))
    replies = (inbound.join(fo, cond, "inner").groupBy("_s", "_a")
               .agg(F.min("ts").alias("first_reply_ts")))
    r = replies.select(F.col("_s").alias("_rs"), F.col("_a").alias("_ra"), "first_reply_ts")
    out = first_out.join(r, first_out["student_id"].eqNullSafe(r["_rs"])
                         & first_out["activity_id"].eqNullSafe(r["_ra"]), "left")
    return out.select(*PAIR, "first_outbound_ts", "first_reply_ts",
                      seconds_between("first_outbound_ts", "first_reply_ts").alias("reply_seconds"))


def first_prompt_type(messages: DataFrame) -> DataFrame:
    """Per raw message pair (as `_s`, `_a`): the type of its earliest outbound message with a parsed time.

    Ties on time go to the smallest type text.
    """
    out = (messages.where(F.col("direction") == OUTBOUND)
           .select(*PAIR, parse_ts("message_ts").alias("ts"), "message_type").where(F.col("ts").isNotNull()))
    return out.groupBy(*PAIR).agg(F.min(F.struct("ts", "message_type")).alias("_f")).select(
        F.col("student_id").alias("_s"), F.col("activity_id").alias("_a"),
        F.col("_f.message_type").alias("first_prompt_type"))


def lower_median(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Exact lower median of `value` per `group` (the lower middle value for an even count).

    Values are first counted per (group, value), so repeats collapse map-side;
    a running count over each group's distinct values then finds the middle
    rank. The window sorts distinct values with spilling, so no group's values
    must fit in one task's memory.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(group).orderBy(value)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(Window.partitionBy(group))
    ranked = counts.withColumn("_cum", running).withColumn("_target", F.ceil(total / 2))
    return (ranked.where((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_n") < F.col("_target")))
            .select(group, F.col(value).alias(alias)))


def hourly_reply_rate(latency: DataFrame) -> DataFrame:
    """Share of prompted pairs that replied, by hour of their first outbound message, with the median delay."""
    by_hour = latency.withColumn("hour_of_day", F.hour("first_outbound_ts"))
    rates = by_hour.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("prompted"),
        F.count("reply_seconds").alias("replied"),
        safe_ratio(F.count("reply_seconds"), F.count(F.lit(1))).alias("reply_rate"),
    )
    median = lower_median(by_hour, "hour_of_day", "reply_seconds", "median_reply_seconds")
    return rates.join(median, "hour_of_day", "left").select(
        "hour_of_day", "prompted", "replied", "reply_rate",
        F.col("median_reply_seconds").cast("bigint").alias("median_reply_seconds"))


def help_request_rate(msg_signals: DataFrame) -> DataFrame:
    """Per activity: reached students, students asking for help and help messages."""
    return msg_signals.groupBy("activity_id").agg(
        count_when(F.col("is_reached") == 1).alias("reached"),
        count_when(F.col("help_message_count") > 0).alias("asking"),
        F.sum("help_message_count").cast("bigint").alias("help_messages"),
    ).withColumn("help_rate", safe_ratio("asking", "reached"))


DROPOFF_THRESHOLDS = tuple(range(0, 101, 10))


def video_dropoff_curve(vid_signals: DataFrame, thresholds=DROPOFF_THRESHOLDS) -> DataFrame:
    """Per activity and tenth of the video: pairs whose peak progress reached it.

    One aggregate computes every threshold's count; the result is unpivoted.
    """
    v = vid_signals.where(F.col("activity_id").isNotNull() & (F.col("video_max_progress") >= 0))
    counts = v.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        *[count_when(F.col("video_max_progress") >= t).alias(f"_t{t}") for t in thresholds])
    long = counts.select("activity_id", "_pairs", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_t{t}").alias("students")) for t in thresholds])).alias("_x"))
    return long.select("activity_id", F.col("_x.threshold").alias("threshold"),
                       F.col("_x.students").alias("students"), safe_ratio("_x.students", "_pairs").alias("share"))


def rewatch_rate(vid_signals: DataFrame) -> DataFrame:
    """Per activity: pairs, pairs with several viewing sessions, and best sessions below the peak."""
    v = vid_signals.where(F.col("activity_id").isNotNull())
    return v.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_when(F.col("video_session_count") > 1).alias("multi_session_pairs"),
        safe_ratio(count_when(F.col("video_session_count") > 1), F.count(F.lit(1))).alias("rewatch_rate"),
        count_when(F.col("best_session_max_progress") < F.col("video_max_progress")).alias("best_below_peak_pairs"),
        F.avg("video_session_count").alias("mean_sessions"),
    )


def activity_catalog(messages: DataFrame, anchor_types=ANCHOR_TYPES) -> DataFrame:
    """One row per prompted activity: first and last prompt, prompted students and prompt counts."""
    a = silver.anchors(messages, anchor_types).where(F.col("activity_id").isNotNull())
    ts = parse_ts("message_ts")
    t = F.col("message_type")
    return a.groupBy("activity_id").agg(
        F.min(ts).alias("first_prompt_ts"),
        F.max(ts).alias("last_prompt_ts"),
        F.count_distinct("student_id").alias("prompted_students"),
        F.count(F.lit(1)).alias("anchor_messages"),
        count_when(t == "video_link").alias("video_prompts"),
        count_when(t == "quiz_start_prompt").alias("quiz_prompts"),
        count_when(t == "project_prompt").alias("project_prompts"),
    )


def replies_per_window(messages: DataFrame, windows: DataFrame) -> DataFrame:
    """Inbound replies counted per window by time, whatever label the reply carries."""
    inbound = (messages.where(F.col("direction") == INBOUND)
               .select("student_id", F.col("activity_id").alias("_own"), F.col("activity_id"),
                       parse_ts("message_ts").alias("ts"), "message_type")
               .where(F.col("student_id").isNotNull() & F.col("ts").isNotNull()))
    att = attribute(inbound, windows, ts="ts")
    counts = att.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("replies"),
        count_when(F.col("message_type") == "help").alias("help_replies"),
        F.min("ts").alias("first_reply_ts"),
        count_when(F.col("_own").isNull() | ~F.col("_own").eqNullSafe(F.col("activity_id"))).alias("relabelled_replies"),
    ).select(F.col("student_id").alias("_s"), F.col("activity_id").alias("_a"), "replies", "help_replies",
             "first_reply_ts", "relabelled_replies")
    w = windows.where(F.col("window_start_ts").isNotNull())
    joined = w.join(counts, w["student_id"].eqNullSafe(counts["_s"]) & w["activity_id"].eqNullSafe(counts["_a"]),
                    "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(*PAIR, "window_start_ts",
                         F.coalesce("replies", zero).alias("replies"),
                         F.coalesce("help_replies", zero).alias("help_replies"),
                         "first_reply_ts",
                         F.coalesce("relabelled_replies", zero).alias("relabelled_replies"))


def _per_student_totals(engagement: DataFrame) -> DataFrame:
    return engagement.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_when(F.col("video_max_progress") >= 80).alias("_video80"),
        count_when(F.col("quiz_is_completed") == 1).alias("_quiz"),
        count_when(F.col("project_is_completed") == 1).alias("_project"),
    )


def cohort_engagement_by_grade(roster: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per roster grade: students, engaged students and their achievement totals."""
    joined = roster.select("student_id", "grade").join(_per_student_totals(engagement), "student_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.groupBy("grade").agg(
        F.count(F.lit(1)).alias("students"),
        F.count("_rows").alias("engaged_students"),
        F.coalesce(F.sum("_video80"), zero).cast("bigint").alias("activities_video_80_plus"),
        F.coalesce(F.sum("_quiz"), zero).cast("bigint").alias("activities_quiz_completed"),
        F.coalesce(F.sum("_project"), zero).cast("bigint").alias("activities_project_submitted"),
    )


def funnel_by(engagement: DataFrame, roster: DataFrame, dimension: str) -> DataFrame:
    """Funnel stage counts and rates per roster `dimension` (school_id or grade).

    Engagement rows without a roster student fall into the NULL group.
    """
    return _stages_by(engagement.join(roster.select("student_id", dimension), "student_id", "left"), dimension)


def _stages_by(joined: DataFrame, dimension: str, *first: Column) -> DataFrame:
    g = joined.groupBy(dimension).agg(
        *first,
        count_when(F.col("is_reached") == 1).alias("students_reached"),
        count_when(F.col("video_max_progress") > 0).alias("students_watched_video"),
        count_when(F.col("quiz_is_completed") == 1).alias("students_quiz_completed"),
        count_when(F.col("project_is_completed") == 1).alias("students_project_submitted"),
    )
    return g.select("*",
                    safe_ratio("students_watched_video", "students_reached").alias("cr_reached_to_video"),
                    safe_ratio("students_quiz_completed", "students_reached").alias("cr_reached_to_quiz"),
                    safe_ratio("students_project_submitted", "students_reached").alias("cr_reached_to_project"))


def engagement_by_grade_at_the_time(engagement: DataFrame, history: DataFrame, export_dates: Sequence[datetime]) -> DataFrame:
    """Funnel per grade that students were in when a lesson reached them.

    `history` holds the roster's versions (see roster.fold_export), and export k holds from
    export_dates[k - 1] on. A row takes the latest version that held at its first outbound
    message, or the first version if none did yet; without such a message, the latest one. A
    student reached in two grades counts in both.
    """
    holds = F.element_at(F.array(*[ntz_literal(d) for d in export_dates]), F.col("from_export"))
    versions = history.groupBy("student_id").agg(F.array_sort(F.collect_list(F.struct("version", holds.alias("since"), "grade"))).alias("versions"))
    joined = engagement.join(versions, "student_id", "left")
    held = F.filter("versions", lambda v: F.col("first_outbound_ts").isNull() | (v["since"] <= F.col("first_outbound_ts")))
    at_the_time = F.when(F.size(held) > 0, F.element_at(held, -1)["grade"]).otherwise(F.get("versions", F.lit(0))["grade"])
    return _stages_by(joined.withColumn("grade", at_the_time), "grade", F.count_distinct("student_id").alias("students"))


STEPS = {"video_link": "video", "quiz_start_prompt": "quiz", "project_prompt": "project"}  # prompt type -> step it asks for


def completion_survival(messages: DataFrame, video: DataFrame, assessments: DataFrame, as_of: datetime) -> DataFrame:
    """Per activity, step and day after the window's start, the share of students who have not finished the step yet.

    Only rows up to `as_of` count. A student whose window is still open, or has closed without
    the step, is at risk until then and leaves the count without finishing, so open lessons
    lower no rate. Days without a finish have no row.
    """
    def known(log: DataFrame, column: str) -> DataFrame:
        return log.where(parse_ts(column) <= ntz_literal(as_of))

    messages = known(messages, "message_ts")
    windows = silver.activity_windows(messages)
    steps = (silver.anchors(messages).where(F.col("student_id").isNotNull() & F.col("activity_id").isNotNull())
             .groupBy(*PAIR).agg(F.collect_set(F.create_map(*[F.lit(x) for kv in STEPS.items() for x in kv])[F.col("message_type")]).alias("steps")))
    seen = silver.attributed_video_events(known(video, "event_ts"), windows).where(F.col("event_type") == VIDEO_COMPLETED)
    done = silver.attributed_assessment_events(known(assessments, "event_ts"), windows).where(F.col("event_type") == COMPLETED)
    finishes = (seen.select(*PAIR, F.lit("video").alias("step"), "event_ts").unionByName(done.select(*PAIR, F.col("assessment_type").alias("step"), "event_ts"))
                .groupBy(*PAIR, "step").agg(F.min("event_ts").alias("finished_ts")))
    sent = windows.join(steps, PAIR).withColumn("step", F.explode("steps")).join(finishes, [*PAIR, "step"], "left")
    until = F.coalesce("finished_ts", F.least("window_end_ts", ntz_literal(as_of)))
    days = sent.groupBy("activity_id", "step", F.floor(seconds_between("window_start_ts", until) / 86400).alias("day")).agg(
        F.count("*").alias("left"), F.count("finished_ts").alias("finished"))
    lesson = Window.partitionBy("activity_id", "step")
    risk = days.withColumn("at_risk", F.sum("left").over(lesson.orderBy(F.desc("day"))))
    share = F.product(1 - F.col("finished") / F.col("at_risk")).over(lesson.orderBy("day"))
    return (risk.withColumn("share_unfinished", share).where(F.col("finished") > 0)
            .select("activity_id", "step", "day", "at_risk", "finished", "share_unfinished"))


def student_engagement_profile(engagement: DataFrame) -> DataFrame:
    """Per student: activities reached, replied, watched and completed, mean progress, last engagement."""
    return engagement.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("activities"),
        count_when(F.col("is_reached") == 1).alias("activities_reached"),
        count_when(F.col("has_any_inbound") == 1).alias("activities_replied"),
        count_when(F.col("video_max_progress") > 0).alias("activities_watched"),
        count_when(F.col("has_video_completed") == 1).alias("activities_video_completed"),
        count_when(F.col("quiz_is_completed") == 1).alias("activities_quiz_completed"),
        count_when(F.col("project_is_completed") == 1).alias("activities_project_submitted"),
        F.avg("video_max_progress").alias("mean_video_max_progress"),
        F.max("activity_last_engagement_ts").alias("last_engagement_ts"),
    )


def activity_daily_funnel(windows: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per activity and day of window start: windows opened and how many went on to each stage."""
    w = windows.where(F.col("window_start_ts").isNotNull())
    e = engagement.select(*PAIR, "video_max_progress", "has_video_completed", "quiz_is_completed",
                          "project_is_completed")
    joined = w.join(e, PAIR, "left")
    return joined.groupBy("activity_id", F.to_date("window_start_ts").alias("prompt_date")).agg(
        F.count(F.lit(1)).alias("windows"),
        count_when(F.col("video_max_progress") > 0).alias("students_watched_video"),
        count_when(F.col("has_video_completed") == 1).alias("students_video_completed"),
        count_when(F.col("quiz_is_completed") == 1).alias("students_quiz_completed"),
        count_when(F.col("project_is_completed") == 1).alias("students_project_submitted"),
    )


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first `k` rows by `order` with a 1-based rank.

    `limit` after `orderBy` plans a per-partition top-k merged in one step, so
    only k rows per partition move; the rank is numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def school_leaderboard(school_funnel: DataFrame, k: int = 20, min_reached: int = 50) -> DataFrame:
    """The `k` schools with the highest quiz completion among reached rows (at least `min_reached`)."""
    s = (school_funnel.where(F.col("school_id").isNotNull() & (F.col("students_reached") >= min_reached))
         .select("school_id", "students_reached", "students_quiz_completed",
                 safe_ratio("students_quiz_completed", "students_reached").alias("completion_rate")))
    ranked = _rank_top(s, [F.col("completion_rate").desc(), F.col("school_id").asc()], k)
    return ranked.select("rank", "school_id", "students_reached", "students_quiz_completed", "completion_rate")


def top_activities_by_completion(engagement: DataFrame, k: int = 20, min_reached: int = 10) -> DataFrame:
    """The `k` activities with the highest share of reached students who completed the video."""
    reached = F.col("is_reached") == 1
    a = (engagement.where(F.col("activity_id").isNotNull()).groupBy("activity_id").agg(
            count_when(reached).alias("reached"),
            count_when(reached & (F.col("has_video_completed") == 1)).alias("video_completed"))
         .where(F.col("reached") >= min_reached)
         .withColumn("completion_rate", safe_ratio("video_completed", "reached")))
    ranked = _rank_top(a, [F.col("completion_rate").desc(), F.col("reached").desc(), F.col("activity_id").asc()], k)
    return ranked.select("rank", "activity_id", "reached", "video_completed", "completion_rate")


def event_volume_outliers(video: DataFrame, factor: float = 20.0) -> DataFrame:
    """Students whose video event count is more than `factor` times the median student's.

    The median is an exact scalar subquery over per-student counts; its buffer
    holds distinct count values, not students.
    """
    counts = (video.where(F.col("student_id").isNotNull()).groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    median = counts.select(F.median("rows")).scalar()
    return (counts.where(F.col("rows") > F.lit(factor) * median)
            .select("student_id", "rows", (F.col("rows") / median).alias("ratio")))


def activity_for(src) -> DataFrame:
    """(student_id, ts) of every activity row of the sources."""
    return activity_rows(src).select("student_id", "ts")


def assessment_completion_latency(windows: DataFrame, assessment_events: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Per activity and assessment type: hours from the window's first prompt to the first completion.

    Pairs count once, at their earliest 'completed' event of the type.
    Quantiles are approximate (rank within n / accuracy), so no group's values
    are gathered in one task.
    """
    done = (assessment_events.where((F.col("event_type") == "completed")
                                    & F.col("assessment_type").isin(*ASSESSMENT_TYPES))
            .groupBy(*PAIR, "assessment_type").agg(F.min("event_ts").alias("_done")))
    hours = (windows.join(done, PAIR, "inner")
             .select("activity_id", "assessment_type",
                     (seconds_between("window_start_ts", "_done") / 3600.0).alias("hours")))
    return hours.groupBy("activity_id", "assessment_type").agg(
        F.count(F.lit(1)).alias("completed_pairs"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
    ).select("activity_id", "assessment_type", "completed_pairs", F.col("_q")[0].alias("median_hours"),
             F.col("_q")[1].alias("p90_hours"))
