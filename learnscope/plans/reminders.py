"""Whom to remind, and whether reminders help."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscope.constants import VIDEO_COMPLETED
from learnscope.functions import ntz_literal, parse_ts, seconds_between
from learnscope.plans import silver

PAIR = silver.PAIR


def _asked(kind: str) -> Column:
    return F.max((F.col("message_type") == kind).cast("int"))


def reminder_worklist(messages: DataFrame, video: DataFrame, assessments: DataFrame, as_of: datetime) -> DataFrame:
    """Students whose lesson is open at `as_of` with a step they were asked for and have not finished.

    Only rows up to `as_of` count, so later rows never change the list. A student has one
    open lesson at most. The steps are the video, the quiz and the project, in this order.
    """
    def known(log: DataFrame, column: str) -> DataFrame:
        return log.where(parse_ts(column) <= ntz_literal(as_of))

    messages = known(messages, "message_ts")
    windows = silver.activity_windows(messages)
    now = ntz_literal(as_of)
    open_ = windows.where(F.col("student_id").isNotNull() & F.col("activity_id").isNotNull() & (F.col("window_start_ts") <= now) & (now < F.col("window_end_ts")))
    prompts = silver.anchors(messages).groupBy(*PAIR).agg(
        F.count("*").alias("prompts_sent"), F.max(parse_ts("message_ts")).alias("last_prompt_ts"),
        _asked("video_link").alias("video"), _asked("quiz_start_prompt").alias("quiz"), _asked("project_prompt").alias("project"))
    watched = silver.video_signals(silver.attributed_video_events(known(video, "event_ts"), windows)).select(*PAIR, "has_video_completed")
    tested = silver.assessment_signals(silver.attributed_assessment_events(known(assessments, "event_ts"), windows)).select(*PAIR, "quiz_is_completed", "project_is_completed")
    found = open_.join(prompts, PAIR).join(watched, PAIR, "left").join(tested, PAIR, "left")
    done = {"video": "has_video_completed", "quiz": "quiz_is_completed", "project": "project_is_completed"}
    step = F.coalesce(*[F.when((F.col(s) == 1) & (F.coalesce(c, F.lit(0)) == 0), s) for s, c in done.items()])
    return found.withColumn("next_step", step).where("next_step is not null").select(
        *PAIR, "window_start_ts", "next_step", "prompts_sent", "last_prompt_ts")


def video_prompts(messages: DataFrame, video: DataFrame) -> DataFrame:
    """Per pair sent a video: the times of the first and second prompt, of its completion and of the window's end, and the student's habit.

    The habit is the share, rounded down to quarters, of the student's earlier videos that
    were finished when this one was sent; NULL for the first. It is found among a student's
    own lessons, which the catalogue bounds.
    """
    windows = silver.activity_windows(messages)
    times = (silver.anchors(messages, ("video_link",)).select(*PAIR, parse_ts("message_ts").alias("ts")).dropna().distinct()
             .groupBy(*PAIR).agg(F.array_sort(F.collect_list("ts")).alias("times")))
    finished = (silver.attributed_video_events(video, windows).where(F.col("event_type") == VIDEO_COMPLETED)
                .groupBy(*PAIR).agg(F.min("event_ts").alias("finished")))
    pairs = times.join(windows.select(*PAIR, F.col("window_end_ts").alias("closed")), PAIR).join(finished, PAIR, "left")
    lesson = F.struct("activity_id", F.get("times", F.lit(0)).alias("sent"), F.get("times", F.lit(1)).alias("reminded"), "finished", "closed")
    own = pairs.groupBy("student_id").agg(F.collect_list(lesson).alias("lessons"))

    def habit(x: Column) -> Column:
        earlier = F.filter("lessons", lambda p: p["sent"] < x["sent"])
        kept = F.filter(earlier, lambda p: p["finished"] <= x["sent"])
        return F.when(F.size(earlier) > 0, F.floor(4 * F.size(kept) / F.size(earlier)) / 4)

    each = own.select("student_id", F.explode(F.transform("lessons", lambda x: F.struct(x.alias("l"), habit(x).alias("habit")))).alias("x"))
    return each.select("student_id", "x.l.*", "x.habit")


def matched_reminder_effect(messages: DataFrame, video: DataFrame, within: timedelta = timedelta(days=7)) -> DataFrame:
    """Per activity, how often reminded students finish the video within a week, beside similar students left without a reminder.

    A reminded student's peers were sent the same video, have the same habit, and equally long
    after that had neither finished it nor been reminded, nor had the lesson closed.

    No student meets another in a join. Each is a peer for all delays before one moment, and
    succeeds for those delays that lie up to a week before the completion. So both numbers of
    peers are running sums over the moments at which they change, one row per second at most.
    """
    since = {c: seconds_between("sent", c) for c in ("reminded", "finished", "closed")}
    pairs = video_prompts(messages, video).select("activity_id", "habit", *[s.alias(c) for c, s in since.items()])
    week, leaves = int(within.total_seconds()), F.least("reminded", "finished", "closed")
    zero, one = F.lit(0), F.lit(1)

    def change(at: Column, peers: Column, winners: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), peers.alias("peers"), winners.alias("winners"), zero.alias("reminded"), zero.alias("succeeded"))

    counts = F.col("reminded").isNotNull() & (F.coalesce("finished", F.col("reminded") + 1) > F.col("reminded")) & (F.col("closed") > F.col("reminded"))
    wins = F.col("finished").isNotNull() & (F.col("finished") - week < leaves)
    asks = F.struct(F.col("reminded").cast("bigint").alias("at"), zero.alias("peers"), zero.alias("winners"), one.alias("reminded"),
                    F.coalesce((F.col("finished") <= F.col("reminded") + week).cast("int"), zero).alias("succeeded"))
    start = F.lit(-(1 << 60))
    moments = F.array(change(start, one, zero), change(leaves, -one, zero), F.when(wins, change(F.col("finished") - week, zero, one)),
                      F.when(wins, change(leaves, zero, -one)), F.when(counts, asks))
    by_moment = (pairs.select("activity_id", "habit", F.explode(moments).alias("m")).where("m is not null").select("activity_id", "habit", "m.*")
                 .groupBy("activity_id", "habit", "at").agg(*[F.sum(c).alias(c) for c in ("peers", "winners", "reminded", "succeeded")]))
    so_far = Window.partitionBy("activity_id", "habit").orderBy("at")
    met = by_moment.withColumn("peers", F.sum("peers").over(so_far)).withColumn("winners", F.sum("winners").over(so_far)).where("reminded > 0")
    matched = F.col("peers") > 0
    sums = met.groupBy("activity_id").agg(
        F.sum("reminded").alias("reminded_pairs"), F.sum(F.when(matched, F.col("reminded")).otherwise(0)).alias("matched_pairs"),
        F.sum(F.when(matched, F.col("succeeded"))).alias("succeeded"), F.sum(F.when(matched, F.col("reminded") * F.col("winners") / F.col("peers"))).alias("expected"))
    return sums.select("activity_id", "reminded_pairs", "matched_pairs", F.try_divide("succeeded", "matched_pairs").alias("reminded_rate"),
                       F.try_divide("expected", "matched_pairs").alias("peer_rate"))
