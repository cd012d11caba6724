"""Data-quality checks over the raw sources: profiles, accepted values, ranges,
orphans, duplicates, freshness, quarantine and attribution diagnostics.

Checks are expressed as aggregates over whole tables; each source is scanned
once per check and nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnscope.constants import ACCEPTED_VALUES, LOG_TIME_COLUMNS, SCORED
from learnscope.functions import count_when, ntz_literal, parse_ts, seconds_between
from learnscope.operators.attribution import attribute


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_log(name: str, df: DataFrame) -> DataFrame:
    """A log with its time column parsed (NULL when unparseable) and numbers as doubles."""
    out = df.withColumn(LOG_TIME_COLUMNS[name], parse_ts(LOG_TIME_COLUMNS[name]))
    for field in df.schema.fields:
        if isinstance(field.dataType, T.NumericType):
            out = out.withColumn(field.name, F.col(field.name).cast("double"))
    return out


def time_parse_stats(name: str, df: DataFrame) -> DataFrame:
    """Row count, NULL and unparseable text times, and the parsed range of one log."""
    raw = F.col(LOG_TIME_COLUMNS[name])
    ts = parse_ts(raw)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_when(raw.isNull()).alias("null_time"),
        count_when(raw.isNotNull() & ts.isNull()).alias("bad_time"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    ).select(F.lit(name).alias("source"), "*")


def typed_sources(logs: dict[str, DataFrame], write=None) -> DataFrame:
    """Parse statistics per log; `write(name, typed_df)` stores each typed copy when given."""
    if write is not None:
        for name, df in logs.items():
            write(name, typed_log(name, df))
    return _union_all([time_parse_stats(name, df) for name, df in logs.items()])


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source column: rows, NULLs, distinct non-NULL values and text lengths in code points.

    Each column is read and grouped by itself, so a task holds distinct values of one column only.
    """
    parts = []
    for name, df in tables.items():
        for field in df.schema.fields:
            value, n = F.col("_value"), F.col("_n")
            length = F.char_length(value) if isinstance(field.dataType, T.StringType) else F.lit(None)
            values = df.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(values.agg(
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
                F.count(value).alias("distinct_values"),
                F.min(length).cast("int").alias("min_length"),
                F.max(length).cast("int").alias("max_length"),
            ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return _union_all(parts)


def accepted_values_check(tables: dict[str, DataFrame], accepted=ACCEPTED_VALUES) -> DataFrame:
    """Non-NULL categorical values outside their accepted set, with their row counts."""
    parts = []
    for (table, column), values in accepted.items():
        df = tables[table]
        c = F.col(column)
        parts.append(df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))
    return _union_all(parts)


def orphan_student_events(students: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: rows and distinct students whose id has no roster row (exact text)."""
    known = students.where(F.col("student_id").isNotNull()).select("student_id").distinct() \
        .withColumn("_known", F.lit(True))
    parts = []
    for name, df in logs.items():
        j = df.select("student_id").join(known, "student_id", "left")
        orphan = F.col("student_id").isNotNull() & F.col("_known").isNull()
        parts.append(j.agg(
            F.count(F.lit(1)).alias("rows"),
            count_when(orphan).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("student_id"))).alias("orphan_students"),
            count_when(F.col("student_id").isNull()).alias("null_student_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts)


def _range_rules(name: str) -> list[tuple[str, Column]]:
    if name == "bq_video_events":
        p = F.col("progress_percent")
        return [("progress_out_of_range", (p < 0) | (p > 100))]
    if name == "bq_assessment_events":
        s, m, e = F.col("score"), F.col("max_score"), F.col("event_type")
        return [("score_negative", s < 0),
                ("score_above_max", s > m),
                ("score_on_unscored", s.isNotNull() & (e != SCORED)),
                ("scored_without_score", (e == SCORED) & s.isNull())]
    return []


def range_violations(video: DataFrame, assessments: DataFrame) -> DataFrame:
    """Rows breaking each value-range rule; NULLs never violate."""
    parts = []
    for name, df in (("bq_video_events", video), ("bq_assessment_events", assessments)):
        rules = _range_rules(name)
        row = df.agg(*[count_when(cond).alias(rule) for rule, cond in rules])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("table_name"), F.col(rule).alias("rows"))
            for rule, _ in rules])).alias("_r")).select("_r.*"))
    return _union_all(parts)


def source_freshness(logs: dict[str, DataFrame], as_of: datetime, max_age_hours: float = 24.0) -> DataFrame:
    """Latest parsed time per log, its age in hours at `as_of`, and a stale flag."""
    check = ntz_literal(as_of)
    parts = []
    for name, df in logs.items():
        latest = df.agg(F.max(parse_ts(LOG_TIME_COLUMNS[name])).alias("latest_ts"))
        age = seconds_between("latest_ts", check) / 3600.0
        parts.append(latest.select(F.lit(name).alias("table_name"), "latest_ts", age.alias("age_hours"),
                                   (F.col("latest_ts").isNull() | (age > max_age_hours)).alias("is_stale")))
    return _union_all(parts)


def quarantine_reason(name: str, df: DataFrame) -> Column:
    """The first rule a log row breaks, or 'clean'."""
    checks = [("null_student", F.col("student_id").isNull()),
              ("null_activity", F.col("activity_id").isNull()),
              ("bad_time", parse_ts(LOG_TIME_COLUMNS[name]).isNull())]
    category = [F.col(col).isNull() | ~F.col(col).isin(*values)
                for (table, col), values in ACCEPTED_VALUES.items() if table == name]
    if category:
        checks.append(("bad_category", reduce(lambda a, b: a | b, category)))
    ranges = [cond for _, cond in _range_rules(name)]
    if ranges:
        checks.append(("bad_range", reduce(lambda a, b: a | b, ranges)))
    reason = F.lit("clean")
    for label, cond in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


def quarantine_bad_rows(logs: dict[str, DataFrame], write=None) -> DataFrame:
    """Split each log into clean and quarantined rows, counting rows per reason.

    `write(name, clean_df, quarantined_df)` stores the two parts when given;
    quarantined rows carry their `reason`.
    """
    parts = []
    for name, df in logs.items():
        tagged = df.withColumn("reason", quarantine_reason(name, df))
        if write is not None:
            write(name, tagged.where(F.col("reason") == "clean").drop("reason"),
                  tagged.where(F.col("reason") != "clean"))
        parts.append(tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "reason", "rows"))
    return _union_all(parts)


def exact_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and the most copies of one row."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_n").cast("bigint").alias("max_copies"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "max_copies"))
    return _union_all(parts)


def conflicting_assessment_scores(assessments: DataFrame) -> DataFrame:
    """Assessment keys (student, time, type, event) whose rows disagree on score or maximum."""
    a = (assessments.select("student_id", parse_ts("event_ts").alias("event_ts"), "assessment_type",
                            "event_type", "score", "max_score")
         .where(F.col("student_id").isNotNull() & F.col("event_ts").isNotNull()))
    key = ["student_id", "event_ts", "assessment_type", "event_type"]
    pairs = a.groupBy(*key, "score", "max_score").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy(*key).agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_scores"),
                F.min("score").alias("min_score"),
                F.max("score").alias("max_score_seen"))
            .where(F.col("distinct_scores") > 1))


def unattributed_video_events(video: DataFrame, windows: DataFrame) -> DataFrame:
    """Video rows in no window, per student and reason (rows not deduplicated).

    Reasons, first match wins: null_student, bad_time, no_window (the student
    has no window row), before_first (before the student's first window start),
    after_windows (anything else, including empty windows and times at or after
    the last end).
    """
    ev = video.select("student_id", "activity_id", parse_ts("event_ts").alias("event_ts"))
    located = attribute(ev, windows, how="left")
    firsts = (windows.where(F.col("student_id").isNotNull()).groupBy("student_id")
              .agg(F.min("window_start_ts").alias("_first_start")).withColumn("_has_window", F.lit(True)))
    j = located.where(~F.col("_attributed")).join(firsts, "student_id", "left")
    reason = (F.when(F.col("student_id").isNull(), "null_student")
              .when(F.col("event_ts").isNull(), "bad_time")
              .when(F.col("_has_window").isNull(), "no_window")
              .when(F.col("event_ts") < F.col("_first_start"), "before_first")
              .otherwise("after_windows"))
    return j.groupBy("student_id", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def activity_label_drift(video: DataFrame, assessments: DataFrame, windows: DataFrame) -> DataFrame:
    """Per source and raw label: rows attributed to the same, another, or no window."""
    parts = []
    for source, df in (("video", video), ("assessment", assessments)):
        ev = df.select("student_id", F.col("activity_id").alias("raw_activity_id"), "activity_id",
                       parse_ts("event_ts").alias("event_ts"))
        located = attribute(ev, windows, how="left")
        same = F.col("_attributed") & (F.col("activity_id") == F.col("raw_activity_id"))
        parts.append(located.groupBy("raw_activity_id").agg(
            count_when(F.col("_attributed")).alias("attributed_rows"),
            count_when(same).alias("same_label_rows"),
            count_when(~F.col("_attributed")).alias("dropped_rows"),
        ).select(F.lit(source).alias("source"), "raw_activity_id", "attributed_rows", "same_label_rows",
                 (F.col("attributed_rows") - F.col("same_label_rows")).alias("moved_rows"), "dropped_rows"))
    return _union_all(parts)
