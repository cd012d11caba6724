"""Point-in-interval attribution of events to per-student time windows.

A student's windows never overlap, so an event falls in at most one of them.
The join key is (student, time bucket): each window is listed once per bucket it
touches, and each event looks only at the windows of its own bucket, so the cost
is a handful of comparisons per event instead of events x windows per student.
A very active student is spread over many buckets, and adaptive execution can
split any bucket that is still oversized, because the join is an inner equi-join.

Windows spanning more than `max_span` buckets (for example one opened by a
placeholder 1970 prompt and closed by the next real one) would be listed
thousands of times, so they are listed only in buckets where their student has
events. All windows thus meet the events in one join, and the events are
shuffled once, by student and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 14
DEFAULT_MAX_SPAN = 8


def time_bucket(ts: Column, bucket_days: int = DEFAULT_BUCKET_DAYS) -> Column:
    """Bucket number of a zoneless timestamp: whole `bucket_days` periods since 1970-01-01."""
    return F.floor(F.unix_date(F.to_date(ts)) / F.lit(bucket_days)).cast("bigint")


def _span(start: Column, end: Column, bucket_days: int) -> Column:
    return time_bucket(end, bucket_days) - time_bucket(start, bucket_days) + 1


def usable_windows(windows: DataFrame, key: str = "student_id", start: str = "window_start_ts",
                   end: str = "window_end_ts") -> DataFrame:
    """Windows that can hold an event: non-NULL key and start < end."""
    return windows.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))


def bucketed_windows(windows: DataFrame, key: str = "student_id", start: str = "window_start_ts",
                     end: str = "window_end_ts", bucket_days: int = DEFAULT_BUCKET_DAYS,
                     max_span: int = DEFAULT_MAX_SPAN) -> DataFrame:
    """Usable windows spanning at most `max_span` buckets, one row per bucket, column `_bucket`."""
    short = usable_windows(windows, key, start, end).where(
        _span(F.col(start), F.col(end), bucket_days) <= max_span)
    return short.withColumn(
        "_bucket",
        F.explode(F.sequence(time_bucket(F.col(start), bucket_days), time_bucket(F.col(end), bucket_days))),
    )


def long_windows(windows: DataFrame, key: str = "student_id", start: str = "window_start_ts",
                 end: str = "window_end_ts", bucket_days: int = DEFAULT_BUCKET_DAYS,
                 max_span: int = DEFAULT_MAX_SPAN) -> DataFrame:
    """Usable windows spanning more than `max_span` buckets."""
    return usable_windows(windows, key, start, end).where(_span(F.col(start), F.col(end), bucket_days) > max_span)


def attribute(events: DataFrame, windows: DataFrame, ts: str = "event_ts", key: str = "student_id",
              label: str = "activity_id", how: str = "inner",
              bucket_days: int = DEFAULT_BUCKET_DAYS, max_span: int = DEFAULT_MAX_SPAN,
              keep_bucket: bool = False) -> DataFrame:
    """Attach to each event the window of the same `key` with start <= ts < end.

    The event's own `label` column is replaced by the window's. With how='inner'
    events outside every window (or with a NULL key or time) are dropped; with
    how='left' they are kept with NULL window columns and an extra boolean column
    `_attributed` tells them apart. Windows need columns key, label,
    window_start_ts and window_end_ts. With `keep_bucket` the result has the
    column `_bucket`, by which, with the key, its rows are already distributed:
    grouping by both needs no further shuffle.
    """
    w = windows.select(F.col(key).alias("_w_key"), F.col(label).alias("_w_label"),
                       F.col("window_start_ts").alias("_w_start"), F.col("window_end_ts").alias("_w_end"))
    short = bucketed_windows(w, "_w_key", "_w_start", "_w_end", bucket_days, max_span)
    long = long_windows(w, "_w_key", "_w_start", "_w_end", bucket_days, max_span)
    seen = events.select(F.col(key).alias("_e_key"), time_bucket(F.col(ts), bucket_days).alias("_bucket")).distinct()
    long = long.join(seen, (F.col("_w_key") == F.col("_e_key"))
                     & F.col("_bucket").between(time_bucket(F.col("_w_start"), bucket_days), time_bucket(F.col("_w_end"), bucket_days)))
    listed = short.unionByName(long.drop("_e_key")).withColumnRenamed("_bucket", "_w_bucket")
    ev = events.withColumn("_bucket", time_bucket(F.col(ts), bucket_days))
    both = ev.join(listed, (F.col(key) == F.col("_w_key")) & (F.col("_bucket") == F.col("_w_bucket"))
                   & (F.col(ts) >= F.col("_w_start")) & (F.col(ts) < F.col("_w_end")), how)
    cols = [F.col("_w_label").alias(label) if c == label else F.col(c) for c in events.columns]
    if keep_bucket:
        cols.append(F.col("_bucket"))
    if how == "inner":
        return both.select(*cols)
    return both.select(*cols, F.col("_w_start").alias("window_start_ts"), F.col("_w_end").alias("window_end_ts"),
                       F.col("_w_start").isNotNull().alias("_attributed"))
