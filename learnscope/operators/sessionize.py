"""Sessions over ordered rows, computed without hot partitions.

Within a group (for example a student, or a student and activity) rows are
ordered, and a rule decides from the previous row's carried value and the
current row's whether the current row opens a new session. Sessions are
numbered from 1. Two rules are provided: a value drop (viewing sessions restart
where progress falls or is unknown) and an idle gap (study sessions split after
a quiet period).

A plain window over a whole group would sort, say, one student's entire history
in one task, and a shared classroom account can make that enormous. Instead each
group is cut into time chunks (one hour by default): flags are computed inside
each chunk, the first row of a chunk is settled against the last row of the
chunk before it, and a running count over the chunks of a group (a few per
active hour) turns local session indices into global session numbers. Only
per-chunk and per-session summaries cross chunk boundaries, and those are merged
with ordinary hash aggregates, which combine map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_HOURS = 1

# opens(previous carried value, current carried value) -> boolean Column
OpenRule = Callable[[Column, Column], Column]


def drop_rule(prev: Column, cur: Column) -> Column:
    """A row opens a session when the previous value is NULL (or absent) or its own is strictly lower."""
    return prev.isNull() | (cur < prev)


def gap_rule(gap: timedelta) -> OpenRule:
    """A row opens a session when there is no previous row or at least `gap` passed since it."""
    def opens(prev: Column, cur: Column) -> Column:
        return prev.isNull() | (cur >= prev + F.make_dt_interval(
            F.lit(gap.days), F.lit(0), F.lit(0), F.lit(gap.seconds + gap.microseconds / 1e6)))
    return opens


def _chunk_id(ts: Column, chunk_hours: int) -> Column:
    hours = F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)
    return F.floor(hours / F.lit(chunk_hours)).cast("bigint")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on `cols` with NULL matching NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r{c}")) for c in cols])
    return left.join(renamed, cond, "inner").drop(*[f"_r{c}" for c in cols])


def _local_sessions(df: DataFrame, chunk: list[str], ts: str, order: list[Column], carry: str, opens: OpenRule,
                    chunk_hours: int) -> DataFrame:
    """`df` with `_chunk`, `_rn`, `_inner_new` and `_local` as in flag_chunks(); `chunk` names the columns of a chunk."""
    w_rows = Window.partitionBy(*chunk).orderBy(*order)
    rows = (df.withColumn("_chunk", _chunk_id(F.col(ts), chunk_hours))
              .withColumn("_rn", F.row_number().over(w_rows))
              .withColumn("_prev", F.lag(carry).over(w_rows)))
    return rows.withColumn(
        "_inner_new", F.when((F.col("_rn") > 1) & opens(F.col("_prev"), F.col(carry)), 1).otherwise(0),
    ).withColumn(
        "_local", F.sum("_inner_new").over(w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).drop("_prev")


def flag_chunks(df: DataFrame, keys: list[str], ts: str, order: list[Column], carry: str, opens: OpenRule,
                chunk_hours: int = DEFAULT_CHUNK_HOURS) -> tuple[DataFrame, DataFrame]:
    """Row-level chunk flags and the per-chunk table.

    `order` must start with `ts` ascending, so that chunks (whole periods of
    `ts`) follow the row order. Returns (rows, chunks). `rows` is `df` plus
    `_chunk`, `_rn` (position in the chunk), `_inner_new` (1 when a row after the
    first of its chunk opens a session) and `_local` (sessions opened inside the
    chunk up to the row). `chunks` has one row per (keys, _chunk) with
    `_first_new` (whether its first row opens a session), `_base` (the global
    number of the session its first row belongs to) and `_opened`.
    """
    ck = keys + ["_chunk"]
    rows = _local_sessions(df, ck, ts, order, carry, opens, chunk_hours)
    per_chunk = rows.groupBy(*ck).agg(
        F.min_by(carry, "_rn").alias("_first_v"),
        F.max_by(carry, "_rn").alias("_last_v"),
        F.sum("_inner_new").alias("_inner"),
    )
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = F.lag("_last_v").over(w_chunks)
    chunks = per_chunk.withColumn(
        "_first_new", F.when(opens(prev_last, F.col("_first_v")), 1).otherwise(0),
    ).withColumn("_opened", F.col("_first_new") + F.col("_inner"))
    before = F.sum("_opened").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("_base", F.coalesce(before, F.lit(0)) + F.col("_first_new"))
    return rows, chunks.select(*ck, "_first_new", "_base", "_opened")


def number_sessions(df: DataFrame, keys: list[str], ts: str, order: list[Column], carry: str, opens: OpenRule,
                    chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Every row of `df` with `session_number` (bigint) and `is_new_session` (int)."""
    rows, chunks = flag_chunks(df, keys, ts, order, carry, opens, chunk_hours)
    joined = _null_safe_join(rows, chunks, keys + ["_chunk"])
    return joined.select(
        *df.columns,
        (F.col("_base") + F.col("_local")).cast("bigint").alias("session_number"),
        F.when(F.col("_rn") == 1, F.col("_first_new")).otherwise(F.col("_inner_new")).cast("int")
        .alias("is_new_session"),
    )


def session_parts(df: DataFrame, keys: list[str], ts: str, order: list[Column], carry: str, opens: OpenRule,
                  aggs: dict[str, tuple[str, Column]],
                  chunk_hours: int = DEFAULT_CHUNK_HOURS, within: tuple[str, ...] = ()) -> DataFrame:
    """Aggregates of each session's part in each chunk, without materialising row-level session numbers.

    `aggs` maps an output name to (merge, partial expression) where merge is one
    of 'sum', 'min' or 'max', which turns the values of a session's parts into its own.
    Returns keys, session_number and the named columns. If a caller doesn't use the
    number, Spark drops it, and the parts needn't be brought in order. `within` names
    columns by which `df` is already distributed and which are the same for all rows
    of a chunk; they spare the rows another shuffle.
    """
    ck = [*keys, *within, "_chunk"]
    rows = _local_sessions(df, ck, ts, order, carry, opens, chunk_hours)
    partial = rows.groupBy(*ck, "_local").agg(
        *[expr.alias(name) for name, (_, expr) in aggs.items()],
        F.min_by(carry, "_rn").alias("_first_v"), F.max_by(carry, "_rn").alias("_last_v"))
    in_order = Window.partitionBy(*keys).orderBy("_chunk", "_local")
    opened = F.when((F.col("_local") > 0) | opens(F.lag("_last_v").over(in_order), F.col("_first_v")), 1).otherwise(0)
    return partial.withColumn("_opened", opened).select(
        *keys, F.sum("_opened").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("session_number"), *aggs)


def session_summaries(df: DataFrame, keys: list[str], ts: str, order: list[Column], carry: str, opens: OpenRule,
                      aggs: dict[str, tuple[str, Column]],
                      chunk_hours: int = DEFAULT_CHUNK_HOURS, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: keys, session_number and the merged columns of session_parts(), which takes the same arguments."""
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    return session_parts(df, keys, ts, order, carry, opens, aggs, chunk_hours, within).groupBy(*keys, "session_number").agg(
        *[merge[how](name).alias(name) for name, (how, _) in aggs.items()])
