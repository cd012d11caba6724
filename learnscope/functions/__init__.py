"""Column expressions shared by the jobs (all built-in Spark functions)."""

from learnscope.functions.columns import (
    any_flag,
    count_when,
    flag,
    ntz_literal,
    parse_ts,
    safe_ratio,
    seconds_between,
    typed_time,
)

__all__ = ["any_flag", "count_when", "flag", "ntz_literal", "parse_ts", "safe_ratio", "seconds_between",
           "typed_time"]
