"""Clean copies of the source tables, in which ids and categories are written in one way only."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscope.sources.tables import Sources

IDS = ("student_id", "activity_id", "school_id")
CATEGORIES = ("direction", "message_type", "event_type", "assessment_type", "gender")


def cleaned(column: str) -> Column:
    """The value without white space around it, ids in upper case and categories in lower case.

    Only the letters a to z change, and only spaces, tabs and line breaks count as white
    space. Text that ends up empty becomes NULL.
    """
    letters = (string.ascii_lowercase, string.ascii_uppercase)
    kept = F.trim(F.col(column), F.lit(" \t\r\n"))
    return F.nullif(F.translate(kept, *(letters if column in IDS else letters[::-1])), F.lit(""))


def clean_sources(src: Sources, folder: str) -> DataFrame:
    """Write a clean copy of every source to `folder`, for load_sources() to read in place of the given one.

    Returns per table and mended column the rows that changed and the distinct values
    before and after. Rows, repeats included, and all other columns stay as they are.
    """
    parts = []
    for name, df in src.as_dict().items():
        mended = [c for c in df.columns if c in IDS + CATEGORIES]
        df.withColumns({c: cleaned(c) for c in mended}).write.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        values = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("before"), cleaned(c).alias("after")) for c in mended))))
        counted = values.groupBy("column_name", "before", "after").agg(F.count(F.lit(1)).alias("n"))  # one row per value before
        found = counted.groupBy("column_name").agg(
            F.sum(F.when(F.col("before").eqNullSafe(F.col("after")), 0).otherwise(F.col("n"))).alias("changed_rows"),
            F.count("before").alias("distinct_before"), F.count_distinct("after").alias("distinct_after"))
        listed = df.sparkSession.createDataFrame([(name, c) for c in mended], "table_name string, column_name string")
        parts.append(listed.join(found, "column_name", "left").select(
            "table_name", "column_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changed_rows", "distinct_before", "distinct_after"))))
    return reduce(DataFrame.unionByName, parts)
