"""The student roster: one current row per student, duplicates, merges and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscope.operators.graph import connected_components
from learnscope.sources.catalog import replace_table

ROSTER_COLUMNS = ["student_id", "school_id", "grade", "city", "parent_phone", "gender"]


def row_counts(students: DataFrame) -> DataFrame:
    """Distinct full roster rows with their number of copies (`_n`), NULL ids dropped.

    This is the roster's mergeable state: adding a later export only adds counts.
    """
    return (students.where(F.col("student_id").isNotNull())
            .groupBy(*ROSTER_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))


def choose_current(counts: DataFrame) -> DataFrame:
    """One row per student from distinct rows with copy counts.

    The survivor is the most frequent full row; ties go to the higher grade (NULL
    lowest), then the smaller school_id, city, parent_phone and gender (NULL
    last). `copies` is the student's total row count. The window runs over a
    student's distinct rows only, which stay few however many copies exist.
    """
    w = Window.partitionBy("student_id").orderBy(
        F.col("_n").desc(), F.col("grade").desc_nulls_last(), F.col("school_id").asc_nulls_last(),
        F.col("city").asc_nulls_last(), F.col("parent_phone").asc_nulls_last(), F.col("gender").asc_nulls_last())
    ranked = counts.select(*ROSTER_COLUMNS, "_n", F.row_number().over(w).alias("_r"),
                           F.sum("_n").over(Window.partitionBy("student_id")).alias("copies"))
    return ranked.where(F.col("_r") == 1).select(*ROSTER_COLUMNS, F.col("copies").cast("bigint").alias("copies"))


def roster_current(students: DataFrame) -> DataFrame:
    """One deterministic roster row per non-NULL student id, with its number of copies."""
    return choose_current(row_counts(students))


def roster_duplicates(students: DataFrame) -> DataFrame:
    """Student ids with more than one roster row, and whether those rows differ."""
    counts = row_counts(students)
    return (counts.groupBy("student_id").agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct("grade").alias("grades"))
            .where(F.col("rows") > 1)
            .select("student_id", "rows", "distinct_rows", "grades",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


def merge_roster_counts(stored_counts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold a later roster export into stored row counts.

    Counts of identical rows add up, so the merged state equals the counts of
    both exports together; `choose_current` of it is the merged roster: new
    students are inserted and present students get the choice among all their
    rows.
    """
    return (stored_counts.unionByName(row_counts(new_rows))
            .groupBy(*ROSTER_COLUMNS).agg(F.sum("_n").alias("_n")))


HISTORY = ("student_id string, version int, from_export int, to_export int, school_id string, grade bigint, "
           "city string, parent_phone string, gender string")


def fold_export(history: DataFrame, students: DataFrame, number: int) -> DataFrame:
    """The history of roster rows after a further export.

    `history` has the columns of HISTORY: a student's versions from 1 on, each with the export
    that opened it and the one that opened the next, NULL for the latest. The export's current
    row of a student opens a version if any value differs from the latest one, NULL equal to
    NULL. Students whom the export lacks stay as they are. Exports are folded in order, and
    folding the latest one again changes nothing.
    """
    values = F.struct(*ROSTER_COLUMNS[1:])
    latest = history.where(F.col("to_export").isNull()).select("student_id", F.col("version").alias("_version"), values.alias("_values"))
    changed = (roster_current(students).join(latest, "student_id", "left")
               .where(F.col("_version").isNull() | ~F.col("_values").eqNullSafe(values)))
    opened = changed.select("student_id", (F.coalesce("_version", F.lit(0)) + 1).alias("version"), F.lit(number).alias("from_export"),
                            F.lit(None).cast("int").alias("to_export"), *ROSTER_COLUMNS[1:])
    closed = changed.where(F.col("_version").isNotNull()).select("student_id", F.col("_version").alias("version"), F.lit(number).alias("_closed_by"))
    kept = history.join(closed, ["student_id", "version"], "left").withColumn("to_export", F.coalesce("_closed_by", "to_export")).drop("_closed_by")
    return kept.unionByName(opened)


def take_export(spark: SparkSession, students: DataFrame, number: int, table: str = "roster_history") -> DataFrame:
    """Fold an export into the stored history, which begins empty, and return the history."""
    history = spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], HISTORY)
    replace_table(fold_export(history, students, number), table)
    return spark.table(table)


def households(students: DataFrame) -> DataFrame:
    """Students grouped into households: linked by a shared parent phone, directly or in chains.

    `household_id` is the smallest student id of the household; a student with
    no shared phone is a household alone.
    """
    s = students.where(F.col("student_id").isNotNull())
    labels = connected_components(s.select("student_id"), s.select("student_id", "parent_phone"),
                                  "student_id", "parent_phone")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select("student_id", F.col("label").alias("household_id"),
                                              "household_size")
