"""Tests of the published models, as any session that can read the catalog may run them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.constants import ACCEPTED_VALUES, SOURCE_TABLES
from learnscope.functions import count_when
from learnscope.plans.build import GOLD_MODELS, SILVER_MODELS, bronze_name

ROSTER = bronze_name("crm_students")
PAIR = "student_id,activity_id"
UNIQUE = {ROSTER: "student_id", "gold_activity_funnel": "activity_id", "gold_activity_engagement": PAIR} | {
    name: PAIR for name in SILVER_MODELS if name.startswith("silver_activity_")}
EVENT_SOURCES = {"silver_video_events": "bq_video_events", "silver_assessment_events": "bq_assessment_events"}


def _row_tests(name: str, columns: list[str]) -> dict[tuple[str, str], Column]:
    """Condition of a failing row for each (test, column) that needs no other row."""
    tests = {("not_null", c): F.col(c).isNull() for c in ("student_id", "activity_id") if c in columns}
    if name in EVENT_SOURCES:
        tests["accepted_values", "event_type"] = ~F.col("event_type").isin(*ACCEPTED_VALUES[EVENT_SOURCES[name], "event_type"])
    if name == "silver_video_events":
        tests["range", "progress_percent"] = ~F.col("progress_percent").between(0, 100)
    if name == "silver_assessment_events":
        tests["range", "score"] = F.col("score") > F.col("max_score")
    return tests


def model_tests(spark: SparkSession) -> DataFrame:
    """Failing rows of every test of every published bronze, silver and gold model.

    not_null: ids that are missing. unique: rows beyond the first of each key, NULL being a
    key like any other. relationship: students who aren't in the roster. accepted_values
    and range: event types and numbers that can't be; NULLs pass.
    """
    known = spark.table(f"bronze.{ROSTER}").select("student_id").distinct()
    names = {"bronze": [bronze_name(s) for s in SOURCE_TABLES], "silver": SILVER_MODELS, "gold": GOLD_MODELS}
    parts = []

    def add(layer: str, name: str, test: str, column: str, failures: DataFrame) -> None:
        parts.append(failures.select(*(F.lit(x).alias(c) for x, c in ((layer, "layer"), (name, "name"), (test, "test"), (column, "column_name"))), "failures"))

    for layer, name in ((layer, name) for layer, found in names.items() for name in found):
        df = spark.table(f"{layer}.{name}")
        tests = _row_tests(name, df.columns)
        if tests:
            one = df.agg(*(count_when(failing).alias(f"_{i}") for i, failing in enumerate(tests.values())))
            each = (F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(f"_{i}").alias("failures")) for i, (test, column) in enumerate(tests))
            parts.append(one.select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.inline(F.array(*each))))
        if name in UNIQUE:
            keys = df.groupBy(*UNIQUE[name].split(",")).agg(F.count(F.lit(1)).alias("n"))
            add(layer, name, "unique", UNIQUE[name], keys.agg(F.sum(F.col("n") - 1).alias("failures")))
        if "student_id" in df.columns and name != ROSTER:
            students = df.where("student_id IS NOT NULL").groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
            add(layer, name, "relationship", "student_id", students.join(known, "student_id", "left_anti").agg(F.sum("n").alias("failures")))
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return reduce(DataFrame.unionByName, parts).select("layer", "name", "test", "column_name", failures.alias("failures"), (failures == 0).alias("passed"))
