"""Erasing students from all layers, as a parent may demand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.constants import SOURCE_TABLES
from learnscope.plans.build import GOLD_MODELS, Build, bronze_name
from learnscope.sources.catalog import STORED, drop_old_versions
from learnscope.sources.tables import Sources


def erase_students(spark: SparkSession, student_ids: Iterable[str], silver_as_tables: bool = False) -> DataFrame:
    """Remove the students from the bronze tables, build silver and gold anew, and report each table's rows before and after.

    Ids are compared without regard to case and surrounding white space, as logs spell them
    in several ways. Everyone else's rows stay as they are, repeats included. Earlier versions
    of the tables that this process wrote are deleted, so no file of theirs holds the rows.
    Versions from earlier processes must be removed by whoever keeps the warehouse: they are
    the folders beside the tables' current ones. Erasing again changes nothing, and after a
    stop a second call finishes the work.
    """
    wanted = [s.strip().lower() for s in student_ids]
    theirs = F.coalesce(F.lower(F.regexp_replace("student_id", r"^\s+|\s+$", "")).isin(wanted), F.lit(False))
    bronze = [f"bronze.{bronze_name(s)}" for s in SOURCE_TABLES]
    reported = [*bronze, *(f"gold.{name}" for name in GOLD_MODELS)]
    before = {name: spark.table(name).count() for name in reported}
    build = Build(spark, Sources(*(spark.table(name).where(~theirs) for name in bronze)), silver_as_tables, resume=False)
    build.run()
    for layer, name, _ in build.published:
        for stored in (name, f"{STORED}{name}"):  # earlier builds may have published a view where this one has a table
            drop_old_versions(spark, f"{layer}.{stored}")
    rows = [(name.split(".")[1], before[name], spark.table(name).count()) for name in reported]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
