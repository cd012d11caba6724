"""The layered build: bronze copies, silver models, gold tables, with resumable runs.

Every run fully replaces what it writes, so reruns never append. Each table carries the
id of the run that wrote it. A build that stopped can be resumed: a new run over the same
input takes the id of the last one and writes only the tables that do not carry it. If
another build wrote in between, its tables carry another id and are written anew.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from learnscope.constants import SOURCE_TABLES
from learnscope.plans import gold, silver
from learnscope.sources.catalog import STORED, ensure_databases, publish_view, replace_table, table_property
from learnscope.sources.files import file_states
from learnscope.sources.tables import Sources

SILVER_MODELS = (
    "silver_activity_windows", "silver_video_events", "silver_assessment_events", "silver_activity_spine",
    "silver_activity_message_signals", "silver_activity_video_signals", "silver_activity_assessment_signals",
)
GOLD_MODELS = ("gold_activity_engagement", "gold_activity_funnel", "gold_cumulative_engagement")
RUN = "learnscope.run"


def bronze_name(source: str) -> str:
    return f"bronze_{source}"


def input_id(src: Sources) -> str:
    """A fingerprint of the input files by path, size and time of change."""
    files = [f for df in src.as_dict().values() for f in df.inputFiles()]
    return hashlib.sha256("\n".join(file_states(src.students.sparkSession, files)).encode()).hexdigest()[:16]


class Build:
    """One run of the layered build into databases `bronze`, `silver` and `gold`."""

    def __init__(self, spark: SparkSession, src: Sources, silver_as_tables: bool = False, resume: bool = True,
                 after_model: Callable[[str], None] | None = None):
        self.spark = spark
        self.src = src
        self.silver_as_tables = silver_as_tables
        self.after_model = after_model
        ensure_databases(spark, "bronze", "silver", "gold")
        source = input_id(src)
        last = table_property(spark, f"bronze.{bronze_name(SOURCE_TABLES[0])}", RUN) if resume else None  # every run begins with this table
        self.run_id = last if last and last.startswith(source) else f"{source}-{uuid.uuid4().hex}"
        self.published: list[tuple[str, str, str]] = []

    def _stored(self, qualified: str, make: Callable[[], DataFrame]) -> DataFrame:
        if table_property(self.spark, qualified, RUN) != self.run_id:
            replace_table(make(), qualified, {RUN: self.run_id})
        return self.spark.table(qualified)

    def table(self, layer: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Write `layer.name` unless this run already finished it; return the stored table."""
        stored = self._stored(f"{layer}.{name}", make)
        self.published.append((layer, name, "table"))
        if self.after_model:
            self.after_model(name)
        return stored

    def silver(self, name: str, df: DataFrame) -> DataFrame:
        if self.silver_as_tables:
            if self._is_view(name):
                self.spark.sql(f"DROP VIEW silver.`{name}`")
            self.spark.sql(f"DROP TABLE IF EXISTS silver.`{STORED}{name}`")
            return self.table("silver", name, lambda: df)
        stored = self._stored(f"silver.{STORED}{name}", lambda: df)
        if self.spark.catalog.tableExists(f"silver.{name}") and not self._is_view(name):
            self.spark.sql(f"DROP TABLE silver.`{name}`")
        publish_view(self.spark, "silver", name)
        self.published.append(("silver", name, "view"))
        if self.after_model:
            self.after_model(name)
        return stored

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"silver.{name}") and self.spark.catalog.getTable(f"silver.{name}").tableType == "VIEW"

    def run(self) -> DataFrame:
        """Bronze, then the seven silver models, then the three gold tables."""
        sources = self.src.as_dict()
        bronze = {s: self.table("bronze", bronze_name(s), lambda s=s: sources[s]) for s in SOURCE_TABLES}
        b = Sources(*(bronze[s] for s in SOURCE_TABLES))
        windows = self.silver("silver_activity_windows", silver.activity_windows(b.messages))
        video_events = self.silver("silver_video_events", silver.attributed_video_events(b.video, windows))
        assessment_events = self.silver("silver_assessment_events",
                                        silver.attributed_assessment_events(b.assessments, windows))
        spine = self.silver("silver_activity_spine", silver.activity_spine(b.messages, b.video, b.assessments))
        msg = self.silver("silver_activity_message_signals", silver.message_signals(b.messages))
        vid = self.silver("silver_activity_video_signals", silver.video_signals(video_events))
        ass = self.silver("silver_activity_assessment_signals", silver.assessment_signals(assessment_events))
        engagement = self.table("gold", "gold_activity_engagement",
                                lambda: gold.activity_engagement(spine, msg, vid, ass))
        self.table("gold", "gold_activity_funnel", lambda: gold.activity_funnel(engagement))
        self.table("gold", "gold_cumulative_engagement",
                   lambda: gold.cumulative_engagement(engagement, b.students))
        return engagement

    def layer_report(self) -> DataFrame:
        """One row per published object: layer, name, kind and row count."""
        rows = []
        for layer, name, kind in self.published:
            rows.append((layer, name, kind, self.spark.table(f"{layer}.{name}").count()))
        return self.spark.createDataFrame(rows, "layer string, name string, kind string, row_count bigint")


def bronze_snapshot(spark: SparkSession, src: Sources) -> DataFrame:
    """Copy each source unchanged into `bronze.bronze_<name>`, replacing earlier copies."""
    ensure_databases(spark, "bronze")
    rows = []
    for name, df in src.as_dict().items():
        replace_table(df, f"bronze.{bronze_name(name)}")
        rows.append((bronze_name(name), name, spark.table(f"bronze.{bronze_name(name)}").count()))
    return spark.createDataFrame(rows, "table_name string, source_name string, row_count bigint")


def full_build(spark: SparkSession, src: Sources, silver_as_tables: bool = False) -> DataFrame:
    """Rebuild every layer from scratch and return the stored gold engagement table."""
    return Build(spark, src, silver_as_tables, resume=False).run()


def resume_build(spark: SparkSession, src: Sources, silver_as_tables: bool = False) -> DataFrame:
    """Finish a build that stopped part way; tables the same run already wrote are kept."""
    return Build(spark, src, silver_as_tables, resume=True).run()
