"""Scans of the four named sources stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from learnscope.constants import SOURCE_TABLES
from learnscope.sources.schemas import SOURCE_SCHEMAS


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source `name` from `folder/name.parquet` with its declared schema.

    The declared schema keeps types stable whatever the file says and lets the
    Parquet reader prune columns and push filters.
    """
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The four raw inputs of the engagement pipeline."""

    students: DataFrame
    messages: DataFrame
    video: DataFrame
    assessments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return dict(zip(SOURCE_TABLES, (self.students, self.messages, self.video, self.assessments)))


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Scan the four source tables of `folder`."""
    return Sources(*(source(spark, folder, name) for name in SOURCE_TABLES))
