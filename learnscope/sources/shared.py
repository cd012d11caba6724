"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.session import checkpoint_dir
from learnscope.sources.files import delete

_scopes: list[list[str]] = []  # folders that store() made, for each open tables_dropped()


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder below the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back.

    This cuts the lineage in a way that outlives any executor, and tells Spark
    the true size of the rows, so that it broadcasts them only when they are small.
    """
    path = new_folder(df.sparkSession, label)
    if _scopes:
        _scopes[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tables_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what store() wrote within; results that read it must be written by then."""
    made: list[str] = []
    _scopes.append(made)
    try:
        yield
    finally:
        _scopes.pop()
        for path in made:
            delete(spark, path)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Stored rows marked to be sent to every task if there are at most `most_rows`; Spark picks the join otherwise."""
    return F.broadcast(df) if df.count() <= most_rows else df
