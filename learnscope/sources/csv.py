"""CSV scans and folder ingest: each top-level .csv file becomes a catalog table."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from learnscope.sources.catalog import replace_table
from learnscope.sources.files import exists, list_files
from learnscope.sources.schemas import SOURCE_SCHEMAS


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header row; quotes escape by doubling and an empty field is NULL.

    With `schema` the header names are matched to it; without, types are
    inferred. Multi-line records are opt-in because they stop a file from being
    split across tasks.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names of a CSV file's header row (reads one line)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return next(csv.reader(io.StringIO(first[0][0])))


def check_header(columns: list[str]) -> None:
    """Reject headers a table cannot hold: empty or repeated names (case-insensitive)."""
    seen = set()
    for name in columns:
        key = name.strip().lower()
        if not key:
            raise ValueError("empty column name in header")
        if key in seen:
            raise ValueError(f"column {name!r} named twice in header")
        seen.add(key)


def ingest_folder(spark: SparkSession, folder: str, database: str | None = None,
                  schemas: dict[str, T.StructType] = SOURCE_SCHEMAS) -> DataFrame:
    """Load every top-level .csv file of `folder` into a table named after its stem.

    Each table is replaced, schema included. Known source names get their
    declared schema (times stay text); other files are inferred. A file that
    fails is reported and the others still load; other files and subfolders
    are ignored. Returns table_name, rows_loaded (NULL on failure) and status.
    """
    rows = [r[:3] for r in load_folder(spark, folder, database, schemas)]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, status string")


def load_folder(spark: SparkSession, folder: str, database: str | None = None,
                schemas: dict[str, T.StructType] = SOURCE_SCHEMAS) -> list[tuple[str, int | None, str, str | None]]:
    """Load the files as ingest_folder() does; (table name, rows, status, reason of the failure) of each."""
    results = []
    for name, path, is_file in sorted(list_files(spark, folder)):
        if not is_file or not name.endswith(".csv"):
            continue
        stem = name[: -len(".csv")]
        table = f"{database}.{stem}" if database else stem
        try:
            columns = header_columns(spark, path)
            if not columns:
                raise ValueError("the file is empty and has no header")
            check_header(columns)
            df = read_csv(spark, path, schemas.get(stem))
            replace_table(df, table)
            results.append((stem, spark.table(table).count(), "ok", None))
        except Exception as error:  # whatever is wrong with one file, the others still load
            results.append((stem, None, "failed", str(error).split("\n")[0][:500]))
    return results


def load_with_history(spark: SparkSession, folder: str, history: str, database: str | None = None) -> DataFrame:
    """Load a folder and add each file's outcome to the Parquet folder `history`; returns the whole history.

    Columns: load_number (from 1), file_name, status, rows_loaded and reason (NULL unless it failed).
    """
    schema = "load_number int, file_name string, status string, rows_loaded bigint, reason string"
    last = 0
    if exists(spark, history):
        last = spark.read.schema(schema).parquet(history).agg({"load_number": "max"}).first()[0] or 0
    rows = [(last + 1, f"{stem}.csv", status, n, reason) for stem, n, status, reason in load_folder(spark, folder, database)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(history)
    return spark.read.schema(schema).parquet(history)
