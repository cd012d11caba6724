"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes what the one before it kept. The last one writes the token files and
describes each document in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnscope.llm.decontaminate import without_contaminated
from learnscope.llm.mixing import mixed_copies
from learnscope.llm.simhash import without_near_duplicates
from learnscope.llm.token_files import token_files
from learnscope.llm.toxicity import without_toxic
from learnscope.sources.files import delete
from learnscope.sources.shared import new_folder, tables_dropped


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_copies(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next begins.

    What a stage stored on its way is deleted once its result is written, and that result
    once the next one is, so the disk never holds more than two stages and the token files.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        with tables_dropped(spark):
            found = stage(spark, docs, sf_dir)
            found.write.parquet(path)
        docs = spark.read.schema(found.schema).parquet(path)
        if before:
            delete(spark, before)
        before = path
    return docs
