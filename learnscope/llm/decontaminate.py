"""Benchmark passages in documents, found by a prefix-filtered join.

A benchmark item is cut into windows of words. A document can only hold a window if it
holds the window's rarest word, so only those words are joined; the word's place in the
window then gives the one place where the window can start, which is checked word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.sources.shared import broadcast_if_small, store

OTHER_ASCII = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters, A-Z in lower case; empty for NULL."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, OTHER_ASCII), ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, docs_words: DataFrame, width: int) -> DataFrame:
    """(item_id, window, size, token, offset): each item's windows with their rarest word in the documents.

    `docs_words` has the documents' words in a column `words`. An item with fewer words than `width` is one window.
    """
    items = store(items.where(F.size("words") > 0), "items")
    places = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    vocabulary = store(places.select("word").distinct(), "benchmark-words")
    counts = store(docs_words.select(F.explode("words").alias("word")).join(broadcast_if_small(vocabulary), "word").groupBy("word").count(), "word-counts")
    ranked = (places.join(counts, "word", "left").groupBy("item_id", "words")
              .agg(F.sort_array(F.collect_set(F.struct("at", F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("ranks")))
    size = F.least(F.lit(width), F.size("words"))
    windows = ranked.select("item_id", "words", "ranks", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
    rarest = F.array_min(F.transform(F.slice("ranks", F.col("start") + 1, F.col("size")), lambda x: F.struct(x.n, x.word, x.at)))
    return (windows.withColumn("rarest", rarest).where("rarest.n > 0")
            .select("item_id", F.slice("words", F.col("start") + 1, F.col("size")).alias("window"), "size",
                    F.col("rarest.word").alias("token"), (F.col("rarest.at") - F.col("start")).alias("offset")))


def find_windows(docs: DataFrame, windows: DataFrame, most: int = 100_000) -> DataFrame:
    """(key columns, window, start, stop) for each occurrence; docs has doc_id, text_hash and words.

    The windows are matched in blocks of about `most`, each small enough to send to every task.
    """
    probes = windows.select("token", "offset", "size", "window").distinct()
    blocks = -(-probes.count() // most)
    found = None
    placed = docs.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "token"))
    for block in range(max(1, blocks)):
        some = probes.where(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == block)
        start = F.col("at") - F.col("offset")
        hits = (placed.join(F.broadcast(some), "token")
                .where((start >= 0) & (start + F.col("size") <= F.size("words")))
                .where(F.slice("words", start + 1, F.col("size")) == F.col("window"))
                .select("doc_id", "text_hash", "window", start.alias("start"), (start + F.col("size")).alias("stop")))
        found = hits if found is None else found.unionByName(hits)
    return found


def _covered(spans: Column) -> Column:
    """Number of positions inside sorted spans that may overlap."""
    first = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, first, lambda a, x: F.struct(
        (a.n + F.greatest(F.lit(0), x.stop - F.greatest(a.end, x.start))).cast("bigint").alias("n"),
        F.greatest(a.end, x.stop).alias("end")), lambda a: a.n)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), text_words(F.col(text_col)).alias("words"))


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_hit, items) of the documents that hold benchmark windows, with the words in them and the items."""
    keyed = _keyed(docs, id_col, text_col)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_words(F.col("text")).alias("words"))
    windows = store(benchmark_windows(items, keyed, width), "windows")
    hits = store(find_windows(keyed, windows).distinct(), "hits")
    spans = hits.groupBy("doc_id", "text_hash").agg(_covered(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("n_hit"))
    named = (hits.select("doc_id", "text_hash", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
             .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return store(spans.join(named, _same(spans, named)).select(spans["doc_id"], spans["text_hash"], "n_hit", "items"), "contaminated")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document n_words, n_hit (words inside benchmark windows), n_items, items_sha256 and contaminated.

    Every input row gives one row, repeated rows and NULL ids included. NULL texts have no
    words. Items without words match nothing, rows of one item_id count as one item, and a
    NULL item_id as the empty one. Other columns are ignored.
    """
    found = contaminated(docs, benchmark, width, id_col, text_col)
    sizes = _keyed(docs, id_col, text_col).select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"))
    return sizes.join(found, _same(sizes, found), "left").select(
        sizes["doc_id"].alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that hold no benchmark window."""
    found = contaminated(docs, benchmark, width, id_col, text_col)
    return docs.join(found, docs[id_col].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text_col]) == found["text_hash"]), "left_anti")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 10 words in all documents."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
