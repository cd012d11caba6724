"""Mix sources to target shares: how many copies of each document to take.

Within a source every document is worth the same fractional number of copies. The whole
part is taken as it is. The fractions are rounded by pairs: mass moves at random from one
document to the other, so that the expected copies and the source's words stay the same,
until one of the two is whole. Groups of bounded size do this at once, from their longest
document to their shortest. What each leaves over meets in groups of the next round, with
some documents kept back for it, until one document per source is left, mostly a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscope.llm.text import unused
from learnscope.sources.shared import store

GROUP = 64
KEPT_BACK = 16  # one in so many documents waits for the next round


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """(source, source_size, documents, target) from rows of source and size.

    Sources in order of their names, NULL last, weigh 1, 2, 3, 1, ... and share the total by
    weight; no target exceeds `most` times its source's size, and the rest is shared anew.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ordered = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = F.col("source_size") * F.lit(most)
    below = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If just the sources before a row were at their limit, each unit of weight would get this much; the largest value is the one that holds.
    rate = F.try_divide(F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(below), F.lit(0.0)),
                        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0)))
    return ordered.withColumn("rate", rate).select(
        "source", "source_size", "documents", F.least(limit, F.col("weight") * F.max("rate").over(everything)).alias("target"))


def _chance(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _pair(held: Column, new: Column, seed: int) -> tuple[Column, Column]:
    """Shares of two documents after mass moved between them, one now being 0 or 1."""
    up = F.least((1 - held.p) * held.size, new.p * new.size)  # what the held one can gain
    down = F.least(held.p * held.size, (1 - new.p) * new.size)
    gain = _chance(F.lit(seed), held.order, new.order) * (up + down) < down
    p_held = F.when(gain, F.when(up == (1 - held.p) * held.size, 1.0).otherwise(held.p + up / held.size)).otherwise(
        F.when(down == held.p * held.size, 0.0).otherwise(held.p - down / held.size))
    p_new = F.when(gain, F.when(up == new.p * new.size, 0.0).otherwise(new.p - up / new.size)).otherwise(
        F.when(down == (1 - new.p) * new.size, 1.0).otherwise(new.p + down / new.size))
    return p_held, p_new


def _round_group(rows: Column, seed: int) -> Column:
    """Array of the rows, each with its new share p; only the last may be neither 0 nor 1."""
    def row(x: Column, p: Column) -> Column:
        return F.struct(x.rank.alias("rank"), x.order.alias("order"), x.id.alias("id"), x.size.alias("size"), p.cast("double").alias("p"))

    def step(done: Column, new: Column) -> Column:
        held = F.element_at(done, -1)
        p_held, p_new = _pair(held, new, seed)
        settled = (p_held == 0) | (p_held == 1)
        pair = F.when(settled, F.array(row(held, p_held), row(new, p_new))).otherwise(F.array(row(new, p_new), row(held, p_held)))
        return F.concat(F.slice(done, 1, F.size(done) - 1), pair)

    return F.aggregate(F.slice(rows, 2, F.size(rows)), F.slice(rows, 1, 1), step)


def mix(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document size (words), source_size, target, copies and taken (copies times size).

    A source's taken words differ from its target by less than its longest document. Every
    input row gives one row; repeated rows are drawn on their own, texts without words get
    no copies to speak of (0 words whatever is taken), and a NULL source is one of its own.
    """
    words = F.coalesce(F.size(F.array_remove(F.split(text_col, r"[\x20\x09-\x0D]+"), "")), F.lit(0))
    words = F.when(F.col(text_col).isNull(), 0).otherwise(words).cast("bigint")
    sizes = store(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), "sizes")
    targets = store(source_targets(sizes), "targets")
    copies = F.least(F.lit(3.0), F.coalesce(F.round(F.try_divide("target", "source_size"), 12), F.lit(0.0)))
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("whole", F.floor(copies)).withColumn("p", copies - F.floor(copies))
            .withColumn("order", F.xxhash64(F.lit(seed), "id", "size")))
    source = ["source", "source_size", "documents", "target", "whole"]
    open_rows = rows.where((F.col("p") > 0) & (F.col("size") > 0))
    settled = [rows.where((F.col("p") == 0) | (F.col("size") == 0)).withColumn("p", F.lit(0.0)).select(*source, "id", "size", "p")]
    most = targets.agg(F.max("documents")).first()[0] or 0
    left, step = 1.0, 0
    while True:
        final = most * left <= GROUP
        waits = F.lit(False) if final else F.pmod(F.xxhash64(F.lit(step), "order", "id"), F.lit(KEPT_BACK)) == 0
        groups = F.greatest(F.lit(1), F.ceil(F.col("documents") * left / GROUP))
        held = (open_rows.where(~waits).groupBy(*source, F.pmod(F.xxhash64("order", "id", F.lit(step)), groups).alias("group"))
                .agg(F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("rank"), "order", "id", "size", "p"))).alias("rows")))
        rounded = store(held.select(*source, _round_group(F.col("rows"), seed).alias("rows")), "rounded")
        settled.append(rounded.select(*source, F.explode(F.slice("rows", 1, F.size("rows") - 1)).alias("x")).select(*source, "x.id", "x.size", "x.p"))
        over = rounded.select(*source, F.element_at("rows", -1).alias("x")).select(*source, "x.order", "x.id", "x.size", "x.p")
        if final:
            open_rows = over
            break
        open_rows = store(open_rows.where(waits).select(over.columns).unionByName(over), "open")
        left, step = left * (1 / KEPT_BACK + 1 / GROUP), step + 1
    last = (_chance(F.lit(seed), F.lit("last"), "order") < F.col("p")).cast("double")
    settled.append(open_rows.withColumn("p", last).select(*source, "id", "size", "p"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    count = (F.col("whole") + F.col("p")).cast("bigint")
    return found.select(F.col("id").alias(id_col), "size", "source_size", "target", count.alias("copies"), (count * F.col("size")).alias("taken"))


def mixed_copies(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it; rows that share an id all get the most copies any of them has."""
    drawn = mix(docs, seed, id_col, text_col, source_col)
    drawn = store(drawn.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0"), "copies")
    copy = unused(docs, "copy")
    return (docs.join(drawn, docs[id_col].eqNullSafe(drawn["_id"]))
            .select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1).cast("bigint"), drawn["_copies"])).alias(copy)).drop(copy))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources weigh 1, 2, 3 in turn."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).drop("copies")
