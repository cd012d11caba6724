"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

Candidates come from a general pigeonhole principle. The 64 bits are cut into groups,
correlated bits together, and each group i gets a threshold t[i] such that two
fingerprints within `max_bits` differ in at most t[i] bits in at least one group. That
holds when the thresholds add up to max_bits - groups + 1; -1 leaves a group out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.llm.text import slices, unused
from learnscope.operators.graph import components
from learnscope.sources.shared import broadcast_if_small, store

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle_words: int, block: int = 1 << 16) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingles' hashes."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), block):
        pairs = zip(starts[i:i + block].tolist(), ends[i:i + block].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint bigint) per row; NULL and blank texts have fingerprint 0."""
    schema = pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [text_fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.int64())], schema=schema)

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id bigint, fingerprint bigint").withColumnRenamed("id", id_col))


def correlated_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Cut the columns of a 0/1 matrix into equal groups, each grown from the most correlated bits."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    close = np.abs(spread.T @ spread / np.outer(scale, scale))
    np.fill_diagonal(close, 0)
    free, out = set(range(bits.shape[1])), []
    for left in range(groups, 0, -1):
        size, rest = round(len(free) / left), sorted(free)
        group = [max(rest, key=lambda b: close[b, rest].max())]
        while len(group) < size:
            group.append(max((b for b in rest if b not in group), key=lambda b: close[b, group].mean()))
        free -= set(group)
        out.append(sorted(group))
    return out


def _masks(group: list[int], threshold: int) -> list[int]:
    """Masks under which two values that differ in at most `threshold` bits of the group agree once or more."""
    whole = sum(1 << b for b in group)
    return [[], [whole], [whole ^ (1 << b) for b in group]][threshold + 1]


def _pairs(values: np.ndarray) -> float:
    counts = np.unique(values, return_counts=True)[1].astype(float)
    return float((counts * (counts - 1) / 2).sum())


def probe_masks(sample: list[int], total: int, max_bits: int, row_cost: float = 20.0) -> list[int]:
    """Masks to probe with, the cheapest of all allowed cuts and thresholds.

    The sample only estimates how many candidate pairs each choice yields among
    `total` fingerprints; any choice finds all links. Dynamic programming over the
    groups allots the thresholds. A probe row costs as much as `row_cost` pairs.
    """
    values = np.array(sample or [0], np.int64).view(np.uint64)
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    grow = (total / len(values)) ** 2
    best: tuple[float, list[int]] = (float("inf"), [])
    for count in range(max(1, (max_bits + 2) // 2), max_bits + 3):
        need = max_bits - count + 1
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds, each counted from -1
        for group in correlated_groups(bits, count):
            after: dict[int, tuple[float, list[int]]] = {}
            for threshold in (-1, 0, 1):
                masks = _masks(group, threshold)
                cost = sum(_pairs(values & np.uint64(m)) for m in masks) * grow + row_cost * total * len(masks)
                for done, (spent, chosen) in plans.items():
                    if spent + cost < after.get(done + threshold + 1, best)[0]:
                        after[done + threshold + 1] = (spent + cost, chosen + masks)
            plans = after
        best = min(best, plans.get(need + count, best), key=lambda x: x[0])
    return best[1]


def _roots(root: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = root[at]
        if (up == at).all():
            return at
        at = up


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i]; a root is the smallest position of its tree."""
    while len(a):
        a, b = _roots(root, a), _roots(root, b)
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(root, b, a)


def link_buckets(bucket: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all values within each bucket; rows come sorted by bucket.

    Returns for each value that is linked to an earlier one of its bucket the value
    at the root of its tree, so a bucket of n values gives less than n links.
    """
    root = np.arange(len(value))
    at, lag = np.arange(len(value)), 1
    while len(at):
        at = at[at + lag < len(value)]
        at = at[bucket[at] == bucket[at + lag]]
        near = at[np.bitwise_count(value[at] ^ value[at + lag]) <= max_bits]
        _merge(root, near, near + lag)
        lag += 1
    top = _roots(root, np.arange(len(value)))
    linked = np.flatnonzero(top != np.arange(len(value)))
    return value[linked], value[top[linked]]


def links(values: DataFrame, max_bits: int = 3, plan_sample: int = 20_000, block: int = 4096) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints of `values` just as all pairs within `max_bits` do.

    A bucket with over `block` fingerprints is cut into chunks that are compared two by
    two in separate groups, so neither memory nor a task's work grows with the bucket.
    """
    total = values.count()
    sample = [r[0] for r in values.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(plan_sample).collect()]
    masks = probe_masks(sample, total, max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    probes = values.select("fingerprint", F.explode(keys).alias("bucket"))
    large = store(probes.groupBy("bucket").count().where(F.col("count") > block)
                  .select("bucket", F.ceil(F.col("count") / block).cast("int").alias("chunks")), "large-buckets")
    chunk = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.xxhash64("bucket", F.least("chunk", other), F.greatest("chunk", other)))
    groups = (probes.join(large, "bucket", "left").withColumn("chunk", chunk)
              .select("fingerprint", F.explode(F.when(F.col("chunks").isNull(), F.array("bucket")).otherwise(meets)).alias("bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        last = False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(2)])], axis=1)
            if not held.shape[1] or not last and held.shape[1] < 100_000:
                continue
            cut = held.shape[1] if last else int(np.searchsorted(held[0], held[0, -1]))  # the last bucket may go on
            a, b = link_buckets(held[0, :cut], held[1, :cut], max_bits)
            held = held[:, cut:]
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return (groups.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document its id, fingerprint (hex) and component_id, the smallest id reachable over links.

    Two documents are linked when their fingerprints differ in at most `max_bits` bits.
    Equal fingerprints are compared once. Every input row gives one row: repeated rows
    repeat, NULL and blank texts share fingerprint 0, and a NULL id never names a
    component unless all its members lack one. Other columns are ignored.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = store(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "classes")
    found = components(links(classes.select("fingerprint"), max_bits), "a", "b")
    labelled = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    labelled = store(labelled, "labelled")
    smallest = store(labelled.groupBy("label").agg(F.min("first").alias("component_id")), "smallest")
    owners = store(labelled.join(smallest, "label").select("fingerprint", "component_id"), "components")
    return prints.join(owners, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each group; of rows that share an id one stays, and rows without one all stay.

    Only ids that go or repeat are joined to the texts, and only texts whose id repeats are shuffled.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).where(F.col(id_col).isNotNull())
    stays = unused(docs, "stays")
    marks = found.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias(stays), F.count("*").alias("rows"))
    marks = store(marks.where(~F.col(stays) | (F.col("rows") > 1)).select(id_col, stays), "gone-or-repeated")
    marked = docs.join(broadcast_if_small(marks), id_col, "left")
    kept = marked.where(F.col(stays).isNull()).unionByName(marked.where(stays).dropDuplicates([id_col]))
    return kept.select(docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 3-word shingles and up to 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
