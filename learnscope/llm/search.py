"""Ranked lexical search: the best documents for each query text, over all documents.

One pass over the texts keeps, per document, its length and how often it holds each term of
the queries. These small rows are then scored in groups, one term of a query at a time, the
rarest first. A document gets an accumulator when a term brings it its first score. Once the
terms still to come can't lift a new document to the k-th best partial score, no accumulators
are added, and those that exist are still brought up to their exact scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscope.llm.text import slices, split_words
from learnscope.llm.toxicity import TERM_BYTES
from learnscope.sources.shared import store

POSTINGS = "doc_id bigint, n bigint, terms array<int>, times array<int>"
BEST = "query int, doc_id bigint, score bigint"


def terms_of(text: str | None) -> list[str]:
    """Runs of ASCII letters and digits and non-ASCII characters, with only A-Z in lower case."""
    return [w.decode() for w in (text or "").encode().translate(TERM_BYTES).split()]


def term_counts(docs: DataFrame, terms: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document that has any term: its id, number of terms, and positions in `terms` with their number of uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for batch in slices(batches, "text", 8 << 20):
            clean = pa.array([(x or "").encode().translate(TERM_BYTES).decode() for x in batch.column("text").to_pylist()], pa.string())
            words, bounds = split_words(clean)
            coded = words.dictionary_encode()
            places = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = places[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            keys, times = np.unique((rows * max(1, len(terms)) + wanted)[wanted >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * max(1, len(terms))), pa.int32())
            found = pa.record_batch([batch.column("id"), pa.array(np.diff(bounds), pa.int64()),
                                     pa.ListArray.from_arrays(offsets, pa.array(keys % max(1, len(terms)), pa.int32())),
                                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])
            yield found.filter(pc.greater(found.column("n"), 0))

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, POSTINGS)


@dataclass(frozen=True)
class Ranking:
    """What scores depend on beside a document: how many there are, their terms in all, and the terms' weights."""
    documents: int
    length: int
    weights: np.ndarray  # of each term
    order: np.ndarray  # terms by rarity: the place of each

    def scores(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score of each term in a document of `sizes` terms, in whole numbers."""
        lengths = 75 + 25 * sizes * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * lengths))


def ranking(postings: DataFrame, terms: int) -> Ranking:
    """Count the documents, their terms and in how many of them each of the queries' terms occurs."""
    documents, length = postings.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(terms, np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the queries
        holders[r.term] = r["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    order = np.empty(terms, np.int64)
    order[np.argsort(holders, kind="stable")] = np.arange(terms)
    return Ranking(documents, length, np.array(weights, np.int64), order)


def _kth(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 0


def best_of_group(query: dict[int, int], starts: np.ndarray, rows: np.ndarray, scores: np.ndarray, order: np.ndarray,
                  size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a group that may be among the k best for a query, and their exact scores.

    `query` maps terms to their uses. Term t's documents, in ascending order, and scores lie
    from starts[t] to starts[t + 1]. `floor` is a score that k documents are known to reach.
    """
    terms = sorted((t for t in query if starts[t] < starts[t + 1]), key=lambda t: order[t])
    most = [query[t] * int(scores[starts[t]:starts[t + 1]].max()) for t in terms]
    left, done = sum(most), 0
    total, open_ = np.zeros(size, np.int64), True
    held = np.empty(0, np.int64)
    for term, bound in zip(terms, most):
        if open_ and left < max(floor, done):  # else no partial score can be beyond reach yet
            held = np.flatnonzero(total)
            open_ = left >= max(floor, _kth(total[held], k))
        at, gain = rows[starts[term]:starts[term + 1]], query[term] * scores[starts[term]:starts[term + 1]]
        if open_:
            total[at] += gain
        elif len(held):
            place = np.minimum(np.searchsorted(at, held), len(at) - 1)
            hit = at[place] == held
            total[held[hit]] += gain[place[hit]]
        left, done = left - bound, done + bound
    held = np.flatnonzero(total)
    held = held[total[held] >= max(floor, _kth(total[held], k))]
    return held, total[held]


def best_documents(postings: DataFrame, queries: list[dict[int, int]], by: Ranking, k: int, group: int = 2_000_000) -> DataFrame:
    """(query, doc_id, score): for each partition and query at least the k best documents, groups of about `group` terms at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)  # ids and scores, best first; no id: the largest number
        held, size = [], 0

        def score_group() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            counts = pc.list_value_length(table["terms"]).to_numpy()
            rows = np.repeat(np.arange(len(table)), counts)
            terms, times = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
            scores = by.scores(terms, times, np.repeat(table["n"].to_numpy(), counts))
            by_term = np.argsort(terms, kind="stable")
            starts = np.searchsorted(terms[by_term], np.arange(len(by.weights) + 1))
            rows, scores = rows[by_term], scores[by_term]
            ids = pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()
            for i, query in enumerate(queries):
                old_ids, old = best[i]
                at, new = best_of_group(query, starts, rows, scores, by.order, len(table), k, int(old[-1]) if len(old) == k else 0)
                if len(at):
                    both = np.concatenate([old_ids, ids[at]]), np.concatenate([old, new])
                    first = np.lexsort((both[0], -both[1]))[:k]
                    best[i] = both[0][first], both[1][first]

        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten()) + batch.num_rows
            if size >= group:
                score_group()
                held, size = [], 0
        if held:
            score_group()
        ids = np.concatenate([np.empty(0, np.int64), *(x for x, _ in best)])
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(x) for x, _ in best]), pa.int32()),
                               pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(np.concatenate([np.empty(0, np.int64), *(x for _, x in best)]))],
                              names=["query", "doc_id", "score"])

    return postings.mapInArrow(run, BEST)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """(query id, rank, document id, score): the k documents with the highest scores for each query, all with a score if fewer.

    Equal scores go by ascending document id, NULL last. Repeated documents are ranked each;
    query rows that share an id, NULL too, are one query, in which equal texts count once.
    NULL and empty texts hold no terms, find nothing and are never found. Queries run in
    blocks of about `block_bytes` of text, each over all documents.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // block_bytes + 1
    found = []
    for block in range(blocks):
        texts: dict = {}
        for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            texts.setdefault(r.id, Counter()).update(terms_of(r.text))
        terms = sorted({t for counts in texts.values() for t in counts})
        place = {t: i for i, t in enumerate(terms)}
        postings = store(term_counts(docs, terms, id_col, text_col), "query-terms")
        rows = best_documents(postings, [{place[t]: n for t, n in counts.items()} for counts in texts.values()], ranking(postings, len(terms)), k)
        best = Window.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):  # in two steps, so that no task ranks what all partitions found
            rows = rows.withColumn("rank", F.row_number().over(best.partitionBy(*keys))).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(list(enumerate(texts)), asked.select(F.lit(0).alias("query"), "id").schema)
        found.append(rows.join(F.broadcast(names), "query").select(F.col("id").alias(query_id), "rank", F.col("doc_id").alias(id_col), "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
