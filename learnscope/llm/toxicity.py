"""Toxicity scores by a factorization machine over hashed terms.

A text's score is sigmoid(b + sum of w[t] + sum over pairs of its terms of <v[s], v[t]>).
The pairs let two harmless terms, such as an adjective and a group's name, count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.llm.text import coded_words, slices, unused

# ASCII letters and digits stay, in lower case; other ASCII characters part terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BUCKETS = 1 << 18
STEM = 5


def _bucket(term: str) -> int:
    return crc32(term.encode()) % BUCKETS


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each distinct hashed term of each text, by row.

    Terms are whole words, the first STEM letters of words, which inflected and compound
    forms share, and stems that two or more different words of the text begin with.
    """
    clean = pa.array([(x or "").encode().translate(TERM_BYTES).decode() for x in texts.to_pylist()], pa.string())
    codes, words, bounds = coded_words(clean)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = np.unique(rows * max(1, len(words)) + codes)
    rows, codes = keys // max(1, len(words)), keys % max(1, len(words))
    whole = np.fromiter(map(_bucket, words), np.int64, len(words))
    stems = np.fromiter((_bucket(w[:STEM] + "-") if len(w) > STEM else -1 for w in words), np.int64, len(words))
    long = stems[codes] >= 0
    stem_keys, forms = np.unique(rows[long] * BUCKETS + stems[codes[long]], return_counts=True)
    often = stem_keys[forms > 1]
    keys = np.unique(np.concatenate([rows * BUCKETS + whole[codes], stem_keys, often // BUCKETS * BUCKETS + (often * 31 + 7) % BUCKETS]))
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # of each bucket
    factors: np.ndarray  # a row for each bucket

    def used(self) -> np.ndarray:
        return (self.weights != 0) | self.factors.any(axis=1)

    def margins(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        used = self.used()[buckets]
        rows, buckets = rows[used], buckets[used]
        out = self.bias + np.bincount(rows, self.weights[buckets], count)
        for v in self.factors[buckets].T:
            out += 0.5 * (np.bincount(rows, v, count) ** 2 - np.bincount(rows, v * v, count))
        return out


def paired_terms(rows: list[np.ndarray], labels: np.ndarray, linked: np.ndarray, least_texts: int = 20, least_product: float = 0.5,
                 factors: int = 4, epochs: int = 20, batch: int = 64, rate: float = 0.3, sparsity: float = 3e-3, seed: int = 7) -> np.ndarray:
    """Whether each bucket tells the label together with another one, even if neither does alone.

    A first machine has factors for all terms of `least_texts` texts or more, and weights for
    `linked` ones. Its many small factors would add up to noise in long texts, so it only shows
    which terms have a partner: one with which their factors' product is `least_product` or more.
    """
    random = np.random.default_rng(seed)
    frequent = np.bincount(np.concatenate([np.empty(0, np.int64), *rows]), minlength=BUCKETS) >= least_texts
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    bias, w = float(np.log(share / (1 - share))), np.zeros(BUCKETS)
    v = np.where(frequent[:, None], random.normal(0, 0.05, (BUCKETS, factors)), 0)
    w_sum, v_sum, b_sum = np.full(BUCKETS, 1e-2), np.full(BUCKETS, 1e-6), 1.0
    for _ in range(epochs if len(rows) else 0):
        for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            kept = [rows[i][frequent[rows[i]]] for i in some]
            at, terms = np.repeat(np.arange(len(some)), [len(x) for x in kept]), np.concatenate(kept)
            own = v[terms]
            sums = np.stack([np.bincount(at, x, len(some)) for x in own.T], axis=1)
            margin = bias + np.bincount(at, w[terms], len(some)) + 0.5 * ((sums ** 2).sum(axis=1) - np.bincount(at, (own ** 2).sum(axis=1), len(some)))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            used, inverse = np.unique(terms, return_inverse=True)
            step = np.bincount(inverse, error[at])
            w_sum[used] += step ** 2
            w[used] = np.where(linked[used], w[used] - rate / np.sqrt(w_sum[used]) * step, 0)
            slope = error[at][:, None] * (sums[at] - own)
            step = np.stack([np.bincount(inverse, x) for x in slope.T], axis=1) + 1e-4 * v[used]
            v_sum[used] += (step ** 2).sum(axis=1)
            pace = rate / 3 / np.sqrt(v_sum[used])
            moved = v[used] - pace[:, None] * step
            length = np.sqrt((moved ** 2).sum(axis=1))
            v[used] = moved * (np.maximum(length - pace * sparsity * np.bincount(inverse) / len(some), 0) / np.maximum(length, 1e-12))[:, None]
            b_sum += error.sum() ** 2
            bias -= rate / np.sqrt(b_sum) * error.sum()
    found, known = np.zeros(BUCKETS, bool), np.flatnonzero(v.any(axis=1))
    small = v[known].astype(np.float32)
    for i in range(0, len(known), 256):
        products = np.abs(small[i:i + 256] @ small.T)
        products[np.arange(len(products)), np.arange(i, i + len(products))] = 0
        found[known[i:i + 256]] = products.max(axis=1) >= least_product
    return found


def fit(rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 20, batch: int = 64,
        rate: float = 0.3, sparsity: float = 5e-4, least_link: float = 25.0, seed: int = 7) -> FactorizationMachine:
    """Fit by adaptive gradient steps; `rows` holds each text's distinct buckets.

    Terms whose presence is linked to the label by a chi-square below `least_link` are left out
    unless they have a partner, and `sparsity` pulls small weights to zero, so that long texts
    don't add up noise.
    """
    random = np.random.default_rng(seed)
    seen, marked, total, positive = np.zeros(BUCKETS), np.zeros(BUCKETS), len(rows), labels.sum()
    for terms, label in zip(rows, labels):
        seen[terms] += 1
        marked[terms] += label
    expected = seen * positive / max(1, total)
    link = (marked - expected) ** 2 * total ** 2 / np.maximum(seen * (total - seen) * positive * (total - positive) / max(1, total), 1e-9)
    paired = paired_terms(rows, labels, link >= least_link)
    rows = [x[(link[x] >= least_link) | paired[x]] for x in rows]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    bias, w = float(np.log(share / (1 - share))), np.zeros(BUCKETS)
    v = random.normal(0, 0.01, (BUCKETS, factors))
    w_sum, v_sum, b_sum = np.full(BUCKETS, 1e-2), np.full((BUCKETS, factors), 1e-2), 1.0
    for _ in range(epochs if len(rows) else 0):
        for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
            size = [len(rows[i]) for i in some]
            at, terms = np.repeat(np.arange(len(some)), size), np.concatenate([rows[i] for i in some])
            sums = np.stack([np.bincount(at, x, len(some)) for x in v[terms].T], axis=1)
            squares = np.bincount(at, (v[terms] ** 2).sum(axis=1), len(some))
            margin = bias + np.bincount(at, w[terms], len(some)) + 0.5 * ((sums ** 2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            used, inverse = np.unique(terms, return_inverse=True)
            step = np.bincount(inverse, error[at])
            w_sum[used] += step ** 2
            pace = rate / np.sqrt(w_sum[used])
            moved = w[used] - pace * step
            w[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity * np.bincount(inverse) / len(some), 0)
            slope = error[at][:, None] * (sums[at] - v[terms])
            step = np.stack([np.bincount(inverse, x) for x in slope.T], axis=1) + 1e-4 * v[used]
            v_sum[used] += step ** 2
            v[used] -= 0.3 * rate / np.sqrt(v_sum[used]) * step
            b_sum += error.sum() ** 2
            bias -= rate / np.sqrt(b_sum) * error.sum()
    return FactorizationMachine(bias, w, np.where(((w != 0) | paired)[:, None], v, 0).astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit on at most `most` labelled texts, drawn by a hash of their id.

    Rows with a NULL id or label teach nothing; an id with several labels counts as 1 if any is.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, buckets = hashed_terms(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            terms = [x.astype("<i4").tobytes() for x in np.split(buckets, cuts)]
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(terms, pa.binary())], names=["id", "label", "terms"])

    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
             .select(F.col("id").cast("bigint"), "label", "text").mapInArrow(run, "id bigint, label int, terms binary")
             .toArrow().sort_by([("id", "ascending"), ("terms", "ascending")]))
    terms = [np.frombuffer(x, "<i4") for x in found.column("terms").to_pylist()]
    return fit(terms, found.column("label").to_numpy().astype(float))


def scored(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of `docs` plus a score from 0 to 1; NULL and empty texts get the score of no terms."""
    used = np.flatnonzero(model.used())
    small = (model.bias, used, model.weights[used], model.factors[used])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, factors = np.zeros(BUCKETS), np.zeros((BUCKETS, small[3].shape[1]))
        weights[small[1]], factors[small[1]] = small[2], small[3]
        machine = FactorizationMachine(small[0], weights, factors)
        for batch in slices(batches, text_col):
            margins = machine.margins(*hashed_terms(batch.column(text_col)), batch.num_rows)
            yield batch.append_column(score_col, pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30)))))

    schema = docs.drop(score_col).schema.add(score_col, "double")
    return docs.drop(score_col).mapInArrow(run, schema)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training; one without an id does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of `docs` whose score lies below `most`."""
    score = unused(docs, "score")
    return scored(docs, train(docs, labels), score_col=score).where(F.col(score) < most).drop(score)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with score and held_out, by a model of the labels outside the held-out fifth."""
    model = train(docs, labels.where(~held_out("doc_id", 5, 0)))
    return scored(docs, model).withColumn("held_out", held_out("doc_id", 5, 0))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    found = toxicity(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                     spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
