"""Language model of any order with interpolated modified Kneser-Ney smoothing.

Spark first counts the words, whose places in the sorted list number them, then runs of
`order` words. Runs are dealt into shards by the key of their context, that is all words but
the last. Each shard ends as a file in the shared folder. The next shorter runs are counted
from these files by how many different words stand before them, and so on down to single words.
Tasks that score texts map the files into memory and look contexts up by binary search, so a
task's own memory stays small however large the corpus was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.llm.text import mixed, slices, split_words
from learnscope.llm.toxicity import held_out
from learnscope.sources.shared import new_folder

START, END = np.uint64(1), np.uint64(2)  # keys of the text's two ends, beside the words' hashes
FIRST, UNKNOWN = 0, (1 << 32) - 1  # numbers of the text's start and of words that training didn't see
BATCH_BYTES = 5 << 20  # text that is cut into words at once; it sets a task's memory
WIDE = 16  # contexts with more followers than this have their sums stored
HEAD = ("contexts", "rows", "large", "wide", "total", "once", "twice", "thrice", "four_times")


def word_keys(words: np.ndarray) -> np.ndarray:
    """Keys of words in lower case, by which the model knows them."""
    return hash_array(words, categorize=False)


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct tokens; then for each word and the end of each text, in order: its position in them, its place in the text, the text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    keys = word_keys(coded.dictionary.to_numpy(zero_copy_only=False))
    sizes = np.diff(bounds) + 1
    ends = np.cumsum(sizes)
    tokens = np.full(int(sizes.sum()), len(keys))
    inside = np.ones(len(tokens), bool)
    inside[ends - 1] = False
    tokens[inside] = coded.indices.to_numpy()
    return np.append(keys, END), tokens, np.arange(len(tokens)) - np.repeat(ends - sizes, sizes), np.repeat(np.arange(len(sizes)), sizes)


def with_history(numbers: np.ndarray, place: np.ndarray, order: int) -> list[np.ndarray]:
    """The `order` - 1 tokens before each token, the farthest first, and the token itself; before a text there are only starts."""
    columns = []
    for k in range(order - 1, 0, -1):
        earlier = np.full(len(numbers), FIRST, np.uint32)
        earlier[k:] = numbers[:max(0, len(numbers) - k)]
        earlier[place < k] = FIRST
        columns.append(earlier)
    return [*columns, numbers]


def row_keys(columns: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = mixed(keys + column + np.uint64(1))
    return keys


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct rows and their counts' sums."""
    if not len(counts):
        return columns, counts
    pairs = [columns[i].astype(np.uint64) << np.uint64(32) | columns[i + 1] for i in range(0, len(columns) - 1, 2)]  # fewer sorts
    order = np.lexsort([*pairs, *columns[2 * len(pairs):]][::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    firsts = np.flatnonzero(new)
    return [c[firsts] for c in columns], np.add.reduceat(counts[order], firsts, dtype=np.uint64)


def packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 32-bit numbers, compressed byte by byte: the leading bytes of sorted numbers hardly change."""
    planes = np.stack(columns).astype("<u4")[..., None].view(np.uint8).transpose(0, 2, 1).tobytes() if columns else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> list[np.ndarray]:
    if not count:
        return []
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return list(np.ascontiguousarray(planes.reshape(count, 4, -1).transpose(0, 2, 1)).view("<u4")[..., 0])


def _dealt(columns: list[np.ndarray], counts: np.ndarray, lead: int, bits: int) -> Iterator[pa.RecordBatch]:
    """(shard, data): rows summed and dealt by the leading bits of the key of their first `lead` columns."""
    columns, counts = _summed(columns, counts)
    shards = (row_keys(columns[:lead]) >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.uint16 if bits <= 16 else np.uint64)
    order = np.argsort(shards, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
    for i in range(0, len(parts), 8):  # a few at a time, so that neither side of the pipe holds all of them twice
        some = [p for p in parts[i:i + 8] if len(p)]
        yield pa.record_batch([pa.array([int(shards[p[0]]) for p in some], pa.int64()),
                               pa.array([packed([c[p] for c in [*columns, counts]]) for p in some], pa.binary())], names=["shard", "data"])
    pa.default_memory_pool().release_unused()


def _counted(texts: DataFrame, rows: Callable[[pa.Array], list[np.ndarray]], lead: int, bits: int, flush: int = 2_000_000) -> DataFrame:
    """What `rows` makes of the texts, columns and then counts, summed over about `flush` rows and dealt out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text", BATCH_BYTES):
            held.append(rows(batch.column("text")))
            size += len(held[-1][0])
            if size >= flush:
                *columns, counts = map(np.concatenate, zip(*held))
                held, size = [], 0
                yield from _dealt(columns, counts, lead, bits)
        if size:
            *columns, counts = map(np.concatenate, zip(*held))
            yield from _dealt(columns, counts, lead, bits)

    return texts.mapInArrow(run, "shard bigint, data binary")


def _table(columns: list[np.ndarray], counts: np.ndarray, lead: int) -> bytes:
    """A shard's file: sizes and sums, wide contexts' sums, large counts, sorted keys of contexts, where each one's
    followers begin, the followers, their counts in a byte each (255: a large one), then the packed later words of the contexts."""
    columns, counts = _summed(columns, counts)
    keys = row_keys(columns[:lead])
    order = np.argsort(keys, kind="stable")  # a context's followers stay sorted
    keys, counts, columns = keys[order], counts[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    bounds = np.append(starts, len(keys))
    wide, large = np.flatnonzero(np.diff(bounds) > WIDE), np.flatnonzero(counts >= 255)
    sums = np.stack([np.add.reduceat(x.astype(np.uint64), starts)[wide] for x in (counts, counts == 1, counts == 2, counts > 2)])
    head = [len(starts), len(keys), len(large), len(wide), counts.sum(), *((counts == n).sum() for n in (1, 2, 3, 4))]
    return b"".join([np.array(head, "<u8").tobytes(), wide.astype("<u8").tobytes(), sums.astype("<u8").tobytes(), large.astype("<u8").tobytes(),
                     counts[large].astype("<u8").tobytes(), keys[starts].astype("<u8").tobytes(), bounds.astype("<u4").tobytes(),
                     columns[-1].astype("<u4").tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(), packed([c[starts] for c in columns[1:lead]] if lead < len(columns) else [])])


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffled rows of each query within as soon as it ends, not when memory is next cleared."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _table_files(rows: DataFrame, width: int, lead: int, bits: int, path: str) -> tuple[str, ...]:
    """Write one file per shard of rows with `width` columns; their paths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []

        def table() -> pa.RecordBatch:
            *columns, counts = map(np.concatenate, zip(*(unpacked(p, width + 1) for p in parts)))
            parts.clear()
            return pa.record_batch([pa.array([_table(columns, counts, lead)], pa.binary())], names=["data"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != shard and parts:
                    yield table()
                shard = row[0]
                parts.append(row[1])
        if parts:
            yield table()

    spark = rows.sparkSession
    blobs = rows.repartition(1 << bits, "shard").sortWithinPartitions("shard").mapInArrow(run, "data binary")
    with _shuffles_freed(spark):
        blobs.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")  # without their content
    paths = tuple(sorted(r.path for r in files.collect()))
    for file in paths:
        if urlparse(file).scheme not in ("", "file"):
            spark.sparkContext.addFile(file)
    return paths


def _local(path: str) -> str:
    """Where a task finds a file: in the shared folder, or in the copy that Spark fetched for its executor."""
    parts = urlparse(path)
    return unquote(parts.path) if parts.scheme in ("", "file") else SparkFiles.get(path.rsplit("/", 1)[1])


class Shard:
    """One file, mapped into memory."""

    def __init__(self, path: str):
        data, self.at = np.memmap(_local(path), np.uint8, "r").view(np.ndarray), 0

        def take(kind: str, n: int) -> np.ndarray:
            self.at += (size := np.dtype(kind).itemsize * n)
            return data[self.at - size:self.at].view(kind)

        contexts, rows, large, wide, *_ = take("<u8", len(HEAD)).tolist()
        self.wide, self.sums = take("<u8", wide).copy(), take("<u8", 4 * wide).reshape(4, wide)
        self.large, self.large_counts = take("<u8", large).copy(), take("<u8", large)
        self.keys, self.bounds, self.followers, self.small = take("<u8", contexts), take("<u4", contexts + 1), take("<u4", rows), take("u1", rows)
        self.rest = data[self.at:-1]  # Spark ends the file with a line break

    def counts(self, rows: np.ndarray) -> np.ndarray:
        found = self.small[rows].astype(np.int64)
        over = np.flatnonzero(found == 255)
        found[over] = self.large_counts[np.searchsorted(self.large, rows[over].astype(np.uint64))]
        return found

    def context_sums(self, at: np.ndarray) -> np.ndarray:
        """Of each context's followers: all counts, and how many were counted once, twice and more often."""
        begin, size = self.bounds[at].astype(np.int64), np.diff(np.stack([self.bounds[at], self.bounds[at + 1]]).astype(np.int64), axis=0)[0]
        out, wide = np.zeros((4, len(at))), size > WIDE
        out[:, wide] = self.sums[:, np.searchsorted(self.wide, at[wide].astype(np.uint64))]
        if not wide.all():
            begin, size = begin[~wide], size[~wide]
            firsts = np.cumsum(size) - size
            counts = self.counts(np.arange(size.sum()) + np.repeat(begin - firsts, size))
            out[:, ~wide] = [np.add.reduceat(x.astype(np.int64), firsts) for x in (counts, counts == 1, counts == 2, counts > 2)]
        return out

    def follower_counts(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Count of each wanted follower after its context; contexts come sorted."""
        low, end = self.bounds[at].astype(np.int64), self.bounds[at + 1].astype(np.int64)
        high = end.copy()
        groups = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        many = end[groups] - low[groups] > 32 * WIDE  # contexts with many followers are searched one by one, the others together
        for a, b in zip(groups[many].tolist(), np.append(groups[1:], len(at))[many].tolist()):
            low[a:b] += np.searchsorted(self.followers[low[a]:end[a]], wanted[a:b])
            high[a:b] = low[a:b]
        rows = np.flatnonzero(low < high)
        while len(rows):
            middle = (low[rows] + high[rows]) // 2
            less = self.followers[middle] < wanted[rows]
            low[rows[less]], high[rows[~less]] = middle[less] + 1, middle[~less]
            rows = rows[low[rows] < high[rows]]
        out, hit = np.zeros(len(at), np.int64), np.flatnonzero(low < end)
        hit = hit[self.followers[low[hit]] == wanted[hit]]
        out[hit] = self.counts(low[hit])
        return out


class Table:
    """Shards in the order of their keys; each holds one range of them."""

    def __init__(self, paths: tuple[str, ...]):
        self.shards = sorted(map(Shard, paths), key=lambda s: int(s.keys[0]))
        self.firsts = np.array([s.keys[0] for s in self.shards], np.uint64)
        self.offsets = np.cumsum([0, *(len(s.keys) for s in self.shards)])

    def find(self, keys: np.ndarray) -> Iterator[tuple[Shard, int, np.ndarray, np.ndarray]]:
        """Each shard, its contexts' number before it, the positions in `keys` that it holds, and where it holds them."""
        order = np.argsort(keys)
        ranked = keys[order]
        cuts = [0, *np.searchsorted(ranked, self.firsts[1:]).tolist(), len(keys)]
        for shard, offset, a, b in zip(self.shards, self.offsets.tolist(), cuts[:-1], cuts[1:]):
            at = np.minimum(np.searchsorted(shard.keys, ranked[a:b]), len(shard.keys) - 1)
            hit = shard.keys[at] == ranked[a:b]
            if hit.any():
                yield shard, offset, order[a:b][hit], at[hit]


_mapped = lru_cache(maxsize=16)(Table)


def _halves(keys: np.ndarray) -> list[np.ndarray]:
    return [(keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)]


def numbered(word_files: tuple[str, ...], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, by its key, and its count in the training texts."""
    numbers, uses = np.full(len(keys), UNKNOWN, np.uint32), np.zeros(len(keys), np.int64)
    for shard, offset, rows, at in _mapped(word_files).find(row_keys(_halves(keys))):
        numbers[rows], uses[rows] = offset + at + 1, shard.counts(at)
    numbers[keys == START] = FIRST
    return numbers, uses


def _shorter(spark: SparkSession, paths: tuple[str, ...], width: int, bits: int) -> DataFrame:
    """Rows without their first word, counted by how many different first words they have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                shard = Shard(path)
                later = [np.repeat(c, np.diff(shard.bounds)) for c in unpacked(shard.rest.tobytes(), width - 2)]
                yield from _dealt([*later, shard.followers], np.ones(len(shard.followers), np.uint32), max(1, width - 2), bits)

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(run, "shard bigint, data binary")


def discounts(times: list[float]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many things were counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(float(x), 1e-9) for x in times)
    y = n1 / (n1 + 2 * n2)
    found = [0.0, *(k - (k + 1) * y * b / a for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
    return np.array([x if k == 0 or 0 < x <= k else k / 2 for k, x in enumerate(found)])


@dataclass(frozen=True)
class LanguageModel:
    word_files: tuple[str, ...]
    run_files: tuple[tuple[str, ...], ...]  # of single words, pairs and so on
    sums: tuple[tuple[int, ...], ...]  # the numbers named in HEAD, for each of these
    tokens: int  # in the training texts
    words: int  # different ones


def _sums(paths: tuple[str, ...]) -> tuple[int, ...]:
    return tuple(sum((np.fromfile(_local(p), "<u8", len(HEAD)).astype(np.int64) for p in paths), np.zeros(len(HEAD), np.int64)).tolist())


def train(texts: DataFrame, text_col: str = "text", order: int = 3, shard_bytes: int = 12 << 20) -> LanguageModel:
    """Count all texts in runs of up to `order` words, 2 at least; NULL ones are empty texts, which hold only an end.

    There are as many shards as keep each to about `shard_bytes` of text.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark, path = texts.sparkSession, new_folder(texts.sparkSession, "language-model")
    texts = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits = (size // shard_bytes).bit_length()

    def words(batch: pa.Array) -> list[np.ndarray]:
        keys, tokens, _, _ = token_codes(batch)
        return [*_halves(keys), np.bincount(tokens, minlength=len(keys))]

    word_files = _table_files(_counted(texts, words, 2, bits), 2, 2, bits, f"{path}/words")

    def runs(batch: pa.Array) -> list[np.ndarray]:
        keys, tokens, place, _ = token_codes(batch)
        return [*with_history(numbered(word_files, keys)[0][tokens], place, order), np.ones(len(tokens), np.uint32)]

    files = [_table_files(_counted(texts, runs, order - 1, bits), order, order - 1, bits, f"{path}/runs-{order}")]
    for width in range(order, 1, -1):
        files.append(_table_files(_shorter(spark, files[-1], width, bits), width - 1, max(1, width - 2), bits, f"{path}/runs-{width - 1}"))
    known = dict(zip(HEAD, _sums(word_files)))
    return LanguageModel(word_files, tuple(files[::-1]), tuple(map(_sums, files[::-1])), known["total"], known["rows"])


def _chances(model: LanguageModel, columns: list[np.ndarray], alone: np.ndarray | None = None) -> np.ndarray:
    """Probability of each row's last word after the others; `alone` is its probability without them, if known."""
    chance = np.full(len(columns[-1]), 1 / (model.words + 1)) if alone is None else alone.copy()
    for width, (files, sums) in enumerate(zip(model.run_files[:len(columns)], model.sums), 1):
        if width == 1 and alone is not None:
            continue
        known = dict(zip(HEAD, sums))
        takes = discounts([known[x] for x in ("once", "twice", "thrice", "four_times")])
        if width == 1 and known["total"]:
            often = known["rows"] - known["once"] - known["twice"]
            chance *= takes[1:] @ [known["once"], known["twice"], often] / known["total"]
        for shard, _, rows, at in _mapped(files).find(row_keys(columns[-width:-1] if width > 1 else columns[-1:])):
            count = shard.follower_counts(at, columns[-1][rows])
            taken = count - takes[np.minimum(count, 3)]
            if width == 1:
                chance[rows] += taken / known["total"]
            else:
                new = np.append(True, at[1:] != at[:-1])  # contexts come sorted; each is summed once
                total, *times = shard.context_sums(at[new])[:, np.cumsum(new) - 1]
                chance[rows] = (taken + takes[1:] @ np.stack(times) * chance[rows]) / total
    return chance


def log_chances(model: LanguageModel, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability, count in the training texts) of each token, by its key, after those before it.

    `before` has one row for each earlier token, the nearest last; with fewer than the model's order allows, shorter runs decide.
    """
    rows = np.vstack([before, tokens])
    keys, where = np.unique(rows, return_inverse=True)
    numbers, uses = numbered(model.word_files, keys)
    columns = list(numbers[where.reshape(rows.shape)])
    return np.log10(_chances(model, columns)), uses[where.reshape(rows.shape)[-1]]


def scored(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` without the text, plus n_tokens, n_known, base_score, score and perplexity.

    The scores are log10 probabilities of the whole text with its end: base_score by single
    words with one added to each count, score by the model. NULL texts are empty texts.
    """
    names = ("n_tokens", "n_known", "base_score", "score", "perplexity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, BATCH_BYTES):
            keys, tokens, place, text = token_codes(pc.fill_null(batch.column(text_col), ""))
            numbers, uses = numbered(model.word_files, keys)
            alone = _chances(model, [numbers])[tokens]  # looked up once for each different word
            numbers, uses = numbers[tokens], uses[tokens]
            chance = np.log10(_chances(model, with_history(numbers, place, len(model.run_files)), alone))
            base = np.log10((uses + 1) / (model.tokens + model.words + 1))
            n = np.bincount(text, minlength=batch.num_rows)
            score = np.bincount(text, chance, batch.num_rows)
            found = [n, np.bincount(text, uses > 0, batch.num_rows).astype(np.int64), np.bincount(text, base, batch.num_rows), score, 10 ** np.minimum(-score / n, 300)]
            rest = batch.drop_columns([text_col])
            yield pa.record_batch([*rest.columns, *map(pa.array, found)], names=[*rest.schema.names, *names])

    docs = docs.drop(*names)
    schema = docs.drop(text_col).schema
    for name in names:
        schema = schema.add(name, "long" if name.startswith("n_") else "double")
    return docs.mapInArrow(run, schema)


def scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of those outside the held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = held_out("doc_id", 7, 2)
    model = train(docs.where(~kept))
    return scored(docs, model).select("doc_id", kept.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                                      "base_score", "score", "perplexity")
