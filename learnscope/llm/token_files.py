"""Token ids of a corpus as Huffman-coded files.

A file set is a folder with two Parquet tables. `codes` holds the length of each id's
canonical Huffman code, from the counts over the whole corpus. `blocks` holds runs of
whole documents in ascending document order, each decodable on its own; a block also
lists the bit offset of every CHECKPOINT-th id, from which decoding can start.
"""

from __future__ import annotations

import functools
import json
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnscope.llm.text import coded_words, slices
from learnscope.sources.shared import new_folder, store

CHECKPOINT = 256
LONGEST_CODE = 18
BLOCK_IDS = 1 << 19
TOKEN_FILE = "word_bpe_49k.json"


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of `values` from each start, of each size, in a row."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Ids of whole texts by a tokenizer; each distinct word is encoded once while it is remembered.

    Words are looked up one by one only for tokenizers that end each word with a suffix
    and drop white space, where the words' ids in a row are the text's ids.
    """

    def __init__(self, definition: str, remember: int = 500_000):
        self.whole = Tokenizer.from_str(definition)
        self.type = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        self.remember = remember
        self.known = pa.array([], pa.string()), np.empty(0, self.type), np.empty(0, np.int64)  # words, their ids in a row, how many each has
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = None
        if suffix:
            self.ends = np.zeros(self.whole.get_vocab_size(), bool)
            self.ends[[i for token, i in self.whole.get_vocab().items() if token.endswith(suffix)]] = True
            plain = json.loads(definition) | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
            self.plain = Tokenizer.from_str(json.dumps(plain))

    def _ids(self, texts: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.type, int(sizes.sum())), sizes

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like _ids() for words of letters in normal form and lower case, which need no normalising and are encoded many at a time."""
        lists = pa.ListArray.from_arrays(pa.array([*range(0, len(words), 64), len(words)], pa.int32()), words)
        lines = pc.binary_join(lists, " ").to_pylist()
        ids = np.concatenate([np.empty(0, self.type), *(self._ids(lines[i:i + 256], self.plain)[0] for i in range(0, len(lines), 256))])
        return ids, np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)

    def _word_ids(self, array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like _ids() for distinct words: plain ones as their letters and the punctuation behind them, others as they are."""
        words, stems = array.to_pylist(), pc.ascii_rtrim(array, characters=string.punctuation)
        plain = np.array(pc.ascii_is_alpha(stems))
        unsure = np.flatnonzero(~plain)
        plain[unsure] = [x.isalpha() and x.lower() == x and unicodedata.is_normalized("NFC", x) for x in stems.take(pa.array(unsure)).to_pylist()]
        behind = np.array(pc.binary_length(array)) - np.where(plain, np.array(pc.binary_length(stems)), 0)
        at, rest = np.flatnonzero(behind), {}
        codes = [rest.setdefault(words[i][-n:], len(rest)) for i, n in zip(at.tolist(), behind[at].tolist())]
        (a, a_sizes), (b, b_sizes) = self._plain_ids(stems.filter(pa.array(plain))), self._ids(list(rest), self.whole)
        pieces = np.zeros((len(words), 2), np.int64)  # each word's letters and what else it has; piece 0 is empty
        pieces[plain, 0] = np.arange(len(a_sizes)) + 1
        pieces[at, 1] = np.array(codes, np.int64) + len(a_sizes) + 1
        sizes = np.concatenate([[0], a_sizes, b_sizes])
        taken = sizes[pieces]
        return _runs(np.concatenate([a, b]), (np.cumsum(sizes) - sizes)[pieces].ravel(), taken.ravel()), taken.sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        if self.ends is None:
            ids, sizes = self._ids([x or "" for x in texts.to_pylist()], self.whole)
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        codes, words, bounds = coded_words(pc.ascii_lower(texts))
        words = pa.array(words, pa.string())
        known, ids, sizes = self.known
        found = pc.index_in(words, value_set=known)
        new = words.filter(found.is_null())
        at = np.array(found.fill_null(-1))
        at[at < 0] = len(known) + np.arange(len(new))
        new_ids, new_sizes = self._word_ids(new)
        ids, sizes = np.concatenate([ids, new_ids]), np.concatenate([sizes, new_sizes])
        self.known = pa.concat_arrays([known, new]), ids, sizes
        if len(sizes) > self.remember:  # only the words of these texts stay
            self.known = words, _runs(ids, (np.cumsum(sizes) - sizes)[at], sizes[at]), sizes[at]
        codes = at[codes]
        taken = sizes[codes]
        return _runs(ids, (np.cumsum(sizes) - sizes)[codes], taken), np.concatenate([[0], np.cumsum(taken)])[bounds]


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, with what it remembers."""
    return TextEncoder(definition)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code of at most `longest` bits, by merging packages."""
    order = np.argsort(counts, kind="stable")
    weights, n = counts[order].astype(np.int64), len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes longer than {longest} bits")
    lengths, packages, levels = np.zeros(n, np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < n)
        merged = merged[by_weight][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    need = 2 * n - 2
    for single in reversed(levels):
        leaves = int(single[:need].sum())
        lengths[:leaves] += 1
        need = 2 * (need - leaves)
    out = np.empty(n, np.int64)
    out[order] = np.maximum(lengths, 1)
    return out


class Codebook:
    """Canonical codes: shorter codes come first, and equal lengths go by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order], lengths[order].astype(np.uint64)
        spans = np.uint64(1) << (np.uint64(LONGEST_CODE) - lengths)
        firsts = np.cumsum(spans) - spans
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.code = np.zeros_like(self.length)
        self.length[ids], self.code[ids] = lengths, firsts >> (np.uint64(LONGEST_CODE) - lengths)
        self.table_id = np.repeat(ids, spans.astype(np.int64)).astype(np.uint32)
        self.table_length = np.repeat(lengths, spans.astype(np.int64)).astype(np.int64)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes in a row, highest bit first, and the bit offset of every CHECKPOINT-th one."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        size, code = self.length[ids], self.code[ids]
        ends = np.cumsum(size)
        offsets = ends - size
        cell, inside = offsets >> np.uint64(6), (offsets & np.uint64(63)) + size
        over = np.where(inside > 64, inside - np.uint64(64), np.uint64(0))
        high = np.where(over > 0, code >> over, code << ((np.uint64(64) - inside) & np.uint64(63)))
        cells = np.zeros(int(ends[-1] >> np.uint64(6)) + 1, np.uint64)
        firsts = np.flatnonzero(np.diff(cell, prepend=np.uint64(1 << 63)))
        cells[cell[firsts].astype(np.int64)] = np.add.reduceat(high, firsts)
        split = np.flatnonzero(over)
        cells[cell[split].astype(np.int64) + 1] |= code[split] << (np.uint64(64) - over[split])
        return cells.astype(">u8").tobytes()[: int(ends[-1] + np.uint64(7)) // 8], offsets[::CHECKPOINT].astype(np.int64)

    def unpack(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode from all checkpoints side by side, one table look-up per id."""
        raw = np.frombuffer(bits + bytes(4), np.uint8).astype(np.int64)
        ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out = checkpoints.copy(), np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
        last = len(ahead) - 1
        for i in range(min(count, CHECKPOINT)):
            entry = (ahead[np.minimum(at >> 3, last)] >> (32 - LONGEST_CODE - (at & 7))) & ((1 << LONGEST_CODE) - 1)
            entry = np.minimum(entry, len(self.table_id) - 1)
            out[i] = self.table_id[entry]
            at += self.table_length[entry]
        return out.T.ravel()[:count]


def _token_rows(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            end = np.array([end_id], encoder.type).tobytes()
            rows = [ids[a:b].tobytes() + end for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch([batch.column("id"), pa.array(rows, pa.binary())], names=["id", "ids"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, "id bigint, ids binary"))


def _count_ids(rows: DataFrame, kind: np.dtype) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["id", "n"])

    return rows.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


BLOCK_SCHEMA = "part int, start bigint, doc_ids array<bigint>, sizes array<bigint>, checkpoints array<bigint>, bits binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode each text, append `end_id`, and write all ids in ascending order of document id.

    NULL texts count as empty. Documents with a NULL id come first; those that share an
    id follow each other in the order of their ids' bytes. A document longer than
    `block_ids` makes a block of its own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = TextEncoder(definition).type
    rows = store(_token_rows(docs, definition, end_id, id_col, text_col), "token-ids")
    counts = np.array(_count_ids(rows, kind).collect(), np.int64).reshape(-1, 2)  # at most one row per id of the vocabulary
    lengths = code_lengths(counts[:, 1]) if len(counts) else counts[:, 1]
    codes = Codebook(counts[:, 0], lengths)
    docs.sparkSession.createDataFrame(list(zip(counts[:, 0].tolist(), lengths.tolist())), "id bigint, length bigint").write.parquet(f"{path}/codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            sizes = [len(x) // kind.itemsize for _, x in held]
            bits, checkpoints = codes.pack(np.frombuffer(b"".join(x for _, x in held), kind))
            row = {"part": part, "start": start, "doc_ids": [i for i, _ in held], "sizes": sizes, "checkpoints": checkpoints.tolist(), "bits": bits}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())]))

        for batch in batches:
            for row in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                held.append(row)
                size += len(row[1]) // kind.itemsize
                if size >= block_ids:
                    yield block()
                    start, held, size = start + size, [], 0
        if held:
            yield block()

    rows.repartitionByRange("id").sortWithinPartitions("id", "ids").mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of each document, decoded from the files.

    `start` counts the ids of all documents before it, and `ids_crc32` is the checksum of
    the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    codes = np.array(spark.read.parquet(f"{path}/codes").collect(), np.int64).reshape(-1, 2)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, x: total + x)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).orderBy("part").collect()  # a row per written partition
    before = dict(zip([p.part for p in parts], np.cumsum([0, *[p.n for p in parts]]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(codes[:, 0], codes[:, 1])
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = book.unpack(row["bits"], np.array(row["checkpoints"], np.int64), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                each = [ids[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                starts = ends - sizes + row["start"] + before[row["part"]]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array([zlib.crc32(x) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64())))
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids)


def token_files(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of `docs` in a new shared folder and describe each document as read back."""
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_FILE), end_id)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, each ended by id 2, read back."""
    return token_files(spark.read.parquet(f"{folder}/documents.parquet"))
