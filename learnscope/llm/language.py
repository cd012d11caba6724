"""Language of texts by a convolutional network over their bytes.

Each byte becomes a short vector. Filters of several widths slide over windows of fixed
length, the strongest answer of each filter in a window is kept, and a softmax over these
answers gives the chance of every language. A text's chances are the means over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscope.llm.text import slices
from learnscope.llm.toxicity import held_out

WINDOW = 256  # bytes; a window also sees the first few of the next one, so that no sequence is cut
WIDTHS = (2, 3, 5)
WIDEST = max(WIDTHS)


def windows_of(text: str) -> np.ndarray:
    """A row for each WINDOW bytes of the text with ASCII letters in lower case; zeros fill the last one."""
    data = text.encode().lower()
    count = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(count * WINDOW + WIDEST - 1, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + WIDEST - 1)[::WINDOW]


@dataclass
class ByteNetwork:
    languages: list[str]
    bytes_: np.ndarray  # a vector for each byte
    filters: list[np.ndarray]  # for each of WIDTHS a column for each filter
    bias: np.ndarray  # of each filter
    out: np.ndarray  # a row for each filter, a column for each language
    out_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator, size: int = 8, filters: int = 16) -> ByteNetwork:
        def draw(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, rows ** -0.5, (rows, columns)).astype(np.float32)

        return cls(languages, random.normal(0, 1, (256, size)).astype(np.float32), [draw(w * size, filters) for w in WIDTHS],
                   np.zeros(len(WIDTHS) * filters, np.float32), draw(len(WIDTHS) * filters, len(languages)), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes_, *self.filters, self.bias, self.out, self.out_bias]

    def answers(self, windows: np.ndarray) -> np.ndarray:
        """What every filter says at every place of every window."""
        size = self.bytes_.shape[1]
        vectors = np.ascontiguousarray(self.bytes_[windows]).reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(vectors, WIDEST * size, axis=1)[:, ::size].reshape(-1, WIDEST * size)
        return np.concatenate([seen[:, :len(f)] @ f for f in self.filters], axis=1).reshape(len(windows), WINDOW, -1)

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        odds = np.maximum(strongest + self.bias, 0) @ self.out + self.out_bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """How the mean loss of some windows changes with each parameter."""
        answers, size = self.answers(windows), self.bytes_.shape[1]
        place = answers.argmax(axis=1)
        strongest = np.take_along_axis(answers, place[:, None], axis=1)[:, 0]
        error = self.chances(strongest)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        active = np.maximum(strongest + self.bias, 0)
        back = error @ self.out.T * (active > 0)
        by_byte, by_filter, first = np.zeros_like(self.bytes_), [], 0
        for width, f in zip(WIDTHS, self.filters):
            own = slice(first, first + f.shape[1])
            first += f.shape[1]
            seen = windows[np.arange(len(windows))[:, None, None], place[:, own, None] + np.arange(width)]  # the bytes behind each strongest answer
            by_filter.append(np.einsum("nf,nfws->wsf", back[:, own], self.bytes_[seen]).reshape(f.shape))
            np.add.at(by_byte, seen, back[:, own, None, None] * f.T.reshape(-1, width, size)[None])
        return [by_byte, *by_filter, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def text_chances(self, text: str, block: int = 64) -> np.ndarray:
        """Chance of each language; every window counts, whatever the text's length."""
        windows, total = windows_of(text), np.zeros(len(self.languages))
        for i in range(0, len(windows), block):
            total += self.chances(self.answers(windows[i:i + block]).max(axis=1)).sum(axis=0)
        return total / len(windows)


def fit(windows: np.ndarray, labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 3e-3, seed: int = 7) -> ByteNetwork:
    """Fit by Adam, in steps that shrink to nothing by the end."""
    random = np.random.default_rng(seed)
    languages, codes = np.unique(np.array(labels, object), return_inverse=True)
    network = ByteNetwork.new(languages.tolist(), random)
    means, squares = ([np.zeros_like(p) for p in network.parameters()] for _ in range(2))
    steps, total = 0, epochs * max(1, len(windows) // batch)
    for _ in range(epochs if len(windows) else 0):
        for some in np.array_split(random.permutation(len(windows)), max(1, len(windows) // batch)):
            steps += 1
            for p, slope, mean, square in zip(network.parameters(), network.slopes(windows[some], codes[some]), means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                p -= rate * (1 - steps / (total + 1)) * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    return network


def train(docs: DataFrame, most: int = 1000, most_windows: int = 4, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Fit on up to `most` documents of each language, drawn by a hash of their id, with up to `most_windows` windows of each.

    Rows with a NULL id, text or language teach nothing. Spark drops what can't be among the first
    1000 of a language before it shuffles; a greater `most` ranks all of a language's ids in one task.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("id is not null and lang is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "lang").withColumn("place", place).where(F.col("place") <= most).select("id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs, rows = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                windows = windows_of(text)
                some = np.unique(np.linspace(0, len(windows) - 1, most_windows).astype(int))
                rows += [w.tobytes() for w in windows[some]]
                langs += [lang] * len(some)
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], names=["lang", "bytes"])

    found = (known.join(F.broadcast(chosen), "id").select("lang", "text").mapInArrow(run, "lang string, bytes binary")
             .toArrow().sort_by([("lang", "ascending"), ("bytes", "ascending")]))
    windows = np.frombuffer(b"".join(found.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW + WIDEST - 1)
    return fit(windows, found.column("lang").to_pylist())


def identified(docs: DataFrame, model: ByteNetwork, text_col: str = "text") -> DataFrame:
    """`docs` without the text, plus lang_pred and score, the language's chance; they replace columns of the same names.

    A text that is NULL or has no letter is `und` with score 0; so is every text if no language was learned.
    """
    names = ("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = [model.text_chances(x) if x and model.languages else None for x in batch.column(text_col).to_pylist()]
            rest = batch.drop_columns([text_col])
            yield pa.record_batch([*rest.columns, pa.array(["und" if x is None else model.languages[int(x.argmax())] for x in found], pa.string()),
                                   pa.array([0.0 if x is None else float(x.max()) for x in found], pa.float64())], names=[*rest.schema.names, *names])

    kept = docs.drop(*names).withColumn(text_col, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))
    return kept.mapInArrow(run, kept.drop(text_col).schema.add("lang_pred", "string").add("score", "double"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network trained on those outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    kept = held_out("doc_id", 3, 1)
    return identified(docs.select("doc_id", "text"), train(docs.where(~kept))).select("doc_id", kept.alias("held_out"), "lang_pred", "score")
