"""Quality rules whose cut-offs are proven not to reject many good documents.

Each rule rejects a document when one of its shares lies above a cut-off. A cut-off is
used only if labelled documents show, by an exact binomial test, that the rule rejects at
most a given share of the good documents of a stratum, such as a language. Rules and
strata are tested at a level divided by their number, and the cut-offs of one rule in
order from the mildest, stopping at the first that fails, so that all hold together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.llm.text import coded_words, slices
from learnscope.sources.shared import store

BLANKS = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
# Rule name -> (count, what it is a share of).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
STEPS = 200


def repeated_words(codes: np.ndarray, width: int = 3) -> int:
    """How many of a text's words lie in a window of `width` words that occurs twice or more."""
    if len(codes) <= width:
        return 0
    keys = np.zeros(len(codes) - width + 1, np.int64)
    for i in range(width):
        keys = np.unique(keys * (int(codes.max()) + 1) + codes[i:len(keys) + i], return_inverse=True)[1]
    twice = np.bincount(keys)[keys] > 1
    hit = np.zeros(len(codes), bool)
    for i in range(width):
        hit[i:len(keys) + i] |= twice
    return int(hit.sum())


def _line_counts(text: str) -> tuple[int, int]:
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without the text, plus COUNTS of the whole text; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = [x or "" for x in batch.column(text_col).to_pylist()]
            codes, words, bounds = coded_words(pa.array(texts, pa.string()))
            lengths = np.concatenate([[0], np.cumsum(pc.utf8_length(pa.array(words, pa.string())).to_numpy()[codes], dtype=np.int64)])
            lines = np.array([_line_counts(x) for x in texts]).reshape(-1, 2)
            raw = [x.encode() for x in texts]
            found = {
                "n_words": np.diff(bounds), "word_chars": np.diff(lengths[bounds]),
                "n_symbols": [len(x) - len(x.translate(None, SYMBOLS)) for x in raw],
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": [repeated_words(codes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
                "n_lines": lines[:, 0], "n_capitals": [len(x.translate(None, NOT_CAPITALS)) for x in raw],
            }
            kept = batch.drop_columns([text_col])
            yield pa.record_batch([*kept.columns, *(pa.array(found[c], pa.int64()) for c in COUNTS)], names=[*kept.schema.names, *COUNTS])

    docs = docs.drop(*COUNTS)
    schema = docs.drop(text_col).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.mapInArrow(run, schema)


def at_most(hits: int, n: int, share: float) -> float:
    """Probability of `hits` or fewer among n when each has probability `share`."""
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(share) + (n - i) * log1p(-share))
                        for i in range(hits + 1)))


def safe_cutoff(good: np.ndarray, bad: np.ndarray, share: float, level: float) -> int | None:
    """Best of the proven cut-offs; good and bad count the labelled documents at each step.

    Step c rejects what lies above c. Of the steps proven to reject at most `share` of the
    good documents, the one that rejects most bad ones per good one lost is taken.
    """
    best, chosen = 0, None
    for cut in range(len(good) - 2, -1, -1):
        lost = int(good[cut + 1:].sum())
        if at_most(lost, int(good.sum()), share) > level:
            break
        gain = int(bad[cut + 1:].sum()) - 2 * lost
        if gain > best:
            best, chosen = gain, cut
    return chosen


def _steps() -> dict[str, F.Column]:
    """Each rule's share in whole steps; a text without words is at 0."""
    return {rule: F.least(F.lit(STEPS), F.coalesce(F.floor(F.try_divide(F.col(n) * STEPS, F.col(of))), F.lit(0))).cast("int")
            for rule, (n, of) in RULES.items()}


def thresholds(counted: DataFrame, labels: DataFrame, stratum: str, most_lost: float = 0.04, level: float = 0.05,
               id_col: str = "doc_id", label_col: str = "quality") -> list[tuple[str | None, str, int]]:
    """(stratum, rule, highest step kept) for each cut-off that holds.

    Together the rules reject over `most_lost` of the good documents of any stratum with a
    probability of at most `level`. All labelled documents are counted, by step.
    """
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("_good"))
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), s.alias("step")) for r, s in _steps().items()]))
    rows = (counted.join(marks, id_col).select(F.col(stratum).alias("stratum"), "_good", pairs.alias("x"))
            .groupBy("stratum", "x.rule", "x.step").agg(F.count_if(F.col("_good") > 0).alias("good"), F.count_if(F.col("_good") <= 0).alias("bad"))
            .collect())  # at most STEPS + 1 rows for each rule and stratum
    tables: dict[tuple, np.ndarray] = {}
    for r in rows:
        tables.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))[:, r.step] = r.good, r.bad
    found = {key: safe_cutoff(*table, most_lost / len(RULES), level / len(tables)) for key, table in tables.items()}
    return [(*key, cut) for key, cut in found.items() if cut is not None]


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document the counts, base_failed for texts too short or mostly repeats, and kept.

    Strata without enough labels to prove a cut-off keep all that passes the base rule; a
    NULL stratum is one of its own. Repeated rows repeat.
    """
    counted = store(with_counts(docs.select("doc_id", "text", stratum)), "text-counts")
    cuts = thresholds(counted, labels, stratum)
    steps = _steps()
    rejected = F.lit(False)
    for value, rule, cut in cuts:
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & (steps[rule] > cut))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cut-offs proven per language."""
    found = quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
