"""Secrets in texts: known formats, and strings that look random to character Markov models.

One model gives the chance of each character after the one before it in random strings,
the other in ordinary words and identifiers. A long string is reported when the first
explains it far better than the second. Both are trained from labelled strings.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.sources.shared import store

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Known formats in the order of their kinds, with the least length of what ASSIGN assigns.
FORMATS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_ASSIGNED = 8
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"
# Each letter and digit is a class of the models; all other characters share class 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
CLASSES = len(ALPHABET) + 1
SPANS = "array<struct<start:int,rank:int,stop:int,kind:string,value:string>>"


def spans(text: Column, found: Column, pattern: str, kind: str, rank: int) -> Column:
    """Places of the matches `found` of a pattern, in code points: the text between them, as split() gives it, tells where each begins."""
    def add(done: Column, x: Column) -> Column:
        start = F.coalesce(F.element_at(done, -1).stop, F.lit(0)) + F.char_length(x["gap"])
        return F.array_append(done, F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(x["value"])).alias("stop"),
                                             F.lit(kind).alias("kind"), x["value"].alias("value")))

    none = F.array().cast(SPANS)
    pairs = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    first = F.get(pairs, F.lit(0))
    start = F.char_length(first["gap"])
    begun = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(first["value"])).alias("stop"),
                             F.lit(kind).alias("kind"), first["value"].alias("value"))).cast(SPANS)
    return F.when(F.size(found) > 0, F.aggregate(F.slice(pairs, F.lit(2), F.size(found)), begun, lambda a, x: add(a, x).cast(SPANS))).otherwise(none)


def class_pairs(value: Column) -> Column:
    """A number for each two neighbouring characters of a string."""
    classes = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.zip_with(F.slice(classes, F.lit(1), F.greatest(F.size(classes) - 1, F.lit(0))), F.slice(classes, F.lit(2), F.size(classes)),
                      lambda a, b: a * CLASSES + b)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of character classes.

    `samples` has the columns value and is_secret. Rows with a NULL in either teach nothing,
    and each distinct string counts once. Random strings come in many alphabets, so half of
    their model's weight is even over all classes.
    """
    pairs = samples.where("value is not null and is_secret is not null").distinct().select("is_secret", F.explode(class_pairs(F.col("value"))).alias("pair"))
    counts = {True: [0] * CLASSES ** 2, False: [0] * CLASSES ** 2}
    for row in pairs.groupBy("is_secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect():  # at most 2 * CLASSES ** 2 rows
        counts[row.is_secret][row.pair] = row.n

    def chances(n: list[int]) -> list[float]:
        """Chance of each class after each other; what followed it rarely leans on how common the class is."""
        common = [(sum(n[b::CLASSES]) + 0.5) / (sum(n) + 0.5 * CLASSES) for b in range(CLASSES)]
        after = [sum(n[a:a + CLASSES]) for a in range(0, CLASSES ** 2, CLASSES)]
        return [(n[i] + 5 * common[i % CLASSES]) / (after[i // CLASSES] + 5) for i in range(CLASSES ** 2)]

    return [log(r / 2 + 0.5 / CLASSES) - log(o) for r, o in zip(chances(counts[True]), chances(counts[False]))]


def _ratio(value: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in model)), ",").cast("array<double>")
    return F.aggregate(class_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def known_formats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with base_spans: the secrets of known formats in each text, by place; none for NULL."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in FORMATS.items()])
    placed = [spans(text, F.col(f"_{k}"), p, k, i) for i, (k, p) in enumerate(FORMATS.items())]
    placed[0] = F.filter(placed[0], lambda x: F.length(F.regexp_extract(x.value, ASSIGN, 1)) >= LEAST_ASSIGNED)
    return found.withColumn("base_spans", F.array_sort(F.concat(*placed))).drop(*[f"_{k}" for k in FORMATS])


def labelled_strings(found: DataFrame, most_texts: int = 5000, text_col: str = "text") -> DataFrame:
    """Training strings from texts: values in known formats, and the words of those without any among `most_texts` different texts.

    Words long enough to be reported as random strings don't teach what is ordinary, or unknown secrets would vouch for themselves.
    """
    value = F.explode(F.transform("base_spans", lambda x: F.when(x.kind == "assign", F.regexp_extract(x.value, ASSIGN, 1)).otherwise(x.value)))
    texts = found.where(F.col(text_col).isNotNull()).withColumn("place", F.xxhash64(text_col))
    last = texts.select("place").distinct().orderBy("place").limit(most_texts).agg(F.max("place")).first()[0]  # sorts hashes, not texts
    clean = texts.where((F.col("place") <= F.lit(last)) & (F.size("base_spans") == 0)).select("place", text_col).dropDuplicates(["place"])
    words = F.explode(F.filter(F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0)), lambda w: ~w.rlike(RANDOM)))
    return found.where(F.size("base_spans") > 0).select(value.alias("value"), F.lit(True).alias("is_secret")).unionByName(
        clean.select(words.alias("value"), F.lit(False).alias("is_secret")))


def scan(docs: DataFrame, model: list[float], least: float = 15.0, text_col: str = "text") -> DataFrame:
    """`docs` with base_spans and random_spans, the further strings whose log-likelihood ratio is `least` or more."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = known_formats(docs, text_col).withColumn("_random", F.regexp_extract_all(text, F.lit(RANDOM), F.lit(0)))
    apart = F.filter(spans(text, F.col("_random"), RANDOM, "random", len(FORMATS)), lambda x: (
        ~F.exists("base_spans", lambda b: (b.start < x.stop) & (x.start < b.stop)) & (_ratio(x.value, model) >= least)))
    return found.withColumn("random_spans", apart).drop("_random")


def _listed(places: Column) -> Column:
    return F.array_join(F.transform(places, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", further: DataFrame | None = None) -> DataFrame:
    """Per document the number of secrets of each known format, a digest of their places, and the places of all secrets.

    Both models are trained on the documents' own strings and on `further` ones (value,
    is_secret), such as identifiers of a code base whose words the documents don't use.
    Every input row gives one row; NULL and empty texts hold no secret, and other columns
    are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    samples = labelled_strings(known_formats(docs))
    samples = store(samples if further is None else samples.unionByName(further.select("value", "is_secret")), "labelled-strings")
    found = scan(docs, train(samples))
    kinds = F.transform("base_spans", lambda x: x.kind)
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in FORMATS]
    counts = [n.cast("bigint").alias(f"n_{k}") for n, k in zip(counts, FORMATS)]
    return found.select(F.col("doc_id").alias(id_col), *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets(spark.read.parquet(f"{folder}/documents.parquet"))
