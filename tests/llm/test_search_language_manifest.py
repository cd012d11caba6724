"""Ranked search, language identification and manifests against brute force or held-out accuracy, on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnscope.llm import language, manifest, search

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore trail".split()
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, query int, tree string, leaf int"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", None, "x", 1, "y", 2) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    """Prose, ties and repeated rows, NULL, empty, blank and very long texts, and one without an id."""
    random.seed(5)
    made = [(i, " ".join(random.choices(WORDS, weights=range(1, 21), k=random.randint(1, 40))), ["en", "de", None][i % 3]) for i in range(300)]
    return made + [(400 + i, made[i][1], "en") for i in range(40)] + [made[3], (500, None, "en"), (501, "", "é"), (502, " \n.", None),
                                                                     (503, " ".join(random.choices(WORDS, k=40_000)), "en"), (504, "ÉTÉ 7up@Amber_cedar", "en"), (None, "amber ridge", "de")]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(rows, queries, k):
    docs = [(i, Counter(terms(t))) for i, t, _ in rows if terms(t)]
    n, length, holders = len(docs), sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    out = Counter()
    for item, words in queries.items():
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words if w in c),
                           i is None, i or 0, i))
        out.update((item, place, s[3], -s[0]) for place, s in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1))
    return out


@pytest.mark.parametrize("block", [16 << 20, 60])
def test_search_matches_brute_force(spark, rows, block):
    items = [("a", "Amber, amber ridge"), ("b", "trail trail ocean été 7UP"), ("c", "unheard"), ("d", None), ("e", ""), (None, "Cedar"), ("a", "Amber, amber ridge"), ("a", "jetty")]
    queries = spark.createDataFrame(items, "item_id string, text string")
    asked = {}
    for item, text in dict.fromkeys(items):
        asked.setdefault(item, []).extend(terms(text))
    docs = frame(spark, rows).repartition(5)
    found = search.search(docs, queries, k=7, block_bytes=block)
    assert Counter(map(tuple, found.collect())) == ranked(rows, asked, 7)
    assert search.search(docs.limit(0), queries).count() == 0 and search.search(docs, queries.limit(0)).count() == 0


def test_groups_of_documents_share_the_threshold(spark, rows):
    place = {w: i for i, w in enumerate(WORDS)}
    postings = search.term_counts(frame(spark, rows).coalesce(1), WORDS).cache()
    by = search.ranking(postings, len(WORDS))
    query = {place["amber"]: 2, place["trail"]: 1, place["shore"]: 1}
    scores = [search.best_documents(postings, [query], by, 5, group).orderBy(F.desc("score"), "doc_id").limit(5).collect() for group in (100, 10**7)]
    assert scores[0] == scores[1] and len(scores[0]) == 5


def test_language_is_learned_from_bytes(spark):
    random.seed(3)
    sounds = {"aa": "ka ki ku ro mi ta".split(), "bb": "sch ein ung lich über tz".split(), "cc": "шо ка ми рус ве".split()}  # made-up languages

    def text(lang, words):
        return " ".join("".join(random.choices(sounds[lang], k=random.randint(1, 4))) for _ in range(words))

    docs = [(i, text(lang, random.choice([3, 30, 300])), lang) for i in range(450) for lang in [random.choice(list(sounds))]]
    model = language.train(frame(spark, docs))
    tried = [(i, text(lang, 12), lang) for i in range(200) for lang in [random.choice(list(sounds))]]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 -- !", "aa"), (903, text("cc", 60_000), "cc"), (None, text("bb", 9), "bb")]
    found = language.identified(frame(spark, tried + odd), model)
    assert "text" not in found.columns and found.where("score is null or score < 0 or score > 1").count() == 0
    named = {r.doc_id: r.lang_pred for r in found.collect()}
    assert sum(named[i] == lang for i, _, lang in tried) >= 195
    assert [named[i] for i in (900, 901, 902, 903, None)] == ["und"] * 3 + ["cc", "bb"]
    untaught = language.train(frame(spark, docs).where("lang is null"))
    assert {r.lang_pred for r in language.identified(frame(spark, odd), untaught).collect()} == {"und"}
    assert language.identified(frame(spark, []), model).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree, i):
    out = []
    for nodes in tree[:-1]:
        first = i // 8 * 8
        out.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        i //= 8
    return out


@pytest.mark.parametrize("own_levels, copies", [(3, 5), (1, 3)])
def test_manifest_matches_a_tree_built_at_once(spark, rows, monkeypatch, own_levels, copies):
    """With blocks of 8 leaves the exchange takes several rounds and meets incomplete subtrees."""
    monkeypatch.setattr(manifest, "LEVELS", own_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** own_levels)
    docs = [(None if i is None else i + 1000 * c, t, lang) for c in range(copies) for i, t, lang in rows]
    df = frame(spark, docs).repartition(4)
    found = manifest.manifest(df, manifest.row_hash("doc_id", "lang", "text"), others={"size": F.length("text")})
    groups = {}
    for row in docs:
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])])
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in names]
    top = levels([t[-1][0] for t in trees])
    expected = Counter()
    for k, g in enumerate(names):
        for i, (_, _, leaf, row) in enumerate(sorted(groups[g], key=lambda x: x[:3])):
            expected[row[0], g, leaf, trees[k][-1][0], top[-1][0], tuple(beside(trees[k], i) + beside(top, k)), None if row[1] is None else len(row[1])] += 1
    assert Counter((r.doc_id, r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r["size"]) for r in found.collect()) == expected
    assert found.where(manifest.folded("leaf", "proof") != F.col("root")).count() == 0
    assert found.where(manifest.folded(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0
    assert manifest.manifest(df.limit(0), manifest.row_hash("text")).count() == 0
