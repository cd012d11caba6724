"""The corpus operators against brute force on small made-up texts, odd rows included."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnscope.llm import archives, decontaminate, html_text, language_model, mixing, quality, secrets, simhash, token_files, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, words int, size string, `_copy` int"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore trail".split()


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Rows of id and text: made-up prose, copies with a changed word, NULL, empty, blank, very long, non-ASCII and a repeated row."""
    random.seed(5)
    rows = [(i, " ".join(random.choices(WORDS, k=60)) + ".\n" + " ".join(random.choices(WORDS, k=5))) for i in range(40)]
    rows += [(100 + i, rows[i][1].replace("amber", "opal", 1)) for i in range(10)]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, " ".join(random.choices(WORDS, k=30_000))), (204, "ÉTÉ Straße x 😀, naïve"), (None, "no id here"), (5, rows[5][1])]
    return rows


def frame(spark, rows):
    """With the other columns of a document and some whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 4}" if (i or 1) % 5 else None, None, "x", 1, "y", 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, [])


def test_near_duplicates_match_all_pairs(docs, texts, none):
    found = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = []
    for i, text in texts:
        words = word_list((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    expected = Counter((i, f"{p:016x}", min((k for k, q in prints if q in group[p] and k is not None), default=None)) for i, p in prints)
    assert found == expected
    assert simhash.near_duplicates(none).count() == 0


def test_links_in_a_large_bucket_cut_into_chunks(spark):
    random.seed(3)
    base = random.getrandbits(62)
    values = sorted({base ^ sum(1 << b for b in random.sample(range(60), random.randint(0, 2))) for _ in range(400)} | {random.getrandbits(62) for _ in range(50)})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in simhash.links(df, block=50).collect():
        assert (r.a ^ r.b).bit_count() <= 64
        parent[max(find(r.a), find(r.b))] = min(find(r.a), find(r.b))
    for a in values:
        assert all(find(a) == find(b) for b in values if (a ^ b).bit_count() <= 3)


def test_toxicity_learns_words_and_pairs(spark, docs, none):
    random.seed(1)
    rows, labels = [], []
    for i in range(900):
        words, kind = random.choices(WORDS, k=20), i % 4
        words += [[], ["dreadful"], ["islanders"], ["dreadful", "islanders"]][kind]  # made-up terms that are harmless alone
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind == 3)))
    df, marks = frame(spark, rows), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity(df, marks).collect()}
    held = [(found[i].score >= 0.5) == bool(y) for i, y in labels if found[i].held_out]
    assert np.mean(held) >= 0.9 and len(held) == sum(zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in labels)
    scores = toxicity.toxicity(docs, marks)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.toxicity(none, marks).count() == 0
    assert toxicity.without_toxic(docs, marks.limit(0)).columns == docs.columns


def test_toxicity_learns_a_pair_that_is_rare_among_its_terms_texts():
    draw = np.random.default_rng(1)
    labels = (draw.random(20_000) < 0.0977).astype(float)
    labels[:50] = 1  # the texts with both terms
    rows = [np.concatenate([draw.choice(300, 20, False) + 10, [1] * (i < 1000), [2] * (i < 50 or 1000 <= i < 1950)]).astype(int) for i in range(20_000)]
    model = toxicity.fit(rows, labels)
    margins = model.margins(np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate(rows), len(rows))
    assert margins[:50].min() > 0 > margins[50:].max()


def arc_file(version, records):
    about, line = {1: ("1 0 x\nURL IP-address Archive-date Content-type Archive-length\n", "{} 192.0.2.7 20010203040506 text/html {}\n"),
                   2: ("2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
                       "{} 192.0.2.7 20010203040506 text/html 200 - - 0 f.arc {}\n")}[version]
    parts = [f"filedesc://f.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n{about}\n".encode()]
    for url, body in records:
        parts += [line.format(url, len(body)).encode(), body, b"\n"]
    return b"".join(parts)


def test_archives_keep_every_byte(spark):
    payloads = [b"<p>one</p>\r\n\r\nWARC/1.1\r\n", b"", b"\xff\x00\xfe raw", b"<p>one</p>\r\n\r\nWARC/1.1\r\n", b""]
    records = [(f"http://example.org/a b/{i}", b"HTTP/1.1 200 OK\r\nX-Source-Key: %d\r\n\r\n" % (9 - i) + p) for i, p in enumerate(payloads)]
    files = [arc_file(1, records[:2]), arc_file(2, records[2:]), arc_file(1, []), arc_file(1, [("dns:example.org", b"192.0.2.7")])]
    df = spark.createDataFrame([(f"f{i}", f) for i, f in enumerate(files)], "path string, content binary")
    folder = archives.new_folder(spark, "test-warc")
    archives.write_warc(archives.parse_archives(df), folder)
    found = {r.source_key: r for r in archives.read_warc(spark, folder).collect()}
    assert len(found) == 6 and found[None].record_type == "resource" and bytes(found[None].payload) == b"192.0.2.7"
    first = {p: min(9 - i for i, q in enumerate(payloads) if q == p) for p in payloads}
    for i, p in enumerate(payloads):
        r, original = found[9 - i], first[p] == 9 - i
        assert (r.url, r.payload_bytes, r.payload_digest) == (records[i][0], len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (r.record_type, r.refers_to_key) == (("response", None) if original else ("revisit", first[p]))
        assert r.payload is None if not original else bytes(r.payload) == p
        assert original or r.refers_to_id == found[first[p]].record_id
    with pytest.raises(ValueError):
        list(archives.arc_records(files[0][:-10]))


def test_quality_counts_and_proven_cutoffs(spark, docs, texts, none):
    counted = {(r.doc_id, r.n_words): r for r in quality.with_counts(docs.select("doc_id", "text")).collect()}
    for i, text in texts[:53] + texts[54:]:
        words = word_list(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        r = counted[i, len(words)]
        assert (r.word_chars, r.n_repeat_words) == (sum(map(len, words)), len(twice))
    assert quality.repeated_words(np.array([1, 2, 3, 1, 2, 3])) == 6 and quality.repeated_words(np.array([1, 1, 1, 1])) == 4
    assert math.isclose(quality.at_most(1, 10, 0.1), 0.9 ** 10 + 10 * 0.1 * 0.9 ** 9)
    good, bad = np.zeros(201, int), np.zeros(201, int)
    good[0], good[150], bad[100], bad[180] = 5000, 5, 50, 50
    assert quality.safe_cutoff(good, bad, 0.01, 0.01) in range(0, 100)
    assert quality.safe_cutoff(good // 1000, bad, 0.01, 0.01) is None  # too few labels to prove anything
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    found = quality.quality_rules(docs, labels)
    assert found.count() == len(texts) and found.where("base_failed and kept").count() == 0
    assert quality.quality_rules(none, labels).count() == 0


def test_decontamination_matches_brute_force(spark, docs, texts, none):
    items = [("a", " ".join(texts[3][1].split()[4:30]).upper()), ("b", "islet"), ("c", "Delta, ember"), ("d", None), ("e", "--"), ("f", texts[7][1]), ("f", texts[7][1])]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, words int")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[s:s + 10])].add(i)
    expected = Counter()
    for i, t in texts:
        w, hit, names = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for s in range(len(w) - size + 1):
                if tuple(w[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    names |= windows[tuple(w[s:s + size])]
        expected[i, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)] += 1
    assert Counter(map(tuple, decontaminate.contamination(docs, benchmark).collect())) == expected
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    clean = decontaminate.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in expected.items() if not k[-1])


def test_mix_meets_its_targets(spark, none):
    random.seed(2)
    rows = [(i, " ".join(["w"] * random.choice([0, 1, 5, 40, 90])), random.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(df).withColumn("source", F.col("doc_id")).collect()
    by, source = defaultdict(list), {i: s for i, _, s in rows}
    for r in found:
        by[source[r.doc_id]].append(r)
    total = sum(r.size for r in found)
    assert len(found) == 3000 and math.isclose(sum(rs[0].target for rs in by.values()), total)
    for rs in by.values():
        size = sum(r.size for r in rs)
        assert rs[0].source_size == size and rs[0].target <= 3 * size + 1e-6
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 90 and all(r.taken <= 3 * r.size for r in rs)
    assert sorted(map(tuple, mixing.mix(df.repartition(7)).collect())) == sorted(map(tuple, mixing.mix(df).collect()))
    assert mixing.mix(none).count() == 0 and mixing.mixed_copies(none).columns == none.columns


def test_token_files_round_trip(spark, docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKEN_FILE)
    tokenizer, folder = Tokenizer.from_file(path), token_files.new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, path, 2, block_ids=500)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = defaultdict(list)
    for i, t in texts:
        expected[i].append(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
    start = 0
    for r in found:
        assert r.ids in expected[r.doc_id] and (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += len(r.ids)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert token_files.token_files(none).count() == 0


def test_words_encode_as_whole_texts_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKEN_FILE), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    texts = ["It's don't we'LL ''s", "a...b, (c) x### 12ab ΣΑΣ İx é \x1c y z q", "日本語 <|endoftext|> ½ Ⅷ ﬁ", None, "the, the. the,."]
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


class Recorder:
    """A tokenizer that keeps the texts it was given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_of_the_last_texts_are_not_encoded_again():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKEN_FILE), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read(), remember=2)
    whole = encoder.whole
    encoder.whole, encoder.plain = Recorder(whole), Recorder(encoder.plain)
    for text, new in (("one two, 3x", {"one two", ",", "3x"}), ("3x one four two, one", {"four"}), (None, set()), ("five", {"five"})):
        encoder.whole.texts, encoder.plain.texts = [], []
        ids, bounds = encoder.encode(pa.array([None, text], pa.string()))
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids and bounds.tolist() == [0, 0, len(ids)]
        assert {*encoder.whole.texts, *encoder.plain.texts} == new


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21, 34]), 5)
    assert lengths.max() == 5 and sum(2.0 ** -x for x in lengths) == 1
    assert token_files.code_lengths(np.array([7])).tolist() == [1]


def test_language_model_is_a_distribution(spark, docs, none):
    seen = [["a b a b c"], ["a b c c"], ["b a"], [None], [""]]
    model = language_model.train(spark.createDataFrame(seen, "text string"))
    words = ["a", "b", "c", None, "new"]
    keys = np.where([w is None for w in words], language_model.END, language_model.word_keys(np.array([w or "" for w in words], object)))
    for context in [*keys[:3], language_model.START]:
        chance, uses = language_model.log_chances(model, keys, np.full(len(keys), context, np.uint64))
        assert math.isclose((10 ** chance).sum(), 1, rel_tol=1e-6)
        assert uses.tolist() == [4, 4, 3, 5, 0]
    found = language_model.scored(docs, model)
    assert found.count() == docs.count() and found.where("isnan(score) or score > 0 or base_score > 0").count() == 0
    empty = language_model.train(none)
    assert language_model.scored(none, empty).count() == 0 and language_model.scored(docs, empty).where("score > 0").count() == 0


def kneser_ney(texts, order):
    """log10 probability of a text by the textbook recursion over dictionaries."""
    def runs(text):
        words = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        return [tuple(words[i:i + order]) for i in range(len(words) - order + 1)]

    levels = {order: Counter(run for text in texts for run in runs(text))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(run[1:] for run in levels[n + 1])
    takes = {n: language_model.discounts([sum(c == k for c in level.values()) for k in (1, 2, 3, 4)]) for n, level in levels.items()}
    follow = defaultdict(list)
    for level in levels.values():
        for run, count in level.items():
            follow[len(run), run[:-1]].append(count)

    def chance(run):
        if not run:
            return 1 / (len(levels[1]) + 1)
        counts, take, count = follow[len(run), run[:-1]], takes[len(run)], levels[len(run)][run]
        if not counts:
            return chance(run[1:])
        return (count - take[min(count, 3)] + sum(take[min(c, 3)] for c in counts) * chance(run[1:])) / sum(counts)

    return lambda text: sum(math.log10(chance(run)) for run in runs(text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_the_textbook(spark, order):
    random.seed(order)
    seen = [" ".join(random.choices(WORDS, range(20, 0, -1), k=random.randrange(40))) for _ in range(150)] + ["amber basin " * 400]
    asked = seen[:20] + ["", "unseen amber", "amber basin cedar unseen delta ember"]
    model = language_model.train(spark.createDataFrame([[t] for t in seen], "text string").repartition(3), order=order, shard_bytes=4000)
    found = language_model.scored(spark.createDataFrame(list(enumerate(asked)), "id int, text string"), model)
    expected = kneser_ney(seen, order)
    assert {r.id: r.score for r in found.collect()} == pytest.approx({i: expected(t) for i, t in enumerate(asked)})


def test_language_model_uses_more_than_one_word_of_context(spark):
    rows = [[f"{a} then {b}"] for a, b in (("amber", "basin"), ("cedar", "delta")) for _ in range(50)]
    model = language_model.train(spark.createDataFrame(rows, "text string"))
    right, wrong = (r.score for r in language_model.scored(spark.createDataFrame([["amber then basin"], ["amber then delta"]], "text string").coalesce(1), model).collect())
    assert right > wrong + 1


def test_secrets_are_placed_in_code_points(spark, docs, none):
    # Made-up credentials.
    key, digest, odd = "AKIA" + "ABCD1234EFGH", "0123456789abcdef" * 2, "Zq7Xv9KpW3rT8mYb2LcN5dHs"
    text = f"😀 é token: \"abcd-1234\" Secret=short {key} x{digest} passwd=secret: {odd}"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "dreadfullylongordinaryword")], "doc_id bigint, text string")
    samples = spark.createDataFrame([(odd[::-1], True), *((f"{a}_{b}", False) for a in WORDS for b in WORDS)], "value string, is_secret boolean")
    found = {r.doc_id: r for r in secrets.scan(df, secrets.train(samples)).collect()}
    assert [(s.kind, text[s.start:s.stop]) for s in found[1].base_spans] == [("assign", 'token: "abcd-1234'), ("access", key), ("hex", digest)]
    assert [text[s.start:s.stop] for s in found[1].random_spans] == [odd]
    assert all(not found[i].base_spans and not found[i].random_spans for i in (2, 3, 4))
    assert secrets.secrets(docs).count() == docs.count() and secrets.secrets(none).count() == 0


def test_page_text_without_an_article_element(spark):
    # Made-up pages; training pages name their article, the tested one does not.
    page = "<nav><ul><li><a href=x>Home</a></ul></nav><{0}><h1>Title {1}</h1><p>{2}<p>{2}</{0}><aside>Ad</aside><footer>About us</footer>"
    body = "Some &amp; longer\n text of <b>the</b> article, " * 4
    pages = spark.createDataFrame([(i, page.format("article", i, body), "u") for i in range(30)] + [(98, None, "u"), (99, "", "u")], "page_id bigint, html string, text string")
    model = html_text.train(pages)
    line = " ".join((body.replace("&amp;", "&").replace("<b>", "").replace("</b>", "")).split())
    assert html_text.main_text(page.format("div", 7, body), model) == f"Title 7\n{line}\n{line}"
    assert html_text.main_text("<article><p>x<form>Name</form><div class='comments'><p>First!</p></div><script>1<2</script><p>y &lt; z", model) == "x\ny < z"
    found = {r.page_id: r.text for r in html_text.extract(pages, model).collect()}
    assert found[98] == found[99] == "" and found[3] == f"Title 3\n{line}\n{line}"
    assert html_text.extract(pages.limit(0), html_text.train(pages.limit(0))).count() == 0
