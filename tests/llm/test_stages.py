"""The pipeline's stages keep what they should, with made-up documents; and the whole chain on the smallest tables."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from learnscope.llm import mixing, secrets, simhash, toxicity
from learnscope.session import checkpoint_dir
from learnscope.sources.files import list_files

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore trail".split()


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "s", "x", True) for i, t in rows], "doc_id bigint, text string, source string, rows string, stays boolean")


def test_one_document_of_each_group_stays(spark):
    random.seed(5)
    texts = [" ".join(random.choices(WORDS, k=60)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[i % 3]) for i in range(50)] + [(7, texts[7]), (None, texts[1]), (None, "no id"), (200, None), (201, "")]
    docs = frame(spark, rows)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.select("doc_id", "text").collect())) == Counter([*enumerate(texts), (None, texts[1]), (None, "no id"), (200, None)])


def test_only_toxic_documents_go(spark):
    random.seed(6)
    rows = [(i, " ".join(random.choices(WORDS, k=20) + ["vilescum"] * (i % 4 == 0))) for i in range(600)]  # a made-up insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 600, 2)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(frame(spark, rows + [(None, None)]), labels).collect()}
    assert kept == {i for i, _ in rows if i % 4} | {None}


def test_copies_follow_the_mix(spark):
    random.seed(7)
    rows = [(i, " ".join(["w"] * random.choice([0, 1, 9, 70])), random.choice("aaaab")) for i in range(400)] + [(None, "w w", "b"), (900, None, None), (901, "w " * 30_000, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, copies int")
    drawn = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    assert drawn.keys() == {r[0] for r in rows} and max(drawn.values()) <= 3
    found = mixing.mixed_copies(docs)
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect()) == Counter({i: n for i, n in drawn.items() if n})


def test_random_strings_are_told_from_identifiers(spark):
    """Known strings are made up; samples of another code base's identifiers prevent false alarms on them."""
    random.seed(9)
    parts = "get set user page count index value order total price account session update remove filter stream handler request quick jump zebra fox keyword wizard".split()
    names = [random.choice(["", "_"]).join(random.choice([str.title, str.upper, str.lower])(w) for w in random.choices(parts, k=5)) + str(random.randint(0, 999)) for _ in range(900)]
    keys = ["".join(random.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=32)) for _ in range(204)]
    docs = frame(spark, [(i, " ".join(random.choices(WORDS, k=30)) + " " + s) for i, s in enumerate(names[:600] + keys[:4])])
    further = spark.createDataFrame([(s, False) for s in names[600:]] + [(s, True) for s in keys[4:]], "value string, is_secret boolean")
    found = {r.doc_id: "random:" in r.spans for r in secrets.secrets(docs, further=further).collect()}
    assert sum(found[i] for i in range(600)) <= 6 and sum(found[i] for i in range(600, 604)) == 4


def test_pipeline_leaves_only_its_result_and_the_token_files(spark):
    def folders():
        return {name for name, _, _ in list_files(spark, checkpoint_dir(spark))}

    before = folders()
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert 100 < found.count() and found.where("n_tokens is null or start is null").count() == 0
    assert sorted(name.rsplit("-", 1)[0] for name in folders() - before) == ["token-files", "token-files"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.fixture(scope="module", autouse=True)
def folder_exists(spark):
    frame(spark, []).write.mode("ignore").parquet(f"{checkpoint_dir(spark)}/present")
