"""Approximate summaries against exact answers, and learned models against their quality laws."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from learnscope.plans import jobs, models
from learnscope.sources.tables import load_sources
from tests.helpers import data_dir, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_distinct_students_per_activity_within_bounds(spark, folder):
    src = load_sources(spark, folder)
    rows = (src.messages.select("activity_id", "student_id").unionByName(src.video.select("activity_id", "student_id"))
            .unionByName(src.assessments.select("activity_id", "student_id")).where(F.col("activity_id").isNotNull()))
    exact = {r[0]: r[1] for r in rows.groupBy("activity_id").agg(F.count_distinct("student_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_students_per_activity(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_daily_active_estimate_within_three_percent(spark, folder):
    exact = {r.activity_date: r.active_students for r in jobs.daily_active_students(spark, folder).collect()}
    est = {r.activity_date: r.active_students for r in jobs.approx_daily_active(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.03 * n for d, n in exact.items())


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_progress_quantiles_rank_bound(spark, folder):
    from learnscope.plans.jobs import models
    v = models(spark, folder).video_signals.where(F.col("activity_id").isNotNull()
                                                  & F.col("video_max_progress").isNotNull())
    values = defaultdict(list)
    for r in v.select("activity_id", "video_max_progress").collect():
        values[r[0]].append(r[1])
    for r in jobs.approx_progress_quantiles(spark, folder).collect():
        assert r.pairs == len(values[r.activity_id])
        assert _rank_ok(values[r.activity_id], r.p50, 0.5) and _rank_ok(values[r.activity_id], r.p90, 0.9)


def test_heavy_hitters_bounds(spark, folder):
    video = load_sources(spark, folder).video.where(F.col("student_id").isNotNull())
    counts = Counter({r[0]: r[1] for r in video.groupBy("student_id").count().collect()})
    total = sum(counts.values())
    got = {r.student_id: r.rows_estimate for r in jobs.heavy_hitter_students(spark, folder).collect()}
    for s, n in counts.items():
        if n >= 0.005 * total:
            assert s in got
    for s, e in got.items():
        assert counts[s] >= 0.0025 * total
        assert abs(e - counts[s]) <= 0.0025 * total


def test_stratified_sample_laws(spark, folder):
    video = load_sources(spark, folder).video
    sizes = {r[0]: r[1] for r in video.groupBy("activity_id").count().collect()}
    sample = jobs.stratified_event_sample(spark, folder)
    got = {r[0]: r[1] for r in sample.groupBy("activity_id").count().collect()}
    assert got == {k: min(50, n) for k, n in sizes.items()}
    cols = video.columns
    assert sample.select(*cols).exceptAll(video).count() == 0
    again = jobs.stratified_event_sample(spark, folder)
    assert spark_rows(again) == spark_rows(sample)


def test_households_match_union_find(spark, folder):
    students = load_sources(spark, folder).students.where(F.col("student_id").isNotNull()).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for r in students:
        find(r.student_id)
        if r.parent_phone is not None:
            if r.parent_phone in by_phone:
                a, b = find(r.student_id), find(by_phone[r.parent_phone])
                parent[max(a, b)] = min(a, b)
            else:
                by_phone[r.parent_phone] = r.student_id
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.student_id: (r.household_id, r.household_size) for r in jobs.household_components(spark, folder).collect()}
    assert got == expected


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_completion_propensity_quality(spark, folder):
    out = jobs.completion_propensity(spark, folder).collect()
    assert all(r.student_id[-1] in "05" for r in out)
    assert all(0.0 <= r.probability <= 1.0 for r in out)
    assert _auc([(r.probability, r.label) for r in out]) >= 0.55


def test_clusters_recommendations_and_risk_shapes(spark, folder):
    clusters = jobs.student_clusters(spark, folder, k=4)
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    recs = jobs.activity_recommendation(spark, folder, k=3)
    from learnscope.plans.jobs import models
    seen = models(spark, folder).engagement.select("student_id", "activity_id")
    assert recs.join(seen, ["student_id", "activity_id"]).count() == 0
    assert recs.groupBy("student_id").count().where(F.col("count") > 3).count() == 0


def test_assessment_completion_latency_rank_bound(spark, folder):
    from learnscope.plans.jobs import models
    from learnscope.functions import seconds_between
    m = models(spark, folder)
    done = (m.assessment_events.where(F.col("event_type") == "completed")
            .groupBy("student_id", "activity_id", "assessment_type").agg(F.min("event_ts").alias("d")))
    rows = (m.windows.join(done, ["student_id", "activity_id"])
            .select("activity_id", "assessment_type", (seconds_between("window_start_ts", "d") / 3600.0).alias("h"))
            .collect())
    values = defaultdict(list)
    for r in rows:
        if r.assessment_type in ("quiz", "project"):
            values[(r.activity_id, r.assessment_type)].append(r.h)
    out = jobs.assessment_completion_latency(spark, folder).collect()
    assert {(r.activity_id, r.assessment_type) for r in out} == set(values)
    for r in out:
        v = values[(r.activity_id, r.assessment_type)]
        assert r.completed_pairs == len(v) and min(v) >= 0
        assert _rank_ok(v, r.median_hours, 0.5) and _rank_ok(v, r.p90_hours, 0.9)


def _counted(df):
    """`df`, and the number of its rows that have been worked out so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema), seen


def test_propensity_examples_are_worked_out_once(spark):
    values = [f"(id * {i + 3}) % 7 AS {name}" for i, name in enumerate(models.PROPENSITY_FEATURES)]
    examples, seen = _counted(spark.range(200).selectExpr("CONCAT('S', id) AS student_id", "'A1' AS activity_id", "CAST(id % 3 = 0 AS INT) AS label", *values))
    assert len(models.completion_propensity(examples).collect()) == 40
    assert seen.value == 200


def _made_up_engagement(spark):
    return spark.range(300).selectExpr(
        "CONCAT('S', id % 60) AS student_id", "CONCAT('A', id % 7) AS activity_id", "1 AS is_reached", "CAST(id % 2 AS INT) AS has_any_inbound",
        "CAST(id % 100 AS DOUBLE) AS video_max_progress", "CAST(id % 3 = 0 AS INT) AS has_video_completed",
        "CAST(id % 5 = 0 AS INT) AS quiz_is_completed", "CAST(id % 11 = 0 AS INT) AS project_is_completed")


def test_clusters_read_engagement_once(spark):
    engagement, seen = _counted(_made_up_engagement(spark))
    roster = spark.range(60).selectExpr("CONCAT('S', id) AS student_id", "7L AS grade")
    assert len(models.student_clusters(engagement, roster).collect()) == 60
    assert seen.value == 300


def test_recommendations_read_engagement_once(spark):
    engagement, seen = _counted(_made_up_engagement(spark))
    assert models.activity_recommendation(engagement, k=1).count() > 0
    assert seen.value == 300


def test_dropout_examples_are_worked_out_once(spark):
    rows, seen = _counted(spark.range(500).selectExpr(
        "CONCAT('S', id % 50) AS student_id", "TIMESTAMP_NTZ '2025-03-01 09:00:00' + MAKE_DT_INTERVAL(CAST(id % (20 + id % 50) AS INT)) AS ts",
        "'video' AS source"))
    roster = spark.range(50).selectExpr("CONCAT('S', id) AS student_id", "7L AS grade")
    assert models.dropout_risk(rows, roster, datetime(2025, 4, 20)).count() > 0
    assert seen.value <= 3 * 500  # the examples' history, who was active since, and the history to be scored


def test_source_profile_by_hand(spark):
    from learnscope.plans.quality import source_profile
    tables = {"t": spark.createDataFrame([("é", 1.0), ("abc", None), ("abc", 1.0), (None, None)], "s string, x double"),
              "empty": spark.createDataFrame([], "s string")}
    assert {tuple(r) for r in source_profile(tables).collect()} == {
        ("t", "s", 4, 1, 2, 1, 3), ("t", "x", 4, 2, 1, None, None), ("empty", "s", 0, 0, 0, None, None)}
