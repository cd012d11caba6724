"""Erasure, roster versions, exports, quiz difficulty and survival curves on made-up rows."""

import hashlib
import math
import random
from collections import Counter
from datetime import datetime
from uuid import uuid4

import numpy as np
import pytest

from learnscope.plans import build, difficulty, erasure, export, gold, jobs, reports, roster, silver
from learnscope.sources.schemas import SOURCE_SCHEMAS
from learnscope.sources.tables import Sources
from tests.fixture_tables import ASSESSMENTS, MESSAGES, STUDENTS, VIDEO, fixture_sources
from tests.helpers import data_dir


def table(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def rows(df):
    return Counter(map(tuple, df.collect()))


# ---------------------------------------------------------------- tables


def test_erased_students_are_in_no_file(spark):
    src = fixture_sources(spark)
    spelled = [(" s1\t", *r[1:]) for r in MESSAGES[:2]]
    src = Sources(src.students, table(spark, "bq_messages", MESSAGES + spelled + [(None, "A1", None, "inbound", "text", None)]), src.video, src.assessments)
    folder = f"{data_folder(spark)}/erasure"
    for name, df in src.as_dict().items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    stored = Sources(*(spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet") for name in src.as_dict()))
    for as_tables in (True, False, False):  # leaves earlier versions
        build.full_build(spark, stored, as_tables)
    found = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_students(spark, ["S1 "]).collect()}
    assert found["bronze_crm_students"] == (4, 3) and found["bronze_bq_messages"] == (9, 3) and found["bronze_bq_video_events"] == (13, 2)
    assert found["gold_cumulative_engagement"] == (3, 2)
    left = Sources(*(table(spark, name, [r for r in own if r[0] != "S1"]) for name, own in zip(SOURCE_SCHEMAS, (STUDENTS, [*MESSAGES, (None, "A1", None, "inbound", "text", None)], VIDEO, ASSESSMENTS))))
    assert rows(spark.table("gold.gold_activity_funnel")) == rows(gold.activity_funnel(gold.engagement_from_sources(left)))
    for layer in ("bronze", "silver", "gold"):
        files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").format("binaryFile").load(f"{spark.conf.get('spark.sql.warehouse.dir')}/{layer}")
        for r in files.select("path").collect():
            held = spark.read.parquet(r.path)
            if "student_id" in held.columns:
                assert held.where("lower(trim(student_id)) rlike '^s1'").count() == 0, r.path
    again = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_students(spark, ["S1"]).collect()}
    assert again == {name: (n, n) for name, (_, n) in found.items()}


def data_folder(spark):
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/made-up-{uuid4().hex}"


# ---------------------------------------------------------------- roster versions

def test_roster_versions(spark):
    def student(name, grade, school="SCH1", phone=None):
        return (name, school, grade, "Town", phone, None)

    exports = [
        [student("S1", 6), student("S2", None), student("S3", 7), student("S3", 7), student("S3", 8), student(None, 5)],
        [student("S1", 7), student("S2", None)],
        [student("S2", None, "sch1"), student("S4", 9)],
        [student("S1", 6), student("S4", 9, phone="+99")],
    ]
    name = f"versions_{uuid4().hex}"
    for k in (1, 2, 3, 4, 4):
        history = roster.take_export(spark, table(spark, "crm_students", exports[k - 1]), k, name)
    found = Counter((r.student_id, r.version, r.from_export, r.to_export, r.grade, r.school_id, r.parent_phone) for r in history.collect())
    assert found == Counter([
        ("S1", 1, 1, 2, 6, "SCH1", None), ("S1", 2, 2, 4, 7, "SCH1", None), ("S1", 3, 4, None, 6, "SCH1", None),
        ("S2", 1, 1, 3, None, "SCH1", None), ("S2", 2, 3, None, None, "sch1", None), ("S3", 1, 1, None, 7, "SCH1", None),
        ("S4", 1, 3, 4, 9, "SCH1", None), ("S4", 2, 4, None, 9, "SCH1", "+99")])


def test_grade_at_the_time(spark):
    history = spark.createDataFrame([("S1", 1, 1, 2, "x", 6, None, None, None), ("S1", 2, 2, None, "x", 7, None, None, None), ("S2", 1, 2, None, "x", 8, None, None, None)], roster.HISTORY)
    dates = [datetime(2025, 3, 1), datetime(2025, 3, 11)]
    found = reports.engagement_by_grade_at_the_time(gold.engagement_from_sources(fixture_sources(spark)), history, dates)
    # S1 is reached for A1 on 1 March in grade 6 and for A2 on 11 March in grade 7; A9 never, so the latest grade counts.
    # S2 is reached before its first version, and S4 has none.
    assert {r.grade: (r.students, r.students_reached, r.students_watched_video, r.students_quiz_completed, r.students_project_submitted) for r in found.collect()} == {
        6: (1, 1, 1, 1, 0), 7: (1, 1, 1, 0, 1), 8: (1, 1, 0, 0, 0), None: (1, 1, 0, 1, 0)}


# ---------------------------------------------------------------- exports and models

def test_research_export(spark):
    engagement = gold.engagement_from_sources(fixture_sources(spark))
    people = table(spark, "crm_students", [("S1", "SCH1", 7, "a", None, None), ("S2", "SCH1", 7, "b", "1", None), ("S4", "SCH1", 7, "b", "1", "male")])
    found = export.research_export(engagement, roster.roster_current(people), "key", min_group=2)
    assert found.columns == ["pseudonym", "activity_id", "school_id", "grade", "gender", *export.OUTCOMES]
    name = {s: hashlib.sha256(f"key{s}".encode()).hexdigest() for s in ("S1", "S2", "S4")}
    assert {(r.pseudonym, r.school_id, r.grade) for r in found.collect()} == {(name["S1"], "SCH1", 7), (name["S2"], "SCH1", 7), (name["S4"], None, None)}
    assert found.count() == engagement.count()


def test_difficulty_equals_a_joint_fit(spark):
    random.seed(2)
    taken = [(f"S{s}", f"A{a}", random.choice([0.0, 3.0, 7.0, 10.0, 12.0]) * (a % 5 > 0), 10.0) for s in range(60) for a in random.sample(range(12), random.choice([1, 3, 12]))]
    odd = [(None, "A1", 5.0, 10.0), ("S1", None, 5.0, 10.0), ("S99", "A1", None, 10.0), ("S99", "A2", 5.0, 0.0)]
    signals = spark.createDataFrame(taken + odd, "student_id string, activity_id string, quiz_score double, quiz_max_score double").repartition(3)
    found = {r.activity_id: (r.scored_pairs, r.expected_ratio) for r in difficulty.activity_difficulty(signals).collect()}
    students, activities = sorted({t[0] for t in taken}), sorted({t[1] for t in taken})
    s, a = (np.array([names.index(t[i]) for t in taken]) for i, names in ((0, students), (1, activities)))
    r, n, m = np.array([min(1, t[2] / 10) for t in taken]), len(students), len(activities)
    columns = np.zeros((len(taken), n + m + 1))  # abilities, difficulties, common level
    columns[np.arange(len(taken)), s], columns[np.arange(len(taken)), n + a], columns[:, -1] = 1, -1, 1
    drawn, x = np.diag([1.0] * (n + m) + [0.0]), np.zeros(n + m + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-columns @ x))
        x -= np.clip(np.linalg.solve(columns.T * (p * (1 - p)) @ columns + drawn, columns.T @ (p - r) + drawn @ x), -1, 1)
    for i, name in enumerate(activities):
        assert found[name] == (int((a == i).sum()), pytest.approx(1 / (1 + math.exp(x[n + i] - x[-1])), rel=1e-3))
    assert found.keys() == set(activities) and difficulty.activity_difficulty(signals.limit(0)).count() == 0


def test_survival_curve(spark):
    """Five made-up students of one lesson: finished on day 0 twice and on day 2, open until day 1, and closed unfinished by the next lesson on day 2."""
    messages = [(s, "A", f"2025-03-0{d} 09:00:00", "outbound", "video_link", None) for s, d in (("S1", 1), ("S2", 2), ("S3", 1), ("S4", 3), ("S5", 1))]
    messages += [messages[0], ("S5", "B", "2025-03-03 10:00:00", "outbound", "quiz_start_prompt", None), (None, "A", "2025-03-01 09:00:00", "outbound", "video_link", None),
                 ("S6", "A", "2025-03-09 09:00:00", "outbound", "video_link", None)]
    video = [("S1", "A", "2025-03-01 09:00:00", "video_completed", 95.0), ("S2", "x", "2025-03-03 08:59:59", "video_completed", 95.0),
             ("S3", "A", "2025-03-03 09:00:00", "video_completed", 95.0), ("S3", "A", "2025-03-04 09:00:00", "video_completed", 99.0), ("S4", "A", "2025-03-06 09:00:00", "video_completed", 99.0)]
    quiz = [("S1", "A", "2025-03-01 10:00:00", "quiz", "completed", None, None)]  # never asked for
    found = reports.completion_survival(table(spark, "bq_messages", messages), table(spark, "bq_video_events", video), table(spark, "bq_assessment_events", quiz), datetime(2025, 3, 4, 12))
    assert sorted(map(tuple, found.collect())) == [("A", "video", 0, 5, 2, 0.6), ("A", "video", 2, 2, 1, 0.3)]


def test_replies_in_a_window_without_an_activity(spark):
    said = [("S1", None, "2025-03-01 09:00:00", "outbound", "video_link", None), ("S1", "A1", "2025-03-01 10:00:00", "inbound", "help", None),
            ("S1", None, "2025-03-01 11:00:00", "inbound", "text", None)]
    messages = table(spark, "bq_messages", said)
    r = reports.replies_per_window(messages, silver.activity_windows(messages)).first()
    assert (r.replies, r.help_replies, r.relabelled_replies, r.first_reply_ts) == (2, 1, 2, datetime(2025, 3, 1, 10))


def test_dropout_risk_tells_students_apart(spark):
    risk = jobs.dropout_risk(spark, data_dir("sf0.01"))
    low, high = risk.selectExpr("percentile(dropout_risk, array(0.1, 0.9)) AS q").first().q
    assert high - low > 0.2
