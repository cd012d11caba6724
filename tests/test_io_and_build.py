"""Loading, publishing, rebuilding, incremental merges and streams on made-up and shipped rows."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from learnscope.plans import build, gold, roster
from learnscope.sources.csv import ingest_folder, load_with_history
from learnscope.sources.tables import Sources, load_sources
from tests.fixture_tables import fixture_sources
from tests.helpers import data_dir, spark_rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-io-", dir="/tmp")


def test_csv_folder_ingest(spark):
    folder = fresh_dir()
    # Made-up CSV files: two sources, a text file, a nested CSV and a header naming a column twice.
    with open(os.path.join(folder, "crm_students.csv"), "w") as f:
        f.write('student_id,school_id,grade,city,parent_phone,gender\n'
                'S1,SCH1,7,"Town, ""Old""",+991234,female\nS2,,8,   ,,\n')
    with open(os.path.join(folder, "bq_video_events.csv"), "w") as f:
        f.write("student_id,activity_id,event_ts,event_type,progress_percent\nS1,A1,2025-01-01 10:00:00,video_started,0\n")
    with open(os.path.join(folder, "readme.txt"), "w") as f:
        f.write("not a table\n")
    os.makedirs(os.path.join(folder, "nested"))
    with open(os.path.join(folder, "nested", "inner.csv"), "w") as f:
        f.write("a\n1\n")
    with open(os.path.join(folder, "twice.csv"), "w") as f:
        f.write("a,a\n1,2\n")
    db = f"ingest_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db}")
    status = {r.table_name: (r.rows_loaded, r.status) for r in ingest_folder(spark, folder, db).collect()}
    assert status == {"crm_students": (2, "ok"), "bq_video_events": (1, "ok"), "twice": (None, "failed")}
    roster_rows = {r.student_id: r for r in spark.table(f"{db}.crm_students").collect()}
    assert roster_rows["S1"].city == 'Town, "Old"' and roster_rows["S1"].grade == 7
    assert roster_rows["S2"].city == "   " and roster_rows["S2"].school_id is None
    assert dict(spark.table(f"{db}.bq_video_events").dtypes)["event_ts"] == "string"
    ingest_folder(spark, folder, db)
    assert spark.table(f"{db}.crm_students").count() == 2


def test_build_publishes_each_layer_in_its_schema(spark):
    src = fixture_sources(spark)
    run = build.Build(spark, src, resume=False)
    run.run()
    report = {(r.layer, r.name): (r.kind, r.row_count) for r in run.layer_report().collect()}
    assert len(report) == 14
    assert report[("silver", "silver_activity_windows")] == ("view", 3)
    assert report[("gold", "gold_activity_engagement")] == ("table", 5)
    assert spark.newSession().table("silver.silver_activity_windows").count() == 3


def _saved(spark, src) -> Sources:
    folder = fresh_dir()
    for name, df in src.as_dict().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return load_sources(spark, folder)


@pytest.mark.parametrize("stop_after", [2, 5, 13])
def test_restarted_build_ignores_what_another_build_wrote(spark, stop_after):
    first = _saved(spark, fixture_sources(spark))
    other = Sources(first.students, first.messages.where("student_id = 'S1'"), first.video, first.assessments)
    other = _saved(spark, other)
    expected = spark_rows(gold.engagement_from_sources(first))

    class Stop(Exception):
        pass

    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == stop_after:
            raise Stop()

    with pytest.raises(Stop):
        build.Build(spark, first, silver_as_tables=True, resume=False, after_model=stop).run()
    assert spark_rows(build.resume_build(spark, first, silver_as_tables=True)) == expected
    build.full_build(spark, other)
    assert spark_rows(build.resume_build(spark, first)) == expected
    assert spark_rows(spark.table("gold.gold_activity_funnel")) == spark_rows(gold.activity_funnel(gold.engagement_from_sources(first)))


def test_load_history_keeps_reasons(spark):
    folder = fresh_dir()
    # Made-up files: one good, one empty.
    with open(os.path.join(folder, "good.csv"), "w") as f:
        f.write("a\n1\n")
    open(os.path.join(folder, "broken.csv"), "w").close()
    history = fresh_dir() + "/history"
    load_with_history(spark, folder, history)
    with open(os.path.join(folder, "broken.csv"), "w") as f:
        f.write("a,b\n1,2\n")
    rows = {(r.load_number, r.file_name): (r.status, r.rows_loaded, r.reason) for r in load_with_history(spark.newSession(), folder, history).collect()}
    assert rows[1, "good.csv"] == rows[2, "good.csv"] == rows[2, "broken.csv"] == ("ok", 1, None)
    assert rows[1, "broken.csv"][:2] == ("failed", None) and "empty" in rows[1, "broken.csv"][2]


def _split(df, fraction):
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    cut = ordered.select(F.max("_pos")).first()[0] * fraction
    return ordered.where(F.col("_pos") <= cut).drop("_pos"), ordered.where(F.col("_pos") > cut).drop("_pos")


def test_roster_merge_equals_current_roster(spark):
    students = load_sources(spark, data_dir("odd")).students.coalesce(1)
    older, newer = _split(students, 0.8)
    merged = roster.choose_current(roster.merge_roster_counts(roster.row_counts(older), newer))
    assert spark_rows(merged) == spark_rows(roster.roster_current(students))


def _stream_folder(spark, df, parts):
    folder = fresh_dir()
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def test_typed_copies_and_quarantine_tables_are_written(spark):
    from learnscope.plans import jobs
    folder = data_dir("odd")
    src = load_sources(spark, folder)
    jobs.typed_sources(spark, folder).collect()
    assert dict(spark.table("typed_bq_video_events").dtypes)["event_ts"] == "timestamp_ntz"
    assert spark.table("typed_bq_messages").count() == src.messages.count()
    counts = {(r.table_name, r.reason): r.rows for r in jobs.quarantine_bad_rows(spark, folder).collect()}
    for name, df in (("bq_messages", src.messages), ("bq_video_events", src.video),
                     ("bq_assessment_events", src.assessments)):
        clean = spark.table(f"clean_{name}").count()
        bad = spark.table(f"quarantine_{name}")
        assert clean == counts[(name, "clean")]
        assert clean + bad.count() == df.count()
        assert bad.where(F.col("reason") == "clean").count() == 0
