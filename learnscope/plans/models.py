"""Learned models over engagement signals, built with Spark MLlib.

- `completion_propensity`: logistic regression scoring whether a prompted pair
  completes its quiz, evaluated on students held out by id.
- `student_clusters`: k-means over standardised per-student engagement profiles.
- `dropout_risk`: logistic regression predicting that an active student goes
  quiet over the coming weeks, trained on an earlier cut of the same history.
- `activity_recommendation`: implicit-feedback ALS over student x activity
  engagement, recommending unseen activities.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscope.functions import count_when, ntz_literal, safe_ratio
from learnscope.sources.shared import store

PAIR = ["student_id", "activity_id"]


def _classifier(features: list[str], label: str = "label") -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01),
    ])


def _probability() -> F.Column:
    """Probability of the positive class from a fitted classifier's output."""
    return vector_to_array("probability")[1]


def held_out(student: F.Column) -> F.Column:
    """Students whose id ends in digit 0 or 5 are kept out of training."""
    return F.substring(student, -1, 1).isin("0", "5")


def propensity_features(engagement: DataFrame, msg_signals: DataFrame, vid_signals: DataFrame,
                        assess_signals: DataFrame) -> DataFrame:
    """Examples with features from message and video signals and the student's other pairs.

    Examples are engagement rows whose pair has a quiz outcome; the student's
    completion rate over their other examples is a leave-one-out feature, so a
    pair's own quiz columns never feed its features.
    """
    labelled = assess_signals.where(F.col("quiz_is_completed").isNotNull()).select(
        *PAIR, F.col("quiz_is_completed").alias("label"))
    ex = engagement.select(*PAIR).join(labelled, PAIR, "inner")
    m = msg_signals.select(*PAIR, "total_messages", "outbound_message_count", "inbound_message_count",
                           "help_message_count", "text_message_count", "quiz_prompt_count")
    v = vid_signals.select(*PAIR, "video_max_progress", "video_session_count", "has_video_started",
                           "has_video_completed")
    ex = ex.join(m, PAIR, "left").join(v, PAIR, "left").fillna(0, subset=[
        "total_messages", "outbound_message_count", "inbound_message_count", "help_message_count",
        "text_message_count", "quiz_prompt_count", "video_session_count", "has_video_started",
        "has_video_completed"]).withColumn("video_max_progress", F.coalesce("video_max_progress", F.lit(-1.0)))
    per_student = Window.partitionBy("student_id")
    others = F.count(F.lit(1)).over(per_student) - 1
    other_done = F.sum("label").over(per_student) - F.col("label")
    return ex.withColumn("other_pairs", others.cast("double")).withColumn(
        "other_completion_rate", F.coalesce(safe_ratio(other_done, others), F.lit(-1.0)))


PROPENSITY_FEATURES = ["total_messages", "outbound_message_count", "inbound_message_count",
                       "help_message_count", "text_message_count", "quiz_prompt_count", "video_max_progress",
                       "video_session_count", "has_video_started", "has_video_completed", "other_pairs",
                       "other_completion_rate"]


def completion_propensity(examples: DataFrame) -> DataFrame:
    """Train on students not held out; score held-out pairs with a completion probability.

    Learning reads the examples several times, so they are worked out once and stored.
    """
    data = store(examples.withColumn("label", F.col("label").cast("double")), "examples")
    train = data.where(~held_out(F.col("student_id")))
    test = data.where(held_out(F.col("student_id")))
    model = _classifier(PROPENSITY_FEATURES).fit(train)
    return model.transform(test).select(*PAIR, F.col("label").cast("int").alias("label"),
                                        _probability().alias("probability"))


def student_profile(engagement: DataFrame) -> DataFrame:
    """Per-student engagement profile: reach, replies, progress and completion rates."""
    n = F.count(F.lit(1))
    return engagement.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        n.cast("double").alias("activities"),
        safe_ratio(count_when(F.col("is_reached") == 1), n).alias("reach_rate"),
        safe_ratio(count_when(F.col("has_any_inbound") == 1), n).alias("reply_rate"),
        F.coalesce(F.avg("video_max_progress"), F.lit(0.0)).alias("mean_progress"),
        safe_ratio(count_when(F.col("has_video_completed") == 1), n).alias("video_completion_rate"),
        safe_ratio(count_when(F.col("quiz_is_completed") == 1), n).alias("quiz_completion_rate"),
        safe_ratio(count_when(F.col("project_is_completed") == 1), n).alias("project_completion_rate"),
    )


PROFILE_FEATURES = ["activities", "reach_rate", "reply_rate", "mean_progress", "video_completion_rate",
                    "quiz_completion_rate", "project_completion_rate"]


def student_clusters(engagement: DataFrame, roster: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster students by engagement profile into `k` groups (k-means on standardised features).

    Returns the profile, the student's grade from the roster (NULL when absent)
    and `cluster` (0 to k-1). The profiles are stored, since learning reads them many times.
    """
    profile = store(student_profile(engagement).fillna(0.0), "profiles")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    clustered = pipe.fit(profile).transform(profile)
    return (clustered.join(roster.select("student_id", "grade"), "student_id", "left")
            .select("student_id", "grade", F.col("cluster").cast("int").alias("cluster"), *PROFILE_FEATURES))


def _history_features(activity: DataFrame, roster: DataFrame, cutoff: datetime) -> DataFrame:
    """Per student, features of all activity before `cutoff`, and the roster's grade (-1 if it has none)."""
    end = ntz_literal(cutoff)
    past = activity.where(F.col("ts") < end)

    def events_within(days: int) -> Column:
        return F.log1p(count_when(F.col("ts") >= end - F.make_dt_interval(F.lit(days))))

    features = past.groupBy("student_id").agg(
        F.log1p(F.count(F.lit(1))).alias("events"),
        F.log1p(F.count_distinct(F.to_date("ts"))).alias("active_days"),
        events_within(7).alias("events_last_week"),
        events_within(28).alias("events_last_month"),
        F.log1p(count_when(F.col("source") == "message")).alias("replies"),
        F.log1p(count_when(F.col("source") == "assessment")).alias("assessment_events"),
        F.log1p(F.greatest(F.lit(0), F.date_diff(end, F.max("ts")))).alias("days_since_last"),
    )
    return features.join(roster.select("student_id", "grade"), "student_id", "left").withColumn(
        "grade", F.coalesce(F.col("grade").cast("double"), F.lit(-1.0)))


RISK_FEATURES = ["events", "active_days", "events_last_week", "events_last_month", "replies", "assessment_events",
                 "days_since_last", "grade"]


def dropout_risk(activity: DataFrame, roster: DataFrame, as_of: datetime | None = None,
                 horizon: timedelta = timedelta(days=21)) -> DataFrame:
    """Probability that each student shows no activity in the `horizon` after `as_of`.

    `activity` holds (student_id, ts, source), `roster` one row per student. `as_of` is the
    last activity's time unless given. The model learns from the history up to one horizon
    earlier and who was inactive since. Every student with activity before `as_of` gets a
    row, however long ago it was; counts and days enter as log(1 + x).
    """
    as_of = as_of or activity.agg(F.max("ts")).first()[0] or datetime(1970, 1, 1)
    start = as_of - horizon
    active = (activity.where((F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(as_of)))
              .select("student_id").distinct().withColumn("_active", F.lit(1)))
    examples = store(_history_features(activity, roster, start).join(active, "student_id", "left")
                     .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active"), "examples")
    scored = _classifier(RISK_FEATURES).fit(examples).transform(_history_features(activity, roster, as_of))
    return scored.select("student_id", *RISK_FEATURES, _probability().alias("dropout_risk"))


def engagement_strength(engagement: DataFrame) -> DataFrame:
    """Implicit feedback per (student, activity): 1 for being reached, plus one per stage reached."""
    return engagement.where(F.col("student_id").isNotNull() & F.col("activity_id").isNotNull()).select(
        *PAIR,
        (F.lit(1.0) + F.when(F.col("video_max_progress") > 0, 1.0).otherwise(0.0)
         + F.col("has_video_completed") + F.col("quiz_is_completed") + F.col("project_is_completed"))
        .alias("strength"))


def dense_index(df: DataFrame, column: str, index: str) -> DataFrame:
    """Distinct values of `column` numbered from 0 as int column `index`.

    The values are stored in order of their partitions, and each gets its place there plus
    the rows of the partitions before it; only those row counts meet in one place.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    placed = store(values.repartitionByRange(column).sortWithinPartitions(column).select(
        column, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")), "numbered")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").select(
        column, (F.col("_at") + F.col("_before")).cast("int").alias(index))


def activity_recommendation(engagement: DataFrame, k: int = 5, rank: int = 8, seed: int = 11) -> DataFrame:
    """Top `k` activities per student among those the student has not engaged with.

    ALS learns latent factors from implicit engagement strength. Students are asked for in
    classes by how many activities they have seen, each class within a factor of two, and
    get k candidates more than the class may have seen. So k unseen ones remain whenever
    the catalogue has them, and a student's candidates stay in proportion to the history.
    """
    data = store(engagement_strength(engagement), "feedback")
    users = dense_index(data, "student_id", "_u")
    items = dense_index(data, "activity_id", "_i")
    indexed = store(data.join(users, "student_id").join(items, "activity_id"), "strengths")
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=rank, seed=seed,
              maxIter=10, regParam=0.1, coldStartStrategy="drop")
    model = als.fit(indexed)
    seen = store(indexed.groupBy("_u").count().withColumn("_class", F.ceil(F.log2("count")).cast("int")), "seen")
    classes = [r[0] for r in seen.select("_class").distinct().collect()]  # one for each doubling of the catalogue
    recs = [model.recommendForUserSubset(seen.where(F.col("_class") == c), k + 2 ** c) for c in classes]
    flat = reduce(DataFrame.unionByName, recs).select("_u", F.posexplode("recommendations").alias("_pos", "_r")).select(
        "_u", F.col("_r._i").alias("_i"), F.col("_r.rating").alias("score"))
    unseen = flat.join(indexed.select("_u", "_i"), ["_u", "_i"], "left_anti")
    w = Window.partitionBy("_u").orderBy(F.col("score").desc(), F.col("_i").asc())
    top = unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(users, "_u").join(items, "_i").select("student_id", "activity_id", "rank", "score")
