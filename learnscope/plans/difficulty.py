"""How hard each activity's quiz is, allowing for how able the students are who took it.

A student with ability a reaches the share 1 / (1 + exp(-(a + e))) of an activity's maximum,
where e tells how easy the activity is. Abilities and the activities' differences from their
mean are drawn towards 0, like half a square each in the sum that is made smallest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscope.plans.models import dense_index
from learnscope.sources.shared import broadcast_if_small, store


def best_abilities(student: np.ndarray, easy: np.ndarray, ratio: np.ndarray, count: int) -> np.ndarray:
    """Each student's ability that fits best to the activities taken; found for all at once by Newton steps of at most 1."""
    ability = np.zeros(count)
    for _ in range(200):
        share = 1 / (1 + np.exp(-(ability[student] + easy)))
        slope = np.bincount(student, share - ratio, count) + ability
        step = slope / (np.bincount(student, share * (1 - share), count) + 1)
        ability -= np.clip(step, -1, 1)
        if np.abs(step).max(initial=0) < 1e-9:
            break
    return ability


def _slopes(taken: DataFrame, easy: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum of the loss with the best abilities, its slope for each activity, and how fast that slope changes."""
    size = len(easy)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = 0.0, np.zeros((2, size))
        for batch in batches:
            counts = pc.list_value_length(batch.column("activities")).to_numpy()
            student = np.repeat(np.arange(batch.num_rows), counts)
            activity, ratio = batch.column("activities").flatten().to_numpy(), batch.column("ratios").flatten().to_numpy()
            ability = best_abilities(student, easy[activity], ratio, batch.num_rows)
            odds = ability[student] + easy[activity]
            share = 1 / (1 + np.exp(-odds))
            total += (np.logaddexp(0, odds) - ratio * odds).sum() + (ability ** 2).sum() / 2
            sums += [np.bincount(activity, x, size) for x in (share - ratio, share * (1 - share))]
        yield pa.record_batch([pa.array(np.arange(-1, size)), pa.array([total, *sums[0]]), pa.array([0.0, *sums[1]])], names=["activity", "slope", "bend"])

    found = taken.mapInArrow(run, "activity bigint, slope double, bend double").groupBy("activity").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend"))
    rows = np.array(found.orderBy("activity").collect())
    return rows[0, 1], rows[1:, 1], rows[1:, 2]


def smallest(start: np.ndarray, measure: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], near: float = 1e-5, rounds: int = 60, memory: int = 12) -> np.ndarray:
    """Where a smooth convex function is smallest, by a limited-memory quasi-Newton search.

    `measure` gives the function's value, slopes and, roughly, how fast each slope changes.
    The search ends when a Newton step by the latter would move nothing by more than `near`.
    """
    at, past = start, []
    value, slope, bend = measure(at)
    for _ in range(rounds):
        if np.abs(slope / bend).max(initial=0) < near:
            break
        step, shares = slope.copy(), []
        for moved, turned in reversed(past):
            shares.append(moved @ step / (moved @ turned))
            step -= shares[-1] * turned
        step /= bend
        for moved, turned in past:
            step += (shares.pop() - turned @ step / (moved @ turned)) * moved
        length = 1.0
        while True:
            new = at - length * step
            found = measure(new)
            if found[0] <= value - 1e-4 * length * (slope @ step) + 1e-9 * abs(value) or length < 1e-6:
                break
            length /= 2
        moved, turned = new - at, found[1] - slope
        if moved @ turned > 0:
            past = [*past, (moved, turned)][-memory:]
        at, (value, slope, bend) = new, found
    return at


def activity_difficulty(signals: DataFrame) -> DataFrame:
    """Per activity its scored pairs and expected_ratio, the share of the maximum that a student of average ability would score.

    A student's rows, one per activity at most, are packed into one. Every round of the fit
    reads these once, finds the best abilities where the rows lie and sends back two sums per
    activity. So what reaches Spark's driver grows with the catalogue, not with the students.
    """
    ratio = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("quiz_score") / F.col("quiz_max_score")))
    rows = signals.where(F.col("student_id").isNotNull() & F.col("activity_id").isNotNull() & F.col("quiz_score").isNotNull()
                         & (F.col("quiz_max_score") > 0)).select("student_id", "activity_id", ratio.alias("ratio"))
    rows = store(rows, "quiz-ratios")
    numbers = store(dense_index(rows, "activity_id", "number"), "activity-numbers")
    packed = rows.join(broadcast_if_small(numbers), "activity_id").groupBy("student_id").agg(F.collect_list(F.struct("number", "ratio")).alias("taken"))
    taken = store(packed.select(F.transform("taken", lambda t: t["number"].cast("bigint")).alias("activities"), F.transform("taken", lambda t: t["ratio"]).alias("ratios")), "taken-quizzes")

    def measure(easy: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, bend = _slopes(taken, easy)
        apart = easy - easy.mean()
        return value + (apart ** 2).sum() / 2, slope + apart, bend + 1

    count = numbers.count()
    easy = smallest(np.zeros(count), measure) if count else np.zeros(0)
    expected = rows.sparkSession.createDataFrame([(i, float(1 / (1 + np.exp(-e)))) for i, e in enumerate(easy)], "number int, expected_ratio double")
    pairs = rows.groupBy("activity_id").agg(F.count("*").alias("scored_pairs"))
    return pairs.join(numbers, "activity_id").join(expected, "number").select("activity_id", "scored_pairs", "expected_ratio")
