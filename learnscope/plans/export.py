"""Engagement data for readers outside: pseudonyms instead of students, and no small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ["school_id", "grade", "gender"]
OUTCOMES = ["is_reached", "has_any_inbound", "video_max_progress", "has_video_completed", "quiz_is_completed", "project_is_completed"]


def research_export(engagement: DataFrame, roster: DataFrame, secret: str, min_group: int = 5) -> DataFrame:
    """One row per engagement row with a pseudonym and the student's school, grade and gender.

    Pseudonyms are keyed by `secret`: without it nobody can compute them from a student id,
    and with the same one later exports can be joined to earlier ones. Students whose
    combination of the three traits is shared by fewer than `min_group` students of the
    roster (one row each) have all three left out.
    """
    sizes = roster.groupBy(*[F.col(c).alias(f"_{c}") for c in TRAITS]).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_group)
    same = F.lit(True)
    for c in TRAITS:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    shown = roster.join(sizes, same).select("student_id", *TRAITS)
    pseudonym = F.sha2(F.concat(F.lit(secret), "student_id"), 256)
    return engagement.join(shown, "student_id", "left").select(pseudonym.alias("pseudonym"), "activity_id", *TRAITS, *OUTCOMES)
