"""Nutrition grade, health score and ultra-processed flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutrilake.schemas import GRADES

# Points per grade: a=5, b=4, c=3, d=2, e=1; anything else scores 0.
GRADE_POINTS = {"a": 5, "b": 4, "c": 3, "d": 2, "e": 1}

# Grades that by themselves mark a product as ultra-processed.
POOR_GRADES = ["d", "e"]

# Additives beyond this many add no further penalty.
ADDITIVE_PENALTY_CAP = 20

# A product with more additives than this is ultra-processed.
ULTRA_PROCESSED_ADDITIVES = 3


def valid_grade(grade: Column) -> Column:
    """The grade when it is exactly one of a-e, else null (upper case is invalid)."""
    return F.when(grade.isin(GRADES), grade)


def resolve_grade(nutriscore_grade: Column, nutrition_grade_fr: Column) -> Column:
    """The valid ``nutriscore_grade``, else the valid ``nutrition_grade_fr``."""
    return F.coalesce(valid_grade(nutriscore_grade), valid_grade(nutrition_grade_fr))


def grade_points(grade: Column) -> Column:
    """5 to 1 for grades a to e and 0 for anything else, null included."""
    expr = F.lit(0)
    for g in reversed(GRADES):
        expr = F.when(grade == g, F.lit(GRADE_POINTS[g])).otherwise(expr)
    return expr


def additive_count(tags: Column) -> Column:
    """Number of additive tags, repeats counting; 0 for a null list."""
    return F.coalesce(F.size(tags), F.lit(0))


def health_score(grade: Column, n_additives: Column) -> Column:
    """max(points - 0.1 * min(n, 20), 0), computed in whole tenths so it is exact."""
    tenths = F.greatest(
        grade_points(grade) * 10 - F.least(n_additives, F.lit(ADDITIVE_PENALTY_CAP)),
        F.lit(0),
    )
    return tenths.cast("double") / 10.0


def legacy_health_score(grade: Column, n_additives: Column) -> Column:
    """The score as the earlier enrichment stored it.

    The earlier job only kept a value when there were 1 to 20 additives and
    the score stayed above zero; every other case was stored as 0.0.
    """
    tenths = grade_points(grade) * 10 - n_additives
    return (
        F.when(
            n_additives.between(1, ADDITIVE_PENALTY_CAP) & (tenths > 0),
            F.round(tenths.cast("double") / 10.0, 2),
        )
        .otherwise(F.lit(0.0))
    )


def is_ultra_processed(grade: Column, n_additives: Column) -> Column:
    """More than three additives, or a grade of d or e; never null."""
    return F.coalesce(
        (n_additives > ULTRA_PROCESSED_ADDITIVES) | grade.isin(POOR_GRADES), F.lit(False)
    )


def grade_ordinal(grade: Column) -> Column:
    """Grade as 5 (a) to 1 (e), 0 otherwise, as a long."""
    return grade_points(grade).cast("long")
