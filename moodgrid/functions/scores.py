"""Expressions over sentiment and emotion scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgrid.config import EMOTIONS


def valid_score(col: str | Column) -> Column:
    """The score, with NaN read as NULL, so averages skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def dominant_emotion(prefix: str = "emotion_") -> Column:
    """Name of the emotion with the highest score on a row.

    Ties go to the earlier emotion in table order; NULL scores are skipped;
    a row whose scores are all NULL or all 0 has no dominant emotion.
    """
    # greatest() skips NULLs; the first emotion equal to it wins the tie.
    cols = [F.col(f"{prefix}{e}") for e in EMOTIONS]
    top = F.greatest(*cols)
    pick = F.lit(None).cast("string")
    for e, c in reversed(list(zip(EMOTIONS, cols))):
        pick = F.when(c == top, F.lit(e)).otherwise(pick)
    return F.when(top > 0, pick)


def argmax_name(values: list[Column], names: list[str]) -> Column:
    """Name of the largest positive value; ties to the earlier name."""
    top = F.greatest(*values)
    pick = F.lit(None).cast("string")
    for n, c in reversed(list(zip(names, values))):
        pick = F.when(c == top, F.lit(n)).otherwise(pick)
    return F.when(top > 0, pick)
