"""Fixed vocabulary and run options shared by every job.

The emotion list, the history cut-off and the raw-table column layout are
values the raw and feature tables must agree on, so they live here once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The 24 emotion scores carried by every post, in table column order.  The
# order matters: raw and feature columns follow it, and ties between equally
# strong emotions go to the earlier one.
EMOTIONS: tuple[str, ...] = (
    "excitement", "anger", "optimism", "fear", "gratitude", "joy",
    "admiration", "annoyance", "approval", "nervousness", "realization",
    "relief", "love", "sadness", "disgust", "disapproval", "embarrassment",
    "pride", "caring", "remorse", "grief", "curiosity", "desire",
    "disappointment",
)

EMOTION_COLUMNS: tuple[str, ...] = tuple(f"emotion_{e}" for e in EMOTIONS)

# Start of the usable history: posts published before it are not fetched.
HISTORY_START = "2023-10-17 00:00:00"

# Default bucket width of the raw and feature tables.
DEFAULT_PERIOD = "15 minutes"

# Group keys of the raw table, asset first.
RAW_KEYS: tuple[str, ...] = ("asset", "__time", "domain", "source_type")


def raw_columns(with_means: bool = False) -> list[str]:
    """Column order of the raw table: keys and volume, sentiment, then per
    emotion its mean (only when asked for) followed by its sum."""
    cols = ["asset", "__time", "volume", "domain", "source_type", "sentiment"]
    for e in EMOTIONS:
        if with_means:
            cols.append(f"avg_emotion_{e}")
        cols.append(f"sum_emotion_{e}")
    return cols


@dataclass(frozen=True)
class FeatureOptions:
    """How the feature table treats the quirks of the original pipeline.

    fanout:  reproduce the value inflation of joining channel slices on time
             without aggregating them first (every channel's values are
             multiplied by the row counts of the other channels).
    total:   "channels" sums the channel volumes, so a row in two channels
             counts twice; "posts" counts each raw row in any channel once.
    means:   "sum" adds group means together like any other column;
             "weighted" averages them weighted by volume.
    gaps:    "zero" fills empty buckets with 0; "linear" interpolates interior
             gaps and carries the last value forward before filling with 0.
    """

    fanout: bool = False
    total: str = "posts"
    means: str = "weighted"
    gaps: str = "zero"
    period: str = DEFAULT_PERIOD

    def with_period(self, period: str) -> "FeatureOptions":
        return replace(self, period=period)


# Bit-for-bit behaviour of the original pipeline.
ORIGINAL = FeatureOptions(fanout=True, total="channels", means="sum", gaps="zero")
# Values that mean what their names say; the default.
CORRECTED = FeatureOptions(fanout=False, total="posts", means="weighted", gaps="zero")
