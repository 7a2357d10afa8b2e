"""Lap rules: the split check and what makes a lap count for a ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import status_key

# A lap time may differ from the sum of its three splits by this much.
SPLIT_TOLERANCE_MS = 6


def split_sum(prefix: str = "") -> Column:
    """Sum of the three splits; NULL when any split is NULL."""
    return F.col(f"{prefix}split1_ms") + F.col(f"{prefix}split2_ms") + F.col(f"{prefix}split3_ms")


def split_diff(prefix: str = "") -> Column:
    """Lap time minus split sum, signed; NULL when any part is NULL."""
    return F.col(f"{prefix}laptime_ms") - split_sum(prefix)


def split_check_fails(prefix: str = "", tolerance_ms: int = SPLIT_TOLERANCE_MS) -> Column:
    """True when the lap is checkable and off by more than the tolerance.

    A lap with a NULL time or split cannot be checked and never fails.
    """
    return F.coalesce(F.abs(split_diff(prefix)) > tolerance_ms, F.lit(False))


def is_valid_lap(prefix: str = "") -> Column:
    """A lap counts for rankings: timed, not disqualified, splits consistent."""
    status = status_key(F.col(f"{prefix}lap_info"))
    return (F.col(f"{prefix}laptime_ms").isNotNull()
            & (status.isNull() | (status != "DSQ"))
            & ~split_check_fails(prefix))
