"""Name and status keys.

Names compare ignoring case and trailing spaces, so every comparison of a
name, country, flag or status goes through one of these keys.  Leading spaces
and inner text still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap statuses a stored lap may carry.
ALLOWED_STATUSES = ("DNF", "RET", "DSQ", "PIT", "Q1", "Q2", "Q3")

# Drivetrains a car may have.
ALLOWED_DRIVETRAINS = ("RWD", "FWD", "AWD")

# Longest text each column may hold, in characters.
MAX_LENGTH = 255
ENGINE_TYPE_LENGTH = 5
CODE_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Lower-cased, right-trimmed text: the key names are compared on."""
    return F.lower(F.rtrim(_col(c)))


def status_key(c: Column | str) -> Column:
    """Upper-cased, right-trimmed text: the form statuses are stored in."""
    return F.upper(F.rtrim(_col(c)))
