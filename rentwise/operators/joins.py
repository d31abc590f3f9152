"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column | str) -> Column:
    """Name as compared regardless of case and outer spaces."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(c))
