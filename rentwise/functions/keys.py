"""Surrogate keys hashed from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so (a, NULL) and (NULL, a) hash apart;
# the same marker the widely used dbt surrogate-key macro writes.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    Integers are written in decimal digits and dates as ``yyyy-mm-dd``.
    """
    texts = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
