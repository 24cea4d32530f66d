"""Business keys (a text prefix followed by a zero-padded number) and values that exist only under a condition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_key(prefix: str, n: Column | str, width: int) -> Column:
    """``prefix`` + ``n`` left-padded with zeros to at least ``width`` digits.

    Unlike ``lpad``, numbers wider than ``width`` are kept whole, so keys stay
    unique at any row count.
    """
    num = (F.col(n) if isinstance(n, str) else n).cast("string")
    padded = F.when(F.length(num) >= width, num).otherwise(F.lpad(num, width, "0"))
    return F.concat(F.lit(prefix), padded)


def parse_key(key: Column | str, prefix: str) -> Column:
    """The BIGINT number after ``prefix`` in a business key (NULL if not numeric)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, len(prefix) + 1, 1 << 30).try_cast("bigint")


def gated_value(gate: Column, value: Column | object, default: object = None) -> Column:
    """``value`` where ``gate`` holds, else ``default`` (NULL unless given)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.when(gate, v).otherwise(F.lit(default))
