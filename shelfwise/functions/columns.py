"""Column-expression helpers shared by the operators.

All helpers return plain ``Column`` expressions built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Series key: one store and one SKU.
SERIES = ("store_id", "sku_id")
# Series-day key used by every daily table.
SERIES_DAY = ("d", "store_id", "sku_id")


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0; an unknown condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def hash_bucket(text: Column, n: int = 100) -> Column:
    """Stable bucket in ``[0, n)``.

    The first 8 hexadecimal digits of the lower-case MD5 digest of the UTF-8
    text, read as an unsigned 32-bit integer, modulo ``n``. The value depends on
    the text alone, so it never changes between runs or with other rows, and it
    can be recomputed by any engine that has MD5.
    """
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(n)).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is <= 0 or null."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
