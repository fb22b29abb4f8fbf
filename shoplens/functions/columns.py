"""Column expressions shared by every analysis.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: ColumnLike) -> Column:
    """Trimmed, lower-cased text: brands, statuses, event types, e-mail keys."""
    return F.lower(F.trim(_col(c)))


def norm_code(c: ColumnLike) -> Column:
    """Trimmed, upper-cased code (coupons); empty text becomes null."""
    up = F.upper(F.trim(_col(c)))
    return F.when(up != F.lit(""), up)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != F.lit(0.0), n / d)


def money(c: ColumnLike, scale: int = 2) -> Column:
    """Cast a summed amount to the widest decimal with the given scale."""
    return _col(c).cast(f"decimal(38,{scale})")


def net_money(gross: ColumnLike, discount_rate: ColumnLike) -> Column:
    """Exact net amount ``gross * (1 - discount_rate)`` as decimal(30,6)."""
    one = F.lit(1).cast("decimal(1,0)")
    return (_col(gross) * (one - _col(discount_rate))).cast("decimal(30,6)")


def struct_order(*cols: ColumnLike) -> Column:
    """A struct used as an ordering key, e.g. event order ``(event_time, event_id)``."""
    return F.struct(*[_col(c) for c in cols])
