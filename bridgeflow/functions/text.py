"""Normalising raw names, addresses and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Trimmed, lower-cased text: how chain names, addresses and statuses compare."""
    return F.lower(F.trim(_col(c)))


def norm_symbol(c) -> Column:
    """Trimmed, upper-cased token symbol."""
    return F.upper(F.trim(_col(c)))


def safe_ratio(num, den) -> Column:
    """num / den as double, null when the denominator is null or zero."""
    den = _col(den)
    return F.when(den != 0, _col(num).cast("double") / den.cast("double"))
