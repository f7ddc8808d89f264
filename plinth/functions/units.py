"""Unit conversions and numeric clean-ups as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plinth.schemas import INR_PER_GBP, INR_PER_LAC, SQFT_PER_SQM_CLEANING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so statistics skip it and comparisons stay numeric."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def convert_area(sqft: Column | str, divisor: float = SQFT_PER_SQM_CLEANING) -> Column:
    """Square feet to square metres."""
    return _col(sqft) / F.lit(divisor)


def convert_price_cleaning(lacs: Column | str, rate: float = INR_PER_GBP, unit: float = INR_PER_LAC) -> Column:
    """Lacs of rupees to pounds in the cleaning jobs' order: (lacs / rate) * unit."""
    return (_col(lacs) / F.lit(rate)) * F.lit(unit)


def convert_price_analysis(lacs: Column | str, rate: float = INR_PER_GBP, unit: float = INR_PER_LAC) -> Column:
    """Lacs of rupees to pounds in the analysis order: (lacs * unit) / rate."""
    return (_col(lacs) * F.lit(unit)) / F.lit(rate)


def flag_to_bool(c: Column | str) -> Column:
    """0 is false, any other number true, null stays null."""
    return _col(c).cast("double") != F.lit(0.0)


def bool_to_int(c: Column | str) -> Column:
    return _col(c).cast("int")
