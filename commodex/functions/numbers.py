"""Measure texts to numbers, and blank-cell handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent, with surrounding spaces allowed.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def numeric_cast(text: Column) -> Column:
    """Text to double; null for anything that is not a plain decimal number.

    ``'-'``, ``'1,25'``, ``'NaN'``, ``''`` and null all give null, and nothing
    raises on bad text.
    """
    return F.when(F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False)),
                  F.trim(text).try_cast("double"))


def blank_fill(value: Column, blank: str = "zero") -> Column:
    """Replace exactly ``''`` by ``'0'`` (``blank='zero'``) or by null (``blank='null'``)."""
    if blank not in ("zero", "null"):
        raise ValueError(f"blank must be 'zero' or 'null', not {blank!r}")
    replacement = F.lit("0") if blank == "zero" else F.lit(None).cast("string")
    return F.when(value == "", replacement).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(~F.isnan(value), value)
