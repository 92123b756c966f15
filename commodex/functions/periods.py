"""Coded-statistics keys: five ignored characters, a year code, then a month code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month code of the annual figure.
ANNUAL_MONTH_CODE = "13"


def year_code(key: Column) -> Column:
    """Characters 6-8 of the key ('' when the key is shorter)."""
    return F.substring(key, 6, 3)


def month_code(key: Column) -> Column:
    """Every character from the ninth on ('' when the key is shorter)."""
    return F.substring(key, 9, 1 << 30)


def is_annual(key: Column, legacy_suffix: bool = False) -> Column:
    """True for annual-figure keys.

    By default the month code is compared. ``legacy_suffix`` reproduces the
    older rule that drops every key ending in ``13``, which also loses month 3
    of year codes ending in 1.
    """
    if legacy_suffix:
        return key.endswith(ANNUAL_MONTH_CODE)
    return month_code(key) == ANNUAL_MONTH_CODE


def period_label(year_label: Column, month_label: Column) -> Column:
    """``'<year label> <month label>'``, untranslated; null if either part is null."""
    return F.concat(year_label, F.lit(" "), month_label)


def code_label(codes: Column, code: Column) -> Column:
    """Label of ``code`` in a document's ``[{val, label}]`` list; the last repeat wins."""
    return F.try_element_at(F.filter(codes, lambda e: e["val"] == code), F.lit(-1))["label"]


def last_repeats(codes: Column) -> Column:
    """The elements of a code list that no later element repeats (last label wins)."""
    return F.filter(codes, lambda e, i: ~F.exists(
        F.slice(codes, i + 2, F.greatest(F.size(codes), F.lit(1))),
        lambda later: later["val"].eqNullSafe(e["val"])))

