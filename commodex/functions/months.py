"""Month names, month keys and year-month texts as native Spark expressions.

All parsing is by exact regular expression and map lookup, so bad text gives
null instead of raising under ANSI mode, and matching stays case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names as the statistics office writes them, January first.
INDONESIAN_MONTHS = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]

# English month names, January first.
ENGLISH_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _lookup(keys: list[str], values: list) -> Column:
    pairs = []
    for key, value in zip(keys, values):
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def _alternation(names: list[str]) -> str:
    return "|".join(names)


def month_name_translate(name: Column) -> Column:
    """Indonesian month name to English; exact match, else null."""
    return F.try_element_at(_lookup(INDONESIAN_MONTHS, ENGLISH_MONTHS), name)


def indonesian_month_number(name: Column) -> Column:
    """Month number 1-12 of an Indonesian month name; exact match, else null."""
    return F.try_element_at(_lookup(INDONESIAN_MONTHS, list(range(1, 13))), name)


def english_month_number(name: Column) -> Column:
    """Month number 1-12 of a full English month name; exact match, else null."""
    return F.try_element_at(_lookup(ENGLISH_MONTHS, list(range(1, 13))), name)


def is_four_digit_year(text: Column) -> Column:
    """True when the text is exactly four digits."""
    return F.coalesce(text.rlike(r"^[0-9]{4}$"), F.lit(False))


def year_month_concat(year: Column, month_en: Column) -> Column:
    """``2006-January``; a null month leaves the year alone."""
    return F.concat_ws("-", year, month_en)


def first_of_month(year: Column, month: Column) -> Column:
    """First day of ``month`` in ``year``; null when either is null or out of range."""
    valid = year.isNotNull() & month.between(1, 12)
    return F.when(valid, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def month_start_parse(text: Column) -> Column:
    """First day of the month named by ``yyyy-<English month>``; else null."""
    pattern = rf"^([0-9]{{4}})-({_alternation(ENGLISH_MONTHS)})$"
    year = F.regexp_extract(text, pattern, 1)
    name = F.regexp_extract(text, pattern, 2)
    matched = F.coalesce(text.rlike(pattern), F.lit(False))
    return F.when(matched, first_of_month(year, english_month_number(name)))


def year_month_format(month: Column, fmt: str = "yyyy-MM") -> Column:
    """Render a month date as text, ``2006-01`` by default."""
    return F.date_format(month, fmt)


def indonesian_period_month(year_label: Column, month_label: Column) -> Column:
    """First day of the month for a four-digit year label and an Indonesian month label."""
    year_ok = is_four_digit_year(year_label)
    return F.when(year_ok, first_of_month(year_label, indonesian_month_number(month_label)))


def month_key(text: Column) -> Column:
    """One month date key for the monthly labels of the published macro tables.

    Accepts exactly ``yyyy <Indonesian month>`` (case-sensitive), ``yyyy-MM`` and
    ``yyyy-MM-dd``; any other text gives null and nothing raises.
    """
    labelled = rf"^([0-9]{{4}}) ({_alternation(INDONESIAN_MONTHS)})$"
    short = r"^([0-9]{4})-([0-9]{2})$"
    full = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    from_label = first_of_month(F.regexp_extract(text, labelled, 1),
                                indonesian_month_number(F.regexp_extract(text, labelled, 2)))
    from_short = first_of_month(F.regexp_extract(text, short, 1),
                                F.regexp_extract(text, short, 2).cast("int"))
    from_full = F.trunc(F.try_to_date(text, "yyyy-MM-dd"), "month")
    return (F.when(text.rlike(labelled), from_label)
            .when(text.rlike(short), from_short)
            .when(text.rlike(full), from_full))


def month_index(month: Column) -> Column:
    """Months since year 0 of a month date, for range frames over calendar months."""
    return F.year(month) * 12 + F.month(month) - 1
