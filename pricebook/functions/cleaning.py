"""Column expressions that standardise the raw business tables.

Everything here is a built-in Spark expression (no Python UDF), so cleaning runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the source systems deliver: ISO, slashes and compact.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")

# Timestamp layouts: ISO with a blank or a T between date and time, or with slashes.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd HH:mm:ss")

# Full-width digits as typed by some front ends, and their ASCII equivalents.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Placeholder birthday that means "unknown".
PLACEHOLDER_BIRTHDAY = "1900-01-01"

# Benefit types of a claim, and the Chinese labels some systems send instead.
CLAIM_ITEMS = ("disability", "nursing", "old_age", "death", "waiver")
CLAIM_ITEM_ALIASES = {"残疾": "disability", "护理": "nursing"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """A date from ``YYYY-MM-DD``, ``YYYY/MM/DD`` or ``YYYYMMDD``; anything else is NULL."""
    s = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def parse_timestamp(c) -> Column:
    """A timestamp from the delivered layouts, or a bare date at midnight; else NULL."""
    s = F.trim(_col(c))
    stamps = [F.try_to_timestamp(s, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS]
    return F.coalesce(*stamps, parse_date(s).cast("timestamp"))


def clean_text(c) -> Column:
    """Trimmed text with runs of blanks collapsed to one space."""
    return F.regexp_replace(F.trim(_col(c)), r"\s+", " ")


def clean_province(c) -> Column:
    """Province trimmed, with a trailing 省 ("province") removed."""
    return F.trim(F.regexp_replace(F.trim(_col(c)), "省$", ""))


def clean_sex(c) -> Column:
    """``M`` or ``F`` (also from lower case, 男 and 女); anything else is NULL."""
    s = F.upper(F.trim(_col(c)))
    return (
        F.when(s.isin("M", "男"), F.lit("M"))
        .when(s.isin("F", "女"), F.lit("F"))
        .otherwise(F.lit(None).cast("string"))
    )


def clean_phone(c) -> Column:
    """Digits only; a leading country code 86 is dropped when 13 digits remain."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    with_code = (F.length(digits) == 13) & digits.startswith("86")
    cleaned = F.when(with_code, F.substring(digits, 3, 11)).otherwise(digits)
    return F.when(F.length(cleaned) > 0, cleaned)


def clean_birthday(c) -> Column:
    """Birthday as a date; the placeholder 1900-01-01 and unparseable values are NULL."""
    d = parse_date(c)
    return F.when(d != F.lit(PLACEHOLDER_BIRTHDAY).cast("date"), d)


def parse_term(c) -> Column:
    """Payment term in years from text such as ``' 20'``, ``'20年'`` or full-width digits."""
    s = F.translate(F.trim(_col(c)), FULL_WIDTH_DIGITS, ASCII_DIGITS)
    s = F.trim(F.regexp_replace(s, "年$", ""))
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))


def clean_claim_item(c) -> Column:
    """Benefit type in lower case; Chinese labels mapped; unknown values NULL."""
    s = F.lower(F.trim(_col(c)))
    for alias, item in CLAIM_ITEM_ALIASES.items():
        s = F.when(s == F.lit(alias), F.lit(item)).otherwise(s)
    return F.when(s.isin(*CLAIM_ITEMS), s)


def completed_years(start, end) -> Column:
    """Whole years from ``start`` to ``end`` (both dates), counting anniversaries reached.

    An anniversary is ``add_months(start, 12 * k)``, so a 29 February start reaches its
    anniversary on 28 February. Negative when ``end`` is before ``start``.
    """
    start, end = _col(start), _col(end)
    guess = F.floor(F.months_between(end, start, roundOff=False) / 12).cast("int")
    reached_next = F.add_months(start, (guess + 1) * 12) <= end
    missed_this = F.add_months(start, guess * 12) > end
    return (
        guess
        + F.when(reached_next, F.lit(1)).otherwise(F.lit(0))
        - F.when(missed_this, F.lit(1)).otherwise(F.lit(0))
    )


def non_null(c) -> Column:
    """Aggregate: a non-NULL value of ``c`` among a group's rows (NULL if none).

    The smallest one is taken, so a rerun or a retried task always picks the same value and
    merging groups in any order gives the same result.
    """
    return F.min(_col(c))


def age_in_years(birth, at) -> Column:
    """Completed years of age on date ``at``: the year difference, less one before the birthday.

    The birthday is reached when (month, day) of ``at`` is not before that of ``birth``.
    """
    birth, at = _col(birth), _col(at)
    before = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth))
    )
    return (F.year(at) - F.year(birth) - F.when(before, F.lit(1)).otherwise(F.lit(0))).cast("int")
