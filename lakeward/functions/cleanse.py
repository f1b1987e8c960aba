"""Column -> Column cleansing expressions used by the silver layer.

All are built from Spark built-ins, so they stay inside whole-stage code generation.
"Trim" always means removing outer U+0020 spaces only; tabs and no-break spaces stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the source systems (code after trimming and upper-casing -> label).
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings (after trimming and upper-casing) -> label.
ERP_GENDER_SPELLINGS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country abbreviations (after trimming and upper-casing) -> country name.
COUNTRY_ABBREVIATIONS = {"US": "United States", "USA": "United States", "DE": "Germany"}
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def has_outer_spaces(c: Column | str) -> Column:
    """True when the value differs from itself trimmed of outer spaces; NULL gives false."""
    c = _col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def decode(c: Column | str, codes: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a trimmed, upper-cased code through ``codes``; anything else (NULL included) is ``default``."""
    key = F.upper(trim_spaces(c))
    expr = None
    for code, label in codes.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    return expr.otherwise(default)


def standardize_country(c: Column | str) -> Column:
    """Abbreviations become country names, NULL or blank becomes Unknown, others pass through untouched."""
    c = _col(c)
    trimmed = trim_spaces(c)
    key = F.upper(trimmed)
    expr = F.when(c.isNull() | (trimmed == ""), F.lit(UNKNOWN))
    for code, name in COUNTRY_ABBREVIATIONS.items():
        expr = expr.when(key == code, name)
    return expr.otherwise(c)


def category_id(product_key: Column | str) -> Column:
    """Characters 1-5 of the trimmed product key with '-' turned into '_'."""
    return F.replace(F.substring(trim_spaces(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key: Column | str) -> Column:
    """The trimmed product key from its 7th character on."""
    return F.substr(trim_spaces(product_key), F.lit(7))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming first)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_all(c: Column | str, fragment: str) -> Column:
    """Remove every occurrence of ``fragment``."""
    return F.replace(_col(c), F.lit(fragment), F.lit(""))


def int_date_text(n: Column | str) -> Column:
    """Decimal text of an integer date, sign included."""
    return _col(n).cast("string")


def eight_characters(n: Column | str) -> Column:
    """Whether an integer's decimal text, sign included, is 8 characters long (numeric test)."""
    n = _col(n)
    return n.between(10_000_000, 99_999_999) | n.between(-9_999_999, -1_000_000)


def int_to_date(n: Column | str) -> Column:
    """yyyymmdd integer to DATE.

    NULL when the value is NULL, 0, or its decimal text is not 8 characters long.
    An 8-character value that names no calendar day fails the job (ANSI ``make_date``).
    The date is assembled from integer arithmetic, which avoids formatting and parsing text.
    """
    n = _col(n)
    year = F.floor(n / 10_000).cast("int")
    month = (F.floor(n / 100) % 100).cast("int")
    day = (n % 100).cast("int")
    return F.when(eight_characters(n), F.make_date(year, month, day))


def valid_int_date(n: Column | str) -> Column:
    """yyyymmdd integer to DATE, NULL for anything that is not an 8-digit real date (never fails)."""
    n = _col(n)
    text = int_date_text(n)
    return F.when((n > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Amount repair: quantity x |price| replaces a NULL, non-positive or inconsistent amount.

    Reads the raw price, not the repaired one.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | F.coalesce(derived != s, F.lit(False))
    return F.when(bad, derived).otherwise(s)


def repaired_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Price repair: a NULL or non-positive price becomes raw amount / quantity, truncated toward zero.

    NULL when the amount or quantity is NULL or the quantity is 0.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.when(q != 0, (s.cast("bigint") / q).cast("bigint")).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def null_after(d: Column | str, as_of: Column) -> Column:
    """Dates after ``as_of`` become NULL; earlier dates stay."""
    d = _col(d)
    return F.when(d <= as_of, d)


def first_valid(candidates: list[Column], accepted: list[str], default: str) -> Column:
    """The first candidate whose value is in ``accepted``, else ``default``."""
    picks = [F.when(c.isin(accepted), c) for c in candidates]
    return F.coalesce(*picks, F.lit(default))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
