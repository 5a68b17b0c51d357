"""Cleansing and standardisation rules as ``Column`` expressions.

Each function returns an expression that Spark evaluates inside whole-stage code generation; none
needs a UDF. ``trim`` here always means removing U+0020 spaces only: tabs and other white space
stay, as in the source systems.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code tables of the CRM system: code (trimmed, upper case) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings (trimmed, upper case) per label.
GENDER_SPELLINGS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# ERP country codes (trimmed, upper case) per country name.
COUNTRY_CODES = {"Germany": ["DE"], "United States": ["US", "USA"]}

# Legacy prefix of ERP demographics customer numbers.
LEGACY_PREFIX = "NAS"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Comparison form of a text key: upper case without trailing spaces.

    The source systems compare text ignoring case and trailing spaces. Joins, windows and lookups
    on text keys go through this form; outputs keep the original values.
    """
    return F.upper(F.rtrim(col(c)))


def trim_text(c: Column | str) -> Column:
    """Remove U+0020 spaces from both ends; NULL stays NULL."""
    return F.trim(col(c))


def _normalised_code(c: Column | str) -> Column:
    return F.upper(F.trim(col(c)))


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Trim, upper-case and decode a code; anything else, NULL included, gives ``default``."""
    norm = _normalised_code(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(norm == code, label) if expr is None else expr.when(norm == code, label)
    return expr.otherwise(default)


def map_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Map several spellings to one label; anything else, NULL included, gives ``default``."""
    norm = _normalised_code(c)
    expr = None
    for label, spellings in groups.items():
        hit = norm.isin(list(spellings))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(default)


def standardize_values(
    c: Column | str, groups: Mapping[str, Sequence[str]], blank: str = NOT_AVAILABLE
) -> Column:
    """Replace known codes by their label and blanks by ``blank``; other values pass through
    trimmed, in their original case."""
    trimmed = trim_text(c)
    norm = F.upper(trimmed)
    expr = None
    for label, codes in groups.items():
        hit = norm.isin(list(codes))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    expr = expr.when(trimmed.isNull() | (trimmed == ""), blank)
    return expr.otherwise(trimmed)


def key_head(c: Column | str, length: int = 5) -> Column:
    """Characters 1..length of a composite key with every '-' replaced by '_' (the category id)."""
    return F.translate(F.substr(col(c), F.lit(1), F.lit(length)), "-", "_")


def key_tail(c: Column | str, start: int = 7) -> Column:
    """Characters ``start`` onward of a composite key ('' when shorter; the product number)."""
    return F.substr(col(c), F.lit(start))


def split_composite_key(c: Column | str, head_len: int = 5, tail_start: int = 7) -> tuple[Column, Column]:
    """Split a product key by position, not by delimiter: (category id, product number)."""
    return key_head(c, head_len), key_tail(c, tail_start)


def strip_prefix(c: Column | str, prefix: str = LEGACY_PREFIX) -> Column:
    """Remove one leading ``prefix`` matched in any case; nothing is trimmed first."""
    c = col(c)
    n = len(prefix)
    starts = F.upper(F.substr(c, F.lit(1), F.lit(n))) == prefix.upper()
    return F.when(starts, F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def fill_null(c: Column | str, value: int = 0) -> Column:
    """NULL becomes ``value``; everything else, negatives included, stays."""
    return F.coalesce(col(c), F.lit(value))


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL, 0, a value that is not 8 characters long as decimal text, or an impossible calendar date
    gives NULL. With ``strict`` an impossible 8-digit date raises instead, as the source's loader
    aborts on it. The date is built from the digits by integer arithmetic, with no text parsing.
    """
    v = col(c)
    year, month, day = F.floor(v / 10000), F.floor(v / 100) % 100, v % 100
    if strict:
        built = F.make_date(year, month, day)
    else:
        built = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    # Exactly 8 characters as text: a positive 8-digit number (a negative one has at most 7 digits
    # and never parses).
    return F.when((v >= 10_000_000) & (v <= 99_999_999), built)


def null_future_date(c: Column | str, as_of: dt.date) -> Column:
    """Dates later than ``as_of`` become NULL; ``as_of`` itself and old dates stay."""
    c = col(c)
    return F.when(c <= F.lit(as_of), c)


def reconcile_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Sales amount repaired to quantity x |price| when missing, not positive or inconsistent.

    Reads the raw row only. When quantity or price is NULL the consistency test is unknown and a
    positive amount stays.
    """
    amount, qty, price = col(amount), col(qty), col(price)
    expected = qty * F.abs(price)
    bad = amount.isNull() | (amount <= 0) | (qty.isNotNull() & price.isNotNull() & (amount != expected))
    return F.when(bad, expected).otherwise(amount)


def derive_unit_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price derived as raw amount / quantity (truncated toward zero) when the price is
    missing or not positive; NULL when quantity is 0 or a factor is NULL."""
    amount, qty, price = col(amount), col(qty), col(price)
    derived = F.call_function("div", amount, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``unknown`` or NULL, then the fallback, then ``unknown``."""
    primary = col(primary)
    return F.when(primary != unknown, primary).otherwise(F.coalesce(col(fallback), F.lit(unknown)))


def load_timestamp(load_ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of the load time, independent of the session time zone."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
