"""Helpers for cleaning and parsing manually entered text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove(text: Column, substring: str) -> Column:
    """Remove all occurrences of ``substring``."""
    return replace(text, lit(substring), lit(""))


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping`` in a single pass, leaving other values unchanged."""
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Return whether the text contains any of ``words`` (case-sensitive)."""
    return reduce(or_, (text.contains(word) for word in words), lit(False))


def drop_undecodable(content: Column) -> Column:
    """Convert bytes or text to valid UTF-8, dropping invalid bytes and replacement characters."""
    return remove(make_valid_utf8(content.cast("string")), "\N{REPLACEMENT CHARACTER}")


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` as a date, or return null.

    Spark's cast validates the date but accepts many more formats, so the format is checked first.
    Unlike pattern parsing, this does not depend on the session's time zone or parser policy.
    """
    iso_date = when(text.rlike(_ISO_DATE), F.substring(text, 1, 10)).when(
        text.rlike(_US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return iso_date.try_cast("date")


def sql_literal(value: str | int | None) -> str:
    """Render a value as a SQL literal, hex-encoding strings that parser settings could affect."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if re.fullmatch(r"[\w $,./+-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
