"""Column expressions that turn landed text into typed values.

Every function takes and returns a Spark ``Column`` built from native
expressions, so parsing stays inside whole-stage code generation and works
with ANSI mode on: nothing here raises on bad input, it yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipoff.functions.util import as_col

# An integer, optionally followed by a zero fraction such as ".0" or ".00",
# with surrounding white space allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"
# A decimal number with optional exponent and surrounding white space; no
# "NaN", "inf" or type suffixes such as "1d", which a plain cast would accept.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An ISO date, alone or as the date part of an ISO timestamp.
_ISO_DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
# Three capitals after the home marker "vs." or the away marker "@" and white space.
_OPPONENT_PATTERN = r"(?:vs\.|@)\s+([A-Z]{3})"


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def normalize_game_id(c, width: int = 10) -> Column:
    """Canonical game id: all white space removed, one trailing ``.0`` removed,
    left-padded with zeros to ``width`` characters but never truncated."""
    s = F.regexp_replace(F.regexp_replace(as_col(c).cast("string"), r"\s", ""), r"\.0$", "")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def parse_integer_id(c) -> Column:
    """Text holding an integer (a zero fraction allowed) as bigint; else NULL.

    One pattern test guards the cast; the cast itself trims white space, and
    going through a decimal accepts the zero fraction without rounding large ids.
    """
    s = as_col(c).cast("string")
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("decimal(38,2)").try_cast("bigint"))


def parse_measure(c) -> Column:
    """Numeric text as double; empty text, ``NaN``, ``NA`` and other junk become NULL.

    A single anchored pattern test per value guards a cast that trims white space.
    """
    s = as_col(c).cast("string")
    return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))


def parse_game_date(c) -> Column:
    """An ISO date, or the date part of an ISO timestamp, as a date; else NULL."""
    s = as_col(c).cast("string")
    day = F.regexp_extract(s, _ISO_DATE_TEXT, 1)
    return F.when(s.rlike(_ISO_DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))


def encode_outcome(c) -> Column:
    """1 for exactly ``W``, 0 for exactly ``L``, NULL for anything else."""
    wl = as_col(c)
    return F.when(wl == "W", F.lit(1).cast("bigint")).when(wl == "L", F.lit(0).cast("bigint"))


def home_flag(c) -> Column:
    """1 when the matchup text contains the home marker ``vs.``; 0 otherwise, NULL included."""
    return F.coalesce(as_col(c).contains("vs."), F.lit(False)).cast("tinyint")


def opponent_abbreviation(c) -> Column:
    """The first three capitals after ``vs.`` or ``@`` and white space, else NULL."""
    m = as_col(c)
    return F.when(m.rlike(_OPPONENT_PATTERN), F.regexp_extract(m, _OPPONENT_PATTERN, 1))
