"""Scalar column expressions shared by the loaders, marts and reports.

Everything here is a built-in ``Column`` expression, so it stays inside
whole-stage code generation. None of them depends on ANSI mode: malformed text
gives NULL through ``try_`` functions and anchored patterns, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; group 1 is the integer part.
_LENIENT_INT = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date and time to the second, with an optional Z or +hh:mm offset.
_ISO_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# A season such as 2024-2025, as a whole token; a schedule's name has the league id before it.
_SEASON_IN_NAME = r"(?<![0-9])(?<!^events-)([0-9]{4}-[0-9]{4})(?![0-9])"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Numbers that a parser would write back differently: with a fraction or exponent, minus zero, or very long.
_FRAGILE_NUMBER = r"(^|[:,\[])[ \t\r\n]*-?(0[.eE]|[0-9]+[.eE]|[0-9]{18}|(?<=-)0)"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim leading and trailing spaces only (tabs stay); NULL stays NULL."""
    return F.trim(_c(c))


def lenient_integer(c, type_name: str = "bigint") -> Column:
    """Text to an integer the forgiving way.

    Trimmed text of the form sign, digits, optional fraction gives its integer
    part (``"1.9"`` gives 1); anything else, or a value out of range for the
    type, gives NULL.
    """
    digits = F.regexp_extract(F.trim(_c(c)), _LENIENT_INT, 1)
    return digits.try_cast(type_name)


def stat_number(c) -> Column:
    """Statistic text to a double: blank is NULL, ``%`` signs are dropped."""
    t = F.trim(_c(c))
    number = F.trim(F.regexp_replace(t, "%", ""))
    return F.when(number.rlike(DECIMAL), number.try_cast("double"))


def parse_date(c) -> Column:
    """Exactly ``yyyy-MM-dd`` (not trimmed) to a date; anything else is NULL."""
    c = _c(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss`` read as UTC, with an explicit offset applied.

    The text is given an explicit ``+00:00`` when it carries no offset, so the
    instant does not depend on the session time zone.
    """
    c = _c(c)
    base = F.regexp_extract(c, _ISO_TIMESTAMP, 1)
    offset = F.regexp_extract(c, _ISO_TIMESTAMP, 2)
    text = F.concat(base, F.when(offset == "", F.lit("+00:00")).otherwise(offset))
    return F.when(c.rlike(_ISO_TIMESTAMP), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def postponed_flag(c) -> Column:
    """True only when the trimmed text is exactly lower-case ``yes``."""
    return F.coalesce(F.trim(_c(c)) == "yes", F.lit(False))


def side_label(c) -> Column:
    """``Yes`` is the home side, ``No`` the away side, anything else NULL."""
    c = _c(c)
    return F.when(c == "Yes", F.lit("home")).when(c == "No", F.lit("away"))


def match_points(own, other) -> Column:
    """League points for a side: 3 win, 1 draw, 0 loss, NULL without both scores."""
    own, other = _c(own), _c(other)
    return F.when(own > other, F.lit(3)).when(own == other, F.lit(1)).when(own < other, F.lit(0))


def base_name(c) -> Column:
    """Text after the last ``/`` of a path or URI."""
    return F.substring_index(_c(c), "/", -1)


def season_from_file(c) -> Column:
    """First ``yyyy-yyyy`` text in a file's base name, NULL when there is none."""
    return F.nullif(F.regexp_extract(base_name(c), _SEASON_IN_NAME, 1), F.lit(""))


def name_matches(c, include: list[str], exclude: list[str]) -> Column:
    """Case-insensitive substring test: every ``include`` and no ``exclude`` word.

    A NULL name never matches.
    """
    low = F.lower(_c(c))
    cond = F.lit(True)
    for word in include:
        cond = cond & low.contains(word.lower())
    for word in exclude:
        cond = cond & ~low.contains(word.lower())
    return F.coalesce(cond, F.lit(False))


def format_request(template: str, *keys) -> Column:
    """Build an endpoint or file name from a ``%s`` template and key columns."""
    return F.format_string(template, *[_c(k) for k in keys])


def present_text(c) -> Column:
    """True when a raw value is neither NULL nor empty text (``"0"`` passes)."""
    return F.coalesce(_c(c) != "", F.lit(False))


def is_finished(status, home_score, away_score) -> Column:
    """A played match: status Match Finished or FT and both scores known."""
    return (
        _c(status).isin("Match Finished", "FT")
        & _c(home_score).isNotNull()
        & _c(away_score).isNotNull()
    )


def parse_json(c) -> Column:
    """JSON text to a variant that holds each number as text, exactly as sent.

    ``25.0``, ``1.50`` and ``1e3`` come back unchanged when read as strings. Invalid JSON gives NULL.
    """
    text = _c(c)
    # Control characters, which JSON cannot hold, stand in for escaped backslashes and quotes; then quotes only part strings from the rest.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(plain, '"'), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, _JSON_NUMBER, '"$0"')).otherwise(part))
    quoted = F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.try_parse_json(F.when(text.rlike(_FRAGILE_NUMBER) & ~text.rlike("[\x01\x02]"), quoted).otherwise(text))
