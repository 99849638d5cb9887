"""Column expressions for name matching, labels and small scalar helpers.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.rules import BUILDING_ERAS, FIDUCIARY_PHRASES, UNKNOWN_ERA, Rules

_REGEX_META = set(".^$*+?{}[]\\|()")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_match(col, pattern: str) -> Column:
    """True where ``col`` matches ``pattern`` (case-sensitive).

    Patterns without regular-expression syntax are tested with ``contains``,
    which is a plain substring search and much cheaper than a regex.
    """
    c = _col(col)
    if any(ch in _REGEX_META for ch in pattern):
        return c.rlike(pattern)
    return c.contains(pattern)


def matches_any(col, patterns: Iterable[str]) -> Column:
    """``col ~ ANY(patterns)``: some pattern matches.  NULL input gives NULL."""
    tests = [pattern_match(col, p) for p in patterns]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def misses_any(col, patterns: Iterable[str]) -> Column:
    """``col !~ ANY(patterns)``: some pattern does *not* match.  NULL input gives NULL.

    Note this is true for almost every name: it is false only when every
    pattern matches.
    """
    tests = [~pattern_match(col, p) for p in patterns]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def matches_none(col, patterns: Iterable[str]) -> Column:
    """Not NULL and no pattern matches."""
    c = _col(col)
    return c.isNotNull() & ~F.coalesce(matches_any(c, patterns), F.lit(False))


def is_kept_party(name, rules: Rules) -> Column:
    """Boolean (never NULL) telling whether a party survives the fiduciary exclusion."""
    c = _col(name)
    if rules.intended:
        return matches_none(c, rules.fiduciary_phrases)
    return F.coalesce(misses_any(c, rules.fiduciary_phrases), F.lit(False))


def is_fiduciary_excluded(name, phrases: Iterable[str] = FIDUCIARY_PHRASES) -> Column:
    """Rows the literal exclusion removes: NULL names and names holding every phrase."""
    c = _col(name)
    return c.isNull() | ~F.coalesce(misses_any(c, phrases), F.lit(True))


def owner_type(name, keywords: Iterable[str]) -> Column:
    """``'corp'`` when the name holds any keyword, else ``'person'`` (NULL names too)."""
    return F.when(matches_any(name, keywords), F.lit("corp")).otherwise(F.lit("person"))


def keyword_mask(name, keywords: Iterable[str]) -> Column:
    """Integer bit mask of the keywords a name holds (bit i for keyword i); 0 for NULL."""
    bits = [
        F.when(pattern_match(name, kw), F.lit(1 << i)).otherwise(F.lit(0))
        for i, kw in enumerate(keywords)
    ]
    return reduce(lambda a, b: a + b, bits)


def full_mask(keywords: Iterable[str]) -> int:
    return (1 << len(tuple(keywords))) - 1


def check_rollup_keywords(keywords: Iterable[str]) -> None:
    """The per-deed bit-mask roll-up equals matching the ``', '``-joined names
    only when no keyword can match across the separator.  Reject keywords that could."""
    for kw in keywords:
        if any(ch in _REGEX_META for ch in kw) or "," in kw or kw.startswith(" "):
            raise ValueError(
                f"keyword {kw!r} could match across joined names; "
                "use combined_deeds and match its name strings instead"
            )


def neighborhood(zipcode, areas: Mapping[str, str]) -> Column:
    """Area label of a ZIP code from ``areas``; NULL outside them."""
    c = _col(zipcode)
    expr = None
    for label in dict.fromkeys(areas.values()):
        zips = [z for z, a in areas.items() if a == label]
        expr = (F.when(c.isin(zips), F.lit(label)) if expr is None
                else expr.when(c.isin(zips), F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def sale_year(date) -> Column:
    """Calendar year of a date, as INT."""
    return F.year(_col(date))


def building_era(yearbuilt, eras=BUILDING_ERAS) -> Column:
    """Construction era of a lot: the name of the last era in ``eras`` (start year,
    name; ascending) whose start it reaches, ``before_<first start>`` below all of
    them, and ``unknown`` where the year is 0 or NULL (not recorded)."""
    c = _col(yearbuilt)
    era = F.when(c.isNull() | (c <= 0), F.lit(UNKNOWN_ERA))
    for start, name in reversed(eras):
        era = era.when(c >= start, F.lit(name))
    return era.otherwise(F.lit(f"before_{eras[0][0]}"))


def sale_timestamp(date) -> Column:
    """A date as midnight without time zone."""
    return _col(date).cast("timestamp_ntz")


def ratio(numerator, denominator) -> Column:
    """Non-integer division; NULL when either side is NULL or the denominator is 0."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)


def trim_text(col) -> Column:
    return F.trim(_col(col))


def band_name(col, prefix: str = "bldg_sales_") -> Column:
    """Strip the band prefix from a band column name."""
    return F.regexp_replace(_col(col), "^" + prefix, "")


def majority_label(part, total, yes: str = "corp", no: str = "person") -> Column:
    """``yes`` on a strict majority (``part > total / 2``), else ``no``; a tie is ``no``."""
    return F.when(_col(part) > _col(total) / 2, F.lit(yes)).otherwise(F.lit(no))
