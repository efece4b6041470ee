"""Mapping the city a user typed to one canonical label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expr import col_

# Canonical city labels and the spellings (after trimming outer spaces and
# lower-casing) that map to them. 'north  sinai' has two inner spaces; the
# correctly spelt 'north sinai' is deliberately not in the list.
CITY_ALIASES: dict[str, tuple[str, ...]] = {
    "Cairo": ("cario", "cairo"),
    "North Sinai": ("northsinai", "north  sinai", "sinai"),
    "Giza": ("giza", "gizaa", "giiza"),
    "Alexandria": ("alex", "alexandria", "alaxandria"),
}
UNKNOWN_CITY = "Unknown"


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_(c))


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; accented and other non-ASCII letters are left as typed."""
    return F.translate(col_(c), ASCII_UPPER, ASCII_LOWER)


def canonical_city(
    c: Column | str,
    aliases: dict[str, tuple[str, ...]] = CITY_ALIASES,
    default: str = UNKNOWN_CITY,
) -> Column:
    """Label for a typed city; NULL and any unlisted spelling give ``default``.

    Only outer ASCII spaces are trimmed and only ASCII letters are lower-cased,
    so an accented or dotted capital (such as a Turkish dotted I) is not
    silently folded into a canonical spelling.
    """
    key = ascii_lower(trim_spaces(c))
    expr = None
    for label, spellings in aliases.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
