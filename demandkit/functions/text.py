"""Column expressions for coordinate keys, addresses and bases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places that identify a pickup point.
POINT_DECIMALS = 4
#: Every character that counts as white space, line breaks and no-break spaces among them.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def round_coord(col: Column | str, decimals: int = POINT_DECIMALS) -> Column:
    """Round half away from zero to ``decimals`` places (a double)."""
    return F.round(_c(col), decimals)


def fixed_decimal_text(col: Column | str, decimals: int = POINT_DECIMALS) -> Column:
    """Plain decimal text with exactly ``decimals`` places and no exponent."""
    return F.round(_c(col), decimals).cast(f"decimal(18,{decimals})").cast("string")


def point_key(lat: Column | str, lon: Column | str, decimals: int = POINT_DECIMALS) -> Column:
    """'lat:lon' text key of a point, each value with exactly ``decimals`` places.

    Null when either coordinate is null.
    """
    return F.concat(fixed_decimal_text(lat, decimals), F.lit(":"),
                    fixed_decimal_text(lon, decimals))


def shortest_decimal_text(col: Column | str, decimals: int = POINT_DECIMALS) -> Column:
    """Shortest text of a rounded value: trailing zeros and a bare point dropped.

    40.7500 gives '40.75' and -74.0000 gives '-74'.
    """
    fixed = fixed_decimal_text(col, decimals)
    no_zeros = F.regexp_replace(fixed, r"0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", "")


def parse_point_key(col: Column | str) -> tuple[Column, Column]:
    """(lat, lon) doubles of a 'lat:lon' text, both null unless it reads so."""
    c = trimmed(col)
    pattern = r"^(-?\d+(?:\.\d+)?):(-?\d+(?:\.\d+)?)\z"
    ok = c.rlike(pattern)
    lat = F.when(ok, F.regexp_extract(c, pattern, 1).cast("double"))
    lon = F.when(ok, F.regexp_extract(c, pattern, 2).cast("double"))
    return lat, lon


def first_segment(col: Column | str, sep: str = ";") -> Column:
    """Text up to, not including, the first ``sep`` (all of it if none)."""
    return F.substring_index(_c(col), sep, 1)


def is_blank(col: Column | str) -> Column:
    """True for null text and text that is empty after trimming."""
    c = _c(col)
    return c.isNull() | (trimmed(c) == "")


def normalize_base(col: Column | str) -> Column:
    """Dispatching base code with surrounding white space removed, upper case."""
    return F.upper(trimmed(col))


def normalize_name(col: Column | str) -> Column:
    """Upper case, white-space runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(_c(col)), r"\s+", " "))
