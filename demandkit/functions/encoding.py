"""Numeric encodings of the customer attributes of purchase rows.

Matching is exact, and a value outside a code list fails the job through
``raise_error`` instead of silently becoming null, so a new age band or a
typo in the feed is noticed before a model is trained on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes: M is 1, F is 0.
GENDER_CODES = {"M": 1, "F": 0}

# Age bands and the number that stands for each band.
AGE_CODES = {"0-17": 15, "18-25": 21, "26-35": 30, "36-45": 40, "46-50": 48, "51-55": 53,
             "55+": 60}

# Years in the current city: '4+' stands for 4; other values are plain digits.
STAY_OPEN_BAND = ("4+", 4)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _fail(name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"unlisted {name} value: "),
                                  F.coalesce(c.cast("string"), F.lit("NULL"))))


def encode_codes(col: Column | str, codes: dict[str, int], name: str,
                 strict: bool = True) -> Column:
    """Map text values to integer codes; any other value fails the job
    (or gives null when ``strict`` is False)."""
    c = _c(col)
    expr = None
    for value, code in codes.items():
        expr = (F.when(c == value, F.lit(code)) if expr is None
                else expr.when(c == value, F.lit(code)))
    return expr.otherwise(_fail(name, c) if strict else F.lit(None)).cast("int")


def encode_gender(col: Column | str = "gender", strict: bool = True) -> Column:
    return encode_codes(col, GENDER_CODES, "gender", strict)


def encode_age(col: Column | str = "age", strict: bool = True) -> Column:
    return encode_codes(col, AGE_CODES, "age", strict)


def encode_stay(col: Column | str = "stay_in_current_city_years", strict: bool = True) -> Column:
    """'4+' gives 4, digits give that integer, anything else fails the job
    (or gives null when ``strict`` is False)."""
    c = _c(col)
    band, code = STAY_OPEN_BAND
    other = _fail("stay_in_current_city_years", c) if strict else F.lit(None)
    return (F.when(c == band, F.lit(code))
            .when(c.rlike(r"^[0-9]+$"), c.cast("int"))
            .otherwise(other)).cast("int")


def indicator(col: Column | str, level: str) -> Column:
    """1 when the value equals ``level`` exactly, else 0 (also for null)."""
    return F.coalesce((_c(col) == F.lit(level)).cast("int"), F.lit(0))
