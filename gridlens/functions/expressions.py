"""Column expressions shared by the reports and loaders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.labels import PRICE_BANDS

# Decimal type used for exact sums of doubles: 26 integer and 12 fractional
# digits. A double is converted through its shortest decimal text.
EXACT = "decimal(38,12)"
# Narrower type that leaves room for the half-up division of a mean.
_MEAN_INPUT = "decimal(32,12)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """A double as an exact decimal, null for NaN, infinities or overflow."""
    return col_of(c).try_cast(EXACT)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a double column; null when every value is null."""
    return F.sum(exact(c))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a decimal (or a double, through its decimal text) half up and
    return a double."""
    c = col_of(c)
    return F.round(c.try_cast(EXACT), places).cast("double")


def half_up_quotient(num: str | Column, den: str | Column, places: int = 2,
                     factor: int = 1) -> Column:
    """factor * num / den rounded half up to `places`, decided exactly with
    integral division on decimals; a double, null on a null or zero
    divisor.

    round(q) = sign(q) * floor((2 * |factor * num| * 10^p + |den|) / (2 * |den|)).
    """
    a = col_of(num).cast(_MEAN_INPUT)
    b = col_of(den).cast(_MEAN_INPUT)
    scale = 10 ** places
    numerator = F.abs(a) * F.lit(2 * scale * factor) + F.abs(b)
    quotient = F.call_function("div", numerator, F.abs(b) * F.lit(2))
    sign = F.signum(a) * F.signum(b)
    return F.when(b != 0, (sign * quotient / F.lit(scale)).cast("double"))


def mean_half_up(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Exact mean total / count rounded half up, as a double; null for an
    empty group, however many rows the group has."""
    return half_up_quotient(total, col_of(count).cast("decimal(20,0)"), places)


def exact_pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 * part / whole on exact decimals, rounded half up; null on a null
    or zero divisor."""
    return half_up_quotient(part, whole, places, factor=100)


def fold(c: str | Column) -> Column:
    """Case-folded text for comparisons that ignore case (accents kept)."""
    return F.lower(col_of(c))


def label_equals(c: str | Column, text: str) -> Column:
    """Null-safe, case-insensitive equality with a label; false for null."""
    return F.coalesce(fold(c) == F.lit(text.lower()), F.lit(False))


def label_in(c: str | Column, members: Iterable[str]) -> Column:
    """Case-insensitive membership in a label list; false for null."""
    return F.coalesce(fold(c).isin([m.lower() for m in members]), F.lit(False))


def capitalize_first(c: str | Column) -> Column:
    """First character upper-cased and the rest lower-cased, Unicode-aware
    ('reino UNIDO' gives 'Reino unido')."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def time_band(c: str | Column) -> Column:
    """Half-open time-of-day band of an HH:mm:ss text, null for null."""
    c = col_of(c)
    names = [n for n, _ in PRICE_BANDS]
    starts = [f"{h:02d}:00:00" for _, h in PRICE_BANDS]
    expr = F.when(c.isNull(), None)
    for i in range(len(names) - 1, 0, -1):
        expr = expr.when(c >= F.lit(starts[i]), F.lit(names[i]))
    return expr.otherwise(F.lit(names[0]))


def plain_number_text(c: str | Column) -> Column:
    """Shortest decimal text of a double that reads back as the same double,
    without an exponent: 1.23456789E7 gives 12345678.9 and 1.0E-5 gives
    0.00001. Null stays null."""
    s = col_of(c).cast("double").cast("string")
    pattern = r"^(-?)(\d)\.(\d*)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, pattern, 4)
    point = F.lit(1) + F.when(exp == "", F.lit(0)).otherwise(exp.cast("int"))
    n = F.length(digits)
    big = F.concat(sign, digits, F.repeat(F.lit("0"), F.greatest(point - n, F.lit(0))), F.lit(".0"))
    mid = F.concat(sign, digits.substr(F.lit(1), point), F.lit("."),
                   digits.substr(point + 1, F.lit(1 << 30)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = (F.when(point >= n, big)
                .when(point > 0, mid)
                .otherwise(small))
    return F.when(s.rlike(pattern), expanded).otherwise(s)


def value_text(c: str | Column, dtype: str) -> Column:
    """Render an audited value as text: dates yyyy-MM-dd, doubles through
    plain_number_text, strings as stored; null stays null."""
    c = col_of(c)
    if dtype == "double":
        return plain_number_text(c)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def display_amount(c: str | Column) -> Column:
    """Amount as display text with thousands separators and two decimals
    ('-255,503,026.61'); an em dash for null."""
    c = col_of(c)
    return F.coalesce(F.format_number(c.try_cast("decimal(38,2)"), 2), F.lit("—"))


def year_of(c: str | Column = "day") -> Column:
    return F.year(col_of(c)).cast("int")


def month_of(c: str | Column = "day") -> Column:
    return F.month(col_of(c)).cast("int")
