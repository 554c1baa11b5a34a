"""Exact decimal arithmetic for report figures.

Scores are stored as decimal(5,4) and reports show means rounded half away
from zero. Spark's plain ``avg`` of a decimal(5,4) keeps only eight places,
so rounding that again can land on the wrong side of a half. These helpers
keep twenty places before the final rounding, which is exact for any group
of fewer than 10^15 rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a decimal number: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def dec(value: str | int | float, precision: int = 10, scale: int = 4) -> Column:
    """A decimal literal, so comparisons and constants stay exact."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def exact_avg(c: Column | str) -> Column:
    """Mean of a decimal column with twenty places (decimal(28,20))."""
    return F.avg(F.col(c).cast("decimal(24,16)") if isinstance(c, str) else c.cast("decimal(24,16)"))


def exact_mean(total: Column, n: Column) -> Column:
    """total / n with twenty places; NULL when n is zero or NULL."""
    return total.cast("decimal(38,20)") / F.nullif(n, F.lit(0)).cast("decimal(18,0)")


def round_half_up(c: Column, places: int, precision: int = 10) -> Column:
    """Round half away from zero and fix the result type to decimal(precision, places)."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def avg4(c: Column | str) -> Column:
    """Exact mean rounded half away from zero to four places, as decimal(10,4)."""
    return round_half_up(exact_avg(c), 4)


def mean4(total: Column, n: Column) -> Column:
    """Rounded mean from a pre-aggregated sum and count, as decimal(10,4)."""
    return round_half_up(exact_mean(total, n), 4)


def round_double(c: Column, places: int) -> Column:
    """Round a double half away from zero via decimal, so 0.90665 gives 0.9067.

    The double is first fixed to ten places, which absorbs binary
    representation error before the decimal rounding.
    """
    return F.round(c.cast("decimal(30,10)"), places).cast("double")


def round_double_to_decimal(c: Column, places: int, precision: int = 10) -> Column:
    return F.round(c.cast("decimal(30,10)"), places).cast(f"decimal({precision},{places})")


def parse_decimal(text: Column, trim: bool = True) -> Column:
    """Text as decimal(38,18) when it is a decimal number, else NULL (never an error)."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)"))


def number_key(text: Column) -> Column:
    """Equal text for equal decimal numbers of any size, like 1e-3 and 0.001; NULL for other text."""
    t = F.trim(text)
    part = lambda k: F.regexp_extract(t, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", k)
    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    core = F.rtrim(digits, F.lit("0"))
    power = (F.coalesce(part(4).try_cast("decimal(30,0)"), F.lit(0)) - F.length(part(3))
             + F.length(digits) - F.length(core))
    sign = F.when(part(1) == "-", "-").otherwise("")
    return F.when(t.rlike(DECIMAL_TEXT), F.when(core == "", "0").otherwise(F.concat(sign, core, F.lit("e"), power)))


def number_order(text: Column) -> Column:
    """A value that sorts decimal numbers of any size, equal for equal numbers; NULL for other text."""
    key = number_key(text)
    digits = F.regexp_extract(key, r"^-?([0-9]+)", 1)
    power = F.coalesce(F.regexp_extract(key, r"e(.*)", 1).try_cast("decimal(30,0)"), F.lit(0)) + F.length(digits)
    below = key.startswith("-")
    # Below zero more is less: powers change sign, digits are mirrored, and a longer fraction comes first.
    return F.when(key.isNotNull(), F.struct(
        F.when(below, -1).when(key == "0", 0).otherwise(1).alias("sign"),
        F.when(key == "0", F.lit(0)).when(below, -power).otherwise(power).cast("decimal(38,0)").alias("power"),
        F.when(below, F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))).otherwise(digits).alias("digits")))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is zero."""
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


def bytes_to_gib(total_bytes: Column, places: int = 3) -> Column:
    """An integer byte count in GiB, rounded half away from zero, as decimal(38, places).

    Integer arithmetic only: sign(b) * floor((|b| * 2 * 10^p + 2^30) / 2^31) / 10^p,
    exact for any byte total below 10^30.
    """
    scale = 10 ** places
    b = total_bytes.cast("decimal(38,0)")
    d = F.lit(2 ** 31).cast("decimal(38,0)")
    m = F.abs(b) * F.lit(2 * scale).cast("decimal(38,0)") + F.lit(2 ** 30).cast("decimal(38,0)")
    whole = ((m - m % d) / d).cast("decimal(38,0)")
    signed = F.when(b < 0, -whole).otherwise(whole)
    return (signed / F.lit(scale).cast("decimal(10,0)")).cast(f"decimal(38,{places})")
