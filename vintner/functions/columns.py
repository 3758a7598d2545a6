"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value inside change hashes and key texts.
NULL_TEXT = "null"

# Java renders doubles with |x| >= 1e7 or |x| < 1e-3 as d.dddE±n; this splits such a rendering.
_EXPONENT_FORM = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(F.regexp_replace(text, "E.*$", ""), "[-.]", "")
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))


def _scientific(candidate: Column) -> Column:
    """Java ``%e`` text (``1.500e+17``) as ``1.5E17``."""
    text = F.regexp_replace(candidate, "e\\+?", "E")
    text = F.regexp_replace(text, "(\\.\\d*?)0+E", "$1E")
    return F.regexp_replace(text, "\\.E", ".0E")


def _positional(text: Column) -> Column:
    sign = F.regexp_extract(text, _EXPONENT_FORM, 1)
    digits = F.concat(F.regexp_extract(text, _EXPONENT_FORM, 2), F.regexp_extract(text, _EXPONENT_FORM, 3))
    exponent = F.regexp_extract(text, _EXPONENT_FORM, 4).cast("int")
    trimmed = F.regexp_replace(digits, "0+$", "")
    whole = F.when(
        F.length(digits) <= exponent + 1, F.rpad(digits, exponent + 1, "0")
    ).otherwise(F.substr(digits, F.lit(1), exponent + 1))
    fraction = F.regexp_replace(F.substr(digits, exponent + 2), "0+$", "")
    large = F.concat(whole, F.lit("."), F.when(F.length(fraction) == 0, F.lit("0")).otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), trimmed)
    positional = F.concat(sign, F.when(exponent >= 0, large).otherwise(small))
    return F.when(text.contains("E") & text.rlike(_EXPONENT_FORM), positional).otherwise(text)


def decimal_text(value: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, never with an exponent.

    ``265.6 -> '265.6'``, ``5.0 -> '5.0'``, ``1.0E-4 -> '0.0001'``, ``1.23456789E7 -> '12345678.9'``.
    Spark's cast gives the shortest digits except for rare values where the JVM's renderer adds a
    digit; when it shows 16 or more significant digits, the first of the 15-, 16- and 17-digit
    roundings that reads back as the same double is used instead. The result is then written in
    positional notation. It is the shortest form for every value whose shortest form has at most
    15 significant digits (all published figures) and always reads back as the same double.
    NULL stays NULL.
    """
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    candidates = [F.format_string(f"%.{p}e", col) for p in (14, 15, 16)]
    chosen = F.coalesce(*[F.when(c.cast("double") == col, _scientific(c)) for c in candidates])
    # Only long texts can have so many digits; the cheap look at the length spares the others the expressions.
    exact = F.when((F.length(text) > 16) & text.rlike("^-?[0-9]") & (_significant_digits(text) >= 16), chosen).otherwise(text)
    return _positional(exact)


def row_hash(value: str = "value", status: str = "status_code", symbol: str = "symbol_code") -> Column:
    """Change hash of a version: MD5 hex of ``V|S|Y`` with every NULL written ``null``.

    Only the value and the two publisher codes take part; release time, decimals and scale factor
    never change the hash.
    """
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(decimal_text(value), F.lit(NULL_TEXT)),
            F.coalesce(F.col(status).cast("string"), F.lit(NULL_TEXT)),
            F.coalesce(F.col(symbol).cast("string"), F.lit(NULL_TEXT)),
        )
    )


def same_figure(a: str, b: str) -> Column:
    """Whether two doubles have the same decimal text, so the same change hash: NULLs are equal, 0.0 and -0.0 differ."""
    return F.col(a).eqNullSafe(F.col(b)) & F.when(F.col(a) == 0, F.col(a).cast("string") == F.col(b).cast("string")).otherwise(True)


def is_month_start(day: Column | str) -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.dayofmonth(col) == 1


def date_key(day: Column | str) -> Column:
    """yyyymm integer key of a month."""
    col = F.col(day) if isinstance(day, str) else day
    return (F.year(col) * 100 + F.month(col)).cast("int")


def date_key_to_month(key: Column | str) -> Column:
    """First day of the month a yyyymm key names."""
    col = F.col(key) if isinstance(key, str) else key
    return F.make_date((col / 100).cast("int"), (col % 100).cast("int"), F.lit(1))


def month_index(day: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``. Consecutive months differ by one."""
    col = F.col(day) if isinstance(day, str) else day
    return F.year(col) * 12 + F.month(col) - 1


def year_month(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, "yyyy-MM")


# Distance from a decimal tie within which a value counts as the tie. Means and sums of published
# figures carry floating-point noise of about 1e-15 that differs with summation order; nudging by
# this much first makes the result the same whatever the order.
TIE_TOLERANCE = 1e-9


def round_half_away(value: Column, places: int) -> Column:
    """Round half away from zero, treating values within ``TIE_TOLERANCE`` of a tie as the tie."""
    return F.round(value + F.signum(value) * F.lit(TIE_TOLERANCE), places)


def round_half_up_tenths(value: Column) -> Column:
    """``floor(10 * x + 0.5) / 10``: halves go up, toward positive infinity."""
    return F.floor(value * 10 + 0.5) / 10


def key_text(*cols: Column | str) -> Column:
    """Join key values with ``|``, dates as ``yyyy-MM-dd`` and NULL as ``null``."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_TEXT)))
    return F.concat_ws("|", *parts)
