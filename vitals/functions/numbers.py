"""Lenient number parsing and number formatting.

Providers send numbers both quoted and bare, sometimes with blanks or junk.
Decoders therefore read every numeric JSON leaf as text and convert it here:
unparsable text becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or a NaN or
# infinity spelling; surrounding white space is allowed.  Anything else
# (empty text, "abc", Java-only suffixes such as "1d") is not a number.
_NUMBER = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan|NaN|inf|Inf|infinity|Infinity)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Text to double; NULL when missing, empty or not a number."""
    c = _col(c)
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Text to integer, truncating toward zero: "3.7" gives 3, "abc" NULL.

    NaN, infinities and values beyond the long range give NULL.
    """
    return lenient_double(c).try_cast("long")


def duration_seconds(c: Column | str) -> Column:
    """A protobuf duration such as "-18000s" or "3600.0s" to whole seconds.

    Trailing "s" characters are removed and the rest parsed as in
    :func:`lenient_long`; empty or missing text gives NULL.
    """
    c = _col(c)
    return F.when(c != "", lenient_long(F.regexp_replace(c, "s+$", "")))


def scaled_value(value: Column | str, power: Column | str) -> Column:
    """``value × 10^power`` as a double.

    The power of ten is built by casting the text ``1e<power>`` so the factor
    is the exact decimal literal; multiplying by it keeps results such as
    3 × 10⁻¹ = 0.30000000000000004 identical to plain float arithmetic.
    """
    factor = F.concat(F.lit("1e"), _col(power).cast("string")).cast("double")
    return _col(value).cast("double") * factor


def float_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double, in plain notation.

    Spark writes ``1.0E7`` and ``1.0E-4`` where the usual plain form is
    ``10000000.0`` and ``0.0001``.  Values in [1e-4, 1e16) are written in
    plain notation; outside it the scientific form ``1e+16`` / ``1e-05`` is
    used.  NULL stays NULL.  Used for content hashes of unnamed points.
    """
    x = _col(c).cast("double")
    s = x.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mant = F.split_part(body, F.lit("E"), F.lit(1))
    exp = F.split_part(body, F.lit("E"), F.lit(2)).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    ndig = F.length(digits)
    # plain notation for 1e-4 <= |x| < 1e16 written by Spark with an exponent
    int_len = exp + 1
    big = F.when(
        ndig <= int_len,
        F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(F.left(digits, int_len), F.lit("."), F.substr(digits, int_len + 1))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # scientific notation outside the plain range: d[.ddd]e[+-]XX
    sci_mant = F.when(ndig == 1, digits).otherwise(
        F.concat(F.left(digits, F.lit(1)), F.lit("."), F.substr(digits, F.lit(2)))
    )
    sci = F.concat(
        sci_mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    plain = F.when(exp.isNull(), body).when(
        (exp >= 0) & (exp < 16), big
    ).when((exp >= -4) & (exp < 0), small).otherwise(sci)
    special = F.when(F.isnan(x), F.lit("nan")).when(x == float("inf"), F.lit("inf")).when(
        x == float("-inf"), F.lit("-inf")
    )
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(special, F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain))
    )
