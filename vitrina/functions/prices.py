"""Price rules as Column expressions.

Stored prices are strings with the currency inside (``64.90€``,
``3499.50руб.``, ``$12.00``).  The export reprices euros with the exchange
rate and a rouble margin, roubles with the margin only, and passes every other
price through unchanged.  Arithmetic is double precision in the order
``x * course + margin``, then rounded up, so ``64.90€`` at rate 90 and margin
500 gives 6342 (the binary product is 5841.000000000001).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EURO = "€"
ROUBLE = "руб."
# A finite decimal: optional sign, digits with an optional '.' fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space at either end of a text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(text: Column | str) -> Column:
    """Scraped price text to the stored form: ASCII spaces removed, ',' to '.'."""
    return F.translate(_col(text), ", ", ".")


def strip_unicode_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), _OUTER_SPACE, "")


def parse_decimal(text: Column | str) -> Column:
    """Double value of a decimal text after trimming Unicode white space.

    NULL unless the text is a finite decimal number ('.' separator, optional
    sign and exponent); ``try_cast`` alone would also accept ``NaN`` or ``12d``.
    """
    stripped = strip_unicode_space(text)
    value = stripped.try_cast("double")
    finite = (F.abs(value) < F.lit(float("inf")))
    return F.when(stripped.rlike(DECIMAL_PATTERN) & finite, value)


def price_amount(price: Column | str) -> Column:
    """The number inside a euro or rouble price, NULL for other currencies or junk."""
    p = _col(price)
    return (F.when(p.contains(EURO), parse_decimal(F.btrim(p, F.lit(EURO))))
             .when(p.contains(ROUBLE), parse_decimal(F.btrim(p, F.lit(ROUBLE)))))


def converted_value(price: Column | str, course: Column | float = 1.0,
                    margin: Column | float = 0.0) -> Column:
    """Rouble export price as a double (whole number), NULL when not converted."""
    p = _col(price)
    course = course if isinstance(course, Column) else F.lit(float(course))
    margin = margin if isinstance(margin, Column) else F.lit(float(margin))
    euro = parse_decimal(F.btrim(p, F.lit(EURO)))
    rouble = parse_decimal(F.btrim(p, F.lit(ROUBLE)))
    raw = (F.when(p.contains(EURO), euro * course + margin)
            .when(p.contains(ROUBLE), rouble + margin))
    # ceil() of a double is a BIGINT; from 2^53 up every double is whole already.
    return F.when(F.abs(raw) < F.lit(2.0 ** 53), F.ceil(raw).cast("double")).otherwise(raw)


def is_convertible(price: Column | str) -> Column:
    p = _col(price)
    return p.contains(EURO) | p.contains(ROUBLE)


def convert_price(price: Column | str, course: Column | float = 1.0,
                  margin: Column | float = 0.0) -> tuple[Column, Column]:
    """(export price text, price_error) for one stored price.

    Euro and rouble prices become the whole rouble amount in decimal; when
    their number cannot be read the price is '' and ``price_error`` is true.
    Any other price (empty, dollars, ...) passes through with no error.
    """
    p = _col(price)
    value = converted_value(p, course, margin)
    convertible = is_convertible(p)
    text = (F.when(~convertible, p)
             .when(value.isNull(), F.lit(""))
             .otherwise(F.format_string("%.0f", value + 0.0)))
    error = F.coalesce(convertible & value.isNull(), F.lit(False))
    return text, error


def parse_form_number(text: Column | str, blank_value: float) -> Column:
    """A number typed into the export form: trimmed; blank means ``blank_value``."""
    stripped = strip_unicode_space(text)
    return F.when(stripped == "", F.lit(float(blank_value))).otherwise(parse_decimal(stripped))
