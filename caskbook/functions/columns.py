"""Column expressions used across the operators.

All of them are built from native Spark SQL functions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of names.  This is the set Python's str.strip() treats as
# whitespace: space, tab, line feed, vertical tab, form feed, carriage return, the separators
# U+001C to U+001F, next line U+0085, no-break space U+00A0, ogham space mark U+1680, the spaces
# U+2000 to U+200A, line and paragraph separators U+2028 and U+2029, narrow no-break space
# U+202F, medium mathematical space U+205F and ideographic space U+3000.  The pattern is valid
# for both Java and RE2 regular expressions.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A sales date usable as a day starts with four-digit year, month and day.
ISO_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Trim leading and trailing whitespace, tabs and no-break spaces included; null stays null."""
    return F.regexp_replace(col_of(c), EDGE_WHITESPACE, "")


def signed_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double: a nonzero number over 0 is a signed infinity, 0 over 0 is null.

    Spark's ANSI division raises on a zero divisor and try_divide loses the sign, so the zero
    case is decided explicitly.  No NaN is ever produced.
    """
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return (
        F.when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
        .otherwise(n / d)
    )


def round_half_even_2(c: str | Column) -> Column:
    """Round a double to two decimals the way NumPy does: rint(x * 100) / 100."""
    return F.rint(col_of(c).cast("double") * 100) / 100


def plain_2dp(c: Column) -> Column:
    """A double written with exactly two decimals, no grouping, correctly rounded."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def money_label(c: str | Column) -> Column:
    """Readable money text: 1.23M from a million, 1.23K from a thousand, else 1234.56 style.

    The value is first rounded to two decimals (ties to even); negatives stay unscaled.
    """
    v = round_half_even_2(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= 1_000_000, F.concat(plain_2dp(v / 1_000_000), F.lit("M")))
        .when(v >= 1_000, F.concat(plain_2dp(v / 1_000), F.lit("K")))
        .otherwise(plain_2dp(v))
    )


def sales_day(c: str | Column) -> Column:
    """The date written at the start of a sales-date text, or null.

    Text must begin with a valid YYYY-MM-DD; a following time is ignored, and any other layout
    such as M/D/YYYY gives null.
    """
    text = col_of(c)
    return F.when(
        text.rlike(ISO_DAY_PREFIX),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def finite(c: str | Column) -> Column:
    """True when the value is a non-null, finite number."""
    x = col_of(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a two-decimal money column, returned as double.

    Summing as decimals keeps the result independent of partitioning and row order.
    """
    return F.sum(col_of(c).cast("decimal(20,2)")).cast("double")
