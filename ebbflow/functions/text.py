"""Text parsing and formatting functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_currency(c, precision: int = 18, scale: int = 2) -> Column:
    """Money text such as ``$1,234.50`` to a decimal; text that does not parse gives null."""
    cleaned = F.trim(F.regexp_replace(_c(c), r"[$,]", ""))
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_long(c) -> Column:
    """Text to a long when it is a plain integer, else null (``(X)``, ``-``, ``4.0``)."""
    t = F.trim(_c(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def parse_list(c, element_type: str) -> Column:
    """Printed list such as ``['2017-08-01', '2017-08-02']`` or ``[0, 3]`` to a typed array.

    Brackets, quotes, spaces and newlines are stripped, the rest is split on commas
    and each element is cast; an element that does not cast is null and an empty
    list gives an empty array.
    """
    body = F.regexp_replace(_c(c), r"[\[\]'\" \n\r]", "")
    parts = F.split(body, ",")
    typed = F.transform(parts, lambda e: e.try_cast(element_type))
    return F.when(_c(c).isNull(), F.lit(None)).when(body == "", F.array().cast(f"array<{element_type}>")) \
        .otherwise(typed)


def print_list(c, quoted: bool) -> Column:
    """Typed array to its printed form: ``['a', 'b']`` when quoted, ``[1, 2]`` otherwise."""
    def item(e):
        s = e.cast("string")
        return F.concat(F.lit("'"), s, F.lit("'")) if quoted else s
    return F.when(_c(c).isNotNull(),
                  F.concat(F.lit("["), F.array_join(F.transform(_c(c), item), ", "), F.lit("]")))


def tract_geoid(tract, prefix: str, width: int = 6) -> Column:
    """``prefix`` followed by the tract code left-padded with zeros to ``width`` digits.

    Longer codes are kept whole (``lpad`` alone would cut them).
    """
    t = _c(tract).cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0")))


def plain_decimal(value, decimals: int) -> Column:
    """A number rounded half-even and written without an exponent; at least one decimal stays."""
    rounded = F.bround(_c(value), decimals)
    text = F.regexp_replace(rounded.cast(f"decimal(38,{decimals})").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.coalesce(text, rounded.cast("string"))  # NaN and numbers beyond the decimal type


def format_mean_std(mean, std, decimals: int = 4) -> Column:
    """Text ``mean (std)`` with both rounded half-even to ``decimals`` places.

    A missing deviation (a group of one) is written ``nan``.
    """
    return F.concat(plain_decimal(mean, decimals), F.lit(" ("),
                    F.coalesce(plain_decimal(std, decimals), F.lit("nan")), F.lit(")"))


def recode(c, mapping: dict, default=None) -> Column:
    """Map values through a small literal dictionary."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(_c(c) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(_c(c) == F.lit(k), F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
