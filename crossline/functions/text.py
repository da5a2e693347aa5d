"""Text expressions: white-space trimming and lossless number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII tab, line feed, vertical tab, form
# feed, carriage return and space, then NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD through HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK
# SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_white_space(c: Column) -> Column:
    """Strip leading and trailing Unicode white space, carriage returns included."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(c, F.lit(pattern), F.lit(""))


# Java's Double.toString always reads back to the same double but, before
# JDK 19, may print one or two digits more than needed when it prints 16 or 17
# significant digits.  Such texts are checked against 15- and 16-digit
# renderings, which are kept when they read back to the same value.
_PARTS = r"^(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)$"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps expression trees small when an intermediate is used several times.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _part(s: Column, i: int) -> Column:
    return F.regexp_extract(s, _PARTS, i)


def _significant_digits(s: Column) -> Column:
    """Digits of a numeric text without sign, point, exponent or leading zeros."""
    raw = F.concat(_part(s, 2), _part(s, 3))
    return F.length(F.regexp_replace(raw, "^0+|0+$", ""))


def _plain_from_parts(sign: Column, digits: Column, point: Column) -> Column:
    """``digits`` with a decimal point after ``point`` of them, trailing zeros removed."""

    def place(padded: Column) -> Column:
        at = F.greatest(point, F.lit(0))
        int_part = F.regexp_replace(padded.substr(F.lit(1), at), "^0+", "")
        frac_part = F.regexp_replace(padded.substr(at + 1, F.length(padded)), "0+$", "")
        return F.concat(sign,
                        F.when(int_part == "", F.lit("0")).otherwise(int_part), F.lit("."),
                        F.when(frac_part == "", F.lit("0")).otherwise(frac_part))

    padded = F.concat(F.repeat(F.lit("0"), F.greatest(-point, F.lit(0))), digits,
                      F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    return _let(padded, place)


def _plain_from_text(s: Column) -> Column:
    """Positional text of a decimal or scientific numeric text."""
    exp = F.coalesce(F.nullif(_part(s, 4), F.lit("")).cast("int"), F.lit(0))
    parts = F.struct(_part(s, 1).alias("sign"),
                     F.concat(_part(s, 2), _part(s, 3)).alias("digits"),
                     (F.length(_part(s, 2)) + exp).alias("point"))
    return _let(parts, lambda p: _plain_from_parts(p["sign"], p["digits"], p["point"]))


def _shortest_text(x: Column, java: Column) -> Column:
    """Java's text of ``x``, or a 15/16-digit rendering that reads back the same."""
    short15 = F.format_string("%.14e", x)
    short16 = F.format_string("%.15e", x)

    def choose(n: Column) -> Column:
        return (
            F.when((n >= 16) & (short15.cast("double") == x), short15)
            .when((n >= 17) & (short16.cast("double") == x), short16)
            .otherwise(java)
        )

    return _let(_significant_digits(java), choose)


def plain_double_text(d: Column) -> Column:
    """Render a double as the shortest decimal that reads back as the same value.

    The text has no exponent and ends in ``.0`` when the value is integral:
    2.5 gives ``2.5``, 12345678.0 gives ``12345678.0`` and 0.0001 gives
    ``0.0001``.  NaN and infinities keep Spark's spelling; null stays null.
    """

    def render(x: Column) -> Column:
        java = x.cast("string")
        special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        return F.when(special, java).otherwise(_plain_from_text(_shortest_text(x, java)))

    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(_let(d, render))


def date_text(c: Column) -> Column:
    """ISO date text, ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")


def report_date_stamp(c: Column) -> Column:
    """Date stamp used in report file names, ``yyyy_MM_dd``."""
    return F.date_format(c, "yyyy_MM_dd")
