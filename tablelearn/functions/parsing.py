"""Strict text-to-number parsing as Spark column expressions.

Every helper returns a Column and stays inside the JVM (regular expressions, casts and
higher-order array functions). Each helper refers to its input once: inside a CASE WHEN branch
Spark does not share repeated subexpressions, so a helper that mentioned its input three times
would parse it three times. Parsers bind the split pieces to a column first (``stage``) and
build the checks on that column.

Splitting follows the rules of the line formats: a line is split on a literal separator, trailing
empty pieces are dropped and inner empty pieces are kept (``"a  b "`` split on a space gives
``["a", "", "b"]``). Patterns end in ``\\z``, since ``$`` would also match before a final line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction) and an
# optional exponent. NaN and Infinity are not decimal numbers.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A plain integer: optional sign and digits, nothing else.
INTEGER = r"[+-]?[0-9]+"
# White space as trimmed from text fields: every control character and the space (code <= 0x20).
WS = r"[\x00-\x20]"

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(value: str | Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces and keeping inner ones."""
    q = re.escape(sep)
    stripped = F.regexp_replace(col(value), rf"(?:{q})+\z", "")
    return F.split(stripped, q, -1)


def trim_ws(value: str | Column) -> Column:
    """Remove leading and trailing white space (any character with code <= 0x20)."""
    return F.regexp_replace(col(value), rf"^{WS}+|{WS}+\z", "")


def trim_spaces(value: str | Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.regexp_replace(col(value), r"^ +| +\z", "")


def is_decimal(piece: str | Column, allow_ws: bool = False) -> Column:
    """True when the piece is a decimal number (optionally surrounded by white space)."""
    pattern = rf"^{WS}*{DECIMAL}{WS}*\z" if allow_ws else rf"^{DECIMAL}\z"
    return F.coalesce(col(piece).rlike(pattern), F.lit(False))


def to_double(piece: str | Column) -> Column:
    """Cast a piece that passed ``is_decimal`` to double.

    The cast itself ignores leading and trailing characters with code <= 0x20, exactly the white
    space that ``is_decimal(allow_ws=True)`` admits, so no separate trim is needed.
    """
    return col(piece).try_cast("double")


def is_finite(x: str | Column) -> Column:
    """True for a finite double; false for null, NaN and infinities (NaN compares above infinity)."""
    return F.coalesce(F.abs(col(x)) < F.lit(float("inf")), F.lit(False))


def to_int32(piece: str | Column) -> Column:
    """Parse a plain integer within the 32-bit range; null when the piece is anything else.

    The pattern admits only sign and digits; the cast returns null when the value overflows 32 bits.
    """
    p = col(piece)
    return F.when(p.rlike(rf"^{INTEGER}\z"), p.try_cast("int"))


def all_decimal(pieces: str | Column, allow_ws: bool = False) -> Column:
    """True when every element of an array of strings is a decimal number."""
    pattern = rf"^{WS}*{DECIMAL}{WS}*\z" if allow_ws else rf"^{DECIMAL}\z"
    return F.forall(col(pieces), lambda p: F.coalesce(p.rlike(pattern), F.lit(False)))


def to_doubles(pieces: str | Column) -> Column:
    """Cast every element of an array of decimal strings to double (see ``to_double``)."""
    return F.transform(col(pieces), lambda p: p.try_cast("double"))


def all_finite(values: str | Column) -> Column:
    return F.forall(col(values), lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failed check, or null when every check passes.

    Each check is (condition that must hold, reason when it does not). Conditions are evaluated
    lazily in order, so later checks may assume earlier ones passed.
    """
    expr = None
    for cond, reason in checks:
        failed = ~F.coalesce(cond, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def stage(df, **columns: Column):
    """Add named intermediate columns in their own projection.

    Catalyst keeps a projection apart when merging it would repeat an expensive expression that
    the next projection uses more than once, so the pieces of a line are split once per row and
    every check reads the bound column.
    """
    return df.select("*", *[c.alias(name) for name, c in columns.items()])
