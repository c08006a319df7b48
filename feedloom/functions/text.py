"""Text helpers: ticket splits, width checks and integer checks.

A ticket variable carries the ticket number and the agent, joined by an
underscore (``T123_op0042``).  The rating load splits it once, at the first
underscore; the negative report splits at every underscore and keeps tokens
0 and 1.  Both are kept because both targets hold data written that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON-style integer: optional minus and decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"


def split_first(value: Column, sep: str = "_") -> tuple[Column, Column]:
    """Split at the first ``sep``: ``T2_a_b`` -> (``T2``, ``a_b``).

    Without a separator the head is the whole value and the tail is null;
    a trailing separator gives an empty tail.
    """
    parts = F.split(value, F.lit(sep), 2)
    head = F.get(parts, 0)
    tail = F.get(parts, 1)
    return head, tail


def split_token(value: Column, index: int, sep: str = "_") -> Column:
    """Token ``index`` of ``value`` split at every ``sep`` (null past the end)."""
    return F.get(F.split(value, F.lit(sep)), index)


def is_integer_text(value: Column) -> Column:
    """True when ``value`` is an optional minus and digits that fit a BIGINT."""
    return F.coalesce(to_bigint(value).isNotNull(), F.lit(False))


def to_bigint(value: Column) -> Column:
    """``value`` as BIGINT when it is integer text, else null."""
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast("bigint"))


def longer_than(value: Column, width: int) -> Column:
    """True when ``value`` has more than ``width`` characters (not bytes)."""
    return F.coalesce(F.char_length(value) > F.lit(width), F.lit(False))


def first_breach(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or null when all pass.

    ``checks`` is an ordered list of (reason, failed) pairs.
    """
    expr = None
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr if expr is not None else F.lit(None).cast("string")
