"""Loosely typed option flags of the offset feed.

The feed marks a chosen option with a JSON token that may be a boolean or a
number.  An option counts as chosen when its token is ``true`` or a number
equal to 1 (``1``, ``1.0``); the string ``"true"``, other numbers, ``false``
and null do not.  Tokens arrive as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar: sign, integer part without leading zeros, fraction, exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_chosen(token: Column) -> Column:
    """True when the JSON token text means "selected"; never null."""
    numeric_one = token.rlike(JSON_NUMBER) & (token.try_cast("double") == F.lit(1.0))
    return F.coalesce((token == F.lit("true")) | numeric_one, F.lit(False))

