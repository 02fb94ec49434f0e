"""Planners' hints on analogs, such as ``category=Shoes; price_tier~Core``.

``=`` states a must (a hard hint) and ``~`` a wish (a soft hint).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    split,
    struct,
    transform,
    trim,
    when,
)

_HINT_PATTERN = r"(?s)^([^=~]*)([=~])(.*)"


def parse_hints(text: Column | str) -> Column:
    """Parse text into an array of (hint_kind, hint_key, hint_value), one per non-blank ``;``-separated entry.

    An entry missing its operator, key or value has kind ``invalid`` and a null key and value.
    """
    pieces = F.filter(split(text, ";"), lambda piece: trim(piece) != "")
    return transform(pieces, _parse_hint)


def _parse_hint(piece: Column) -> Column:
    key, operator, value = (
        trim(regexp_extract(piece, _HINT_PATTERN, group)) for group in (1, 2, 3)
    )
    is_valid = (key != "") & (value != "")
    return struct(
        when(~is_valid, "invalid")
        .when(operator == "=", "hard")
        .otherwise("soft")
        .alias("hint_kind"),
        when(is_valid, lower(key)).alias("hint_key"),
        when(is_valid, value).alias("hint_value"),
    )
