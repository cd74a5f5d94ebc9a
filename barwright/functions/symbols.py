"""Ticker symbol cleaning and shape validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import remove_ws, strip_ws

# Label prefixes some listings put in front of a symbol, removed once.
SYMBOL_LABELS = ("TICKER:", "SYMBOL:")

# Accepted symbol shapes: plain (AAPL), class share (BRK.A), dash suffix
# (BRK-A) and caret suffix (BAC^K).
SYMBOL_SHAPES = (
    r"[A-Z]{1,5}",
    r"[A-Z]{1,4}\.[A-Z]{1,2}",
    r"[A-Z]{1,5}-[A-Z]",
    r"[A-Z]{1,5}\^[A-Z]",
)

_SHAPE_RE = "^(?:" + "|".join(SYMBOL_SHAPES) + r")\z"
_LABEL_RE = "^(?:" + "|".join(SYMBOL_LABELS) + ")"


def clean_symbol(raw: Column) -> Column:
    """Strip, upper-case, drop one leading label, remove all white space.

    Null stays null; the result may be the empty string.
    """
    return remove_ws(F.regexp_replace(F.upper(strip_ws(raw)), _LABEL_RE, ""))


def is_well_formed(symbol: Column) -> Column:
    """True when the cleaned symbol fully matches one of SYMBOL_SHAPES."""
    return F.coalesce(symbol.rlike(_SHAPE_RE), F.lit(False))


def reject_reason(symbol: Column) -> Column:
    """Why a cleaned symbol is not well formed; null when it is."""
    return (
        F.when(is_well_formed(symbol), F.lit(None).cast("string"))
        .when(symbol == "", "empty")
        .when(symbol.rlike(r"^[0-9]+\z"), "all_digits")
        .when(~symbol.rlike("^[A-Z]"), "bad_first_char")
        .when(symbol.rlike(r"[^A-Z0-9.\-^]"), "bad_char")
        .otherwise("bad_shape")
    )
