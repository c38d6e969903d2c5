"""Column and frame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark may copy an expression into every place that uses it, lambda bodies
    included, where it would run once per array element.  Binding it as the
    element of a one-element array rules that out.
    """
    return F.transform(F.array(value), body)[0]


def whole_text(column: str = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))

