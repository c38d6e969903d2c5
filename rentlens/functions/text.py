"""Column expressions for text normalisation and literal phrase matching.

All matching is plain substring or equality on normalised strings, evaluated
by built-in expressions, with no Python and no join.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (general category Nd) and its ASCII value."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_table()


def ascii_digits(col: Column) -> Column:
    """Rewrite decimal digits of any script (Thai ๕, Arabic-Indic ٥, ...) as ASCII."""
    return F.translate(col, DIGITS_FROM, DIGITS_TO)


def match_text(col: Column) -> Column:
    """Phrase-matching form of a text: every '-' becomes a space, then lowercase.

    ``replace`` of one literal is several times faster than ``translate`` on long texts.
    """
    return F.lower(F.replace(col, F.lit("-"), F.lit(" ")))


def name_key(col: Column) -> Column:
    """Name-fragment form: drop U+0020 spaces only, then lowercase."""
    return F.lower(F.replace(col, F.lit(" "), F.lit("")))


def constant(value: list, schema: str) -> Column:
    """A list as one constant of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), schema)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``terms``; false for null text or no terms."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(False)
    known = constant(terms, "array<string>")
    # The outer array binds the text, so that an expensive one is computed once and not for each term.
    found = F.exists(F.array(text), lambda t: F.exists(known, lambda term: F.contains(t, term)))
    return F.coalesce(found, F.lit(False))


def is_blank(col: Column) -> Column:
    """True for '' or a value made only of Unicode white space."""
    return F.regexp_replace(col, r"(?U)\s", "") == F.lit("")


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Thai vowel and tone marks count)."""
    return F.length(col)
