"""Thai post-date labels, report date formats and run durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.text import ascii_digits

# The twelve full Thai month names, January to December.
THAI_MONTHS = [
    "มกราคม", "กุมภาพันธ์", "มีนาคม", "เมษายน", "พฤษภาคม", "มิถุนายน",
    "กรกฎาคม", "สิงหาคม", "กันยายน", "ตุลาคม", "พฤศจิกายน", "ธันวาคม",
]

# Label patterns, tried in this order; the first that occurs anywhere wins.
# (?U) makes \d, \s and \S follow Unicode digits and white space.
FULL_PATTERN = r"(?U)(\d+)\s+(\S+)\s+(\d{4})"
YEARLESS_PATTERN = r"(?U)(\d+)\s+(\S+)"
DAYS_PATTERN = r"(?U)(\d+)\s*วัน"

REPORT_DATE_FORMAT = "dd/MM/yyyy"


def _month_number(word: Column) -> Column:
    months = F.create_map(*[x for i, name in enumerate(THAI_MONTHS, start=1)
                            for x in (F.lit(name), F.lit(i))])
    return F.try_element_at(months, word)


def _number(digits: Column) -> Column:
    return ascii_digits(digits).try_cast("int")


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when the day does not exist in that month or year."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = (year >= 1) & (year <= 9999) & day.isNotNull()
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def resolve_date_label(label: Column, as_of: Column, spaced_days: bool = False) -> Column:
    """Struct(post_date, date_rule) for a post's age label read at ``as_of``.

    Rules, first match anywhere in the label wins: ``empty`` (null or ''),
    ``full`` (day month yyyy), ``yearless`` (day month), ``days`` (N วัน)
    and ``fallback``.  A full or yearless label whose word is not a Thai month
    gives ``as_of``'s date; '3 วัน' is yearless and so gives ``as_of``'s date,
    unless ``spaced_days`` is set: then it is ``days``, like '3วัน'.  Only the
    word after the first number counts: '2 ชั่วโมง 3 วัน' is today either way.
    A day that does not exist gives a null date and rule ``invalid``.
    """
    today = F.to_date(as_of)
    full_day = _number(F.regexp_extract(label, FULL_PATTERN, 1))
    full_month = _month_number(F.regexp_extract(label, FULL_PATTERN, 2))
    full_year = _number(F.regexp_extract(label, FULL_PATTERN, 3))
    full_date = _calendar_date(full_year, full_month, full_day)

    yl_day = _number(F.regexp_extract(label, YEARLESS_PATTERN, 1))
    yl_word = F.regexp_extract(label, YEARLESS_PATTERN, 2)
    yl_month = _month_number(yl_word)
    yl_date = _calendar_date(F.year(today), yl_month, yl_day)

    n_days = _number(F.regexp_extract(label, DAYS_PATTERN, 1))
    spaced = label.rlike(YEARLESS_PATTERN) & yl_word.startswith("วัน") if spaced_days else F.lit(False)
    n_days = F.when(spaced, yl_day).otherwise(n_days)
    # A shift that would leave the calendar (before year 1) cannot be dated.
    days_ok = n_days.isNotNull() & (n_days <= F.datediff(today, F.lit("0001-01-01").cast("date")))
    days_date = F.when(days_ok, F.date_sub(today, F.when(days_ok, n_days).otherwise(F.lit(0))))

    is_empty = label.isNull() | (label == "")
    is_full = label.rlike(FULL_PATTERN)
    is_yearless = label.rlike(YEARLESS_PATTERN) & ~spaced
    is_days = label.rlike(DAYS_PATTERN)

    post_date = (F.when(is_empty, today)
                 .when(is_full, F.when(full_month.isNull(), today).otherwise(full_date))
                 .when(is_yearless, F.when(yl_month.isNull(), today).otherwise(yl_date))
                 .when(is_days, days_date)
                 .otherwise(today))
    rule = (F.when(is_empty, "empty")
            .when(is_full, "full")
            .when(is_yearless, "yearless")
            .when(is_days, "days")
            .otherwise("fallback"))
    rule = F.when(post_date.isNull(), F.lit("invalid")).otherwise(rule)
    return F.struct(post_date.alias("post_date"), rule.alias("date_rule"))


def report_date(col: Column) -> Column:
    """A date as zero-padded dd/MM/yyyy, the reports' date format."""
    return F.date_format(col, REPORT_DATE_FORMAT)


def whole_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, fractions dropped toward zero.

    Computed on the naive wall-clock values, so no session time zone (and no
    daylight-saving change) enters the difference.
    """
    return F.timestamp_diff("SECOND", start, end)


def clock_text(seconds: Column) -> Column:
    """Seconds as H:MM:SS; hours unpadded and unwrapped, MM and SS from seconds mod 3600."""
    rem = F.pmod(seconds, F.lit(3600))
    hours = F.floor(seconds / F.lit(3600))
    return F.when(seconds.isNotNull(),
                  F.format_string("%d:%02d:%02d", hours, F.floor(rem / 60), rem % 60))
