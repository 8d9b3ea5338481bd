"""Column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.functions`` expression so that it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in exported text, as spreadsheet and dataframe
# tools write them.  A value equal to one of these (exactly, case-sensitive)
# means "no value".
MISSING_VALUE_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
                        "None", "<NA>", "#N/A", "#NA"]

# Tokens the typed orders load treats as missing; any other text that is not a
# well-formed date is unreadable and goes to quarantine.
LOAD_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

# Order dates are text in this one layout.
DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DAY_FIRST_REGEX = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"

# Terms: maximal runs of two or more Unicode letters, digits or underscores.
TERM_REGEX = r"[\p{L}\p{N}_]{2,}"


def null_if_token(col: Column, tokens: list[str] = MISSING_VALUE_TOKENS) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def parse_timestamp(col: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` with a valid calendar date -> TIMESTAMP_NTZ, else null.

    Built from the text's fields without a time zone, so no session zone (and no
    daylight-saving gap) can shift the value.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                      part(18, 2))
    return F.when(col.rlike(DATE_REGEX), parsed)


def parse_delivery_time(col: Column) -> Column:
    """Delivery times come as ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm``; any other text is null."""
    day_first = F.regexp_replace(col, DAY_FIRST_REGEX, "$3-$2-$1 $4:00")
    return parse_timestamp(F.when(col.rlike(DAY_FIRST_REGEX), day_first).otherwise(col))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (23:00 -> 01:00 is 0)."""
    return F.timestamp_diff("DAY", start, end)


def bucket_of(rank: Column, n: Column | int, buckets: int = 5) -> Column:
    """Equal-rank bucket 1..buckets of a 1-based rank among n ranks.

    bucket = max(1, ceil(buckets * (rank - 1) / (n - 1))), and 1 when n = 1.  This is
    the equal-width cut of the rank range, which differs from ``ntile``: for n = 7
    it gives 1, 1, 2, 3, 4, 5, 5.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    r = rank.cast("long")
    denom = n_col.cast("long") - 1
    raw = (r - 1) * buckets + denom - 1
    value = F.greatest(F.lit(1), F.floor(raw / F.nullif(denom, F.lit(0))).cast("int"))
    return F.when(n_col.cast("long") <= 1, F.lit(1)).otherwise(value)


def rule_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule over the three 1-5 scores; no rule -> 'Others'."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Royal")
            .when((r >= 4) & (f >= 4) & (m >= 3), "Loyal")
            .when((r >= 4) & (f <= 2) & (m <= 2), "New")
            .when((m >= 4) & (r >= 3) & (f >= 3), "Big Spender")
            .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk")
            .otherwise("Others"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, null when den is null or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def term_tokens(text: Column) -> Column:
    """Array of terms of the lower-cased text (whole text, every match)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_REGEX), F.lit(0))


def format_money(value: Column) -> Column:
    """Two-decimal text, half away from zero, no thousands separator."""
    return F.round(value.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def format_percent(ratio: Column) -> Column:
    """ratio x 100 with one decimal, half away from zero."""
    return F.round((ratio * 100).cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string")
