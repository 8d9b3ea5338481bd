"""Column expressions shared by the jobs (all JVM-side built-ins, no UDFs)."""

from .columns import (
    DATE_PATTERN, DATE_REGEX, LOAD_NULL_TOKENS, MISSING_VALUE_TOKENS, bucket_of, elapsed_days,
    format_money, format_percent, null_if_token, parse_timestamp, rule_segment, safe_ratio,
    term_tokens,
)
