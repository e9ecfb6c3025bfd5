"""Column-level functions: file names, CSV fields, lenient parsers, ids and prices."""

from tradebook.functions.keys import annotation_id, key_id, key_text, transaction_id
from tradebook.functions.parse import (
    days_past_expiry,
    parse_amount,
    parse_bool,
    parse_expiration,
    parse_quantity,
    parse_strike,
    parse_trade_time,
    root_symbol,
    round_price,
    strip_space,
    truncate_volume,
)
from tradebook.functions.text import (
    account_from_filename,
    base_name,
    csv_field_value,
    csv_raw_fields,
    csv_values,
    glob_to_regex,
    matches_glob,
    period_from,
    period_to,
)

__all__ = [
    "account_from_filename", "annotation_id", "base_name", "csv_field_value", "csv_raw_fields",
    "csv_values", "days_past_expiry", "glob_to_regex", "key_id", "key_text", "matches_glob", "parse_amount", "parse_bool",
    "parse_expiration", "parse_quantity", "parse_strike", "parse_trade_time", "period_from",
    "period_to", "root_symbol", "round_price", "strip_space", "transaction_id", "truncate_volume",
]
