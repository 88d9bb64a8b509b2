"""Column-level helpers: typing raw text, route names and day arithmetic."""

from tripwise.functions.columns import (
    MONEY,
    NULL_TOKENS,
    floor_days_between,
    map_labels,
    null_if_token,
    parse_amount,
    parse_count,
    parse_day_first_date,
    parse_purchase_datetime,
    round_half_even,
    route_key,
)

__all__ = [
    "MONEY",
    "NULL_TOKENS",
    "floor_days_between",
    "map_labels",
    "null_if_token",
    "parse_amount",
    "parse_count",
    "parse_day_first_date",
    "parse_purchase_datetime",
    "round_half_even",
    "route_key",
]
