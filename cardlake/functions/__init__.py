"""Column expressions shared by the operators: exact money arithmetic, text
normalisation, calendar features and the amount bucket."""

from cardlake.functions.buckets import AMOUNT_BUCKET_EDGES, AMOUNT_BUCKET_LABELS, amount_bucket
from cardlake.functions.calendar import (
    hour_of_day,
    iso_weekend,
    sunday_one_weekday,
    sunday_zero_weekday,
    truncate_ntz,
)
from cardlake.functions.money import exact_mean, money_mean, money_sum, pct, round_half_up

__all__ = [
    "AMOUNT_BUCKET_EDGES",
    "AMOUNT_BUCKET_LABELS",
    "amount_bucket",
    "exact_mean",
    "hour_of_day",
    "iso_weekend",
    "money_mean",
    "money_sum",
    "pct",
    "round_half_up",
    "sunday_one_weekday",
    "sunday_zero_weekday",
    "truncate_ntz",
]
