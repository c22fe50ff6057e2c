"""Column-level building blocks shared by every operator."""

from cellflow.functions.time import hour_bucket, utc_date, utc_hour_of_day, with_time_buckets
from cellflow.functions.money import cents, cents_to_amount, rounded_mean_cents
from cellflow.functions.draws import md5_uniform, md5_uniform_text

__all__ = [
    "hour_bucket",
    "utc_date",
    "utc_hour_of_day",
    "with_time_buckets",
    "cents",
    "cents_to_amount",
    "rounded_mean_cents",
    "md5_uniform",
    "md5_uniform_text",
]
