"""Column-level helpers shared by the operators. All are built-in Spark expressions."""

from quarry.functions.columns import (
    balanced_sum,
    lenient_number,
    mentions_token,
    seeded_order_key,
    strict_integer,
    unit_hash,
    utc_date,
)
from quarry.functions.sizing import broadcast_if_small

__all__ = [
    "balanced_sum",
    "broadcast_if_small",
    "lenient_number",
    "mentions_token",
    "seeded_order_key",
    "strict_integer",
    "unit_hash",
    "utc_date",
]
