"""Column expressions shared by the operators (all JVM-side built-ins)."""

from leadflow.functions.columns import (
    erfc,
    epoch_day,
    half_up_pct,
    normal_two_sided_p,
    normalized_email,
    normalized_phone,
    phone_from_user_id,
)

__all__ = [
    "erfc",
    "epoch_day",
    "half_up_pct",
    "normal_two_sided_p",
    "normalized_email",
    "normalized_phone",
    "phone_from_user_id",
]
