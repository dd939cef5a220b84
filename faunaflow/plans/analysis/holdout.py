"""Holdout split of the creatures used for model evaluation rather than training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(modulus: int) -> Column:
    """Return whether `creature_id` is divisible by `modulus`. A modulus of 0 disables the holdout."""
    return F.col("creature_id") % modulus == 0 if modulus else F.lit(False)
