"""Sanity checks on occupancy readings.

The checks run in a fixed order and the first one that fails names the
reading's quarantine reason. A reading is clean when every check passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2000-01-01 00:00:00 UTC: readings stamped earlier are clock glitches.
EARLIEST_VALID_EPOCH = 946684800

# A 16-bit counter stuck at its maximum reports 65535; real occupancies lie below it.
OCCUPANCY_CEILING = 65535.0

# Reasons in the order they are checked.
REASONS = (
    "null_carpark",
    "null_time",
    "time_out_of_range",
    "null_occupancy",
    "nan_occupancy",
    "negative_occupancy",
    "occupancy_overflow",
)


def received_epoch(col: str = "received_at") -> Column:
    """Whole epoch seconds at which the collector received the row (truncated)."""
    return F.unix_seconds(F.col(col))


def time_in_range(time_col: str = "processing_time", received_col: str = "received_at") -> Column:
    """The reading time lies between 2000-01-01 and the moment the row was received."""
    t = F.col(time_col)
    return t.isNotNull() & (t >= F.lit(EARLIEST_VALID_EPOCH)) & (t <= received_epoch(received_col))


def occupancy_ok(col: str = "slot_occupancy") -> Column:
    o = F.col(col)
    return o.isNotNull() & ~F.isnan(o) & (o >= F.lit(0.0)) & (o < F.lit(OCCUPANCY_CEILING))


def rejection_reason(
    carpark_col: str = "carpark_id",
    time_col: str = "processing_time",
    occupancy_col: str = "slot_occupancy",
    received_col: str = "received_at",
) -> Column:
    """The first failing check as a string, or null when the reading is clean."""
    t = F.col(time_col)
    o = F.col(occupancy_col)
    return (
        F.when(F.col(carpark_col).isNull(), F.lit("null_carpark"))
        .when(t.isNull(), F.lit("null_time"))
        .when(~time_in_range(time_col, received_col), F.lit("time_out_of_range"))
        .when(o.isNull(), F.lit("null_occupancy"))
        .when(F.isnan(o), F.lit("nan_occupancy"))
        .when(o < F.lit(0.0), F.lit("negative_occupancy"))
        .when(o >= F.lit(OCCUPANCY_CEILING), F.lit("occupancy_overflow"))
    )


def has_model_inputs(carpark_col: str = "carpark_id", time_col: str = "processing_time") -> Column:
    """Car park known and reading time plausible: enough to build model inputs."""
    return F.col(carpark_col).isNotNull() & time_in_range(time_col)


def is_clean() -> Column:
    """Every check passes: usable as a training row."""
    return has_model_inputs() & occupancy_ok()
