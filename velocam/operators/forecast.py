"""Travel times to the next camera, predicted from the speed a vehicle was measured at.

Drivers keep their pace: how fast a vehicle passes a camera says more about its next
leg than the pair of cameras or the hour does. So the model is a short table,
the median time for a kilometre by measured speed, and a prediction is the road
distance at that pace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import ntz
from velocam.functions.medians import exact_median
from velocam.operators import speed
from velocam.operators.distances import PAIR
from velocam.session import stored

# Measured speeds are taken together by this many km/h.
CLASS_KMH = 5

# Classes with fewer legs take the pace of all legs, and without any legs this speed is assumed.
FEWEST_LEGS = 20
ASSUMED_KMH = 40


def learn_paces(legs: DataFrame) -> tuple[DataFrame, float]:
    """``speed_class, pace`` learned from ``legs``, and the pace of all legs, in microseconds for a kilometre."""
    timed = legs.select("speed_class", F.lit(0).alias("all"), F.round(F.col("leg_us") * 1000 / F.col("leg_m")).cast("long").alias("pace"))
    overall = exact_median(timed, ["all"], "pace").first()
    paces = exact_median(timed, ["speed_class"], "pace").where(F.col("rows") >= FEWEST_LEGS)
    return paces.select("speed_class", F.col("median").alias("pace")), overall["median"] if overall else 3_600_000_000 / ASSUMED_KMH


def travel_time_forecast(driven: DataFrame, learn_until: date) -> DataFrame:
    """Actual and predicted seconds of every leg that starts on ``learn_until`` or later.

    ``driven`` are legs as :func:`velocam.operators.congestion.driven_legs` gives
    them. Only those that ended before ``learn_until`` are learned from. Nothing
    that is known only at the leg's end is used, but for the place it leads to.
    """
    measured = F.greatest(F.lit(0), F.least("speed_measured", F.lit(speed.SPEED_LIMIT)))
    legs = stored(driven.withColumn("speed_class", F.floor(measured / CLASS_KMH)), "legs")
    paces, overall = learn_paces(legs.where(F.col("next_passed_at") < ntz(learn_until)))
    return legs.where(F.col("passed_at") >= ntz(learn_until)).join(paces, "speed_class", "left").select(
        F.col("passed_at").alias("started_at"),
        "plate",
        *PAIR,
        (F.col("leg_us") / 1_000_000).alias("actual_s"),
        (F.col("leg_m") / 1000 * F.coalesce("pace", F.lit(float(overall))) / 1_000_000).alias("predicted_s"),
    )
