"""Misread plates: single reads that fit into the journey of a plate with a similar text.

A plate that is read once in its window has no neighbours, so the speed transform
drops it. If a plate that differs in one character was seen shortly before and
shortly after, the read is probably that vehicle's.
"""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.functions.columns import micros_between, ntz
from velocam.session import stored

WITHIN_MINUTES = 30


def _slot(at: Column, micros: int) -> Column:
    """The number of the time slot of ``micros`` microseconds that ``at`` is in."""
    since = micros_between(ntz(datetime(1970, 1, 1)), at)
    return ((since - F.pmod(since, F.lit(micros))) / micros).cast("long")


def _slots_of(reads: DataFrame, name: str, micros: int) -> DataFrame:
    """Each distinct ``plate`` as ``name``, with ``slots``: the time slots of its reads as bits, modulo 64."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(_slot(F.col("passed_at"), micros), F.lit(64)).cast("int"))
    return reads.groupBy(F.col("plate").alias(name)).agg(F.bit_or(bit).alias("slots"))


def _form(plate: str) -> Column:
    """The text without outer spaces and in capitals."""
    return F.translate(F.trim(plate), string.ascii_lowercase, string.ascii_uppercase)


def _masked(plates: DataFrame, name: str) -> DataFrame:
    """``plates`` with one row for each character left out of the form of ``name``.

    Forms of equal length share such a row exactly if they differ in no other place.
    """
    rest = F.transform(
        F.sequence(F.lit(1), F.length("form")),
        lambda k: F.struct(k.alias("place"), F.concat(F.substr("form", F.lit(1), k - 1), F.substr("form", k + 1)).alias("rest")),
    )
    return plates.withColumn("form", _form(name)).select(*plates.columns, F.inline(rest))


def alike_plates(single: DataFrame, reads: DataFrame, micros: int) -> DataFrame:
    """``plate, probable_plate``: pairs of different texts that differ in one character at most.

    Outer spaces and the case of a-z do not count. The first plate is from ``single``, the second
    from ``reads``; both have ``plate, passed_at``. Most pairs of which the second plate was never read
    less than ``micros`` before and after a read of the first are left out: the more plates there
    are, the more are alike by chance, but few of these were on the road at the same time.
    """
    asked = _slots_of(single, "plate", micros)
    around = _slots_of(reads, "probable_plate", micros)
    turned = lambda by: F.shiftleft("slots", by).bitwiseOR(F.shiftrightunsigned("slots", 64 - by))
    # Reads before and after a moment are both in its own slot, or one is in the slot before or after it.
    around = around.select("probable_plate", F.col("slots").bitwiseOR(turned(1)).bitwiseAND(F.col("slots").bitwiseOR(turned(63))).alias("around"))
    pairs = _masked(asked, "plate").join(_masked(around, "probable_plate"), ["place", "rest"])
    # Equal forms meet at every place, others at one.
    once = (_form("plate") != _form("probable_plate")) | (F.col("place") == 1)
    together = F.col("slots").bitwiseAND(F.col("around")) != 0
    return pairs.where(together & once & (F.col("plate") != F.col("probable_plate"))).select("plate", "probable_plate")


def misread_plate_links(passages: DataFrame, within_minutes: int = WITHIN_MINUTES) -> DataFrame:
    """Single reads with each plate they were probably misread from.

    ``passages`` are distinct passages with the ``passage_count`` of their plate
    in its window. A plate is probable if it is alike (see :func:`alike_plates`)
    and was read at most ``within_minutes`` before the single read and at most as long
    after it, be it in another window. Several probable plates give several rows.

    Reads are searched by plate and time slot, so that no task gets all reads of a frequent plate.
    """
    span = within_minutes * 60_000_000
    reads = stored(passages.select("plate", "passed_at", "lat", "lon", "passage_count"), "reads")
    single = reads.where("passage_count = 1").drop("passage_count")
    pairs = stored(alike_plates(single, reads, span), "alike-plates")
    slot = _slot(F.col("passed_at"), span)
    asked = single.join(pairs, "plate").withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    others = reads.select(F.col("plate").alias("probable_plate"), F.col("passed_at").alias("read_at"), _slot(F.col("passed_at"), span).alias("slot"))
    apart = micros_between(F.col("passed_at"), F.col("read_at"))
    near = asked.join(others, ["probable_plate", "slot"]).where((apart != 0) & apart.between(-span, span))
    before, after = F.col("read_at") < F.col("passed_at"), F.col("read_at") > F.col("passed_at")
    found = near.groupBy("passed_at", "plate", "lat", "lon", "probable_plate").agg(
        F.max(F.when(before, F.col("read_at"))).alias("before_at"), F.min(F.when(after, F.col("read_at"))).alias("after_at")
    )
    return found.where("before_at IS NOT NULL AND after_at IS NOT NULL")
