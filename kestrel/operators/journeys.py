"""Questions about trips in time: how many are under way at once, and how soon one leads to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import millis_to_ntz, wall_clock_millis
from kestrel.session import cut_lineage

HOUR = 3_600_000


def rides_under_way(trips: DataFrame) -> DataFrame:
    """``(ride_id, start, end)`` in milliseconds: each ride once, those that take time."""
    times = trips.select("ride_id", wall_clock_millis("started_at").alias("start"), wall_clock_millis("ended_at").alias("end"))
    return times.filter(F.col("end") > F.col("start")).dropDuplicates(["ride_id"])


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """``(hour_start, peak_rides)``: the most rides under way at one moment of every clock hour that has any.

    Starts count up and ends count down. They are summed per moment and then per hour, so what
    is sorted afterwards grows with the time that the log spans, not with its rides. The running
    sum over the hours tells how many rides each hour begins with; that of its moments gives the peak.
    """
    ride = F.array(F.struct(F.col("start").alias("ms"), F.lit(1).alias("change")),
                   F.struct(F.col("end").alias("ms"), F.lit(-1).alias("change")))
    moments = (rides_under_way(trips).select(F.inline(ride)).groupBy("ms").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("ms") / HOUR)))
    moments = cut_lineage(moments)

    by_hour = Window.orderBy("hour")
    hours = (moments.groupBy("hour").agg(F.sum("change").alias("net"))
             .withColumn("after", F.sum("net").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour)))
    # Hours in which nothing starts or ends keep what the last one left.
    quiet = (hours.filter((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1))
             .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("peak_rides")))

    # Each hour also gets a moment at its very start, where what is under way counts as well.
    opening = hours.select((F.col("hour") * HOUR).alias("ms"), (F.col("after") - F.col("net")).alias("change"), "hour")
    within = Window.partitionBy("hour").orderBy("ms")
    busy = (opening.unionByName(moments).withColumn("level", F.sum("change").over(within))
            .groupBy("hour").agg(F.max("level").alias("peak_rides")).filter(F.col("peak_rides") > 0))
    return busy.unionByName(quiet).select(millis_to_ntz(F.col("hour") * HOUR).alias("hour_start"), "peak_rides")


def earliest_arrivals(edges: DataFrame, source: str, since: Column) -> DataFrame:
    """``(id, arrived_at)``: when something that is at ``source`` from ``since`` on could be anywhere else.

    ``edges`` has ``src``, ``dst``, ``started_at`` and ``ended_at``. One can be taken by whoever is at its
    ``src`` when it starts; those without a time or that end before they start never. Edges that start later and end no later than others between the same
    two places replace them. Each round follows the places reached sooner than before, and of their
    edges only those that were out of reach until now, so no edge is followed twice.
    """
    useful = edges.filter((F.col("ended_at") >= F.col("started_at")) & (F.col("started_at") >= since) & (F.col("src") != F.col("dst")))
    later = (Window.partitionBy("src", "dst").orderBy(F.col("started_at").desc(), "ended_at")
             .rowsBetween(Window.unboundedPreceding, -1))
    useful = cut_lineage(useful.select("src", "dst", "started_at", "ended_at").withColumn("better", F.min("ended_at").over(later))
                         .filter(F.col("better").isNull() | (F.col("ended_at") < F.col("better"))).drop("better"))
    reached = edges.sparkSession.range(1).select(
        F.lit(source).alias("id"), since.alias("at"), F.lit(None).cast("timestamp_ntz").alias("until"), F.lit(True).alias("fresh"))
    while True:
        in_reach = (F.col("started_at") >= F.col("at")) & (F.col("until").isNull() | (F.col("started_at") < F.col("until")))
        offers = (useful.join(reached.filter("fresh"), F.col("src") == F.col("id")).filter(in_reach)
                  .groupBy(F.col("dst").alias("id")).agg(F.min("ended_at").alias("offer")))
        merged = reached.select("id", "at").join(offers, "id", "full_outer")
        sooner = F.coalesce(F.col("offer") < F.col("at"), F.col("at").isNull())
        reached = cut_lineage(merged.select("id", F.when(sooner, F.col("offer")).otherwise(F.col("at")).alias("at"),
                                            F.col("at").alias("until"), sooner.alias("fresh")))
        if reached.filter("fresh").isEmpty():
            return reached.select("id", F.col("at").alias("arrived_at"))
