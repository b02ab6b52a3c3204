"""Detect port calls and the voyages between them, and derive port and cargo metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from wakeline.concurrency import run_concurrently
from wakeline.functions.geo import distance_km, point_from_columns
from wakeline.functions.numbers import is_finite, parse_double
from wakeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket,
    utc_day,
)
from wakeline.operators.cleaning import parse_report_times
from wakeline.operators.core.joins import range_join, lookup_join
from wakeline.operators.core.ordered import (
    Aggregate,
    Ordering,
    collapse_runs,
    with_neighbours,
)
from wakeline.operators.core.percentiles import exact_percentiles
from wakeline.operators.fixes import TRACK_ORDERING
from wakeline.operators.port_lookup import filter_at_sea, with_port
from wakeline.operators.tracks import follows_within, with_plausible_legs
from wakeline.schemas import POSITION_COLUMNS
from wakeline.sources.scratch import materialize

MAX_CALL_SILENCE = 6 * HOUR
MIN_CALL_SECONDS = 30 * MINUTE
DRAFT_CHANGE_METRES = 0.25
MIN_ROUTE_VOYAGES = 3
UNUSUAL_RATIO = 1.5
# A stop up to this far beyond the radius of a vessel's next port counts as waiting for that port.
WAITING_AREA_KM = 50.0
ROUTE_KEY = ("origin_id", "destination_id")

_ARRIVAL_ORDERING = Ordering(("mmsi",), "arrival", "day")


def port_calls(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return vessel stays of at least 30 minutes in a single port. Any fix outside that port ends the stay."""
    return (
        _aggregate_stays(fixes, ports)
        .filter("is_call")
        .select("mmsi", "arrival", "departure", "port_id", "fixes")
    )


def passages(calls: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Pair each vessel's consecutive calls at different ports, returning the times, route and previous port.

    ``extra_columns`` are taken from the destination call.
    """
    return (
        with_neighbours(
            calls.withColumn("day", utc_day("arrival")),
            _ARRIVAL_ORDERING,
            ["port_id", *extra_columns],
        )
        .filter(col("port_id") != col("next.port_id"))
        .select(
            "mmsi",
            "departure",
            "next.arrival",
            col("port_id").alias("origin_id"),
            col("next.port_id").alias("destination_id"),
            col("previous.port_id").alias("came_from_id"),
            *(f"next.{name}" for name in extra_columns),
        )
    )


def port_voyages(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return passages with their duration in ``hours``, the distance sailed and whether the track is ``complete``.

    Legs are aggregated during stay detection, so the fixes are read and shuffled only once.
    """
    aggregations = {"distance_km": F.sum, "breaks": F.sum}
    legs = with_plausible_legs(fixes).withColumn(
        "breaks", (~col("plausible")).cast("int")
    )
    # Only the inbound leg of a port call counts towards the voyage.
    voyage_measures = {
        name: when(col("is_call"), col("first")[name]).otherwise(col(name))
        for name in aggregations
    }
    approaches = collapse_runs(
        _aggregate_stays(legs, ports, aggregations).withColumns(
            {**voyage_measures, "day": utc_day("arrival")}
        ),
        _ARRIVAL_ORDERING,
        lambda previous, _: ~previous["is_call"],
        ["departure", "port_id", "is_call"],
        aggregations,
    )
    return passages(
        approaches.select("mmsi", "last.*", *aggregations).filter("is_call"),
        list(aggregations),
    ).select(
        "mmsi",
        "departure",
        "arrival",
        *ROUTE_KEY,
        (seconds_between("departure", "arrival") / HOUR).alias("hours"),
        "distance_km",
        (col("breaks") == 0).alias("complete"),
    )


def build_flow_matrix(voyages: DataFrame) -> DataFrame:
    """Build the origin-destination traffic matrix, with the exact median duration of complete voyages."""
    flows = voyages.groupBy(*ROUTE_KEY).agg(
        count("*").alias("voyages"), count_distinct("mmsi").alias("vessels")
    )
    shares = flows.withColumn(
        "share", col("voyages") / F.sum("voyages").over(Window.partitionBy("origin_id"))
    )
    complete_voyages = voyages.filter("complete").withColumn("count", lit(1))
    return shares.join(
        exact_percentiles(complete_voyages, ROUTE_KEY, "hours", {"median_hours": 0.5}),
        list(ROUTE_KEY),
        "left",
    )


def compare_to_route_median(voyages: DataFrame) -> DataFrame:
    """Return complete voyages with their route's median duration, median distance and voyage count, plus a ``kind``.

    A ``detour`` is well above the median distance; a ``delay`` is well above the median duration only. A
    ``thin_route`` has too few voyages for a reliable baseline. ``voyages`` is read several times.
    """
    complete_voyages = voyages.filter("complete").drop("complete")
    measures = ("hours", "distance_km")
    unpivoted = complete_voyages.unpivot(
        list(ROUTE_KEY), list(measures), "measure", "value"
    ).withColumn("count", lit(1))
    medians = exact_percentiles(
        unpivoted, (*ROUTE_KEY, "measure"), "value", {"median": 0.5}
    )
    median_columns = (
        F.max(when(col("measure") == name, col("median"))).alias(f"usual_{name}")
        for name in measures
    )
    voyage_counts = complete_voyages.groupBy(*ROUTE_KEY).agg(
        count("*").alias("route_voyages")
    )
    route_stats = materialize(
        medians.groupBy(*ROUTE_KEY)
        .agg(*median_columns)
        .join(voyage_counts, list(ROUTE_KEY))
    )
    is_delay, is_detour = (
        col(name) > UNUSUAL_RATIO * col(f"usual_{name}") for name in measures
    )
    kind = (
        when(col("route_voyages") < MIN_ROUTE_VOYAGES, "thin_route")
        .when(is_detour, "detour")
        .when(is_delay, "delay")
    )
    return lookup_join(complete_voyages, route_stats, ROUTE_KEY).withColumn(
        "kind", kind.otherwise("usual")
    )


def compute_daily_congestion(calls: DataFrame) -> DataFrame:
    """Compute congestion metrics per port for each day that overlaps a call."""
    group_keys = ("port_id", "port_day")
    arrival = unix_seconds("arrival")
    departure = unix_seconds("departure")
    day_start = col("day") * DAY
    daily_stays = calls.withColumn(
        "day",
        explode(sequence(time_bucket("arrival", DAY), time_bucket("departure", DAY))),
    ).select(
        "port_id",
        date_from_unix_date(col("day").cast("int")).alias("port_day"),
        "mmsi",
        (arrival >= day_start).alias("arrives"),
        (departure < day_start + DAY).alias("departs"),
        greatest(arrival, day_start).alias("since"),
        least(departure, day_start + DAY).alias("until"),
    )
    daily_totals = daily_stays.groupBy(*group_keys).agg(
        count_if("arrives").alias("arrivals"),
        count_if("departs").alias("departures"),
        count_distinct("mmsi").alias("vessels"),
        (F.sum(col("until") - col("since")) / HOUR).alias("vessel_hours"),
    )
    # Pre-aggregating the deltas limits the running sum to one row per second of the day, however busy the port.
    occupancy_deltas = array(
        struct(col("since").alias("second"), lit(1).alias("change")),
        struct((col("until") + 1).alias("second"), lit(-1).alias("change")),
    )
    daily_peaks = (
        daily_stays.select(*group_keys, inline(occupancy_deltas))
        .groupBy(*group_keys, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "present",
            F.sum("change").over(Window.partitionBy(*group_keys).orderBy("second")),
        )
        .groupBy(*group_keys)
        .agg(F.max("present").alias("peak_vessels"))
    )
    return daily_totals.join(daily_peaks, list(group_keys))


def compute_waiting_times(
    calls: DataFrame, stops: DataFrame, ports: DataFrame
) -> DataFrame:
    """Compute the time vessels spent stopped outside a port before arriving, per port and arrival day.

    Every call counts as an arrival. Stops are counted from the vessel's previous departure, or the start of its track.
    """
    calls_with_neighbours = with_neighbours(
        calls.withColumn("day", utc_day("arrival")), _ARRIVAL_ORDERING, ["departure"]
    )
    arrivals, offshore_stops = run_concurrently(
        calls.sparkSession,
        lambda: materialize(
            calls_with_neighbours.select(
                "mmsi", "previous.departure", "arrival", "port_id"
            )
        ),
        lambda: materialize(
            filter_at_sea(stops, ports).select(
                "mmsi", "start_time", "end_time", *POSITION_COLUMNS
            )
        ),
    )
    first_stops = offshore_stops.groupBy("mmsi").agg(
        F.min("start_time").alias("first_stop")
    )
    approach_start = coalesce("departure", least("first_stop", "arrival"))
    approaches = arrivals.join(first_stops, "mmsi").withColumn("since", approach_start)
    port_geofences = ports.select(
        "port_id", *point_from_columns().named("port_"), "radius_km"
    )
    approach_stops = range_join(
        offshore_stops, approaches, ["mmsi"], "start_time", ("since", "arrival"), DAY
    )
    waiting_times = (
        lookup_join(approach_stops, port_geofences, ["port_id"])
        .filter(
            distance_km(point_from_columns(), point_from_columns("port_"))
            <= col("radius_km") + WAITING_AREA_KM
        )
        .groupBy("mmsi", "arrival")
        .agg(
            (
                F.sum(seconds_between("start_time", least("end_time", "arrival")))
                / HOUR
            ).alias("hours")
        )
    )
    waiting_hours = coalesce("hours", lit(0.0))
    return (
        arrivals.join(waiting_times, ["mmsi", "arrival"], "left")
        .groupBy("port_id", utc_day("arrival").alias("port_day"))
        .agg(
            count("*").alias("arrivals"),
            count_if(waiting_hours > 0).alias("waiting_arrivals"),
            F.sum(waiting_hours).alias("waiting_hours"),
            F.max(waiting_hours).alias("longest_wait_hours"),
        )
    )


def detect_draft_changes(clean_reports: DataFrame, calls: DataFrame) -> DataFrame:
    """Infer whether a vessel loaded or discharged from its first and last reported draft during each call."""
    drafts = (
        parse_report_times(clean_reports)
        .select("mmsi", "report_time", parse_double(col("draft")).alias("draft"))
        .groupBy("mmsi", "report_time")
        .agg(F.max(when(is_finite(col("draft")), col("draft"))).alias("draft"))
        .filter(col("draft") > 0)
    )
    draft_change = col("draft_out") - col("draft_in")
    operation = when(draft_change > DRAFT_CHANGE_METRES, "loaded").when(
        draft_change < -DRAFT_CHANGE_METRES, "discharged"
    )
    return (
        range_join(
            drafts, calls, ["mmsi"], "report_time", ("arrival", "departure"), DAY
        )
        .groupBy("mmsi", "arrival", "port_id")
        .agg(
            min_by("draft", "report_time").alias("draft_in"),
            max_by("draft", "report_time").alias("draft_out"),
        )
        .withColumn("operation", operation.otherwise("none"))
    )


def _aggregate_stays(
    fixes: DataFrame, ports: DataFrame, measures: Mapping[str, Aggregate] | None = None
) -> DataFrame:
    """Collapse consecutive fixes at one location into stays, with aggregated ``measures`` and their ``first`` values."""

    def is_same_stay(previous: Column, current: Column) -> Column:
        return previous["port_id"].eqNullSafe(current["port_id"]) & follows_within(
            MAX_CALL_SILENCE, previous, current
        )

    # Treating the open sea as one location collapses a whole passage into a single run before the second shuffle.
    runs = collapse_runs(
        with_port(fixes, ports),
        TRACK_ORDERING,
        is_same_stay,
        ["port_id", *(measures or ())],
        measures,
    )
    stays = runs.withColumnRenamed("rows", "fixes").select(
        "*",
        col("first.fix_time").alias("arrival"),
        col("last.fix_time").alias("departure"),
        "first.port_id",
    )
    meets_min_duration = seconds_between("arrival", "departure") >= MIN_CALL_SECONDS
    return stays.withColumn("is_call", col("port_id").isNotNull() & meets_min_duration)
