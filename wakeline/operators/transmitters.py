"""Split reports that share an MMSI into one track per physical transmitter.

Vessels that share an MMSI usually broadcast different call signs or names. This *signature* identifies a track
across reporting gaps of any length. A report without a signature inherits one from the track it matches.
Unmatched reports, and signatures seen in several locations at once, are linked by movement alone.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from wakeline.functions.ais import known_text
from wakeline.functions.geo import (
    KMH_PER_KNOT,
    distance_km,
    point_from_columns,
    destination_point,
)
from wakeline.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from wakeline.operators.anomalies import detect_shared_identities
from wakeline.operators.core.graphs import connected_components
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import find_nearby_candidates
from wakeline.operators.fixes import deduplicate_per_second, get_valid_positions
from wakeline.operators.tracks import MAX_LEG_SECONDS, MAX_SPEED_KMH, with_legs
from wakeline.schemas import FIX_KEY, MOTION_COLUMNS, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

# A signature is treated as multiple vessels if more than this fraction of its legs is implausibly fast.
MAX_JUMP_SHARE = 0.1
# Gating distance: two reports can be linked if they are this close after dead reckoning to a common time.
GATE_KM = 3.0
# Second-pass gating distance for track ends left unlinked, e.g. at a sharp turn or when leaving port.
WIDE_GATE_KM = 10.0
# Cost penalty per minute between two reports, so that linking prefers the next report over a later one.
GAP_KM_PER_MINUTE = 0.3

_TIME_BUCKET_SECONDS = 10 * MINUTE


def split_shared_ids(clean_reports: DataFrame) -> DataFrame:
    """Return each distinct position under a shared MMSI with its ``transmitter_id`` and assignment ``basis``.

    Takes reports rather than fixes because two transmitters may report in the same second.
    """
    positions = get_valid_positions(clean_reports)
    shared_mmsis = materialize(
        detect_shared_identities(_sample_one_per_second(positions))
        .select("mmsi")
        .distinct()
    )
    reports = materialize(
        _impute_signatures(
            materialize(
                _with_signatures(
                    lookup_join(positions, shared_mmsis, ["mmsi"], "left_semi")
                )
            )
        )
    )
    flagged_reports = lookup_join(
        reports, materialize(_find_mixed_senders(reports)), ["sender"], "left"
    )
    is_ambiguous = col("mixed").isNotNull() | col("signature").isNull()
    tracks = flagged_reports.filter(~is_ambiguous).withColumns(
        {"transmitter_id": col("sender"), "basis": lit("signature")}
    )
    if not flagged_reports.filter(is_ambiguous).isEmpty():
        tracks = tracks.unionByName(
            _assign_transmitter_ids(flagged_reports.filter(is_ambiguous)).withColumn(
                "basis", lit("movement")
            )
        )
    return tracks.select(
        "mmsi", "transmitter_id", "fix_time", *MOTION_COLUMNS, "signature", "basis"
    )


def _sample_one_per_second(positions: DataFrame) -> DataFrame:
    """Sample one position per MMSI and second, using a hash as a pseudorandom sort key.

    Always taking the minimum position would hide all but one of the vessels that transmit at the same times.
    """
    sample_hash = xxhash64("fix_time", *POSITION_COLUMNS)
    return deduplicate_per_second(
        positions,
        struct(*(min_by(axis, sample_hash).alias(axis) for axis in POSITION_COLUMNS)),
        POSITION_COLUMNS,
    )


def _with_signatures(positions: DataFrame) -> DataFrame:
    """Deduplicate positions and add a ``report`` ID and a ``signature``.

    A missing call sign is imputed if exactly one call sign was reported with the same MMSI and vessel name.
    """
    deduplicated = materialize(
        positions.groupBy(*FIX_KEY, *POSITION_COLUMNS).agg(
            *(F.max(name).alias(name) for name in ("sog", "cog")),
            *(
                F.max(known_text(col(name))).alias(name)
                for name in ("call_sign", "vessel_name")
            ),
        )
    )
    unique_call_sign = when(
        F.min("call_sign") == F.max("call_sign"), F.min("call_sign")
    ).alias("borrowed")
    join_keys = ("mmsi", "vessel_name")
    call_sign_lookup = materialize(
        deduplicated.groupBy(*join_keys).agg(unique_call_sign)
    )
    return lookup_join(deduplicated, call_sign_lookup, join_keys, "left").select(
        *FIX_KEY,
        *MOTION_COLUMNS,
        xxhash64(*FIX_KEY, *POSITION_COLUMNS).alias("report"),
        coalesce("call_sign", "borrowed", "vessel_name").alias("signature"),
    )


def _impute_signatures(reports: DataFrame) -> DataFrame:
    """Fill null signatures from the best-matching report, then hash the MMSI and signature into a ``sender`` ID."""
    is_missing_signature = col("signature").isNull()
    candidate_links = _find_candidate_links(
        reports.filter(is_missing_signature),
        reports.filter(~is_missing_signature),
        "mmsi",
        GATE_KM,
        earliest=-MAX_LEG_SECONDS,
    )
    best_matches = candidate_links.groupBy("a.report").agg(
        F.min(struct("cost", "b.signature")).alias("best")
    )
    signature = coalesce("signature", "best.signature")
    imputed = reports.join(best_matches, "report", "left").withColumn(
        "signature", signature
    )
    return imputed.select(
        *reports.columns, xxhash64("mmsi", "signature").alias("sender")
    )


def _find_mixed_senders(reports: DataFrame) -> DataFrame:
    """Return senders with too high a fraction of position jumps to be a single vessel."""
    jump_fraction = avg((col("speed_kmh") > MAX_SPEED_KMH).cast("int"))
    legs = with_legs(_sample_one_per_second(reports.withColumn("mmsi", col("sender"))))
    return (
        legs.groupBy(col("mmsi").alias("sender"))
        .agg((jump_fraction > MAX_JUMP_SHARE).alias("mixed"))
        .filter("mixed")
    )


def _assign_transmitter_ids(reports: DataFrame) -> DataFrame:
    """Assign a ``transmitter_id`` by linking reports per ``sender`` based on movement. A reporting gap ends a track."""
    reports = materialize(reports)
    unmatched_sources = reports
    unmatched_targets = reports
    links_per_pass = []
    for gate_km in (GATE_KM, WIDE_GATE_KM):
        links = materialize(
            _select_mutual_best_links(
                _find_candidate_links(
                    unmatched_sources, unmatched_targets, "sender", gate_km, earliest=1
                )
            )
        )
        unmatched_sources = unmatched_sources.join(
            links, col("report") == col("source"), "left_anti"
        )
        unmatched_targets = unmatched_targets.join(
            links, col("report") == col("target"), "left_anti"
        )
        links_per_pass.append(links)
    components = connected_components(
        reduce(lambda a, b: a.union(b), links_per_pass)
    ).toDF("report", "chain")
    labelled_reports = reports.join(components, "report", "left")
    return labelled_reports.withColumn(
        "transmitter_id", coalesce("chain", "report")
    ).drop("chain")


def _find_candidate_links(
    sources: DataFrame, targets: DataFrame, join_key: str, gate_km: float, earliest: int
) -> DataFrame:
    """Pair each source ``a`` with targets ``b`` that may be the same vessel, at least ``earliest`` seconds later."""
    report_bucket = time_bucket("fix_time", _TIME_BUCKET_SECONDS)
    search_buckets = explode(
        sequence(
            report_bucket + earliest // _TIME_BUCKET_SECONDS,
            report_bucket + MAX_LEG_SECONDS // _TIME_BUCKET_SECONDS,
        )
    )
    sources = _extrapolate_positions(sources.withColumn("mark", search_buckets))
    targets = _extrapolate_positions(targets.withColumn("mark", report_bucket))
    gap_seconds = seconds_between("a.fix_time", "b.fix_time")
    error_km = distance_km(point_from_columns("a."), point_from_columns("b."))
    return (
        find_nearby_candidates(sources, targets, [join_key, "mark"], gate_km)
        .filter(gap_seconds.between(earliest, MAX_LEG_SECONDS) & (error_km <= gate_km))
        .select(
            "a",
            "b",
            (error_km + F.abs(gap_seconds) / MINUTE * GAP_KM_PER_MINUTE).alias("cost"),
        )
    )


def _select_mutual_best_links(candidate_links: DataFrame) -> DataFrame:
    """Return the links with the lowest cost for both their ``source`` and ``target`` reports."""
    link = struct(
        "cost", col("a.report").alias("source"), col("b.report").alias("target")
    )
    endpoint_links = candidate_links.select(
        link.alias("option"),
        posexplode(array("a.report", "b.report")).alias("end", "to"),
    )
    best_links = endpoint_links.groupBy("end", "to").agg(
        F.min("option").alias("option")
    )
    return (
        best_links.groupBy("option.source", "option.target")
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def _extrapolate_positions(bucketed_reports: DataFrame) -> DataFrame:
    """Extrapolate each position to the start of time bucket ``mark``, assuming constant course and speed."""
    offset_seconds = col("mark") * _TIME_BUCKET_SECONDS - unix_seconds("fix_time")
    offset_km = coalesce(
        when(col("cog").isNotNull(), col("sog") * KMH_PER_KNOT * offset_seconds / HOUR),
        lit(0.0),
    )
    position = destination_point(
        point_from_columns(), coalesce("cog", lit(0.0)), col("km")
    )
    return (
        bucketed_reports.withColumn("km", offset_km)
        .withColumns(position._asdict())
        .drop("km", "sog", "cog")
    )
