"""Vessel identity tables derived from the cleaned AIS report history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wakeline.functions.ais import (
    imo_status,
    is_ship_mmsi,
    known_number,
    known_text,
    vessel_class,
)
from wakeline.functions.times import parse_time, utc_day
from wakeline.operators.cleaning import parse_report_times
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import Ordering, label_runs, with_neighbours
from wakeline.sources.scratch import materialize

_IDENTITY_FIELDS = {
    "vessel_name": known_text,
    "imo": known_text,
    "call_sign": known_text,
    "vessel_type": known_number,
    "length": known_number,
}


def vessel_registry(clean_reports: DataFrame) -> DataFrame:
    """Return the latest known value of each identity field per vessel. Unparseable timestamps sort as oldest."""
    # Identity values repeat across reports, so deduplicate first to reduce the number of rows to normalise.
    identities = clean_reports.groupBy("mmsi", *_IDENTITY_FIELDS).agg(
        F.max(parse_time(col("base_date_time"))).alias("last_seen"),
        count("*").alias("reports"),
    )
    normalised = identities.withColumns(
        {name: normalise(col(name)) for name, normalise in _IDENTITY_FIELDS.items()}
    )
    latest_values = (
        F.max(when(col(name).isNotNull(), struct("last_seen", name)))[name].alias(name)
        for name in _IDENTITY_FIELDS
    )
    vessels = normalised.groupBy("mmsi").agg(
        *latest_values, F.sum("reports").alias("reports")
    )
    return vessels.select(
        "mmsi",
        *_IDENTITY_FIELDS,
        vessel_class(col("vessel_type")).alias("vessel_class"),
        "reports"
    )


def build_name_history(clean_reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vessel names, each valid from its first report until the next name appears."""
    name_observations = (
        parse_report_times(clean_reports)
        .groupBy("mmsi", "report_time")
        .agg(F.max(known_text(col("vessel_name"))).alias("vessel_name"))
        .filter(col("vessel_name").isNotNull())
        .withColumn("day", utc_day("report_time"))
    )
    runs = label_runs(
        name_observations,
        Ordering(("mmsi",), "report_time", "day"),
        lambda before, after: before["vessel_name"] == after["vessel_name"],
        ["vessel_name"],
    )
    versions = (
        runs.groupBy("mmsi", col("run_no").alias("version_no"), "vessel_name")
        .agg(F.min("report_time").alias("valid_from"), count("*").alias("sightings"))
        .withColumn("day", utc_day("valid_from"))
    )
    return with_neighbours(versions, Ordering(("mmsi",), "valid_from", "day")).select(
        "mmsi",
        "version_no",
        "vessel_name",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "sightings",
    )


def validate_identifiers(clean_reports: DataFrame) -> DataFrame:
    """Validate each MMSI and IMO number pair, and count the MMSIs that report each valid IMO number."""
    pairs = materialize(
        clean_reports.groupBy(
            "mmsi", coalesce(known_text(col("imo")), lit("")).alias("imo")
        )
        .agg(count("*").alias("reports"))
        .withColumns(
            {
                "ship_mmsi": is_ship_mmsi(col("mmsi")),
                "imo_status": imo_status(col("imo")),
            }
        )
    )
    mmsi_counts = (
        pairs.filter(col("imo_status") == "valid")
        .groupBy("imo")
        .agg(count("*").alias("imo_holders"))
    )
    return lookup_join(pairs, mmsi_counts, ["imo"], "left").select(
        *pairs.columns, "imo_holders"
    )
