"""Auditing and load planning based on a raw archive listing with the columns ``file_path`` and ``size_bytes``."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, concat, date_add, lit, when

from wakeline.functions.archive_names import ARCHIVE_SUFFIX, DEFAULT_YEAR, archive_path

MIB = 1024 * 1024

# The action each ``if_exists`` policy takes when a day is already stored.
POLICY_ACTIONS = {"skip": "skipped", "refuse": "refused", "replace": "replaced"}


def file_status() -> Column:
    """Classify a file as ``missing``, ``empty``, ``bad_format`` or ``ok`` using only its size and name."""
    return (
        when(col("size_bytes").isNull(), "missing")
        .when(col("size_bytes") == 0, "empty")
        .when(~col("file_path").endswith(ARCHIVE_SUFFIX), "bad_format")
        .otherwise("ok")
    )


def audit_archive(
    listing: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Return the status and size of every file that is either listed or expected for the date range."""
    days = listing.sparkSession.range((last_day - first_day).days + 1)
    expected_files = days.select(
        archive_path(date_add(lit(first_day), col("id").cast("int"))).alias(
            "file_path"
        ),
        lit(True).alias("expected"),
    )
    return expected_files.join(listing, "file_path", "full").select(
        "file_path",
        col("expected").isNotNull().alias("expected"),
        file_status().alias("status"),
        "size_bytes",
        bround(col("size_bytes") / MIB, 2).alias("size_mib"),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each load request to a ``file_path``. The date defaults to 1 January of the load year."""
    year = coalesce("load_year", lit(DEFAULT_YEAR))
    date = coalesce("load_date", concat(year.cast("string"), lit("-01-01")))
    return requests.select(
        "request_id", archive_path(date, year).alias("file_path"), "if_exists"
    )


def assign_load_actions(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Add an ``action`` to each resolved request, as if the requests were processed in ``request_id`` order.

    The ``stored`` column of ``requests`` indicates whether the day was already in the table. The only other
    state needed is whether a request is the first for its file, so no sequential processing is required.
    """
    first_requests = requests.groupBy("file_path").agg(
        F.min("request_id").alias("first_request")
    )
    action = when(file_status() != "ok", file_status()).when(
        ~col("stored") & (col("request_id") == col("first_request")), "loaded"
    )
    for policy, policy_action in POLICY_ACTIONS.items():
        action = action.when(col("if_exists") == policy, policy_action)
    enriched = requests.join(first_requests, "file_path").join(
        listing.select("file_path", "size_bytes"), "file_path", "left"
    )
    return enriched.select(
        *requests.columns, action.otherwise("replaced").alias("action")
    )
