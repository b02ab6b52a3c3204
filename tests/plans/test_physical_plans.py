"""Check the physical plan properties that the jobs need in order to scale."""

import datetime
import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from wakeline.jobs.fix_tables import build_fix_table
from wakeline.operators import tracks
from wakeline.operators.boxes import BoundingBox, filter_within_boxes
from wakeline.operators.events import (
    accepted_events,
    decode_events,
    encode_events,
    get_latest_events,
    rejected_events,
)
from wakeline.operators.feed import normalize_feed
from wakeline.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, sample):
    return Inputs(spark, sample)


@pytest.fixture(scope="module")
def fixes(inputs, tmp_path_factory):
    return build_fix_table(inputs.clean(), f"{tmp_path_factory.mktemp('plans')}/fixes")


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_cleaning_decoding_and_publishing_avoid_shuffles_and_python_udfs(
    inputs, plan_of
):
    for df in (
        inputs.clean(),
        inputs.valid_events(),
        encode_events(normalize_feed(inputs.table("feed_messages"))),
    ):
        assert not re.search("Exchange|Python|Arrow|Pandas", plan_of(df))


def test_feed_message_is_parsed_once(inputs, plan_of):
    assert (
        plan_of(
            normalize_feed(inputs.table("feed_messages"), [BoundingBox(0, 1, 0, 1)])
        ).count("from_json")
        == 1
    )


def test_lenient_reject_filter_does_not_parse_json(spark, inputs, plan_of):
    plan = plan_of(
        rejected_events(decode_events(inputs.event_log().read(spark)), "lenient")
    )
    _, filter_subtree = plan.split(" Filter ")
    assert "from_json" not in filter_subtree


def test_latest_events_avoid_global_sort(spark, inputs, plan_of):
    events = accepted_events(
        decode_events(inputs.event_log().read(spark)), now=col("logged_at")
    )
    plan = plan_of(get_latest_events(events))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_fixes_use_column_pruning_and_partial_aggregation(inputs, plan_of):
    plan = plan_of(inputs.fixes())
    assert (
        "vessel_name" not in plan and "partial_" in plan and count_shuffles(plan) == 1
    )


def test_day_filter_prunes_partitions_and_box_filter_is_pushed_down(fixes, plan_of):
    plan = plan_of(
        filter_within_boxes(
            fixes.where(col("fix_day") == datetime.date(2024, 1, 2)),
            [BoundingBox(50, 60, 0, 10)],
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-02", plan)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(latitude,50", plan)


def test_date_range_is_pushed_down_to_raw_scan(inputs, plan_of):
    plan = plan_of(
        inputs.fixes_between(datetime.date(2024, 1, 1), datetime.date(2024, 1, 3))
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(base_date_time,2024-01-01", plan
    )


@pytest.mark.parametrize(
    "operator",
    [tracks.track_legs, tracks.track_segments, tracks.vessel_stops, tracks.resample],
)
def test_track_operators_scan_fixes_once(fixes, plan_of, operator):
    assert plan_of(operator(fixes)).count("FileScan") == 1


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("operator", [tracks.with_legs, tracks.with_segments])
def test_skewed_vessel_is_distributed_across_partitions(spark, fixes, operator):
    skewed_df = fixes.withColumn("mmsi", lit(999_999_999)).dropDuplicates(["fix_time"])
    sizes = [
        size
        for _, size in operator(skewed_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(sizes) < sum(sizes) / 2
