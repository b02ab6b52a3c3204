"""Check that every query with a SQL definition returns the same result as that SQL."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_matches_sql
from wakeline.jobs.fix_tables import build_fix_table
from wakeline.plans.catalog import get_all_queries
from wakeline.plans.definitions import build_definition_sql
from wakeline.plans.inputs import Inputs, WithFixTable

QUERIES = get_all_queries()
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = (
    "archive_audit",
    "column_profile",
    "history_cleaning_report",
)
QUERIES_WITH_LOOKUPS = (
    "collision_risk",
    "delivery_csv_load",
    "history_extra_columns",
    "nearest_port",
    "port_earliest_reach",
    "stream_vessel_enrichment",
    "subscription_box_filter",
    "zone_speed_compliance",
)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("folder", ["empty"], indirect=True)
def test_query_handles_empty_input(result, folder, query):
    if query in QUERIES_WITH_ROWS_ON_EMPTY_INPUT:
        assert_matches_sql(result, folder, build_definition_sql(query))
    else:
        assert result.num_rows == 0


def test_queries_use_prebuilt_fix_table_only_when_requested(spark, odd, tmp_path):
    build_fix_table(Inputs(spark, odd).clean(), f"{tmp_path}/track_fixes.parquet")
    shutil.copy(f"{odd}/ports.parquet", tmp_path)
    prebuilt_source = WithFixTable(str(tmp_path), f"{tmp_path}/track_fixes.parquet")
    for name in ("track_segments", "port_voyages"):
        assert_matches_sql(
            QUERIES[name](spark, prebuilt_source), odd, build_definition_sql(name)
        )
    with pytest.raises(AnalysisException, match="position_reports"):
        QUERIES["track_segments"](spark, str(tmp_path))
