"""Check that the models beat simple baselines on held-out data without label leakage."""

import math
import shutil
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.geometry import km_between, offset, position
from tests.support.rows import reference_rows, collect_sorted
from wakeline.plans import learning
from wakeline.plans.definitions import prepend_ctes

SPLIT_TIME = learning.TRAIN_CUTOFF.replace(tzinfo=None)

FORECAST_CASES_SQL = """
    -- uses: segment_fixes
    SELECT a.mmsi, a.fix_time, b.fix_time AS target_time, a.longitude, a.latitude, a.sog, a.cog,
        [b.longitude, b.latitude] AS target
    FROM segment_fixes a ASOF JOIN segment_fixes b
        ON a.mmsi = b.mmsi AND a.segment_no = b.segment_no AND a.fix_time + INTERVAL 30 MINUTE <= b.fix_time
    WHERE a.sog >= 2 AND a.cog IS NOT NULL AND a.fix_time >= '2024-01-04'
"""
ARRIVAL_CASES_SQL = """
    -- uses: track_fixes, port_voyages
    SELECT mmsi, fix_time, destination_id, epoch(arrival - fix_time) / 3600 AS actual_hours, departure, arrival
    FROM track_fixes JOIN port_voyages USING (mmsi)
    WHERE complete AND departure < fix_time AND fix_time < arrival
"""
FISHING_CASES_SQL = """
    -- uses: track_fixes, vessel_registry, clean_reports
    SELECT f.mmsi, fix_time, bool_or(status = '7') AS declared
    FROM track_fixes f JOIN clean_reports c ON c.mmsi = f.mmsi AND report_time = fix_time
    WHERE fix_time >= '2024-01-04' AND f.mmsi IN (SELECT mmsi FROM vessel_registry WHERE vessel_class = 'fishing')
    GROUP BY ALL
"""


def query_cases(folder, statement):
    return collect_sorted(run_sql(folder, prepend_ctes(statement)))


def make_modified_copy(source_dir, target_dir, replace_expr):
    reports = run_sql(
        source_dir, f"SELECT * REPLACE ({replace_expr}) FROM position_reports"
    )
    pq.write_table(reports, target_dir / "position_reports.parquet")
    shutil.copy(f"{source_dir}/ports.parquet", target_dir)
    return str(target_dir)


def test_vessel_class_model(spark, sample, tmp_path):
    vessels = collect_sorted(learning.vessel_class_model(spark, sample))
    fix_counts = Counter(fix.mmsi for fix in reference_rows(sample, "track_fixes"))
    assert [vessel.mmsi for vessel in vessels] == sorted(
        mmsi for mmsi, count in fix_counts.items() if count >= 20
    )
    train_class_counts = Counter(
        vessel.vessel_class for vessel in vessels if not vessel.held_out
    )
    assert {vessel.predicted_class for vessel in vessels} <= set(train_class_counts)
    test_set = [
        vessel
        for vessel in vessels
        if vessel.held_out and vessel.vessel_class != "unknown"
    ]
    baseline_accuracy = fmean(
        vessel.vessel_class == train_class_counts.most_common(1)[0][0]
        for vessel in test_set
    )
    assert (
        fmean(vessel.vessel_class == vessel.predicted_class for vessel in test_set)
        >= baseline_accuracy + 0.25
    )

    test_ids = ", ".join(f"'{vessel.mmsi}'" for vessel in test_set)
    relabelled = make_modified_copy(
        sample, tmp_path, f"if(mmsi IN ({test_ids}), '52', vessel_type) AS vessel_type"
    )
    assert [
        row.predicted_class
        for row in collect_sorted(learning.vessel_class_model(spark, relabelled))
    ] == [vessel.predicted_class for vessel in vessels]


@pytest.mark.parametrize("query", ["fishing_activity_model"])
def test_fishing_activity_model(result, folder):
    fixes = collect_sorted(result)
    assert [fix[:3] for fix in fixes] == query_cases(folder, FISHING_CASES_SQL)
    assert all(0 <= fix.probability <= 1 for fix in fixes)
    recalls = [
        fmean((f.probability > 0.5) == label for f in fixes if f.declared == label)
        for label in (True, False)
    ]
    assert fmean(recalls) >= 0.85


def test_labels_after_cutoff_do_not_leak_into_fishing_model(spark, odd, tmp_path):
    relabelled = make_modified_copy(
        odd, tmp_path, "if(base_date_time >= '2024-01-04', '7', status) AS status"
    )
    assert_same_rows(
        *(
            learning.fishing_activity_model(spark, folder).drop("declared")
            for folder in (odd, relabelled)
        )
    )


@pytest.mark.parametrize("query", ["position_forecast"])
def test_position_forecast(result, folder):
    def dead_reckoning_error(case):
        km = case.sog * 1.852 * (case.target_time - case.fix_time).seconds / 3600
        course = math.radians(case.cog)
        return km_between(
            offset(position(case), km * math.sin(course), km * math.cos(course)),
            case.target,
        )

    forecasts = collect_sorted(result)
    cases = query_cases(folder, FORECAST_CASES_SQL)
    assert [forecast[:3] for forecast in forecasts] == [case[:3] for case in cases]
    errors = [
        km_between(forecast[3:5], case.target)
        for forecast, case in zip(forecasts, cases, strict=True)
    ]
    assert [forecast.error_km for forecast in forecasts] == pytest.approx(errors)
    assert all(
        abs(row.predicted_longitude) <= 180 and abs(row.predicted_latitude) <= 90
        for row in forecasts
    )
    assert math.hypot(*errors) < math.hypot(*map(dead_reckoning_error, cases))


@pytest.mark.parametrize("query", ["arrival_time_model"])
def test_arrival_time_model(result, folder):
    estimates = collect_sorted(result)
    cases = query_cases(folder, ARRIVAL_CASES_SQL)
    assert [row[:4] for row in estimates] == [
        case[:4] for case in cases if case.departure >= SPLIT_TIME
    ]
    assert all(0 <= row.predicted_hours < math.inf for row in estimates)
    baseline_hours = median(
        case.actual_hours for case in cases if case.arrival < SPLIT_TIME
    )
    mae = fmean(abs(row.predicted_hours - row.actual_hours) for row in estimates)
    assert mae <= 0.85 * fmean(
        abs(baseline_hours - row.actual_hours) for row in estimates
    )


@pytest.mark.parametrize("query", ["next_port_model"])
def test_next_port_model(result, folder):
    predictions = collect_sorted(result)
    voyages = reference_rows(folder, "port_voyages")
    assert [row[:4] for row in predictions] == [
        (*v[:2], *v[3:5]) for v in voyages if v.departure >= SPLIT_TIME
    ]
    assert all(row.predicted_id not in (None, row.origin_id) for row in predictions)
    destinations = defaultdict(list)
    for voyage in voyages:
        destinations[voyage.origin_id] += [voyage.destination_id] * (
            voyage.arrival < SPLIT_TIME
        )
    most_frequent = {
        origin: max(sorted(ids), key=ids.count, default=None)
        for origin, ids in destinations.items()
    }
    correct_count = sum(row.predicted_id == row.destination_id for row in predictions)
    assert correct_count > sum(
        most_frequent[row.origin_id] == row.destination_id for row in predictions
    )


def test_behaviour_clusters(spark, sample):
    days = reference_rows(
        sample, "vessel_daily_summary", "fixes >= 10 AND mean_sog IS NOT NULL"
    )
    actual = collect_sorted(learning.behaviour_clusters(spark, sample))
    assert [row[:2] for row in actual] == [day[:2] for day in days]
    features = np.array([day[5:] for day in days])
    clusters = np.array([row.cluster_no for row in actual])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(6)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == clusters) >= 0.97
    assert np.sum((points - centroids[clusters]) ** 2) <= 0.35 * np.sum(points**2)


@pytest.mark.parametrize(
    "name",
    [
        "fishing_activity_model",
        "position_forecast",
        "arrival_time_model",
        "next_port_model",
    ],
)
def test_empty_training_set_yields_non_null_predictions(spark, odd, name):
    early_cutoff_config = learning.ModelConfig(
        split=learning.TRAIN_CUTOFF.replace(year=1900)
    )
    outputs = [
        row[-1]
        for row in collect_sorted(
            getattr(learning, name)(spark, odd, early_cutoff_config)
        )
    ]
    assert outputs and None not in outputs


def test_saved_model_reproduces_predictions(spark, odd, tmp_path):
    scoring_config = learning.ModelConfig(f"{tmp_path}/model", trains=False)
    with pytest.raises(FileNotFoundError):
        learning.vessel_class_model(spark, odd, scoring_config)
    trained = collect_sorted(
        learning.vessel_class_model(
            spark, odd, learning.ModelConfig(scoring_config.model)
        )
    )
    all_tugs = make_modified_copy(odd, tmp_path, "'52' AS vessel_type")
    scored = collect_sorted(
        learning.vessel_class_model(spark, all_tugs, scoring_config)
    )
    assert [row.predicted_class for row in scored] == [
        row.predicted_class for row in trained
    ]
