"""Machine learning queries. Each trains a model, saves it, and scores samples not seen during training."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.ais import UNKNOWN_CLASS
from wakeline.functions.geo import distance_km, point_from_columns
from wakeline.models import (
    arrival_time,
    behaviour,
    fishing,
    next_port,
    normal_movement,
    vessel_class,
)
from wakeline.models import position_forecast as forecast
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.fixes import VESSEL_DAY, track_fixes
from wakeline.operators.port_calls import ROUTE_KEY, passages, port_calls, port_voyages
from wakeline.operators.status import get_fishing_declarations
from wakeline.operators.tracks import summarize_vessel_days
from wakeline.operators.vessels import vessel_registry
from wakeline.plans.inputs import Folder, Inputs
from wakeline.schemas import FIX_KEY, MEASURE_COLUMNS
from wakeline.sources import files
from wakeline.sources.scratch import materialize, scratch_path

TRAIN_CUTOFF = datetime.datetime(2024, 1, 4, tzinfo=datetime.UTC)
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class ModelConfig:
    """Model training and storage settings. Data before ``split`` is used for training, and the rest for scoring.

    The model is saved at the ``model`` path, or in scratch space if unset. Set ``trains=False`` to reuse a saved model.
    """

    model: str | None = None
    split: datetime.datetime = TRAIN_CUTOFF
    trains: bool = True

    def earlier(self, samples: DataFrame, time_column: str) -> DataFrame:
        """Return the training samples: those before ``split``."""
        return samples.filter(col(time_column) < self.split)

    def later(self, samples: DataFrame, time_column: str) -> DataFrame:
        """Return the samples to score: those at or after ``split``."""
        return samples.filter(col(time_column) >= self.split)

    def fit(
        self,
        train_fn: Callable[..., None],
        samples: DataFrame,
        *extra_inputs: DataFrame,
    ) -> str:
        """Return the model path, first calling ``train_fn`` with the inputs and that path if training is enabled."""
        spark = samples.sparkSession
        model_path = self.model or scratch_path(spark, "model")
        if self.trains:
            train_fn(samples, *extra_inputs, model_path)
        elif not files.exists(spark, model_path):
            raise FileNotFoundError(f"{model_path} holds no model")
        return model_path


DEFAULT_MODEL_CONFIG = ModelConfig()


def vessel_class_model(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return each vessel's declared class and the class predicted from movement. Training excludes held-out vessels."""
    inputs = Inputs(spark, folder)
    labels = vessel_registry(inputs.clean()).select("mmsi", "vessel_class")
    is_held_out = (col("vessel_class") == UNKNOWN_CLASS) | (
        col("mmsi") % HOLDOUT_MODULUS == 0
    )
    features = vessel_class.build_vessel_features(inputs.fixes())
    vessels = materialize(
        features.join(labels, "mmsi").withColumn("held_out", is_held_out)
    )
    model_path = study.fit(vessel_class.train, vessels.filter(~col("held_out")))
    return vessel_class.predict(vessels, model_path).select(
        "mmsi", "vessel_class", "held_out", "predicted_class"
    )


def fishing_activity_model(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return the declared fishing status and predicted probability for each test-period fix of a fishing vessel."""
    clean_reports = Inputs(spark, folder).clean()
    fishing_vessels = materialize(
        vessel_registry(clean_reports)
        .filter(col("vessel_class") == "fishing")
        .select("mmsi")
    )
    reports = materialize(
        lookup_join(
            clean_reports.select("mmsi", "base_date_time", *MEASURE_COLUMNS, "status"),
            fishing_vessels,
            ["mmsi"],
        )
    )
    features = fishing.build_movement_features(track_fixes(reports))
    samples = materialize(
        features.join(get_fishing_declarations(reports), list(FIX_KEY))
    )
    model_path = study.fit(fishing.train, study.earlier(samples, "fix_time"))
    return fishing.predict(study.later(samples, "fix_time"), model_path).select(
        *FIX_KEY, "declared", "probability"
    )


def position_forecast(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Forecast the position about 30 minutes ahead for each test-period fix under way, with the distance error."""
    samples = materialize(
        forecast.build_forecast_samples(Inputs(spark, folder).fixes())
    )
    model_path = study.fit(forecast.train, study.earlier(samples, "target_time"))
    return forecast.predict(study.later(samples, "fix_time"), model_path).select(
        *FIX_KEY,
        "target_time",
        "predicted_longitude",
        "predicted_latitude",
        distance_km(
            point_from_columns("predicted_"), point_from_columns("target_")
        ).alias("error_km"),
    )


def arrival_time_model(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return the actual and predicted hours to the destination for each fix of a test-period voyage."""
    inputs = Inputs(spark, folder)
    fixes = inputs.stored_fixes()
    ports = inputs.table("ports")
    samples = materialize(
        arrival_time.build_voyage_samples(fixes, port_voyages(fixes, ports), ports)
    )
    model_path = study.fit(arrival_time.train, study.earlier(samples, "arrival"))
    predictions = arrival_time.predict(study.later(samples, "departure"), model_path)
    return predictions.select(
        *FIX_KEY, "destination_id", "actual_hours", "predicted_hours"
    )


def next_port_model(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return each test-period voyage's actual destination and the destination predicted at departure."""
    inputs = Inputs(spark, folder)
    fixes = inputs.stored_fixes()
    ports = inputs.table("ports")
    departures = materialize(
        next_port.extract_departures(passages(port_calls(fixes, ports)), fixes)
    )
    model_path = study.fit(next_port.train, study.earlier(departures, "arrival"), ports)
    predictions = next_port.predict(
        study.later(departures, "departure"), ports, model_path
    )
    return predictions.select("mmsi", "departure", *ROUTE_KEY, "predicted_id")


def behaviour_clusters(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Assign each eligible vessel-day to one of six behaviour clusters."""
    vessel_days = behaviour.filter_eligible_days(
        summarize_vessel_days(Inputs(spark, folder).fixes())
    )
    vessel_days = materialize(vessel_days.select(*VESSEL_DAY, *behaviour.FEATURES))
    return behaviour.predict(
        vessel_days, study.fit(behaviour.train, vessel_days)
    ).select(*VESSEL_DAY, "cluster_no")


def movement_anomaly_scores(
    spark: SparkSession, folder: Folder, study: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Compute an anomaly score for each test-period movement relative to its grid cell."""
    fixes = Inputs(spark, folder).stored_fixes()
    model_path = study.fit(normal_movement.train, study.earlier(fixes, "fix_time"))
    scored = normal_movement.score(study.later(fixes, "fix_time"), model_path)
    return scored.select(*FIX_KEY, "cell_fixes", "pattern_fixes", "score")
