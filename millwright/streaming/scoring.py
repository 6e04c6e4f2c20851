"""Streaming inference on sensor readings with a saved fault detection model."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import DateRange, to_utc_date
from millwright.ml.forests import feature_vector, fit_chance, with_chance
from millwright.ml.inputs import single_reading_inputs
from millwright.ml.storage import load_model
from millwright.operators.cleaning import filter_valid_rows
from millwright.operators.features import specifications, with_spec_ratios
from millwright.schemas import READINGS
from millwright.session import materialize
from millwright.sources.tables import Table
from millwright.streaming.runner import DRAIN, StreamOptions, run_batches

SCORE_SCHEMA = (
    "metric_id string, machine_id string, ts timestamp, score double, predicted boolean"
)


def fit_detector(labelled_readings: DataFrame, machines: DataFrame) -> PipelineModel:
    """Train an ``is_anomaly`` classifier on single readings and machine specs only, so scoring is stateless."""
    training_data = _with_features(labelled_readings, machines).select(
        *READINGS.key, "features", "is_anomaly"
    )
    return fit_chance(materialize(training_data), "is_anomaly")


def score_readings(
    readings: DataFrame, machines: DataFrame, detector: PipelineModel
) -> DataFrame:
    """Return the detector's score for each valid reading from a registered machine."""
    scored = with_chance(_with_features(readings, machines), detector)
    return scored.select(*READINGS.key, "score", "predicted")


def track_scores(
    raw_readings: DataFrame,
    machines: DataFrame,
    model_path: str,
    since: datetime,
    folder: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Score each reading at or after ``since`` with the saved detector, and append the results."""
    detector = load_model(raw_readings.sparkSession, PipelineModel, model_path)
    scores = Table(
        raw_readings.sparkSession, f"{folder}/scores", SCORE_SCHEMA, "event_date", "ts"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        # Replayed readings get identical scores, so deduplicate only once, on the narrower score rows.
        scores.append_new(
            materialize(score_readings(batch, machines, detector)), READINGS.key
        )

    recent_readings = filter_valid_rows(
        raw_readings.filter(DateRange(to_utc_date(since)).holds_text("event_time")),
        READINGS,
    )
    run_batches(
        recent_readings.filter(F.col("ts") >= F.lit(since)),
        folder,
        options,
        process_batch,
        [scores],
    )
    return scores.read()


def _with_features(readings: DataFrame, machines: DataFrame) -> DataFrame:
    return with_spec_ratios(readings, specifications(machines)).select(
        *readings.columns, feature_vector(single_reading_inputs())
    )
