"""Jobs for sensor fault labelling, rule-based detection and training datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.wear import wear
from millwright.operators import (
    anomalies,
    backtest,
    cleaning,
    features,
    labels,
    nominal,
)
from millwright.operators.frames import first_per_key
from millwright.plans.plant import PlantTables
from millwright.rules import EPISODE_GAP_SECONDS
from millwright.schemas import EVENTS, READINGS
from millwright.session import materialize, run_concurrently, resolve_work_dir
from millwright.sources.exports import decode_lines
from millwright.sources.tables import save


def fault_episodes_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fault episodes from the start and end markers in the console logs."""
    return PlantTables(spark, data_dir).episodes


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the logged fault episode that contains it, if any."""
    plant = PlantTables(spark, data_dir)
    reading_keys = plant.accepted(READINGS).select(*READINGS.key)
    labelled = labels.with_labels(reading_keys, plant.episodes, row_id=READINGS.id)
    return labelled.drop("episode_start")


def fault_rate_vs_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's observed fault onset rate with the rate declared in the registry."""
    plant = PlantTables(spark, data_dir)
    labelled = labels.with_labels(
        plant.accepted(READINGS), plant.episodes, row_id=READINGS.id
    )
    return nominal.fault_rate_vs_declared(labelled, plant.episodes, plant.machines)


def inject_faults(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Inject the planned faults into recorded readings and label the affected rows."""
    plant = PlantTables(spark, data_dir)
    return labels.inject_faults(
        plant.accepted(READINGS), plant.table("fault_plans"), plant.machines, seed
    )


def classify_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that match one of the five fault signatures."""
    plant = PlantTables(spark, data_dir)
    return anomalies.classify_anomalies(plant.readings_with_status, plant.machines)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group anomalous readings into fault episodes and flag episodes of unusual duration."""
    return anomalies.anomaly_episodes(classify_anomalies(spark, data_dir), gap_seconds)


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision, recall and delay of the five fault detectors against the logged labels."""
    plant = PlantTables(spark, data_dir)
    return anomalies.evaluate_detectors(
        plant.labelled_readings, plant.episodes, plant.machines
    )


def alerts_before_failures(
    spark: SparkSession, data_dir: str, minutes: int = 60
) -> DataFrame:
    """Report the alerts that preceded each unplanned stop and their lead time."""
    plant = PlantTables(spark, data_dir)
    return anomalies.alerts_before_failures(plant.intervals, plant.alerts, minutes)


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = backtest.CANDIDATE_PERCENTS,
    minutes: int = 60,
) -> DataFrame:
    """Backtest warning thresholds to find which best predicts each machine type's unplanned stops."""
    plant = PlantTables(spark, data_dir)
    return backtest.threshold_backtest(
        plant.accepted(READINGS),
        plant.accepted(EVENTS),
        plant.intervals,
        plant.machines,
        percents,
        minutes,
    )


def sensor_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for fault models: ratios, lags, trailing statistics and label."""
    plant = PlantTables(spark, data_dir)
    readings = plant.accepted(READINGS)
    events = plant.accepted(EVENTS)
    features_df = features.sensor_features(
        readings, events, plant.episodes, features.specifications(plant.machines)
    )
    output_df = features_df.select(*features.FEATURE_TABLE_COLUMNS)
    return save(output_df, f"{resolve_work_dir(spark, output_dir)}/sensor_features")


def labelled_sensor_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exported readings with the fault labels from the logs, and quarantine invalid lines."""
    plant = PlantTables(spark, data_dir)
    work_dir = resolve_work_dir(spark, output_dir)
    lines = materialize(
        decode_lines(plant.table("export_lines"), READINGS).fillna({READINGS.id: ""})
    )
    parse_error = F.when(F.col("corrupt_line").isNotNull(), "malformed_line")
    lines_with_cause = lines.withColumn(
        "cause", F.coalesce(parse_error, cleaning.rejection_reason(READINGS))
    )
    valid_lines = cleaning.filter_valid_rows(lines, READINGS)
    readings = first_per_key(valid_lines, READINGS.key, "file_name", "line_no")
    dataset = labels.with_labels(readings, plant.episodes).select(
        *READINGS.clean_schema.names, wear().alias("wear"), "is_anomaly", "anomaly_type"
    )
    saved_df, _ = run_concurrently(
        lambda: save(dataset, f"{work_dir}/labelled_readings"),
        lambda: save(
            lines_with_cause.dropna(subset="cause"),
            f"{work_dir}/quarantine/export_lines",
        ),
    )
    return saved_df
