"""Streaming jobs that read from the files in a data directory.

By default, a job processes the available files and stops; ``options=LIVE`` keeps it running and
refreshes its table every minute. Rerunning with the same ``output_dir`` resumes from the last
checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.clock import utc_date
from millwright.lake.layout import Lake
from millwright.lake.loads import load_machines
from millwright.operators.frames import union_all
from millwright.plans.plant import PlantTables
from millwright.rules import WARNING_SHARES, WARNING_YIELD
from millwright.schemas import EVENTS, FEEDS, INSPECTIONS, READINGS
from millwright.session import resolve_work_dir
from millwright.streaming import fleet, ingestion, notices, production, quality, sensors
from millwright.streaming.runner import DRAIN, StreamOptions


def ingest_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Ingest raw broker records into the Bronze table exactly once."""
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    ingestion.ingest_bronze(
        PlantTables(spark, data_dir).stream("topic_records", options), lake, options
    )
    return lake.bronze.read().withColumn("ingest_date", utc_date("broker_ts"))


def broker_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Process broker records through Bronze and Silver into Gold OEE per machine and shift."""
    plant = PlantTables(spark, data_dir)
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    machines = load_machines(lake, plant.table("machine_registry"))
    ingestion.broker_to_gold(
        plant.stream("topic_records", options), machines, lake, options
    )
    return lake.gold.read()


def stream_deduplicate_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Clean and deduplicate the three feeds into Silver, and return the keys of all Silver events."""
    lake = Lake(spark, resolve_work_dir(spark, output_dir))
    ingestion.ingest_feeds(
        PlantTables(spark, data_dir).feed_streams(options), lake, options
    )
    return union_all(
        lake.silver(feed)
        .read()
        .select(
            F.lit(feed.kind).alias("kind"),
            F.col(feed.id).alias("id"),
            "machine_id",
            "ts",
        )
        for feed in FEEDS
    )


def stream_machine_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Incrementally update the per-machine statistics report from the three feeds."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "machine_statistics")
    return fleet.track_machine_statistics(
        plant.feed_streams(options), plant.machines, job_dir, options
    )


def stream_fleet_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Update the live dashboard table with each machine's latest status and reading."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "fleet_board")
    events, readings = (
        plant.stream(feed.table, options) for feed in (EVENTS, READINGS)
    )
    return fleet.track_fleet_board(events, readings, job_dir, options)


def stream_sensor_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Aggregate sensor statistics per machine over 1-, 5- and 60-minute windows."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "sensor_rollup")
    return sensors.track_sensor_rollup(
        plant.stream(READINGS.table, options), job_dir, options
    )


def stream_sliding_sensor_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Average each sensor per machine over five-minute windows that slide every minute."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "sliding_means")
    return sensors.track_sliding_means(
        plant.stream(READINGS.table, options), job_dir, options
    )


def stream_sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
    temperature_share: float = WARNING_SHARES["temperature"],
    vibration_share: float = WARNING_SHARES["vibration"],
) -> DataFrame:
    """Emit each temperature and vibration alert exactly once as readings arrive."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "sensor_alerts")
    readings = plant.stream(READINGS.table, options)
    warning_shares = {"temperature": temperature_share, "vibration": vibration_share}
    return sensors.raise_sensor_alerts(
        readings, plant.machines, job_dir, options, warning_shares
    )


def broker_alert_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Publish a keyed record whenever a machine's alert is raised, changes severity or clears."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "alert_notices")
    records = plant.stream("topic_records", options)
    return notices.publish_alert_notices(records, plant.machines, job_dir, options)


def stream_anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Group over-limit temperature and vibration readings into fault episodes as they arrive."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "anomaly_episodes")
    readings = plant.stream(READINGS.table, options)
    return sensors.track_anomaly_episodes(readings, plant.machines, job_dir, options)


def stream_state_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Track completed state intervals, with transition validity and hours since maintenance."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "state_intervals")
    return production.track_state_intervals(
        plant.stream(EVENTS.table, options), job_dir, options
    )


def stream_oee(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per machine over five-minute windows."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "oee")
    events, inspections = (
        plant.stream(feed.table, options) for feed in (EVENTS, INSPECTIONS)
    )
    return production.track_oee(events, inspections, plant.machines, job_dir, options)


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
    threshold: float = WARNING_YIELD,
) -> DataFrame:
    """Track low-yield alerts per machine and hour, retracting them if the yield recovers."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "quality_alerts")
    return quality.track_quality_alerts(
        plant.stream(INSPECTIONS.table, options), job_dir, options, threshold
    )


def stream_reject_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Enrich each rejected part with the sensor extremes from the preceding five minutes."""
    plant = PlantTables(spark, data_dir)
    job_dir = _folder(spark, output_dir, "reject_context")
    inspections, readings = (
        plant.stream(feed.table, options) for feed in (INSPECTIONS, READINGS)
    )
    return quality.track_reject_context(inspections, readings, job_dir, options)


def _folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{resolve_work_dir(spark, output_dir)}/live/{job}"
