"""Physical plans stay scalable: no Cartesian products, no skewed tasks, and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from millwright import cli
from millwright.operators.asof import asof_join
from millwright.operators.frames import join_lookup, with_buckets
from millwright.operators.series import machine_series
from millwright.operators.states import state_intervals
from millwright.plans import effectiveness, fleet_reports, sensor_health
from millwright.session import is_broadcastable
from tests.builders import HOUR, at
from tests.comparison import assert_same_rows

READ_ONLY_JOBS = [
    job for job in cli.get_jobs().values() if "output_dir" not in job.__annotations__
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_single_partition_or_python_udf(
    spark, awkward_dir, side_by_side, job
):
    def check(job):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        job_kwargs = {"split": at(72 * HOUR)} if "split" in job.__annotations__ else {}
        plan = physical_plan(job(session, awkward_dir, **job_kwargs))
        assert not re.findall(
            "Cartesian|Broadcast|SinglePartition|BatchEvalPython", plan
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (effectiveness.oee_local_shifts, 3),
        (fleet_reports.fleet_snapshot, 1),
        (sensor_health.sensor_alerts, 1),
    ],
)
def test_shuffle_budget(spark, sample_dir, job, shuffles):
    assert (
        physical_plan(job(spark, sample_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.fixture
def static_session(spark):
    """Return a session with AQE disabled, so plans show reused exchanges before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_timeline_scans_each_feed_once(static_session, sample_dir):
    plan = physical_plan(fleet_reports.event_timeline(static_session, sample_dir))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (3, 1)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(effectiveness.oee_hourly(spark, sample_dir))
    scans = [
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert scans == [
        "event_id,machine_id,event_time,status,cycle_count",
        "inspection_id,machine_id,event_time,cycle_count,result",
        "machine_id,machine_type,specs",
    ]
    assert (
        "PushedFilters: [IsNotNull(machine_id), Not(EqualTo(machine_id,)), In(status"
        in plan
    )


def test_as_of_filter_is_pushed_down_to_raw_event_time(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(
        fleet_reports.fleet_snapshot(session, sample_dir, as_of=at(60 * HOUR))
    )
    assert plan.count("LessThanOrEqual(event_time,2025-03-30T24)") == 2


@pytest.fixture
def one_busy_machine(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(40_000).select(
        F.lit("busy").alias("machine_id"),
        F.timestamp_seconds(F.col("id") * 5).alias("ts"),
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 2 == 0, "running").otherwise("setup").alias("status"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: state_intervals(df, carried=()),
        lambda df: asof_join(df, report=df),
        lambda df: machine_series("ts").with_row_number(df, "n"),
        lambda df: machine_series("ts").with_neighbours(
            df, lambda w: {"n": F.lag("ts").over(w)}, 1
        ),
    ],
    ids=["intervals", "asof", "row_number", "neighbours"],
)
def test_hot_key_is_distributed_across_partitions(one_busy_machine, operator):
    result_pdf = (
        operator(one_busy_machine).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert result_pdf.task.value_counts(normalize=True).max() < 0.2


def test_row_count_determines_whether_aggregate_is_broadcastable(one_busy_machine):
    one_busy_machine.sparkSession.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "10k"
    )
    small_df, large_df = (
        one_busy_machine.groupBy(key).count() for key in ("status", "ts")
    )
    assert not is_broadcastable(small_df)
    assert is_broadcastable(small_df, count=True)
    assert not is_broadcastable(large_df, count=True)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(one_busy_machine, how):
    session = one_busy_machine.sparkSession
    skewed_key = F.when(F.col("event_id") > 50, "busy").otherwise(
        F.col("event_id").cast("string")
    )
    facts_df = one_busy_machine.withColumn("machine_id", skewed_key)
    lookup_df = session.sql(
        "SELECT * FROM VALUES ('busy', 2), ('7', 3) AS known (machine_id, factor)"
    )
    broadcast_df = join_lookup(facts_df, lookup_df, how)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    salted_df = join_lookup(facts_df, lookup_df, how)
    assert "Broadcast" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)
    assert (
        salted_df.select(F.spark_partition_id()).toPandas().value_counts().max()
        < 40_000 / 3
    )


def test_salt_bucket_count_scales_with_shuffle_partitions(one_busy_machine):
    session = one_busy_machine.sparkSession
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "128")
    salted_df = join_lookup(
        one_busy_machine, session.sql("SELECT 'busy' AS machine_id")
    )
    assert len(salted_df.select(F.spark_partition_id()).toPandas().value_counts()) > 64


def test_long_span_is_bucketed_without_a_single_large_array(spark):
    seconds = 300 * 365 * 24 * HOUR
    span_df = spark.range(1).select(
        F.lit(1).cast("long").alias("start"), F.lit(seconds).alias("end")
    )
    buckets_df = with_buckets(span_df, "bucket", "start", "end", HOUR)
    actual = buckets_df.agg(
        F.count("*"), F.min("bucket"), F.max("bucket"), F.sum("bucket")
    ).first()
    assert actual == (seconds // HOUR, 0, seconds - HOUR, sum(range(0, seconds, HOUR)))
    assert physical_plan(buckets_df).count("Generate explode") == 2
