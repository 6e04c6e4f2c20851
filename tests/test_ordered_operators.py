"""Sliced windows, as-of joins, span aggregates and medians match naive reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.functions.clock import SECOND, add_micros
from millwright.operators.asof import asof_join
from millwright.operators.outliers import outlier_scores
from millwright.operators.series import (
    SLICE_SETTING,
    preceding_frame,
    machine_series,
    slice_width,
    with_slice,
    cumulative_frame,
)
from millwright.operators.spans import aggregate_spans
from millwright.plans.plant import PlantTables
from millwright.plans.sql import load_query
from tests.builders import at, collect_dicts, frame, collect_sorted_rows
from tests.comparison import assert_same_rows, connect_duckdb

SCHEMA = "machine_id string, ts timestamp, id int, value bigint"
slice_widths = pytest.mark.parametrize("seconds", [1, 45, 10**9])


def full_history_window():
    return Window.partitionBy("machine_id").orderBy("ts", "id")


def session_with_slice_width(spark, seconds):
    session = spark.newSession()
    session.conf.set(SLICE_SETTING, str(seconds))
    return session


def generate_series_rows(seed, count=300):
    """Generate bursts of rows with duplicate timestamps, long gaps, nulls and pre-epoch times."""
    rng = random.Random(seed)
    return [
        {
            "machine_id": rng.choice("aaab" + str(seed)),
            "ts": at(rng.choice([0, 0, 200, 90_000, -2e9]) + rng.randrange(0, 120, 3)),
            "id": row_id,
            "value": rng.choice([None, *range(-3, 9)]),
        }
        for row_id in range(count)
    ]


@slice_widths
@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (5, 0), (2, 3)])
def test_window_frames_cross_slice_boundaries(
    spark, side_by_side, seconds, before, after
):
    def check(seconds, before, after):
        df = frame(
            session_with_slice_width(spark, seconds), SCHEMA, generate_series_rows(1)
        )

        def build_columns(window):
            ids = F.collect_list("id").over(window.rowsBetween(-before, after))
            return {"frame": ids.cast("string")}

        result_df = machine_series("ts", "id").with_neighbours(
            df, build_columns, before, after
        )
        assert_same_rows(
            result_df, df.withColumns(build_columns(full_history_window()))
        )

    side_by_side(check)


@slice_widths
def test_running_aggregates_carry_across_slices(spark, side_by_side, seconds):
    def check(seconds):
        df = frame(
            session_with_slice_width(spark, seconds), SCHEMA, generate_series_rows(2)
        )
        series = machine_series("ts", "id")
        value = F.col("value")
        result_df = series.with_row_number(df, "number")
        result_df = series.with_previous_max(
            series.with_running_sum(result_df, "sum", value), "max", value
        )
        expected_columns = {
            "number": F.row_number().over(full_history_window()).cast("long"),
            "sum": F.coalesce(
                F.sum(value).over(cumulative_frame(full_history_window())), F.lit(0)
            ),
            "max": F.max(value).over(preceding_frame(full_history_window())),
        }
        assert_same_rows(result_df, df.withColumns(expected_columns))

    side_by_side(check)


@slice_widths
def test_asof_join_finds_the_latest_row_of_each_lookup(spark, seconds):
    session = session_with_slice_width(spark, seconds)
    probes = generate_series_rows(3)
    lookups = {
        "dense": generate_series_rows(4),
        "sparse": generate_series_rows(5, count=4),
    }
    joined_df = asof_join(
        frame(session, SCHEMA, probes),
        **{name: frame(session, SCHEMA, rows) for name, rows in lookups.items()},
    )

    def get_latest_id(probe, rows):
        candidates = [
            r
            for r in rows
            if r["machine_id"] == probe["machine_id"] and r["ts"] <= probe["ts"]
        ]
        return max(((r["ts"], r["id"]) for r in candidates), default=(None, None))[1]

    expected = [
        (p["id"], *(get_latest_id(p, rows) for rows in lookups.values()))
        for p in probes
    ]
    result_df = joined_df.select(
        "id", F.col("dense.id").alias("a"), F.col("sparse.id").alias("b")
    )
    assert collect_sorted_rows(result_df, "id", "a", "b") == expected


@slice_widths
@pytest.mark.parametrize("length", [30, 210])
def test_span_aggregates_include_the_start_but_not_the_end(spark, seconds, length):
    session = session_with_slice_width(spark, seconds)
    spans = generate_series_rows(6, count=60)
    rows = generate_series_rows(7)
    result_df = aggregate_spans(
        frame(session, SCHEMA, spans),
        frame(session, SCHEMA, rows),
        keys=["id"],
        start=add_micros("ts", -9 * SECOND),
        length=length * SECOND,
        measures={"total": (F.sum, F.col("id")), "least": (F.min, F.col("id"))},
    )

    def compute_expected(span):
        machine_rows = [row for row in rows if row["machine_id"] == span["machine_id"]]
        ids = [
            r["id"]
            for r in machine_rows
            if -9 <= (r["ts"] - span["ts"]).total_seconds() < length - 9
        ]
        return span | {
            "total": sum(ids) if ids else None,
            "least": min(ids, default=None),
        }

    assert collect_dicts(result_df.orderBy("id")) == [
        compute_expected(span) for span in spans
    ]


def test_large_groups_get_the_same_outlier_scores_as_small_ones(spark, awkward_dir):
    scores_df = outlier_scores(
        PlantTables(spark, awkward_dir).labelled_readings, one_task_readings=25
    )
    assert_same_rows(
        scores_df,
        connect_duckdb(awkward_dir).sql(load_query("outlier_scores")).to_arrow_table(),
    )


@pytest.mark.parametrize(
    "partitions, seconds", [(8, 600), (3000, 600), (20_000, 60), (10**7, 1)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    assert slice_width(session.range(1)) == seconds * SECOND


def test_slice_width_must_be_positive(spark):
    with pytest.raises(ValueError, match="must be positive"):
        with_slice(frame(session_with_slice_width(spark, 0), SCHEMA, []))
