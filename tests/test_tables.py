"""Table writes are idempotent and modify only the targeted partitions."""

from datetime import timedelta
from pathlib import Path

import pytest

from millwright.functions.clock import first_hour_of_date, dates_to_hours
from millwright.sources.tables import Table
from tests.builders import DAY, HOUR, START, at, frame, collect_sorted_rows

SCHEMA = "name string, ts timestamp, value int"
FIRST = START.date()
SECOND = START.date() + timedelta(days=1)


@pytest.fixture
def rows(spark):
    def make_df(*entries):
        return frame(
            spark,
            SCHEMA,
            [{"name": n, "ts": at(d * DAY), "value": v} for n, d, v in entries],
        )

    return make_df


@pytest.fixture(params=["hourly", "daily", "undated"])
def table(request, spark, tmp_path):
    partition_args = {
        "hourly": ("day", "ts"),
        "daily": ("day", "ts", False),
        "undated": (),
    }[request.param]
    return Table(spark, f"{tmp_path}/table", SCHEMA, *partition_args)


@pytest.fixture
def dated(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, "day", "ts")


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert collect_sorted_rows(table.read(), "name", "ts", "value") == []


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows(("a", 0, 1), ("a", 0, 1), (None, 1, 2)), ["name", "ts"])
    table.append_new(rows(("a", 0, 9), (None, 1, 9), ("a", 1, 3)), ["name", "ts"])
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,)]


def test_append_does_not_commit_files_left_by_aborted_append(dated, rows):
    stale_task_dir = f"{dated.path}/_temporary/0/task_202503280000_0001_m_000000/day={FIRST}/utc_hour=0"
    rows(("a", 0, 1)).write.parquet(stale_task_dir)
    dated.append_new(rows(("a", 0, 1)), ["name"])
    assert collect_sorted_rows(dated.read(), "name") == [("a",)]


def test_upsert_replaces_by_key(table, rows):
    table.upsert(rows(("a", 0, 1), ("b", 0, 2), ("c", 1, 3)), ["name"])
    for _ in range(2):
        table.upsert(rows(("b", 0, 5), ("d", 2, 6)), ["name"])
    assert collect_sorted_rows(table.read(), "name", "value") == [
        ("a", 1),
        ("b", 5),
        ("c", 3),
        ("d", 6),
    ]


def test_replace_can_empty_a_date_partition_without_modifying_others(dated, rows):
    dated.replace(rows(("a", 0, 1), ("b", 1, 2)))
    files_before = sorted(Path(dated.path, f"day={SECOND}").rglob("*"))
    dated.replace(rows(), dates_to_hours([FIRST]))
    assert collect_sorted_rows(dated.read(), "name") == [("b",)]
    assert sorted(Path(dated.path, f"day={SECOND}").rglob("*")) == files_before


def test_update_interrupted_after_deleting_old_rows_loses_no_data(
    table, rows, monkeypatch
):
    table.upsert(rows(("a", 0, 1), ("b", 0, 2)), ["name"])

    def truncate_then_fail(self, _):
        rows().write.mode("overwrite").parquet(self.path)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Table, "overwrite_folders", truncate_then_fail)
        table.upsert(rows(("b", 0, 5)), ["name"])
    assert table.read().isEmpty()
    table.append_new(rows(("a", 0, 9), ("c", 0, 3)), ["name"])
    table.upsert(rows(("b", 0, 5)), ["name"])
    assert collect_sorted_rows(table.read(), "name", "value") == [
        ("a", 1),
        ("b", 5),
        ("c", 3),
    ]


def test_upsert_rewrites_only_changed_hour_partitions(spark, dated, rows):
    day_offset = 2 * HOUR / DAY
    dated.upsert(rows(("a", 0, 1), ("b", day_offset, 2)), ["name"])
    files_before = set(Path(dated.path).rglob("*.parquet"))
    for _ in range(2):
        dated.upsert(rows(("a", 0, 7), ("b", day_offset, 2)), ["name"])
    assert [
        path.parent.name
        for path in files_before & set(Path(dated.path).rglob("*.parquet"))
    ] == ["utc_hour=2"]
    assert collect_sorted_rows(spark.read.parquet(dated.path), "name", "value") == [
        ("a", 7),
        ("b", 2),
    ]
    assert len(dated.read({first_hour_of_date(FIRST) + 2}).inputFiles()) == 1


def test_compaction_rewrites_only_fragmented_partitions(dated, rows):
    for entry in [("a", 0, 1), ("b", 0, 2), ("c", 1, 3)]:
        dated.append(rows(entry))
    files_before = set(Path(dated.path).rglob("*.parquet"))
    dated.compact()
    files_after = set(Path(dated.path).rglob("*.parquet"))
    assert (len(files_after), len(files_after & files_before)) == (2, 1)
    assert collect_sorted_rows(dated.read(), "value") == [(1,), (2,), (3,)]
