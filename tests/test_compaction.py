"""Tests that compacting closed daily partitions preserves all rows, even when interrupted or rerun."""

import pytest

from heliolake.functions.times import DAY_MS, HOUR_MS
from heliolake.sources.files import Folder
from heliolake.sources.record_archive import RecordArchive
from tests.building import at, table, values
from tests.comparing import assert_same_rows


def make_flow_records(spark, hours: range):
    rows = [
        dict(
            seq=100 * hour + day,
            event_ms=day * DAY_MS + hour,
            fvfs_sop=0.5,
            arrived_at=at(hour * HOUR_MS),
        )
        for hour in hours
        for day in (-1, 0, 1)
    ]
    return table(spark, "flow_records", rows)


def files_per_day(archive: RecordArchive) -> list[int]:
    return values(archive.daily_summary(), "files", by="day_ms")


@pytest.fixture
def archive(spark, tmp_path) -> RecordArchive:
    populated_archive = RecordArchive(spark, str(tmp_path / "odd [name]"), "flow")
    populated_archive.load(make_flow_records(spark, range(6)))
    return populated_archive


def test_compaction_is_idempotent_and_rewrites_only_closed_partitions(archive):
    expected = archive.read().toArrow()
    assert archive.compact_until(2 * DAY_MS - 1, rows_per_file=1) == []
    assert archive.compact_until(2 * DAY_MS - 1, rows_per_file=4) == [
        f"day_ms={-DAY_MS}",
        "day_ms=0",
    ]
    assert archive.compact_until(2 * DAY_MS - 1, rows_per_file=4) == []
    assert max(files_per_day(archive)[:2]) <= 2 and files_per_day(archive)[2] == 6
    assert_same_rows(archive.read(), expected)


def test_failure_between_partitions_causes_no_data_loss_or_duplicates(
    archive, monkeypatch
):
    expected = archive.read().toArrow()
    original_rename = Folder.rename

    def fail_on_second_partition(folder, name, new_name):
        if new_name.startswith("day_ms=0/"):
            raise ConnectionError("staged failure")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", fail_on_second_partition)
        archive.compact_until(DAY_MS)
    assert files_per_day(archive) == [1, 6, 6]
    assert_same_rows(archive.read(), expected)
    assert archive.compact_until(DAY_MS) == ["day_ms=0"]
    assert_same_rows(archive.read(), expected)


def test_compacted_partition_accepts_late_records_without_duplicates(
    spark, archive, tmp_path
):
    archive.compact_until(2 * DAY_MS)
    archive.load(make_flow_records(spark, range(4, 8)))
    assert files_per_day(archive) == [3, 3, 3]
    archive.compact_until(2 * DAY_MS)
    assert len(archive.partitions.outdated()) == 3 * (8 + 1)
    for relative_path in archive.partitions.outdated():
        (tmp_path / "odd [name]/flow" / relative_path).unlink()
    assert files_per_day(archive) == [1, 1, 1]
    assert_same_rows(archive.read(), make_flow_records(spark, range(8)))
