"""Tests for the send log archive, which is partitioned by day."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickrank.config import ModelConfig
from clickrank.operators.lines import well_formed_sends
from clickrank.operators.log import SendLog
from clickrank.operators.splits import Splits, split_by_time
from clickrank.sources.archive import SendArchive, ArchiveMismatchError
from tests.comparison import assert_rows, rows_of
from tests.datasets import START_TIME


@pytest.fixture
def archive(spark, odd, tmp_path):
    archive = SendArchive(spark, str(tmp_path))
    archive.start_from(odd.log())
    return archive


def test_ingestion_is_idempotent_and_earlier_versions_stay_readable(
    archive, odd, stopped_before_commit
):
    lines = odd.read("log_lines")
    dimensions = odd.dimensions()
    archive.start_from(odd.log())
    archive.add_lines(lines.where("file_name = 'empty.csv'"), *dimensions)
    with stopped_before_commit():
        archive.add_lines(lines, *dimensions)
    for _ in range(2):
        archive.add_lines(lines, *dimensions)

    initial_sends = odd.log().valid()
    new_sends = SendLog(well_formed_sends(lines), *dimensions).valid()
    first_version, second_version, _ = archive.versions
    assert_rows(archive.read(*dimensions, until=first_version).rows, initial_sends)
    assert_rows(archive.unseen(*dimensions, first_version).rows, new_sends)
    assert split_by_time(
        archive.read(*dimensions, first_version, second_version)
    ).test.rows.isEmpty()
    expected = split_by_time(SendLog(initial_sends.union(new_sends), *dimensions))
    assert_rows(
        split_by_time(archive.read(*dimensions)).labelled().rows,
        expected.labelled().rows,
    )

    rejected = rows_of(archive.rejected())
    assert len(rejected) == 11 + 10
    assert ("u01", "i01", 2, START_TIME, None, None, None, "bad_label") in rejected
    line = "monday.csv", 66, "gone,i01,1,2025-04-01 10:00:00", "unknown_user"
    assert line in [row[4:] for row in rejected]


@pytest.mark.parametrize("seen", [None, "0000000000-from-0-0123456789ab"])
def test_incremental_read_rejects_missing_or_unknown_version(archive, odd, seen):
    with pytest.raises(ArchiveMismatchError):
        archive.unseen(*odd.dimensions(), seen)


@pytest.mark.parametrize(
    "config", [ModelConfig(), ModelConfig(history_share=0.5, p1_share=0.3)]
)
def test_split_boundary_and_period_reads_prune_day_partitions(
    archive, odd, tmp_path, config
):
    expected = split_by_time(odd.log(), config)
    cutoff_dates = [
        date.fromisoformat(cutoff.ts[:10]) for cutoff in expected.cuts.values()
    ]
    cutoff_days = [
        (cutoff_date - date(1970, 1, 1)).days for cutoff_date in cutoff_dates
    ]

    def corrupt_partitions_except(intact_days):
        # Simulate corruption so that any job reading these files fails.
        files = list(Path(tmp_path).glob("*/sends/valid=true/day=*/*.parquet"))
        files_to_corrupt = [
            file for file in files if int(file.parent.name[4:]) not in intact_days
        ]
        assert len(files) / 2 < len(files_to_corrupt) < len(files)
        for file in files_to_corrupt:
            file.write_bytes(b"not parquet")

    corrupt_partitions_except(range(min(cutoff_days), max(cutoff_days) + 1))
    assert_rows(
        split_by_time(archive.read(*odd.dimensions()), config).p2.rows,
        expected.p2.valid(),
    )
    corrupt_partitions_except(cutoff_days)
    actual = split_by_time(archive.read(*odd.dimensions()), config)
    assert_rows(actual.boundaries(), expected.boundaries())


def test_saved_boundaries_reproduce_splits(odd):
    splits = split_by_time(odd.log())
    restored = Splits.at(odd.log(), splits.boundaries())
    assert restored.positions == splits.positions
    assert_rows(restored.labelled().valid(), splits.labelled().valid())
    assert_rows(restored.p2.valid(), splits.p2.valid())


def test_files_are_sorted_by_user_and_do_not_dictionary_encode_user_id_or_ts(
    spark, odd, tmp_path
):
    log = odd.log()
    replicated_log = log.with_rows(log.rows.crossJoin(spark.range(20)).drop("id"))
    SendArchive(spark, str(tmp_path)).start_from(replicated_log)
    files = [
        pq.ParquetFile(path)
        for path in tmp_path.glob("*/sends/valid=true/day=*/*.parquet")
    ]
    assert sum(file.metadata.num_rows for file in files) == 20 * log.valid().count()
    for file in files:
        user_ids = file.read(["user_id"])["user_id"].to_pylist()
        assert user_ids == sorted(user_ids)
        columns = file.metadata.row_group(0).to_dict()["columns"]
        dictionary_encoded = {
            column["path_in_schema"]
            for column in columns
            if column["has_dictionary_page"]
        }
        assert not dictionary_encoded & {"user_id", "ts"}
