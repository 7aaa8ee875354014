"""Quarantined rows and saved query outputs are complete and readable by other jobs."""

import pytest

from heliolake.models.projection import Projection
from heliolake.plans import ingest, models
from heliolake.sources.outputs import VersionedTable
from heliolake.sources.tables import read_table
from tests.building import values
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "source", "subfolder"),
    [
        (ingest.decode_wire_records, "wire_log", ""),
        (ingest.publish_wire_records, "flow_records", "unpublished"),
    ],
)
def test_each_input_row_is_either_returned_or_quarantined(
    spark, data_dir, tmp_path, query, source, subfolder
):
    returned_seqs = set(values(query(spark, data_dir, target=str(tmp_path)), "seq"))
    quarantined_seqs = values(
        VersionedTable(spark, str(tmp_path / subfolder)).read(), "seq"
    )
    assert returned_seqs and quarantined_seqs
    assert sorted([*returned_seqs, *quarantined_seqs]) == values(
        read_table(spark, data_dir, source), "seq"
    )


def test_invalid_messages_are_quarantined_unchanged(spark, odd_data_dir, tmp_path):
    validation_df = ingest.message_validation(spark, odd_data_dir, str(tmp_path))
    invalid_df = validation_df.where(
        "startswith(topic, 'prod.') AND (archive_verdict, live_verdict) <> ('ok', 'ok')"
    )
    log_df = read_table(spark, odd_data_dir, "topic_log").distinct()
    quarantine_df = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantine_df.select(log_df.columns),
        log_df.join(invalid_df, "seq", "left_semi"),
    )


def test_second_backfill_overwrites_first(spark, odd_data_dir, tmp_path):
    first_run = models.machine_state_backfill(
        spark, odd_data_dir, str(tmp_path)
    ).toArrow()
    models.machine_state_backfill(spark, odd_data_dir, str(tmp_path))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), first_run)


def test_saved_pca_components_match_returned_loadings(spark, odd_data_dir, tmp_path):
    loadings_df = models.pca_fit(spark, odd_data_dir, target=str(tmp_path))
    assert_same_rows(Projection.load(spark, str(tmp_path)).loadings(spark), loadings_df)
