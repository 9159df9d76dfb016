"""Tests that streaming jobs match their batch equivalents despite out-of-order data and crashes."""

import logging
import os
import random
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from methweave.cohort import Cohort
from methweave.functions.genome import SEGMENT_BITS
from methweave.jobs.stored import open_results_store
from methweave.operators.coverage import (
    coverage_counts,
    coverage_summary,
    measured_sites,
)
from methweave.operators.imputation import interpolate_cohort
from methweave.operators.updates import apply_call_updates
from methweave.plans import sql
from methweave.plans.maintenance import CALLS_UPSERT_SQL, LATEST_UPDATES_SQL
from methweave.settings import Settings
from methweave.sources import schemas
from methweave.sources.store import SampleStore
from methweave.streaming import cohort, feed, runner
from methweave.streaming.files import watch_bed_folder
from methweave.workspace import create_literal_table
from tests.awkward_study import format_bed_line, write_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

ACTIVE_CALLS_SQL = f"SELECT * REPLACE (bare_chr AS chr) FROM ({LATEST_UPDATES_SQL}) WHERE NOT withdrawn"


@pytest.fixture
def replay(awkward, tmp_path, monkeypatch):
    """Run a job on the shuffled feed in two micro-batches, crashing once between a write and its checkpoint commit."""
    updates = pq.read_table(awkward.path("call_updates"))
    shuffled_indices = random.Random(5).sample(range(len(updates)), len(updates))
    (tmp_path / "feed").mkdir()
    for batch_index in range(2):
        pq.write_table(
            updates.take(shuffled_indices[batch_index::2]),
            tmp_path / "feed" / f"{batch_index}.parquet",
        )

    def start_and_crash(stream_df, process_batch, *args, original_start=runner.start):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise InterruptedError("lost before the batch was confirmed")

        return original_start(stream_df, process_and_crash, *args)

    def run_with_restart(job):
        stream_df = runner.read_update_feed(
            awkward.spark, str(tmp_path / "feed"), files_per_batch=1
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(runner, "start", start_and_crash)
            job(stream_df, str(tmp_path / "job")).awaitTermination()
        job(stream_df, str(tmp_path / "job")).awaitTermination()
        return str(tmp_path / "job")

    return run_with_restart


def test_latest_calls(awkward, replay):
    actual_df = feed.LATEST_CALLS.open(
        awkward.spark, replay(feed.LATEST_CALLS.maintain)
    ).read()
    assert_same_rows(
        actual_df, run_sql(awkward.folder, ACTIVE_CALLS_SQL).select(actual_df.columns)
    )


def test_merged_sites(awkward, replay):
    actual_df = feed.MERGED_SITES.open(
        awkward.spark, replay(feed.MERGED_SITES.maintain)
    ).read()
    assert_same_rows(
        actual_df, run_sql(awkward.folder, sql.merged_sites(ACTIVE_CALLS_SQL))
    )


def test_update_rates(awkward, replay):
    actual_df = feed.UPDATE_RATES.open(
        awkward.spark, replay(feed.UPDATE_RATES.maintain)
    ).read()
    expected_sql = """
        SELECT sample_id, time_bucket(INTERVAL 1 HOUR, called_at) AS window_start, count(*) AS n_updates,
               count(*) FILTER (withdrawn) AS n_withdrawn,
               count(*) FILTER (received_at - called_at > INTERVAL 1 HOUR) AS n_late,
               avg(coverage) FILTER (NOT withdrawn) AS mean_coverage
        FROM (SELECT DISTINCT * FROM call_updates) GROUP BY ALL"""
    assert_same_rows(actual_df, run_sql(awkward.folder, expected_sql))


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(cohort, "CALLS_PER_PART", 1000)


@pytest.mark.parametrize("settings", [Settings(), Settings(merge_strands=False)])
def test_coverage_status(awkward, replay, small_parts, settings):
    job_dir = replay(
        lambda updates_df, folder: cohort.track_coverage(
            awkward.cohort, updates_df, folder, settings
        )
    )
    status_df = cohort.open_coverage_status(awkward.spark, job_dir).read()
    current_sites_df = measured_sites(
        apply_call_updates(awkward.calls, awkward.updates), settings
    )
    expected_df = coverage_summary(coverage_counts(current_sites_df))
    assert_same_rows(status_df, expected_df.select(status_df.columns))
    assert status_df.filter("sample_id = 'sparse'").isEmpty()


def test_refreshed_imputation(awkward, replay, small_parts):
    job_dir = replay(
        lambda updates_df, folder: cohort.refresh_imputation(
            awkward.cohort, awkward.sites, updates_df, folder
        )
    )
    results = cohort.open_refreshed_results(awkward.spark, job_dir)
    assert_same_rows(
        results.read(), run_sql(awkward.folder, sql.imputed_calls(CALLS_UPSERT_SQL))
    )
    assert all("/v1-" in path for path in results.read(["imputed"]).inputFiles())
    calls_df = (
        cohort.IncrementalCallStore(awkward.cohort, job_dir)
        .cohort(results.samples)
        .calls
    )
    assert_same_rows(calls_df.distinct(), run_sql(awkward.folder, CALLS_UPSERT_SQL))


@pytest.mark.parametrize("settings", [Settings(), Settings(max_distance=0)])
def test_coverage_cap_change_refreshes_sites_far_from_update(spark, tmp_path, settings):
    boundary = 2**SEGMENT_BITS
    coverage_by_pos = {100: 20, 200: 20, boundary - 50: 20, boundary + 50: 90}
    calls = [
        ("s", "1", pos, pos + 1, "+", coverage, 50.0)
        for pos, coverage in coverage_by_pos.items()
    ]
    initial_cohort = Cohort.of(create_literal_table(spark, calls, schemas.CALLS_SCHEMA))
    sites_df = create_literal_table(
        spark,
        [("1", pos, pos + 2) for pos in (*coverage_by_pos, boundary - 10)],
        schemas.CATALOGUE_SCHEMA,
    )
    (tmp_path / "feed").mkdir()

    def update_and_get_non_null_positions(update_id, coverage):
        timestamp = datetime(2025, 3, update_id, tzinfo=timezone.utc)
        update = (
            update_id,
            "s",
            "chr1",
            100,
            101,
            "+",
            coverage,
            50.0,
            False,
            timestamp,
            timestamp,
        )
        write_table(tmp_path / "feed", str(update_id), [update], schemas.UPDATES_SCHEMA)
        updates_df = runner.read_update_feed(spark, str(tmp_path / "feed"))
        cohort.refresh_imputation(
            initial_cohort, sites_df, updates_df, str(tmp_path / "job"), settings
        ).awaitTermination()
        results_df = cohort.open_refreshed_results(spark, str(tmp_path / "job")).read()
        return sorted(
            row.start_pos for row in results_df.filter("avg IS NOT NULL").collect()
        )

    assert update_and_get_non_null_positions(1, coverage=500) == [
        200,
        boundary - 50,
        boundary - 10,
        boundary + 50,
    ]
    assert update_and_get_non_null_positions(2, coverage=20) == [
        100,
        200,
        boundary - 50,
    ]


def test_late_update_does_not_rescan_initial_calls_or_full_update_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohort, "CALLS_PER_PART", 50)
    starts = [index << 20 for index in range(1, 401)]
    timestamp = datetime(2025, 3, 3, tzinfo=timezone.utc)
    calls = [
        ("s", "1", start + 5000, start + 5001, "+", 20 + start % 7, 50.0)
        for start in starts
    ]
    write_table(tmp_path, "initial", calls, schemas.CALLS_SCHEMA)
    initial_cohort = Cohort.of(spark.read.parquet(str(tmp_path / "initial.parquet")))
    sites_df = create_literal_table(
        spark, [call[1:4] for call in calls], schemas.CATALOGUE_SCHEMA
    )
    (tmp_path / "feed").mkdir()

    def ingest_updates(name, updates):
        write_table(tmp_path / "feed", name, updates, schemas.UPDATES_SCHEMA)
        stream_df = runner.read_update_feed(spark, str(tmp_path / "feed"))
        cohort.refresh_imputation(
            initial_cohort, sites_df, stream_df, str(tmp_path / "job")
        ).awaitTermination()

    ingest_updates(
        "week",
        [
            (update_id, *call[:-1], 60.0, False, timestamp, timestamp)
            for update_id, call in enumerate(calls)
        ],
    )
    (tmp_path / "initial.parquet").write_text(
        "Corrupted on purpose, so that reading it fails."
    )
    row_counts = []
    original_read_parts = SampleStore.read_parts

    def read_and_count_rows(store, partitions):
        row_counts.append((df := original_read_parts(store, partitions)).count())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(SampleStore, "read_parts", read_and_count_rows)
        ingest_updates(
            "late", [(999, *calls[0][:-1], 70.0, False, timestamp, timestamp)]
        )
    assert max(row_counts) < len(calls) / 4
    results_df = cohort.open_refreshed_results(spark, str(tmp_path / "job")).read()
    assert collect_sorted_rows(results_df.filter("avg != 60"), "start_pos", "avg") == [
        (calls[0][2], 70)
    ]


def test_running_stream_detects_single_hidden_file_and_rejects_malformed_file_once(
    awkward, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    results_dir = str(tmp_path / "results")
    input_dir.mkdir()
    # This file is intentionally malformed.
    (input_dir / "_cut.bed").write_text("header\nchr1\t5\n")
    lines = [
        format_bed_line(*call[1:])
        for call in awkward.calls.filter("sample_id = 'deep'").collect()
    ]
    (tmp_path / "upload").write_text("\n".join(["header", *lines]))
    query = watch_bed_folder(
        str(input_dir), awkward.sites, results_dir, interval="1 second"
    )
    try:
        (tmp_path / "upload").rename(input_dir / "_x.bed")
        deadline = time.monotonic() + 120
        while (
            not open_results_store(awkward.spark, results_dir).samples
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert not open_results_store(awkward.spark, results_dir).read(["_x"]).isEmpty()
    assert caplog.text.count("Rejected _cut.bed") == 1
    assert [
        path.read_text()[:9] for path in (tmp_path / "results" / "_rejected").iterdir()
    ] == ["_cut.bed:"]


def test_new_files_are_imputed_exactly_once(awkward, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    results_dir = str(tmp_path / "results")
    (input_dir / "old").mkdir(parents=True)
    calls_df = awkward.calls.filter("strand != ''")

    def write_bed_file(sample_id, name, *extra_lines):
        lines = [
            format_bed_line(*call[1:])
            for call in calls_df.filter(calls_df.sample_id == sample_id).collect()
        ]
        (input_dir / name).write_text("\n".join(["header", *lines, *extra_lines]))

    write_bed_file("deep", "deep.bed")
    write_bed_file("imputed", "old/nested.bed")
    # The last line is intentionally malformed.
    write_bed_file("imputed", "cut.bed", "chr1\t5")
    with caplog.at_level(logging.WARNING):
        watch_bed_folder(str(input_dir), awkward.sites, results_dir).awaitTermination()
    assert "cut.bed" in caplog.text
    first_run_files = set(
        open_results_store(awkward.spark, results_dir).read().inputFiles()
    )

    write_bed_file("a b+c.v1", "a b+c.v1.bed")
    os.utime(input_dir / "a b+c.v1.bed", (1e9, 1e9))
    watch_bed_folder(str(input_dir), awkward.sites, results_dir).awaitTermination()
    results_df = open_results_store(awkward.spark, results_dir).read()
    assert first_run_files < set(results_df.inputFiles())
    assert_same_rows(
        results_df,
        interpolate_cohort(
            Cohort.of(calls_df).only(["deep", "a b+c.v1"]), awkward.sites
        ),
    )
