"""Cluster-specific behaviour: shared storage checks, streaming state partitioning and shuffle counts."""

import re
from datetime import datetime, timezone
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from methweave.functions.genome import SAMPLE_SITE
from methweave.jobs import stored
from methweave.operators import segments
from methweave.plans import accuracy, features, maintenance, preparation, quality
from methweave.plans.study import Study
from methweave.session import apply_defaults
from methweave.sources import schemas
from methweave.streaming import cohort, feed, runner
from tests.awkward_study import write_table
from tests.comparison import collect_sorted_rows, override_session_options

POSITIONS = range(100, 12_200, 100)


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Build a synthetic single-sample study with every fourth site missing and one call update."""
    folder = tmp_path_factory.mktemp("one-sample")
    now = datetime(2025, 3, 3, tzinfo=timezone.utc)
    calls = [
        ("s", "chr1", pos, pos + 1, "+", 20, pos * pos % 97 * 1.0)
        for pos in POSITIONS
        if pos % 400
    ]
    write_table(
        folder,
        "meth_calls",
        [*calls, ("s", "chrX", 1, 2, "+", 999, 0.0)],
        schemas.CALLS_SCHEMA,
    )
    write_table(
        folder,
        "cpg_sites",
        [("1", pos, pos + 2) for pos in (*POSITIONS, 150)],
        schemas.CATALOGUE_SCHEMA,
    )
    write_table(folder, "site_blacklist", [("1", 150)], schemas.BLACKLIST_SCHEMA)
    write_table(
        folder,
        "genome_regions",
        [(1, "2", 0, 500, "unmappable")],
        schemas.REGIONS_SCHEMA,
    )
    write_table(
        folder,
        "call_updates",
        [(1, "s", "1", 100, 101, "+", 30, 5.0, False, now, now)],
        schemas.UPDATES_SCHEMA,
    )
    return Study(spark, str(folder))


def read_update_stream(study):
    return runner.read_update_feed(study.spark, f"{study.folder}/call_updates*")


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that runs a job and captures the physical plans of what it writes, checkpoints or returns."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_init = DataFrameWriter.__init__
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: captured_dfs.append(df) or original_init(writer, df),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )

    def capture_plans(job):
        if isinstance(result := job(), df_class):
            captured_dfs.append(result)
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )

    return capture_plans


def assert_no_redundant_shuffle(plans):
    """Assert that no shuffle exists solely to deduplicate calls or to join gaps to the catalogue."""
    shuffles = re.findall(r"Exchange hashpartitioning.*", plans)
    assert shuffles and not [
        shuffle
        for shuffle in shuffles
        if re.search("percent_methylated#|bucket#", shuffle)
    ]


def test_refresh_imputation_has_no_redundant_shuffle(study, plans_of, tmp_path):
    args = study.cohort, study.sites, read_update_stream(study), str(tmp_path)
    assert_no_redundant_shuffle(
        plans_of(lambda: cohort.refresh_imputation(*args).awaitTermination())
    )


def test_coverage_sweep_replicates_sites_after_their_last_shuffle(study, plans_of):
    plan = plans_of(lambda: accuracy.min_coverage_sweep(study.spark, study.folder))
    assert_no_redundant_shuffle(plan)
    assert not re.search(r"Exchange hashpartitioning.*min_coverage#.*tile#", plan)


@pytest.mark.parametrize(
    "table",
    [
        feed.UPDATE_RATES,
        feed.MERGED_SITES,
        feed.LATEST_CALLS,
    ],
)
def test_state_partition_count_is_based_on_cluster_cores(study, tmp_path, table):
    spark = study.spark.newSession()
    spark.conf.unset("spark.sql.shuffle.partitions")
    apply_defaults(
        SimpleNamespace(
            sparkContext=SimpleNamespace(master="yarn", defaultParallelism=1),
            conf=spark.conf,
        )
    )
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "2000"
    )
    table.maintain(
        read_update_stream(Study(spark, study.folder)), str(tmp_path)
    ).awaitTermination()
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == 4
    assert table.open(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize(
    "query",
    [
        preparation.site_neighbours,
        maintenance.reimpute_updated_samples,
        accuracy.max_distance_sweep,
        maintenance.blacklist_refresh,
        quality.gap_runs,
        features.scoring_features,
    ],
)
def test_query_has_no_redundant_shuffle(study, plans_of, query):
    assert_no_redundant_shuffle(plans_of(lambda: query(study.spark, study.folder)))


def test_track_coverage_has_no_redundant_shuffle(study, plans_of, tmp_path):
    args = study.cohort, read_update_stream(study), str(tmp_path)
    assert_no_redundant_shuffle(
        plans_of(lambda: cohort.track_coverage(*args).awaitTermination())
    )


def test_segments_are_decoded_in_bounded_batches(monkeypatch):
    batch_sizes = []
    original_fn = segments._pass_along
    monkeypatch.setattr(
        segments,
        "_pass_along",
        lambda *args: batch_sizes.append(len(args[1])) or original_fn(*args),
    )
    sites = [
        {"start_pos": pos, "lean": 60, "avg": 80.0, "is_imputed": False}
        for pos in range(1000)
    ]
    tiles = [
        {"sample_id": str(i), "chr": "1", "sites": sites, "forward": 0, "backward": 0}
        for i in range(200)
    ]
    runs = pa.Table.from_batches(
        segments._decode([pa.RecordBatch.from_pylist(tiles)], 1000)
    )
    assert runs["sample_id"].to_pylist() == [tile["sample_id"] for tile in tiles]
    assert set(runs["n_sites"].to_pylist()) == {1000} and max(batch_sizes) < 70_000


def test_resume_imputation_has_no_redundant_shuffle(study, plans_of, tmp_path):
    results_store = stored.open_results_store(study.spark, str(tmp_path / "results"))
    assert_no_redundant_shuffle(
        plans_of(
            lambda: stored.resume_imputation(results_store, study.cohort, study.sites)
        )
    )


def test_call_store_writes_merged_calls_without_extra_shuffle(study, request, tmp_path):
    call_store = cohort.IncrementalCallStore(study.cohort, str(tmp_path))
    merge_plan = request.getfixturevalue("plans_of")(
        lambda: call_store.apply(study.updates)
    ).split("AdaptiveSparkPlan")[1]
    # One shuffle selects the latest update per key; the other co-partitions the updates with the stored calls.
    assert merge_plan.count("Exchange") == 2
    updated_df = call_store.cohort(["s"]).calls.filter("start_pos = 100")
    assert collect_sorted_rows(updated_df, "coverage", "update_id") == [(30, 1)]


def test_upsert_without_broadcast_uses_one_shuffle(study, request, tmp_path):
    results_store = stored.open_results_store(study.spark, str(tmp_path / "results"))
    stored.store_imputation(results_store, study.cohort, study.sites)
    changes_df = (
        results_store.read()
        .filter("start_pos <= 200")
        .selectExpr("* EXCEPT (avg)", "-1D AS avg")
    )
    unchanged_rows = collect_sorted_rows(
        results_store.read().filter("start_pos > 200"), "start_pos", "end_pos", "avg"
    )
    with override_session_options(
        study.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = request.getfixturevalue("plans_of")(
            lambda: results_store.upsert(changes_df, SAMPLE_SITE, "start_pos = 100")
        )
    assert plan.count("Exchange") == 1
    assert collect_sorted_rows(results_store.read(), "start_pos", "end_pos", "avg") == [
        (200, 202, -1),
        *unchanged_rows,
    ]
