"""Tests that observed sites are shuffled by tile once, even when the joined catalogue is too large to broadcast."""

import pytest

from methweave.functions.genome import TILE_BASES
from methweave.plans import accuracy, features
from methweave.plans.study import Study
from methweave.sources import schemas
from tests.awkward_study import write_table
from tests.comparison import TABLES, assert_same_rows, run_sql, override_session_options

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Two clusters of sites spanning tile boundaries, separated by a tile with no observed sites.
DENSE_POSITIONS = [
    tile_index * TILE_BASES + offset
    for tile_index in (1, 4)
    for offset in range(-9975, 10_000, 50)
]
OBSERVED_POSITIONS = [pos for index, pos in enumerate(DENSE_POSITIONS) if index % 4]
UNOBSERVED_POSITIONS = [5, 2 * TILE_BASES + 7, 6 * TILE_BASES]
# These are closest to the tile boundaries, so adjacent tiles would use them as neighbours if they were not filtered out.
UNLISTED = [TILE_BASES - 1, TILE_BASES + 1, 5 * TILE_BASES]
BLACKLISTED = [4 * TILE_BASES - 2, 4 * TILE_BASES]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Yield a study of four synthetic samples, with automatic broadcast joins disabled."""
    folder = tmp_path_factory.mktemp("tile-edges")
    called_positions = OBSERVED_POSITIONS + UNLISTED + BLACKLISTED
    calls = [
        (
            sample_id,
            "chr1",
            pos,
            pos + 1,
            "+",
            20,
            pos * pos * ord(sample_id) % 9973 / 100,
        )
        for sample_id in "abcd"
        for pos in called_positions
    ]
    high_coverage_calls = [
        (sample_id, "chrX", pos, pos + 1, "+", 999, 0.0)
        for sample_id in "abcd"
        for pos in (1, 3)
    ]
    catalogue = [
        ("1", pos, pos + 2)
        for pos in DENSE_POSITIONS + UNOBSERVED_POSITIONS + BLACKLISTED
    ]
    write_table(folder, "meth_calls", calls + high_coverage_calls, schemas.CALLS_SCHEMA)
    write_table(folder, "cpg_sites", catalogue, schemas.CATALOGUE_SCHEMA)
    write_table(
        folder,
        "site_blacklist",
        [("1", pos) for pos in BLACKLISTED],
        schemas.BLACKLIST_SCHEMA,
    )
    for unused_table in set(TABLES) - {"meth_calls", "cpg_sites", "site_blacklist"}:
        write_table(folder, unused_table, [], "chr string")
    with override_session_options(spark, NO_BROADCAST):
        yield Study(spark, str(folder))


def get_large_shuffle_columns(df):
    """Execute ``df`` and return the columns of each shuffle that wrote at least half as many rows as were observed."""

    def find_large_shuffles(node):
        if node.nodeName() == "Exchange" and node.metrics().apply(
            "shuffleRecordsWritten"
        ).value() >= 2 * len(OBSERVED_POSITIONS):
            yield set(node.schema().fieldNames())
        if node.nodeName().endswith("QueryStage"):
            yield from find_large_shuffles(node.plan())
        for index in range(node.children().size()):
            yield from find_large_shuffles(node.children().apply(index))

    df.collect()
    return list(
        find_large_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_distance_sweep_shuffles_sites_only_for_merge_and_neighbour_lookup(study):
    sweep_df = accuracy.max_distance_sweep(study.spark, study.folder)
    assert_same_rows(sweep_df, run_sql(study.folder, accuracy.MAX_DISTANCE_SWEEP_SQL))
    assert len(get_large_shuffle_columns(sweep_df)) == 2


def test_scoring_features_shuffle_only_gap_endpoints_for_catalogue_join(study):
    features_df = features.scoring_features(study.spark, study.folder)
    assert_same_rows(features_df, run_sql(study.folder, features.SCORING_FEATURES_SQL))
    assert get_large_shuffle_columns(features_df) == [
        {"sample_id", "chr", "tile", "start_pos", "avg", "f_start", "f_meth"}
    ]
