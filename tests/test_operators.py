"""Compare the distributed operators with brute-force reference implementations."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from methweave.cohort import Cohort
from methweave.functions.genome import TILE_BASES
from methweave.operators.coverage import (
    coverage_counts,
    coverage_summary,
    observed_sites,
)
from methweave.operators.imputation import interpolate_cohort
from methweave.operators.intervals import sites_in_regions, sum_by_region
from methweave.operators.quantiles import exact_quantile
from methweave.operators.spikes import find_spikes
from methweave.operators.strands import merge_strands
from methweave.plans import features
from methweave.settings import Settings
from methweave.sources import schemas
from methweave.workspace import create_literal_table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql_to_pandas

randoms = st.integers(0, 2**32).map(random.Random)


def approx_rows(rows):
    return [pytest.approx(row) for row in sorted(rows)]


def test_merge_strands_counts_null_percent_coverage_and_deduplicates(spark):
    calls = [("s", "chr1", 100, 101, "+", 10, None)] + [
        ("s", "1", 101, 102, "-", 10, 80.0)
    ] * 3
    assert collect_sorted_rows(
        merge_strands(create_literal_table(spark, calls, schemas.CALLS_SCHEMA))
    ) == [("s", "1", 100, "+/-", 20, 40.0)]


def test_coverage_cap_uses_nearest_value_without_interpolation(spark):
    sites = [(str(n), coverage) for n in (1, 501, 502) for coverage in range(1, n + 1)]
    counts_df = coverage_counts(
        create_literal_table(spark, sites, "sample_id string, total_coverage bigint")
    )
    expected = [("1", 1, 1), ("501", 501, 1), ("502", 501, 2)]
    assert (
        collect_sorted_rows(coverage_summary(counts_df), "sample_id", "cap", "n_capped")
        == expected
    )


def test_uniform_coverage_leaves_no_sites_below_cap(awkward):
    assert observed_sites(awkward.cohort.only(["flat"])).isEmpty()


def reference_interpolate(catalogue, observed, max_distance):
    for position in catalogue:
        prev_pos = max((pos for pos in observed if pos <= position), default=None)
        next_pos = min((pos for pos in observed if pos >= position), default=None)
        if prev_pos is None or next_pos is None:
            if max_distance == 0:
                yield position, None
        elif (
            max_distance == 0
            or max(position - prev_pos, next_pos - position) <= max_distance
        ):
            weight = (position - prev_pos) / (next_pos - prev_pos or 1)
            yield position, observed[prev_pos] + weight * (
                observed[next_pos] - observed[prev_pos]
            )


@pytest.mark.parametrize("max_distance", [0, 1000, TILE_BASES, 3 * TILE_BASES])
@given(rng=randoms)
def test_interpolation_is_exact_across_tile_boundaries(spark, max_distance, rng):
    offsets = (-1001, -1000, -999, -2, -1, 0, 1, 511, 512, 999, 1000, 30_000)
    catalogue = sorted(
        {rng.randint(1, 9) * TILE_BASES + rng.choice(offsets) for _ in range(80)}
    )
    calls, expected = [], []
    for sample_id, n_observed in enumerate((0, 1, 2, 3, 5, 8, 20, 40)):
        observed = {
            position: float(rng.randint(0, 100))
            for position in rng.sample(catalogue, n_observed)
        }
        calls += [
            (str(sample_id), "1", position, position + 1, "+", 10, value)
            for position, value in observed.items()
        ]
        calls.append((str(sample_id), "X", 1, 2, "+", 999, 0.0))
        expected += [
            (str(sample_id), *row)
            for row in reference_interpolate(catalogue, observed, max_distance)
        ]

    cohort = Cohort.of(create_literal_table(spark, calls, schemas.CALLS_SCHEMA))
    sites_df = create_literal_table(
        spark,
        [("1", position, position + 2) for position in catalogue],
        schemas.CATALOGUE_SCHEMA,
    )
    result_df = interpolate_cohort(
        cohort, sites_df, Settings(max_distance=max_distance)
    )
    assert collect_sorted_rows(
        result_df, "sample_id", "start_pos", "avg"
    ) == approx_rows(expected)


def test_imputation_is_independent_of_other_samples_row_order_and_duplicates(awkward):
    calls_df = awkward.cohort.only(["0042"]).calls
    single_sample_df = interpolate_cohort(
        Cohort.of(calls_df.union(calls_df).repartition(5)), awkward.sites
    )
    assert_same_rows(single_sample_df, awkward.imputed.where("sample_id = '0042'"))


@pytest.mark.parametrize(
    ("quantile", "fan_out"), [(0.99, 65_536), (0.5, 16), (0.0, 65_536), (1.0, 65_536)]
)
def test_exact_quantile(spark, quantile, fan_out):
    rng = random.Random(1)
    samples = {
        "spread": [rng.expovariate(0.1) for _ in range(3000)],
        "narrow": [7 + rng.random() * 1e-6 for _ in range(500)],
        "tied": [0.0] * 300 + [2.5] * 700,
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("none", None)]
    result_df = exact_quantile(
        create_literal_table(spark, rows, "sample_id string, x double"),
        "x",
        quantile,
        fan_out,
    )
    expected = {
        name: sorted(values)[math.floor((len(values) - 1) * quantile + 0.5)]
        for name, values in samples.items()
    }
    assert dict(result_df.collect()) == expected


@given(rng=randoms)
def test_interval_operators_handle_any_region_length(spark, rng):
    def random_position():
        return max(
            0,
            rng.randint(0, 3) * 2 ** rng.choice((3, 10, 15, 20, 27, 40))
            + rng.randint(-2, 2),
        )

    sites = sorted({(rng.choice("12"), random_position()) for _ in range(150)})
    regions = [
        (region_id, rng.choice("12"), random_position(), random_position(), None)
        for region_id in range(150)
    ]
    matches = [
        (region_id, site)
        for region_id, chr_, start, end, _ in regions
        for site in sites
        if (chr_, start) <= site < (chr_, end)
    ]
    sites_df = create_literal_table(spark, sites, schemas.BLACKLIST_SCHEMA).selectExpr(
        "*", "start_pos + 1 AS weight"
    )
    regions_df = create_literal_table(spark, regions, schemas.REGIONS_SCHEMA)

    sums = dict(
        sum_by_region(sites_df, regions_df, [], ["region_id"], ["weight"]).collect()
    )
    assert sums == {
        region_id: sum(
            site[1] + 1 for matched_id, site in matches if matched_id == region_id
        )
        for region_id in dict(matches)
    }
    covered_df = sites_in_regions(sites_df, regions_df.where("region_id < 4"))
    assert set(collect_sorted_rows(covered_df)) == {
        site for region_id, site in matches if region_id < 4
    }


def reference_remove_spikes(sites):
    round_no = 0
    while True:
        round_no += 1
        errors = [0.0] * len(sites)
        for index in range(1, len(sites) - 1):
            (left, b_meth), (pos, value), (right, f_meth) = sites[index - 1 : index + 2]
            errors[index] = abs(
                (b_meth * (right - pos) + f_meth * (pos - left)) / (right - left)
                - value
            )
        spikes = {
            index
            for index, error in enumerate(errors)
            if error > 50 + 1e-9
            and error > errors[index - 1] + 1e-9
            and error >= errors[index + 1] - 1e-9
        }
        if not spikes:
            return
        yield from ((*sites[index], round_no, errors[index]) for index in spikes)
        sites = [site for index, site in enumerate(sites) if index not in spikes]


@pytest.mark.parametrize(("block_sites", "rounds_per_pass"), [(5, 1), (40, 3)])
def test_spike_removal_is_exact_across_blocks_and_passes(
    spark, block_sites, rounds_per_pass
):
    rng, rows, expected = random.Random(3), [], []
    for chr_, n_sites, chr_length in (
        ("dense", 900, 10**6),
        ("sparse", 400, 10**9),
        ("two", 2, 100),
        ("one", 1, 100),
    ):
        sites = [
            (pos, rng.choice((0.0, 100.0, 40.0)))
            for pos in sorted(rng.sample(range(chr_length), n_sites))
        ]
        rows += [("s", chr_, *site) for site in sites]
        expected += [("s", chr_, *spike) for spike in reference_remove_spikes(sites)]
    assert max(row[4] for row in expected) > rounds_per_pass

    observed_df = create_literal_table(
        spark, rows, "sample_id string, chr string, start_pos bigint, avg double"
    )
    spikes_df = find_spikes(
        observed_df, block_sites=block_sites, rounds_per_pass=rounds_per_pass
    )
    assert collect_sorted_rows(spikes_df) == approx_rows(expected)


def test_spike_removal_matches_reference_on_full_study(awkward):
    usable_sites = run_sql_to_pandas(
        awkward.folder, features.LEAVE_ONE_OUT_ERRORS_SQL
    ).sort_values("start_pos")
    expected = [
        (*key, *spike)
        for key, sites in usable_sites.groupby(["sample_id", "chr"])
        for spike in reference_remove_spikes(
            list(zip(sites["start_pos"], sites["avg"]))
        )
    ]
    assert collect_sorted_rows(
        features.spike_removal(awkward.spark, awkward.folder)
    ) == approx_rows(expected)
