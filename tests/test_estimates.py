"""Compare sketch-based estimates and principal components with exact computations."""

import numpy as np
import pytest

from methweave.cohort import Cohort
from methweave.plans import analysis, estimates, sql
from methweave.reports.analysis import sample_components
from methweave.reports.estimates import estimate_sample_overlap
from methweave.workspace import create_literal_table
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)


def rank_error(values, estimate, quantile):
    return np.abs(
        np.flatnonzero(np.isclose(np.sort(values), estimate))
        - int((len(values) - 1) * quantile + 0.5)
    ).min()


def test_approx_coverage_quantiles_are_within_rank_tolerance(realistic):
    coverage = run_sql_to_pandas(realistic.folder, sql.merged_sites()).groupby(
        "sample_id"
    )["total_coverage"]
    rows = estimates.approx_coverage_quantiles(
        realistic.spark, realistic.folder
    ).collect()
    assert len(rows) == 4 * len(coverage)
    for row in rows:
        values = coverage.get_group(row.sample_id)
        assert row.n_sites == len(values)
        assert (
            rank_error(values, row.coverage_estimate, row.per_mille / 1000)
            <= 0.0002 * len(values) + 2
        )


def test_approx_error_limit_is_within_rank_tolerance(awkward):
    errors = (
        run_sql_to_pandas(awkward.folder, sql.leave_one_out())
        .dropna()
        .groupby("sample_id")["error"]
    )
    rows = estimates.approx_error_limit(awkward.spark, awkward.folder).collect()
    assert len(rows) == len(errors)
    for row in rows:
        values = errors.get_group(row.sample_id)
        assert (row.n_errors, row.n_kept) == (
            len(values),
            (values < row.limit_estimate).sum(),
        )
        assert rank_error(values, row.limit_estimate, 0.99) <= 0.001 * len(values) + 2


def test_approx_distinct_sites_is_exact_for_small_sets(awkward):
    expected_sql = f"""
        SELECT scope, group_name, count(*) AS n_calls,
               count(DISTINCT ({sql.BARE_CHR}, start_pos - (strand = '-')::INT)) AS sites_estimate
        FROM (SELECT *, unnest(['sample', 'tissue', 'cohort']) AS scope,
                     unnest([sample_id, coalesce(tissue, 'unknown'), 'all']) AS group_name
              FROM meth_calls LEFT JOIN sample_sheet USING (sample_id))
        WHERE strand IN ('+', '-') AND coverage > 0 GROUP BY ALL"""
    assert_same_rows(
        estimates.approx_distinct_sites(awkward.spark, awkward.folder),
        run_sql(awkward.folder, expected_sql),
    )


@pytest.mark.parametrize("block_samples", [2, 64])
def test_approx_sample_overlap_is_exact_for_small_sets(
    awkward, monkeypatch, block_samples
):
    monkeypatch.setattr("methweave.reports.estimates._BLOCK_SAMPLES", block_samples)
    observed = run_sql_to_pandas(awkward.folder, sql.observed()).groupby("sample_id")
    site_sets = {
        sample_id: set(zip(group["chr"], group["start_pos"]))
        for sample_id, group in observed
    }
    expected = [
        (
            a,
            b,
            len(site_sets[a]),
            len(site_sets[b]),
            len(site_sets[a] & site_sets[b]) / len(site_sets[a] | site_sets[b]),
        )
        for a in site_sets
        for b in site_sets
        if a < b
    ]
    assert (
        collect_sorted_rows(
            estimates.approx_sample_overlap(awkward.spark, awkward.folder)
        )
        == expected
    )


def test_large_set_overlap_is_accurate_and_independent_of_partitioning(spark):
    bounds = [
        ("a", 0, 200_000),
        ("b", 100_000, 300_000),
        ("c", 0, 200_000),
        ("d", 400_000, 400_010),
    ]
    sites_df = create_literal_table(
        spark, bounds, "sample_id string, first bigint, last bigint"
    )
    sites_df = sites_df.selectExpr(
        "sample_id", "'1' AS chr", "explode(sequence(first, last - 1)) AS start_pos"
    )
    cohort = Cohort(sites_df, ("a", "b", "c", "d"))
    overlaps = collect_sorted_rows(estimate_sample_overlap(sites_df, cohort))
    assert [row[-1] for row in overlaps] == pytest.approx(
        [1 / 3, 1, 0, 1 / 3, 0, 0], abs=0.02
    )
    assert (
        collect_sorted_rows(estimate_sample_overlap(sites_df.repartition(7), cohort))
        == overlaps
    )


def test_principal_components_match_svd(awkward):
    values = run_sql_to_pandas(awkward.folder, sql.imputed()).pivot(
        index="sample_id", columns=["chr", "start_pos"]
    )["avg"]
    values = values.loc[:, values.count() * 2 >= len(values)]
    left_vectors, singular_values, _ = np.linalg.svd(
        (values - values.mean()).fillna(0), full_matrices=False
    )
    scores = (left_vectors * singular_values)[:, :3]
    scores *= np.sign(scores[np.abs(scores).argmax(axis=0), range(3)])

    result = (
        analysis.sample_components(awkward.spark, awkward.folder).toArrow().to_pandas()
    )
    actual = result.pivot(index="sample_id", columns="component").loc[values.index]
    np.testing.assert_allclose(actual["score"], scores, atol=1e-6)
    np.testing.assert_allclose(
        actual["variance_share"].iloc[0],
        singular_values[:3] ** 2 / np.sum(singular_values**2),
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], []),
        ([10.0], []),
        ([10.0, 10.0], []),
        ([10.0, 30.0], [("0", 1, 10.0, 1.0), ("1", 1, -10.0, 1.0)]),
    ],
)
def test_undefined_components_are_omitted(spark, values, expected):
    rows = [(str(index), "1", 5, value, False) for index, value in enumerate(values)]
    imputed_df = create_literal_table(
        spark,
        rows,
        "sample_id string, chr string, start_pos long, avg double, is_imputed boolean",
    )
    assert collect_sorted_rows(
        sample_components(imputed_df, Cohort.of(imputed_df), 3)
    ) == [pytest.approx(row) for row in expected]


def test_principal_components_match_svd_for_thousands_of_samples(spark):
    values = np.random.default_rng(0).uniform(0, 100, (4200, 5))
    rows = [
        (f"{sample:04}", "1", site, value, False)
        for (sample, site), value in np.ndenumerate(values)
    ]
    imputed_df = create_literal_table(
        spark,
        rows,
        "sample_id string, chr string, start_pos long, avg double, is_imputed boolean",
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    scores = [
        row[2]
        for row in collect_sorted_rows(
            sample_components(imputed_df, Cohort.of(imputed_df), 3)
        )
    ]
    np.testing.assert_allclose(
        np.abs(scores).reshape(-1, 3),
        np.abs(left_vectors * singular_values)[:, :3],
        atol=1e-5,
    )
