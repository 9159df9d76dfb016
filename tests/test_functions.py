"""Edge-case tests for the shared SQL expressions."""

import re

import pytest

from methweave.functions.genome import NORMALIZED_CHR
from methweave.functions.methylation import clip_percent, distance_bin
from methweave.functions.stats import pearson_corr
from methweave.settings import Settings
from methweave.workspace import create_literal_table


def evaluate_expression(spark, expression, values, schema):
    df = create_literal_table(spark, [(value,) for value in values], schema)
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_distance_bins_widen_with_distance(spark):
    bins = {
        1: 1,
        200: 200,
        201: 210,
        210: 210,
        211: 220,
        500: 500,
        501: 600,
        601: 700,
        2000: 2000,
        2001: -1,
    }
    assert evaluate_expression(spark, distance_bin("d"), [*bins, None], "d bigint") == [
        *bins.values(),
        None,
    ]


def test_clip_percent_preserves_null(spark):
    assert evaluate_expression(
        spark, clip_percent("x"), [-5.0, 50.0, 105.0, None], "x double"
    ) == [0, 50, 100, None]


def test_normalized_chr_removes_all_chr_substrings_in_one_pass(spark):
    names = [
        "",
        "1",
        "ch",
        "chr",
        "chr1",
        "chrch",
        "chrchr",
        "CHR22",
        "1chr",
        "chchrr",
        "chrM",
        " chr1",
        "chrUn_Chr7",
    ]
    assert evaluate_expression(spark, NORMALIZED_CHR, names, "chr string") == [
        re.sub("(?i)chr", "", name) for name in names
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 20), (20, 10), (30, 30)], pytest.approx(0.5)),
        ([(10, 20)], None),
        ([(10, 5), (20, 5), (30, 5)], None),
        ([(10, 0.3), (20, 0.1 + 0.2)], None),
    ],
)
def test_correlation_is_null_for_zero_variance(spark, pairs, expected):
    assert (
        create_literal_table(spark, pairs, "x double, y double")
        .selectExpr(pearson_corr("x", "y"))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize(
    "option",
    [
        {"method": "slow"},
        {"max_models": 0},
        {"max_runtime_secs": 0},
        {"error_quantile": 99},
    ],
)
def test_invalid_settings_are_rejected(option):
    with pytest.raises(ValueError):
        Settings(**option)
