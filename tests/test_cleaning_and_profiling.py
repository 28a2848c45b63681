"""Tests for cleaning, profiling, outliers and imputation on small DataFrames with edge-case rows."""

import math
import random

import pytest
from pyspark.sql.functions import asc_nulls_last

from gatecast.operators import profiling
from gatecast.operators.cleaning import (
    RecordCleaner,
    get_new_rows,
    not_flagged,
    positive,
)
from gatecast.operators.imputation import Imputer
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

CLEANER = RecordCleaner(
    {"flown": not_flagged("flag"), "timed": positive("minutes")}, drop=["flag", "later"]
)


@pytest.fixture
def dirty(spark):
    rows = [
        (0, 5, None, 1),
        (0, 5, None, 2),
        (0, 5, "", 1),
        (0, 1, "a", 1),
        (0, 1, "A", 1),
    ]
    rows += [(flag, 5, "x", 0) for flag in (1, 2, None)] + [
        (0, minutes, "x", 0) for minutes in (0, -10, None)
    ]
    return create_local_dataframe(
        spark, rows, "flag int, minutes int, code string, later int"
    )


def test_cleaner_deduplicates_on_retained_columns_only(dirty):
    assert_same_rows(
        CLEANER.clean(dirty).collect(), [(5, None), (5, ""), (1, "a"), (1, "A")]
    )
    assert collect_sorted_rows(CLEANER.repeats(dirty)) == [(5, None, 2)]


def test_funnel_reports_every_stage_even_for_empty_input(dirty):
    expected = [
        (1, "raw", 11, 0),
        (2, "flown", 8, 3),
        (3, "timed", 5, 3),
        (4, "deduplicated", 4, 1),
    ]
    assert collect_sorted_rows(CLEANER.funnel(dirty)) == expected
    assert collect_sorted_rows(CLEANER.funnel(dirty.where("false"))) == [
        (stage_no, name, 0, 0) for stage_no, name, _, _ in expected
    ]


def test_get_new_rows_matches_set_difference(dirty):
    incoming_df = dirty.union(dirty)
    existing_df = dirty.where("later = 1 OR flag IS NULL")
    assert collect_sorted_rows(
        get_new_rows(incoming_df, existing_df)
    ) == collect_sorted_rows(incoming_df.subtract(existing_df))


def test_describe_handles_zero_one_and_many_non_null_values(spark):
    df = create_local_dataframe(
        spark,
        [(None, 4, 1), (None, None, 3), (None, None, -1)],
        "none int, one int, `m.any` int",
    )
    expected = [
        ("none", 0, 3, *[None] * 4),
        ("one", 1, 2, 4.0, None, 4, 4),
        ("m.any", 3, 0, 1.0, 2.0, -1, 3),
    ]
    assert_same_rows(profiling.describe(df, df.columns).collect(), expected)


def test_correlations_drop_or_zero_fill_nulls_and_return_null_when_undefined(spark):
    rows = [(1, 2, 7, None), (2, 4, 7, None), (3, 6, 7, None), (4, None, 8, None)]
    df = create_local_dataframe(
        spark, rows, "x int, y int, nearly_constant int, empty int"
    )
    result_df = profiling.correlations(
        df, [("x", "y"), ("y", "nearly_constant"), ("x", "empty")]
    )
    expected = [
        ("x", "y", 3, 1.0, -0.2),
        ("y", "nearly_constant", 3, None, -math.sqrt(0.6)),
        ("x", "empty", 0, None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert df.stat.corr("x", "y") == pytest.approx(-0.2)


def test_only_null_and_nan_are_missing(spark):
    df = create_local_dataframe(
        spark, [("", 0.0), ("NA", math.nan), (None, None)], "s string, d double"
    )
    assert collect_sorted_rows(profiling.missing_counts(df)) == [
        ("d", 3, 2),
        ("s", 3, 1),
    ]


@pytest.fixture
def codes(spark):
    values = ["b", "b", "a", "a", "z", "\U0001f6eb", "ｚ", "", None, None, None]
    return create_local_dataframe(
        spark, ((value, None) for value in values), "code string, empty string"
    )


def test_top_values_use_code_point_order_and_exclude_nulls(codes):
    counts_df = profiling.value_counts(codes, codes.columns)
    top_rows = collect_sorted_rows(profiling.top_values(counts_df))
    assert top_rows == [
        ("code", "count", 1, "a", 2),
        ("code", "value", 1, "\U0001f6eb", 1),
    ]
    flagged_df = profiling.mark_modes(counts_df)
    assert flagged_df.where("NOT is_mode").count() == counts_df.count() - 1
    assert collect_sorted_rows(flagged_df.where("is_mode")) == [("code", "a", 2, True)]


def test_approx_distinct_counts_include_empty_strings_but_not_nulls(codes):
    assert collect_sorted_rows(
        profiling.approx_distinct_counts(codes, codes.columns)
    ) == [("code", 6), ("empty", 0)]


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr("string(id % 100000) AS code")
    assert profiling.approx_distinct_counts(
        df, ["code"]
    ).first().n_categories == pytest.approx(100_000, rel=0.03)


def test_preview_assigns_distinct_row_numbers_to_duplicates(codes):
    preview_df = profiling.preview(codes.select("code"), [asc_nulls_last("code")], 3)
    assert collect_sorted_rows(preview_df) == [(1, ""), (2, "a"), (3, "a")]


def test_imputer_truncates_means_only_for_integer_columns(spark):
    rows = [(1, -1, 1.0), (2, -2, 2.0), (2, -2, math.nan), (None, None, None)]
    df = create_local_dataframe(spark, rows, "up int, down int, real double")
    imputer = Imputer.fit(df, numeric=df.columns)
    assert imputer.fills == {"up": 1, "down": -1, "real": 1.5}
    assert [tuple(row) for row in imputer.transform(df, skip=["down"]).tail(2)] == [
        (2, -2, 1.5),
        (1, None, 1.5),
    ]


@pytest.mark.parametrize(("strategy", "fill"), [("mode", "a"), ("max", "\U0001f6eb")])
def test_imputer_applies_categorical_fill_values_to_new_data(
    spark, codes, strategy, fill
):
    imputer = Imputer.fit(codes, categorical=codes.columns, strategy=strategy)
    new_df = create_local_dataframe(spark, [(None, None), ("", "new")], codes.schema)
    assert_same_rows(imputer.transform(new_df).collect(), [(fill, None), ("", "new")])


def test_imputer_rejects_all_null_numeric_column_and_unknown_strategy(spark, codes):
    with pytest.raises(ValueError, match="no value"):
        Imputer.fit(create_local_dataframe(spark, [[None]], "n int"), numeric=["n"])
    with pytest.raises(ValueError, match="strategy"):
        Imputer.fit(codes, categorical=["code"], strategy="median")
