import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from settlebook.operators.dedupe import (
    first_deliveries,
    keep_first_per_key,
    split_duplicate_candidates,
)
from settlebook.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, lookup
from settlebook.operators.medians import Median, exact_medians
from settlebook.operators.ranking import (
    get_top_n,
    with_descending_rank,
    with_global_row_number,
)
from tests.compare import assert_same_rows
from tests.sessions import LARGE_DATA_SETTINGS, get_executed_plan, with_settings


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_duplicates_are_dropped_before_shuffle(spark):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "-id AS seq"
    )
    deduplicated_df = keep_first_per_key(df, ["key"], "seq")

    pre_shuffle_plan = get_executed_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
    assert deduplicated_df.count() == 2001
    assert deduplicated_df.where("key = -1").first().seq == -2997


@pytest.mark.parametrize("repeats", [0, 300, 20_000])
def test_first_deliveries_are_exact_regardless_of_duplicate_filter_saturation(
    spark, repeats
):
    id_expr = "IF(id % 30000 < 2, NULL, concat('T', id % 30000)) AS transaction_id"
    df = spark.range(0, 30_000 + repeats, numPartitions=4).selectExpr(
        id_expr, "-id AS ingest_seq", "id AS _bits"
    )
    expected = keep_first_per_key(df, ["transaction_id"], "ingest_seq").collect()
    with with_settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(first_deliveries(df).collect(), expected)
    assert (
        split_duplicate_candidates(df, ["transaction_id"])[0].count() <= 2 * repeats + 5
    )


_rng = random.Random(5)
CENTS = {
    "one value": [7],
    "two values an odd distance apart": [3000, 3001],
    "middle values far apart": [-(10**17), -5, 10**12, 10**17],
    "a third of the rows equal": [10**9] * 400
    + [_rng.randrange(2 * 10**9) for _ in range(800)],
    "all negative": [-_rng.randrange(1, 10**10) for _ in range(1001)],
    "crowded at a huge size": [10**35 + _rng.randrange(1000) for _ in range(999)]
    + [10**35 + 10**30],
    "nested crowds": [
        10**17 + 10**power + offset for power in range(14) for offset in range(9)
    ],
    "log-normal": [int(_rng.lognormvariate(16, 1)) for _ in range(20000)],
}


@pytest.mark.parametrize("case", CENTS)
def test_medians_are_exact(spark, case):
    values = [Decimal(f"{cents}e-2") for cents in CENTS[case]]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None, None]], "v decimal(38,2)"
    )
    median = exact_medians(df, ["v"])["v"]
    assert Fraction(median.value) == statistics.median(map(Fraction, values))
    assert (median.present, median.missing) == (len(values), 2)


def test_all_null_or_empty_column_has_no_median(spark):
    df = spark.createDataFrame(
        [(None, Decimal("1.5"))], "a decimal(18,2), b decimal(6,1)"
    )
    assert exact_medians(df, ["a", "b"]) == {
        "a": Median(None, 0, 1),
        "b": Median(Decimal("1.5"), 1, 0),
    }
    assert exact_medians(df.limit(0), ["a"]) == {"a": Median()}


def test_descending_rank_counts_rows_with_higher_values(spark):
    rng = random.Random(3)
    values = [
        rng.choice(
            [None, 0, 1000, rng.randrange(-50, 50), rng.randrange(-(10**15), 10**15)]
        )
        for _ in range(600)
    ]
    rows = [
        (i, None if cents is None else Decimal(cents).scaleb(-2))
        for i, cents in enumerate(values)
    ]
    with with_settings(spark, LARGE_DATA_SETTINGS):
        ranked = with_descending_rank(
            spark.createDataFrame(rows, "id int, v decimal(38,2)"), "v", "rank"
        ).collect()

    non_null = [value for _, value in rows if value is not None]
    assert_same_rows(
        ranked,
        [
            (i, v, 1 + sum(v is None or other > v for other in non_null))
            for i, v in rows
        ],
    )


def test_global_row_number_is_contiguous_and_balances_partitions_under_skew(spark):
    df = spark.range(0, 9000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 50, id % 101) AS day", "id"
    )
    with with_settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = with_global_row_number(df, ["day", "id"], "position")
        assert largest_partition_share(numbered_df) < 0.25
    assert [row.position for row in sorted(numbered_df.collect())] == list(
        range(1, 9001)
    )


def test_top_n_overall_and_per_group(spark):
    df = spark.range(10).selectExpr("id % 2 AS parity", "id")
    assert_same_rows(get_top_n(df, 2, [desc("id")]).collect(), [(1, 1, 9), (2, 0, 8)])
    assert_same_rows(
        get_top_n(df, 1, ["id"], within="parity").collect(), [(1, 0, 0), (1, 1, 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    fact_df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 90 END AS key"
    )
    dimension_df = spark.range(60).selectExpr("id AS key", "id * 2 AS attribute")
    with with_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup(fact_df, dimension_df, "key", how)
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert_same_rows(
            joined_df.collect(), fact_df.join(dimension_df, "key", how).collect()
        )


def test_salted_lookup_distributes_identical_hot_key_rows_across_partitions(spark):
    fact_df = spark.range(0, 60000, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    dimension_df = spark.range(60000).selectExpr("id AS key")
    with with_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "64"}
    ):
        assert largest_partition_share(fact_df.join(dimension_df, "key")) > 0.5
        assert largest_partition_share(lookup(fact_df, dimension_df, "key")) < 0.1


def test_broadcast_size_estimate_includes_string_columns(spark):
    df = spark.range(10).select(repeat(lit("x"), 1000).alias("note"))
    with with_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.limit(5))


@pytest.mark.parametrize(
    "value",
    ["binary(repeat('x', 1000))", "sequence(1L, 125L)", "struct(repeat('x', 1000))"],
)
def test_broadcast_size_estimate_includes_binary_and_nested_columns(spark, value):
    df = spark.range(10).selectExpr(f"{value} AS content")
    with with_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.limit(1))
