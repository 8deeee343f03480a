from collections import Counter

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from settlebook.llm.sharding import assign_shards, compute_shard_id, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.sessions import LARGE_DATA_SETTINGS, get_executed_plan, with_settings


def get_shard_reassignments(spark, before, after):
    pairs = (
        spark.range(20_000)
        .select(compute_shard_id(col("id"), before), compute_shard_id(col("id"), after))
        .collect()
    )
    return [(old, new) for old, new in pairs if old != new]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    reassignments = get_shard_reassignments(spark, 24, 25)
    assert {new for _, new in reassignments} == {24}
    assert len(reassignments) == pytest.approx(20_000 / 25, rel=0.15)


def test_removing_shard_reassigns_only_its_rows(spark):
    assert {
        old for old, _ in get_shard_reassignments(spark, 4, {0: 1, 1: 1, 3: 1})
    } == {2}


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(compute_shard_id(col("id"), {0: 1, 1: 2, 7: 5}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 5_000, 1: 10_000, 7: 25_000}, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    assignments = sorted(
        assign_shards(df, 5).select("shard", "slot", "doc_id").collect()
    )
    sizes = Counter(row.shard for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]
    with with_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        assert (
            sorted(
                assign_shards(df.repartition(7), 5)
                .select("shard", "slot", "doc_id")
                .collect()
            )
            == assignments
        )


def test_edge_case_rows_get_unique_slots_without_python_udfs(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (3, "One"), (None, "a"), (None, None)])
    )
    sharded_df = assign_shards(docs, 2)
    rows = sharded_df.collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_TEXTS) + 3
    assert len({row.shard for row in rows if row.doc_id == 3}) == 1
    assert_other_columns_preserved(rows[0], "shard", "slot")
    assert "EvalPython" not in get_executed_plan(sharded_df)
    assert assign_shards(docs.limit(0), 2).count() == 0


def test_skewed_key_maps_to_one_shard_across_multiple_partitions(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "'hot' AS source")
    with with_settings(spark, LARGE_DATA_SETTINGS):
        assignments = (
            assign_shards(df, 5, key="source")
            .select("shard", "slot", spark_partition_id())
            .collect()
        )
    assert len({shard for shard, _, _ in assignments}) == 1
    assert (
        max(Counter(partition_id for _, _, partition_id in assignments).values()) < 1500
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3),
        str(tmp_path / "shards"),
        rows_per_file=50,
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    slots_by_file = [
        row[1]
        for row in output_df.groupBy("_metadata.file_path")
        .agg(collect_list("slot"))
        .collect()
    ]
    assert sum(map(len, slots_by_file)) == 500
    assert all(
        slots[0] % 50 == 0 and slots == list(range(slots[0], slots[-1] + 1))
        for slots in slots_by_file
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("inf")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        compute_shard_id(col("id"), shards)
