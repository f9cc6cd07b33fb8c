"""Tests that the skew helpers match plain joins and windows and spread a hot key across tasks."""

import time
from threading import Barrier

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from fareloom.scale import lookup, ordered
from fareloom.scale.parallel import run_concurrently
from tests.builders import values

N_ROWS = 900


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has half the rows and other keys have a few each."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101)
    value = when(col("id") % 5 == 0, F.hash("id"))
    return spark.range(N_ROWS).select(
        xxhash64("id").alias("id"), key.alias("key"), value.alias("value")
    )


def max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    return max(
        values(df.groupBy(spark_partition_id()).agg(count("out").alias("n")), "n")
    )


@pytest.fixture
def sixteen_tasks(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, rows, how):
    lookup_rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    expected = rows.join(lookup_df, "key", how)
    assert values(lookup.join_lookup(rows, lookup_df, ["key"], how)) == values(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("max_cuts", [2, 1000])
def test_block_windows_match_plain_windows(rows, keys, max_cuts, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    window = Window.partitionBy(*keys).orderBy("id")
    cases = [
        (ordered.with_row_number(rows, "out", keys, "id"), row_number().over(window)),
        (
            ordered.with_running_max(rows, "out", col("value"), keys, "id"),
            F.max("value").over(window),
        ),
        (
            ordered.with_trailing_aggregates(
                rows, {"out": F.sum("value")}, keys, "id", 20
            ),
            F.sum("value").over(window.rowsBetween(-20, -1)),
        ),
    ]
    for result, expected_col in cases:
        assert values(result) == values(rows.withColumn("out", expected_col))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("keys", [["key"], []])
def test_cumulative_sums_match_plain_windows(rows, keys):
    rows = rows.withColumn("n", pmod("id", lit(7)))
    window = Window.partitionBy(*keys)
    expected = rows.select(
        "*", F.sum("n").over(window.orderBy("id")), F.sum("n").over(window)
    )
    assert values(ordered.with_cumulative_sum(rows, "n", keys, "id")) == values(
        expected
    )


@pytest.mark.usefixtures("as_if_large", "sixteen_tasks")
def test_hot_key_is_spread_across_partitions(spark, rows):
    lookup_df = spark.range(101).select(
        col("id").alias("key"), F.hex("id").alias("out")
    )
    ones_df = rows.withColumn("n", lit(1))
    assert max_partition_rows(rows.join(lookup_df, "key")) >= N_ROWS / 2
    for result in (
        lookup.join_lookup(rows, lookup_df, ["key"]),
        ordered.with_row_number(rows, "out", ["key"], "id"),
        ordered.with_cumulative_sum(ones_df, "n", ["key"], "id").withColumnRenamed(
            "so_far", "out"
        ),
        ordered.with_trailing_aggregates(rows, {"out": F.max("id")}, ["key"], "id", 3),
    ):
        assert max_partition_rows(result) < N_ROWS / 4


def test_concurrent_actions_inherit_job_group_and_finish_before_error_is_raised(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    job_groups = []

    def failing_action():
        barrier.wait()
        raise OSError("no space left")

    def slow_action():
        barrier.wait()
        time.sleep(0.2)
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(OSError, match="no space left"):
            run_concurrently(spark, [failing_action, slow_action])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
