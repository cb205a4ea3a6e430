"""Tests that splitting skewed groups into blocks bounds task size without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wickline.operators.blocks import Blocks
from wickline.operators.market import exact_median


@pytest.fixture(scope="module")
def rows(splitting_spark):
    """Skewed data with some null values: key 0 has half of all rows, mostly within one dense time range."""
    return splitting_spark.range(8_000).selectExpr(
        "if(id % 2 = 0, 0, id % 101) AS key",
        "if(id < 7000, id, id * id * id) AS time",
        "nullif(pmod(xxhash64(id), 20), 0) AS value",
    )


@pytest.fixture(scope="module")
def blocks(rows):
    return Blocks.plan(rows, ["key"], "time")


def unblocked_window():
    return Window.partitionBy("key").orderBy("time")


def test_skewed_group_is_split_into_bounded_blocks(rows, blocks):
    sizes = blocks.spread(rows, 10, 3).groupBy("key", "block").count().toPandas()
    assert sizes["count"].max() < 2 * blocks.size < 1_000
    assert (sizes[sizes.key != 0].block == 0).all()


def test_uniform_groups_are_not_split(splitting_spark):
    uniform_df = splitting_spark.range(8_000).selectExpr(
        "id % 100 AS key", "id AS time"
    )
    assert Blocks.plan(uniform_df, ["key"], "time").cuts is None


@pytest.mark.parametrize(("before", "after"), [(1, 0), (600, 300)])
def test_blocked_window_matches_unblocked_window(rows, blocks, before, after):
    blocked_df = blocks.spread(rows, before, after)
    actual = blocked_df.withColumn(
        "sum", F.sum("value").over(blocks.window.rowsBetween(-before, after))
    ).where("owned")
    expected = rows.withColumns(
        {
            "n": F.row_number().over(unblocked_window()),
            "sum": F.sum("value").over(unblocked_window().rowsBetween(-before, after)),
        }
    )
    assert_same_rows(actual.select(expected.columns).toArrow(), expected.toArrow())


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_span_block_boundaries(rows, blocks, inclusive):
    sparse_col = F.expr("if(time % 1500 = 700, struct(time, value), NULL)")
    actual = blocks.running(
        blocks.assign(rows),
        {"total": F.col("value")},
        {"latest": sparse_col},
        inclusive,
    )
    window = unblocked_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected = rows.withColumns(
        {
            "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "latest": F.last(sparse_col, True).over(window),
        }
    )
    columns = ["key", "time", "total", "latest.time AS latest"]
    assert_same_rows(
        actual.selectExpr(*columns).toArrow(), expected.selectExpr(*columns).toArrow()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(splitting_spark, rows, blocks, how):
    lookup_df = splitting_spark.range(-4, 120).selectExpr(
        "id div 2 AS key", "id AS label"
    )
    assert_same_rows(
        blocks.join(rows, lookup_df, how).toArrow(),
        rows.join(lookup_df, "key", how).toArrow(),
    )


def test_median_of_skewed_group_is_exact(rows):
    expected = rows.groupBy("key").agg(F.median("value").alias("median"))
    assert_same_rows(
        exact_median(rows, ["key"], "value", "time").toArrow(), expected.toArrow()
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_repeated_joins_match_every_row_and_release_cache(request, session):
    spark = request.getfixturevalue(session)
    spark.catalog.clearCache()
    df = spark.range(600).selectExpr("id", "if(id < 400, 0, id % 5) AS key")
    with Blocks.plan(df, ["key"], "id").joins_to(df) as join:
        for factor in (2, 3):
            joined_df = join(
                spark.range(5).selectExpr("id AS key", f"id * {factor} AS value")
            ).select("id", "value")
            assert sorted(joined_df.collect()) == [
                (n, 0 if n < 400 else n % 5 * factor) for n in range(600)
            ]
    assert (
        "InMemoryRelation"
        not in joined_df.select("id")._jdf.queryExecution().withCachedData().toString()
    )
