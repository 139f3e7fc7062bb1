"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from quadflow.functions import sketches
from quadflow.plans import log, records
from tests.builders import rows
from tests.comparison import fetch_rows


@pytest.fixture(params=["awkward", "full_sample"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_resources(spark, tables):
    exact = fetch_rows(
        tables,
        """SELECT days.*, count(DISTINCT resource_key) FILTER (ts::DATE = day), count(DISTINCT resource_key)
           FROM (
               SELECT partition_name, ts::DATE AS day, count(*) AS records
               FROM change_records JOIN routes USING (resource_key) GROUP BY ALL
           ) AS days
           JOIN routes USING (partition_name) JOIN change_records USING (resource_key)
           WHERE ts::DATE BETWEEN day - 6 AND day GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(records.approx_active_resources(spark, tables))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_delay_quantiles(spark, tables):
    exact = fetch_rows(
        tables,
        """SELECT topic, arrived_at::DATE, list_sort(list(epoch_us(arrived_at) - epoch_us(ts)))
           FROM change_records GROUP BY ALL ORDER BY ALL""",
    )
    for actual, (topic, day, delays) in zip(
        rows(records.approx_delay_quantiles(spark, tables)), exact, strict=True
    ):
        count = len(delays)
        rank_tolerance = 0.002 * len(delays) + 1
        assert (*actual[:4], actual[7]) == (topic, day, count, delays[0], delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[4:7]):
            assert estimate in delays
            assert (
                bisect_left(delays, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(delays, estimate) + rank_tolerance
            )


def test_log_cardinalities(spark, tables):
    exact = fetch_rows(
        tables,
        """SELECT coalesce(g, 'all'), count(DISTINCT resource_key), count(DISTINCT s), count(DISTINCT o),
                  count(DISTINCT (resource_key, s, p, o, g)), min(commit_ts), max(commit_ts)
           FROM change_log GROUP BY ROLLUP (g) ORDER BY ALL""",
    )
    actual = rows(log.approx_log_cardinalities(spark, tables))
    assert [(row[0], *row[5:]) for row in actual] == [
        (row[0], *row[5:]) for row in exact
    ]
    assert [row[1:5] for row in actual] == [
        pytest.approx(row[1:5], rel=0.03, abs=2) for row in exact
    ]


def test_estimate_is_independent_of_order_and_duplicates(spark):
    unique_df = spark.range(50_000, numPartitions=1)
    duplicated_df = spark.range(150_000).selectExpr("id * 7 % 50000 AS id")
    estimate = sketches.estimate_distinct_count(F.hll_sketch_agg("id"))
    assert rows(unique_df.agg(estimate)) == rows(duplicated_df.agg(estimate))
