"""Check route graph searches against brute-force reference implementations."""

from heapq import heappop, heappush
from itertools import permutations
from pathlib import Path
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from fareloom.operators import itineraries
from tests.builders import fare, values


def dijkstra(leg_costs, hub):
    shortest_paths, queue = {}, [(0, 0, hub)]
    while queue:
        cents, n_legs, airport = heappop(queue)
        if airport not in shortest_paths:
            shortest_paths[airport] = (hub, airport, cents / 100, n_legs)
            for (origin, destination), cost in leg_costs.items():
                if origin == airport:
                    heappush(queue, (cents + cost, n_legs + 1, destination))
    return [row for airport, row in shortest_paths.items() if airport != hub]


@pytest.mark.usefixtures("either_size")
def test_cheapest_connections_match_dijkstra(spark, frames):
    rng = Random(5)
    offers = {
        (rng.choice("ABCDEFGH"), rng.choice("ABCDEFGH")): rng.choices([10, 20, 30], k=4)
        for _ in range(22)
    }
    # Add a five-leg path cheaper than the direct leg, a cost tie, and a disconnected component.
    offers |= {leg: [1] for leg in zip("AJKLM", "JKLMN")} | {("A", "N"): [6]}
    offers |= {("A", "P"): [10], ("P", "Q"): [70], ("A", "Q"): [80], ("X", "Y"): [5]}
    rows = [
        fare(cents / 100, "-".join(leg))
        for leg, prices in offers.items()
        for cents in prices
    ]
    rows += [fare(0, "A-X"), fare(None, "A-X"), fare(1, "A-X", ahead=7)]
    hubs_df = spark.createDataFrame([("A",), ("A",), ("C",), ("Z",)], "hub string")

    leg_costs = {leg: median_low(prices) for leg, prices in offers.items()}
    expected = sorted(dijkstra(leg_costs, "A") + dijkstra(leg_costs, "C"))
    assert (
        values(itineraries.cheapest_connections(frames("fares", rows), hubs_df))
        == expected
    )


def test_find_stopovers_enumerates_all_triangles(spark):
    rng = Random(6)
    pairs = permutations("ABCDEFGHIJ", 2)
    routes = {pair for pair in pairs if "A" in pair or rng.random() < 0.3}
    expected = sorted(
        (origin, destination, via)
        for origin, destination, via in permutations("ABCDEFGHIJ", 3)
        if {(origin, destination), (origin, via), (via, destination)} <= routes
    )
    edges_df = spark.createDataFrame(
        sorted(routes), "origin string, destination string"
    )
    assert values(itineraries.find_stopovers(edges_df)) == expected


def test_find_stopovers_avoids_self_join_explosion_on_high_degree_hub(spark):
    spokes_df = spark.range(100_000).selectExpr(
        "'HUB' AS origin", "string(id) AS destination"
    )
    direct_df = spark.createDataFrame([("1", "2")], spokes_df.schema)
    edges_df = spokes_df.union(spokes_df.select("destination", "origin")).union(
        direct_df
    )
    expected = [("1", "2", "HUB"), ("1", "HUB", "2"), ("HUB", "2", "1")]
    assert values(itineraries.find_stopovers(edges_df)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_cheapest_connections_cleans_up_intermediate_checkpoints(spark, frames):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    fares_df = frames("fares", [fare(1, "A-B"), fare(1, "B-C")])
    itineraries.cheapest_connections(
        fares_df, spark.createDataFrame([("A",)], "hub string")
    )
    (new_dir,) = set(checkpoint_dir.iterdir()) - existing_dirs
    assert len(list(new_dir.iterdir())) == 1


def test_stopovers_between_two_hubs_avoid_partition_skew(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spokes_df = spark.range(2000).selectExpr("string(id) AS via")
    legs_df = spokes_df.selectExpr("'EAST' AS origin", "via AS destination")
    legs_df = legs_df.union(spokes_df.selectExpr("via", "'WEST'")).withColumn(
        "date", lit(0)
    )
    min_fares_df = legs_df.union(spark.range(50).selectExpr("'EAST'", "'WEST'", "id"))
    by_partition = itineraries.with_stopovers(min_fares_df).groupBy(
        spark_partition_id()
    )
    row_counts = values(by_partition.count(), "count")
    assert sum(row_counts) == 100_000 and max(row_counts) < 20_000
