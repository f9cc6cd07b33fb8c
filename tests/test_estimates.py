"""Check sketch-based estimates and sampling against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from fareloom.jobs.maintain import publish_coverage_sketches
from fareloom.operators import estimates
from tests.builders import entry, fare, values


@pytest.fixture
def many(frames):
    """Return (fares, routes): 40,000 fares in one region over two months.

    Three more fares, with null or zero prices, are on a route that has no region.
    """
    rng = np.random.default_rng(3)
    prices = rng.lognormal(5, 1, 40_000).round(2)
    carriers = rng.integers(0, 30_000, 40_000)
    rows = [
        fare(price, on=40 * (n % 2), ahead=47 - 40 * (n % 2), airline=f"Air {carrier}")
        for n, (price, carrier) in enumerate(zip(prices, carriers))
    ]
    edge_cases = [(None, None), (0.0, ""), (0.0, None)]
    rows += [fare(price, "HUB-ODD", airline=airline) for price, airline in edge_cases]
    return frames("fares", rows).repartition(7), frames("routes", [entry("HUB-AAA")])


def test_approx_quantiles_are_within_rank_error_tolerance(many):
    fares_pdf = many[0].toPandas()
    quantile_rows = estimates.approx_fare_quantiles(*many).collect()
    assert len(quantile_rows) == 3
    for row in quantile_rows:
        in_region = fares_pdf.destination == ("AAA" if row.region == "North" else "ODD")
        group = fares_pdf[in_region & (fares_pdf.days_ahead == row.days_ahead)]
        prices = np.sort(group.price_total.dropna())
        assert row.n_prices == len(prices)
        for percentile in (10, 50, 90, 99):
            ranks = np.flatnonzero(prices == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(prices)).min()
                <= 0.002 * len(prices) + 1
            )


def test_coverage_deduplicates_departures_across_months(many, tmp_path):
    airlines = many[0].toPandas().groupby("days_ahead").airline.agg(set)

    def approx_count(names):
        return pytest.approx(len(names), rel=0.03)

    assert values(publish_coverage_sketches(*many, str(tmp_path))) == [
        ("North", "2024-01", 20_000, approx_count(airlines[47])),
        ("North", "2024-02", 20_000, approx_count(airlines[7])),
        ("North", "all", 40_000, approx_count(airlines[47] | airlines[7])),
        ("Unknown", "2024-01", 3, 2),
        ("Unknown", "all", 3, 2),
    ]


def test_stratified_sample_is_unbiased_deterministic_and_weighted(frames):
    rows = [fare(None, f"HUB-{n % 60}") for n in range(6000)] + [fare(5, "HUB-FEW")] * 3
    fares_df = frames("fares", rows)
    sample_pdf = estimates.sample_fares(fares_df).toPandas()
    assert sorted(sample_pdf.groupby("destination").id.nunique()) == [3] + [25] * 60
    assert sample_pdf.weight.sum() == pytest.approx(len(rows))
    assert sample_pdf.id.mean() / len(rows) == pytest.approx(0.5, abs=0.03)

    reordered_df = fares_df.repartition(5).sortWithinPartitions(desc("id"))
    assert values(estimates.sample_fares(reordered_df), "id") == sorted(sample_pdf.id)
    assert values(estimates.sample_fares(fares_df, seed=1), "id") != sorted(
        sample_pdf.id
    )
