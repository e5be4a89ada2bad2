"""Nearest regions against all distances. All ranks are made up."""

import random

import pytest

from homestat.plans import peers


@pytest.mark.parametrize("part_regions", [1000, 20])
def test_nearest_regions_in_parts(spark, monkeypatch, part_regions):
    monkeypatch.setattr(peers, "PART_REGIONS", part_regions)
    r = random.Random(2)
    # Few different ranks, so that many distances are equal.
    ranks = {f"{'é' if i % 4 else 'z'}{i}": [float(r.randrange(4)) for _ in range(5)] for i in range(70)}
    found = peers.nearest_regions(spark.createDataFrame([*ranks.items()], "region string, ranks array<double>")).collect()
    expected = set()
    for a, x in ranks.items():
        others = sorted((sum((p - q) ** 2 for p, q in zip(x, y)), b) for b, y in ranks.items() if b != a)[:10]
        expected |= {(a, i + 1, b, d) for i, (d, b) in enumerate(others)}
    assert {tuple(f) for f in found} == expected


@pytest.mark.parametrize("regions", [0, 1, 3])
def test_few_regions(spark, regions):
    rows = spark.createDataFrame([(str(i), [float(i)] * 5) for i in range(regions)], "region string, ranks array<double>")
    assert peers.nearest_regions(rows).count() == regions * max(regions - 1, 0)
