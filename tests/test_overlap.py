"""Shares of grid cells in polygons. All shapes are made up."""

import math
import random

import pytest

from ebbflow.operators.overlap import cell_overlaps


def overlaps(spark, cells, polygons):
    """{(cell, polygon): (share, main)} for polygons given as lists of rings without the closing point."""
    rows = [(i, [[*map(tuple, ring), tuple(ring[0])] for ring in rings]) for i, rings in polygons.items()]
    table = spark.createDataFrame(rows, "geoid bigint, rings array<array<struct<lon double, lat double>>>")
    found = cell_overlaps(spark.createDataFrame([(c,) for c in cells], "cell_id string"), table, "geoid").collect()
    assert len({(r.cell_id, r.geoid) for r in found}) == len(found)
    return {(r.cell_id, r.geoid): (round(r.share, 9), r.main) for r in found}


def square(x, y, half):
    return [(x - half, y - half), (x + half, y - half), (x + half, y + half), (x - half, y + half)]


def test_half_covered_holes_and_other_ids(spark):
    west = [(-180.0, -90.0), (-95.0, -90.0), (-95.0, 90.0), (-180.0, 90.0)]
    holed = [square(10, 10, 0.005), square(10, 10, 0.0025)[::-1]]
    got = overlaps(spark, ["-95.0,30.0", "-95.0,30.0", "10,10", "10.01,10", "x,1", "1,2,3", "5", None, "50.0,50.0"], {7: [west], 8: holed, 9: [square(-95, 30, 0.005)]})
    assert got == {("-95.0,30.0", 7): (0.5, False), ("-95.0,30.0", 9): (1.0, True), ("10,10", 8): (0.75, True)}  # 10.01 only touches


def test_equal_shares_go_to_the_smallest_id(spark):
    left, right = ([(x, 0.0), (x + 0.01, 0.0), (x + 0.01, 0.01), (x, 0.01)] for x in (0.99, 1.0))
    assert overlaps(spark, ["1.0,0.005"], {5: [right], 6: [left]}) == {("1.0,0.005", 5): (0.5, True), ("1.0,0.005", 6): (0.5, False)}


@pytest.mark.parametrize("turn", [0, 3])
def test_shares_of_a_star_equal_a_fine_grid(spark, turn):
    rng = random.Random(5)
    star = [(0.5 + r * math.cos(a), 0.5 + r * math.sin(a)) for a, r in ((k * math.pi / 6, rng.uniform(0.003, 0.02)) for k in range(12))]
    ring = star[turn:] + star[:turn]
    got = overlaps(spark, [f"{0.48 + i / 100:.2f},{0.48 + j / 100:.2f}" for i in range(5) for j in range(5)], {1: [ring if turn else ring[::-1]]})
    area = abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(star, star[1:] + star[:1]))) / 2
    assert sum(s for s, _ in got.values()) * 1e-4 == pytest.approx(area, rel=1e-5)

    def inside(x, y):
        return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in zip(star, star[1:] + star[:1])) % 2

    n = 60
    share = sum(inside(0.495 + (i + 0.5) / n / 100, 0.495 + (j + 0.5) / n / 100) for i in range(n) for j in range(n)) / n ** 2
    assert got["0.50,0.50", 1][0] == pytest.approx(share, abs=0.01)
