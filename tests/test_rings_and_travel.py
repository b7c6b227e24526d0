import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.geo import neighbouring_regions
from cardsentry.operators.graph import connected_groups
from cardsentry.operators.travel import quick_moves
from cardsentry.plans import reports
from cardsentry.plans.inputs import Inputs
from tests.conftest import assert_same, duck, spark_pdf


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sharing_rings_equal_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(reports.card_sharing_rings(spark, data_dir)), duck(data_dir, reports.CARD_SHARING_RINGS_SQL))


def test_groups_of_long_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    names = draw.sample(range(10 ** 6), 900)
    links = [(names[i], names[i + 1]) for i in range(299)] + [(i, i + 1) for i in range(2 * 10 ** 6, 2 * 10 ** 6 + 200)]
    links += [(names[300], names[i]) for i in range(301, 400)] + [tuple(draw.sample(names[400:], 2)) for _ in range(230)] + [(7, 7)]
    group = {}
    for a, b in links:
        if a != b:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    got = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: min(members) for node, members in group.items()}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def box(x1, y1, x2, y2):
    return [[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]


def test_neighbours_share_an_edge_a_corner_or_an_area(spark):
    shapes = {
        "A": [[box(0.0, 0.0, 4.0, 4.0), box(1.0, 1.0, 3.0, 3.0)]],  # with a hole
        "B": [[box(4.0, 1.0, 6.0, 2.0)]],                            # shares part of A's right edge
        "C": [[box(6.0, 2.0, 7.0, 3.0)]],                            # touches a corner of B
        "D": [[box(1.5, 1.5, 2.5, 2.5)]],                            # inside A's hole, away from its edge
        "E": [[box(0.2, 0.2, 0.4, 0.4)], [box(20.0, 20.0, 21.0, 21.0)]],  # one part inside A's area
        "F": [[[[1.0, 2.0], [1.2, 1.9], [1.2, 2.1]]]],               # inside the hole, a corner on its edge
        "G": [[[[4.3, 0.0], [5.3, 0.1], [4.6, 0.7]]], []],            # close to A and B, touching neither
        "H": [[[[4.0, 4.0], [7.1, 4.3], [5.0, 9.0]]]],
        "I": [[[[5.55, 4.15], [6.0, 3.5], [5.5, 3.5]]]],             # its corner lies on a slanting edge of H
        "J": [],
    }
    expected = {"AB", "BC", "AE", "AF", "AH", "HI"}
    for turn in (lambda ring: ring, lambda ring: ring[::-1], lambda ring: ring[2:] + ring[:2]):
        rows = [(code, [[turn(ring) for ring in polygon] for polygon in polygons]) for code, polygons in shapes.items()]
        table = spark.createDataFrame(rows, "stusps string, polygons array<array<array<array<double>>>>")
        got = [r.region + r.neighbour for r in neighbouring_regions(table).collect()]
        assert sorted(got) == sorted(expected | {p[::-1] for p in expected})


def test_quick_moves_equal_a_replay(spark):
    draw = random.Random(9)
    start = datetime(2024, 2, 27, 22)
    rows = [(i, draw.randrange(4), start + timedelta(minutes=draw.randrange(0, 4000, 10), seconds=draw.choice([0, 0, 59])), draw.choice("XYZ"))
            for i in range(400)]
    expected = set()
    for card in range(4):
        own = sorted((r for r in rows if r[1] == card), key=lambda r: (r[2], r[0]))
        expected |= {(b[0], card, b[2], b[3], a[0], a[3], int((b[2] - a[2]).total_seconds())) for a, b in zip(own, own[1:])
                     if b[2] - a[2] < timedelta(hours=1) and a[3] != b[3]}
    got = quick_moves(spark.createDataFrame(rows, "id long, card_id long, payment_time timestamp, region string")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def test_impossible_travel_leaves_out_neighbours_and_online_payments(spark, sf01):
    src = Inputs(spark, sf01)
    near = {tuple(r) for r in neighbouring_regions(src.regions).collect()}
    codes = {r.stusps for r in src.regions.select("stusps").collect()}
    in_person = src.payments.where("payment_time is not null and use_chip in ('Swipe Transaction', 'Chip Transaction')").where(
        F.col("merchant_state").isin(*codes)).select("id", "card_id", "payment_time", "merchant_state").collect()
    last, expected = {}, set()
    for r in sorted(in_person, key=lambda r: (r.payment_time, r.id)):
        p = last.get(r.card_id)
        if p and r.payment_time - p.payment_time < timedelta(hours=1) and r.merchant_state != p.merchant_state and (
                r.merchant_state, p.merchant_state) not in near:
            expected.add((r.id, p.id))
        last[r.card_id] = r
    got = reports.impossible_travel(spark, sf01).collect()
    assert {(r.id, r.previous_id) for r in got} == expected and len(got) == len(expected) > 0
