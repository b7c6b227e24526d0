import pytest

from cardsentry.operators.geo import assign_regions
from cardsentry.plans import geography
from tests.conftest import assert_same, duck, spark_pdf

CASES = [
    (geography.region_coverage, geography.REGION_COVERAGE_SQL),
    (geography.customer_marketing_view, geography.CUSTOMER_MARKETING_VIEW_SQL),
    (geography.customer_state_fraud_rates, geography.CUSTOMER_STATE_FRAUD_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck(data_dir, sql))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_region_map_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = geography.map_customers_to_states(spark, data_dir)
    assert got.columns == ["client_id", "state_code", "state_name", "updated_at"]
    assert got.filter("updated_at is null").count() == 0
    assert_same(spark_pdf(got.drop("updated_at")), duck(data_dir, geography.MAP_CUSTOMERS_TO_STATES_SQL))


def test_hole_and_boundary_points(spark):
    square = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
              [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    regions = spark.createDataFrame([("SQ", "Square", [square])],
                                    "stusps string, name string, polygons array<array<array<array<double>>>>")
    points = spark.createDataFrame([(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, 5.0, 1.0),
                                    (5, 2.0, 1.5), (6, None, 1.0), (7, 4.0, 4.0)],
                                   "id long, longitude double, latitude double")
    got = [(r.id, r.state_code) for r in assign_regions(points, regions).collect()]
    assert got == [(1, "SQ")]


def test_overlap_lowest_code_wins(spark):
    box = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]
    regions = spark.createDataFrame([("ZZ", "Z", [box]), ("AA", "A", [box])],
                                    "stusps string, name string, polygons array<array<array<array<double>>>>")
    points = spark.createDataFrame([(1, 1.0, 1.0)], "id long, longitude double, latitude double")
    assert [(r.state_code, r.state_name) for r in assign_regions(points, regions).collect()] == [("AA", "A")]


def test_missing_view_input_is_named(spark):
    with pytest.raises(ValueError, match="t2"):
        geography.register_views(spark, {"t1": spark.range(1), "t2": None})


def test_region_shapes_round_trip(spark, sf01):
    import json

    from cardsentry.plans import loading
    got = {r.stusps: r for r in loading.load_state_shapes(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/state_shapes.parquet").orderBy("feature_no").collect()
    expected = {}
    for r in raw:
        props, geom = r.properties, r.geometry
        if not props or not props.STUSPS or not props.NAME or geom is None or geom.coordinates is None:
            continue
        coords = json.loads(geom.coordinates)
        expected[props.STUSPS] = (props.NAME, geom.type, [coords] if geom.type == "Polygon" else coords)
    assert set(got) == set(expected)
    for code, (name, gtype, polys) in expected.items():
        assert (got[code].name, got[code].geometry_type) == (name, gtype)
        assert [[[list(p) for p in ring] for ring in poly] for poly in got[code].polygons] == polys


def test_empty_rings_are_skipped(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    regions = spark.createDataFrame([("AA", "Made up", [[square, []], [[]], []])], "stusps string, name string, polygons array<array<array<array<double>>>>")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 9.0, 9.0)], "id long, longitude double, latitude double")
    assert [r.id for r in assign_regions(points, regions).collect()] == [1]
