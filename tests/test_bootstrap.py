import codecs

import pytest

from cardsentry.plans.bootstrap import first_start, import_files
from cardsentry.schemas import MERCHANTS_FILE
from cardsentry.sources.tables import read_csv_table

SQUARE = '{"type":"Feature","properties":{"STUSPS":"%s","NAME":"Made up","STATEFP":"01"},"geometry":{"type":"Polygon","coordinates":%s}}'


def test_quotes_commas_line_breaks_and_outer_spaces_survive(spark, tmp_path):
    path = tmp_path / "merchants.csv"
    rows = ['mcc_full,"mcc",id,merchant_city,zip', '"a ""b"", c",5411,1," Two\r\nlines ",', '   ,x,2,"  ",90210', '"\\",1,3,"",']
    path.write_bytes(codecs.BOM_UTF8 + "\n".join(rows).encode())
    got = [tuple(r) for r in read_csv_table(spark, str(path), MERCHANTS_FILE).orderBy("id").collect()]
    assert got == [(1, " Two\r\nlines ", None, None, 5411, 'a "b", c'), (2, None, None, 90210, None, None), (3, None, None, None, 1, "\\")]


def test_missing_files(spark, tmp_path):
    files, data = f"{tmp_path}/files", f"{tmp_path}/data"
    (tmp_path / "files").mkdir()
    with pytest.raises(FileNotFoundError):
        import_files(spark, files, data)
    shapes = ",".join(SQUARE % (code, "[[[0,0],[4,0],[4,4],[0,4],[0,0]]]") for code in ("AA", ""))
    (tmp_path / "files" / "state_shapes.geojson").write_text('{"type":"FeatureCollection","features":[%s]}' % shapes)
    (tmp_path / "files" / "cardholders.csv").write_text("longitude,latitude,id,yearly_income\n2,2,7,$100\n9,9,8,\n")
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in first_start(spark, files, data).collect()}
    assert rows["cardholders", "id"] == (2, 2, 2) and rows["cardholders", "yearly_income"] == (2, 1, 1)
    assert rows["customer_states", "state_code"] == (1, 1, 1) and rows["regions", "stusps"] == (1, 1, 1)
    assert rows["merchants", "id"] == (0, 0, 0) and rows["vw_customer_marketing", "card_id"] == (2, 0, 0)
    assert spark.table("vw_agg_1d").count() == 0
    # Loaded tables stay as they are.
    (tmp_path / "files" / "cardholders.csv").write_text("id\n1\n2\n3\n")
    assert {r.row_count for r in first_start(spark, files, data).where("table_name = 'cardholders'").collect()} == {2}
