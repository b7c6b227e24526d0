from cardsentry.operators.profile import numeric_columns, preview, stamp_processing_time
from cardsentry.sources.tables import read_csv_table


def test_numeric_columns_and_preview(spark):
    df = spark.createDataFrame([(3, "a", 1.5, 0), (1, "b", 2.5, 1), (2, "c", None, 0)],
                               "id long, name string, x double, is_fraud int")
    assert numeric_columns(df).columns == ["id", "is_fraud", "x"]
    assert [r.id for r in preview(df, 2).collect()] == [1, 2]


def test_processing_time_stamp_keeps_event_time(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "order_time string")
    out = stamp_processing_time(df, zone="Asia/Seoul").collect()[0]
    assert out.event_order_time == "2024-01-01 00:00:00" and out.order_time is not None


def test_csv_reads_by_header_name_with_bom(spark, tmp_path):
    from cardsentry.schemas import MERCHANTS_FILE
    path = tmp_path / "merchants.csv"
    # Made-up merchant rows; columns deliberately out of order, with a byte-order mark.
    path.write_text("﻿mcc,id,merchant_city,zip\n5411,7,Testville,12345\nnot-a-number,8,Elsewhere,\n",
                    encoding="utf-8")
    rows = read_csv_table(spark, str(path), MERCHANTS_FILE).orderBy("id").collect()
    assert [(r.id, r.mcc, r.zip, r.merchant_state) for r in rows] == [(7, 5411, 12345, None), (8, None, None, None)]
