import json
import os
import random
import shutil

import pytest

from cardsentry.functions import is_json_object
from cardsentry.operators import velocity
from cardsentry.plans.inputs import Inputs
from cardsentry.schemas import TOPIC_FILE


def write_in_arrival_order(spark, rows, path):
    """One file for each message, with rising modification times."""
    for i, row in enumerate(rows):
        spark.createDataFrame([row], TOPIC_FILE).coalesce(1).write.mode("append").parquet(path)
        for name in os.listdir(path):
            if os.path.getmtime(f"{path}/{name}") > 2e9 - 1e9:  # written just now
                os.utime(f"{path}/{name}", (1e9 - 100 + i, 1e9 - 100 + i))


def one_by_one(spark, folder, name):
    return spark.readStream.schema(TOPIC_FILE).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}.parquet")


def message(pid, order_time="2025-01-15 10:10:00.000", amount=5.0, **more):
    """A made-up scored or raw payment message."""
    return json.dumps({"id": pid, "order_id": pid, "order_time": order_time, "client_id": 1, "card_id": 1, "merchant_id": 7,
                       "amount": amount, "use_chip": "Chip Transaction", "error": "-", "is_valid": 1, "is_fraud": 0,
                       "is_severe_fraud": 0} | more)


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1}', True), (' \n{"a": {"b": "}"}} \t', True), ("{}", True), ("[{}]", False), ('"{}"', False), ("null", False), ("", False),
    ("{", False), ('{"a": }', False), ('{"a": 1} x', False), ("x {}", False), (None, False)])
def test_json_objects_are_told_from_other_texts(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()
    assert row[0] is expected
