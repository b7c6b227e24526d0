import json
import os
import random
from datetime import datetime, timedelta

import pytest
from cardsentry.plans.inputs import Inputs
from cardsentry.streaming import cases

START = datetime(2025, 1, 15)


def replay(messages):
    """The cases of all messages so far, by plain comparison: card, first and last time, payments, severe ones, amount."""
    first = {}
    for m in messages:
        first.setdefault(m["id"], m)
    found = []
    flagged = sorted((m["card_id"], m["order_time"], m["is_severe_fraud"], m["amount"]) for m in first.values() if m["is_fraud"])
    for card, at, severe, amount in flagged:
        at = datetime.fromisoformat(at)
        if found and found[-1][0] == card and at - found[-1][2] < timedelta(days=1):
            found[-1][2:] = [at, found[-1][3] + 1, found[-1][4] + severe, found[-1][5] + amount]
        else:
            found.append([card, at, at, 1, severe, amount])
    return sorted(map(tuple, found))


class FailOnce:
    """Writes batches, but stops once before the cases are stored when ``armed``."""

    def __init__(self, write):
        self.write, self.armed = write, False

    def __call__(self, df, root, batch_id):
        if self.armed and root.endswith("/cases"):
            self.armed = False
            raise OSError("stopped")
        self.write(df, root, batch_id)


def test_an_earlier_delivery_that_arrives_later_corrects_the_cases(spark, tmp_path):
    write, root = cases.case_writer(str(tmp_path)), str(tmp_path)
    schema = "id long, card_id long, order_time timestamp, amount decimal(10,2), is_fraud boolean, is_severe_fraud boolean, deliveries long"
    write(spark.createDataFrame([(1, 10, START, None, True, True, 1), (2, 20, START, None, True, False, 1), (3, 20, None, None, True, False, 1)], schema), 0)
    assert {(r.card_id, r.payments, r.severe, int(r.amount)) for r in cases.current_cases(spark, root).collect()} == {(10, 1, 1, 0), (20, 1, 0, 0)}
    write(spark.createDataFrame([(1, 20, START + timedelta(hours=23), None, True, True, 2)], schema), 1)
    assert [(r.card_id, r.payments, r.severe) for r in cases.current_cases(spark, root).collect()] == [(20, 2, 1)]
    write(spark.createDataFrame([(1, 20, START, None, False, False, 3), (2, 20, START, None, False, False, 2)], schema), 2)
    assert cases.current_cases(spark, root).count() == 0
