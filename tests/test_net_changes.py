"""Net changes of loads, with few changes a customer and with too many for one window."""

import datetime as dt

import pytest

from ebbflow.model import PAYLOAD_COLUMNS, TEXT_COLUMNS
from ebbflow.operators.net_changes import net_changes

T = [dt.datetime(2022, 1, d) for d in range(1, 8)]
SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS) + ", created timestamp, modified timestamp"


def record(key, modified, title):
    values = {"id": key, "title": title, "created": T[0], "modified": modified}
    return tuple(values.get(c) for c in PAYLOAD_COLUMNS)


def inputs(spark):
    changes = [
        (*record(1, T[2], "b"), 1),
        (*record(1, T[2], "b"), 2),
        (*record(1, T[1], "late"), 3),
        (*record(1, T[4], "d"), 3),
        (*record(2, T[1], "x"), 1),
        (*record(2, T[3], "y"), 1),
        (*record(3, T[1], "same"), 2),
    ]
    base = [record(1, T[0], "a"), record(3, T[1], "same"), record(4, T[0], "untouched")]
    return spark.createDataFrame(changes, f"{SCHEMA}, load int"), spark.createDataFrame(base, SCHEMA)


@pytest.mark.parametrize("rows_per_window", [1000, 2, 0])
def test_each_load_gives_its_net_changes(spark, rows_per_window):
    got = {(r.load, r.op, r.id, r.title) for r in net_changes(*inputs(spark), "load", rows_per_window).collect()}
    assert got == {
        (1, "update_before", 1, "a"),
        (1, "update_after", 1, "b"),
        (3, "update_before", 1, "b"),
        (3, "update_after", 1, "d"),
        (1, "insert", 2, "y"),
    }


def test_records_are_dealt_out_once(spark):
    plan = net_changes(*inputs(spark), "load")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
