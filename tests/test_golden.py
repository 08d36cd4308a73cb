"""Golden records of a few customers, made up for the test."""

import datetime as dt

from ebbflow.model import PAYLOAD_COLUMNS, TEXT_COLUMNS
from ebbflow.plans.golden import crosswalk, golden_records

T = [dt.datetime(2022, 1, d) for d in range(1, 6)]
SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS) + ", created timestamp, modified timestamp"


def version(key, modified, **texts):
    values = {"id": key, "created": T[0], "modified": modified, **texts}
    return tuple(values.get(c) for c in PAYLOAD_COLUMNS)


def test_groups_come_whole_from_their_latest_filled_version(spark):
    rows = [
        version(1, T[0], title="Dr", contact_phone="1", contact_email="a@x.org", address_city="Rome", address_no="7"),
        version(2, T[1], title="", contact_phone="2", address_city="Oslo"),
        version(2, T[2], first_name="Ann", contact_email="", address_no=""),
        version(3, T[3], first_name="Bo", job="cook"),
        version(3, T[3], first_name="Cy"),
        version(9, T[4]),
    ]
    clusters = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 3)], "id bigint, cluster_id bigint, cluster_size bigint")
    expected = {
        1: dict(members=3, title="Dr", first_name="Cy", job="cook", contact_phone="2", contact_email=None, address_city="Oslo", address_no=None, modified=T[3]),
        9: dict(members=1, title=None, first_name=None, modified=T[4]),
    }
    for given in (rows, rows + rows[::-1]):
        versions = spark.createDataFrame(given, SCHEMA)
        got = {r.golden_id: r.asDict() for r in golden_records(versions, crosswalk(versions, clusters)).collect()}
        assert got.keys() == expected.keys()
        assert all(got[key][c] == value for key, wanted in expected.items() for c, value in wanted.items())
