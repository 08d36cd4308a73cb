"""Audited loads: what is published, held back and logged. All rows are made up for the tests."""

from datetime import datetime

import pytest

from ebbflow.plans import audited

FEED = f"{audited.RECORD_SCHEMA}, land_path string"
FILES = "land_path string, landed_at timestamp"


def feed_rows(path, valid, bad=0):
    when = datetime(2022, 1, 1)
    texts = ("t",) * 12
    return [(n, *texts, when, when, path) for n in range(valid)] + [(None, *texts, when, when, path)] * bad


def lines(spark, rows, stray=()):
    return audited.judged_lines(spark.createDataFrame(rows, FEED), spark.createDataFrame(list(stray), "land_path string, body string"))


def files(spark, **days):
    return spark.createDataFrame([(path, datetime(2022, 1, day, 23, 59)) for path, day in days.items()], FILES)


def log(spark, root):
    return [tuple(r)[1:6] for r in audited.read_log(spark, root).orderBy("load_day").collect()]


def test_days_pass_up_to_one_percent_of_bad_lines(spark, tmp_root):
    rows = feed_rows("a", 99, 1) + feed_rows("b", 98, 1) + feed_rows("unlisted", 5)
    audited.load_audited(spark, lines(spark, rows, [("a", ""), ("d", "")]), files(spark, a=1, b=2, c=3, d=3), tmp_root)
    assert log(spark, tmp_root) == [(1, 100, 1, True, 99), (1, 99, 1, False, 99), (2, 0, 0, True, 99)]
    paths = {kind: [r.land_path for r in audited.read_lines(spark, tmp_root, kind).collect()] for kind in ("published", "quarantine", "held")}
    assert paths == {"published": ["a"] * 99, "quarantine": ["a"], "held": ["b"] * 99}


def test_unparsed_lines_are_judged_and_valid_ones_published(spark, tmp_root):
    stray = [("a", '{"id": 7, "job": "cook", "modified": "2022-01-01 10:00:00.5"}'), ("b", "}{"), ("b", '{"ID": 7, "modified": "2022-01-01 10:00:00"}')]
    audited.load_audited(spark, lines(spark, [], stray), files(spark, a=1, b=2), tmp_root)
    (row,) = audited.read_lines(spark, tmp_root).collect()
    assert (row.id, row.job, row.created, row.modified) == (7, "cook", None, datetime(2022, 1, 1, 10, 0, 0, 500000))
    assert sorted(r.reason for r in audited.read_lines(spark, tmp_root, "held").collect()) == ["bad_id", "not_json"]


def test_later_days_add_to_the_table_and_repeats_add_nothing(spark, tmp_root):
    rows = lines(spark, feed_rows("a", 3) + feed_rows("b", 4))
    audited.load_audited(spark, rows, files(spark, a=1), tmp_root)
    for _ in range(2):
        audited.load_audited(spark, rows, files(spark, a=1, b=2), tmp_root)
    assert log(spark, tmp_root) == [(1, 3, 0, True, 3), (1, 4, 0, True, 7)]
    assert audited.read_lines(spark, tmp_root).count() == 7


def test_a_stopped_load_stays_invisible_and_can_be_repeated(spark, tmp_root, monkeypatch):
    rows, listed = lines(spark, feed_rows("a", 3)), files(spark, a=1)
    audited.read_log(spark, tmp_root)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(audited, "write_snapshot", stop)
        with pytest.raises(InterruptedError):
            audited.load_audited(spark, rows, listed, tmp_root)
    assert audited.read_lines(spark, tmp_root).count() == 0
    audited.load_audited(spark, rows, listed, tmp_root)
    assert audited.read_lines(spark, tmp_root).count() == 3


def test_nothing_landed(spark, tmp_root):
    audited.load_audited(spark, lines(spark, []), files(spark, a=1).limit(0), tmp_root)
    assert log(spark, tmp_root) == []
    assert audited.read_lines(spark, tmp_root).count() == 0
