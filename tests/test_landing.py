"""Landing zone: dirty JSON, bare day directories, partition globs, lineage, full loads and publish."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ebbflow.plans import loads
from ebbflow.sources import publish
from ebbflow.sources.landing import read_landed, relative_source, write_days, write_lines_at
from ebbflow.sources.schemas import from_document, load_schema, save_schema, to_document
from ebbflow.sources.tables import read_snapshot, write_snapshot
from ebbflow.sources import fs


def write_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_dirty_lines_parse_leniently(spark, tmp_root):
    # Made-up malformed lines for the test.
    write_file(
        f"{tmp_root}/2024/01/01/x.json",
        [
            "{broken",
            '{"k":"x","t":"2024-01-01 00:00:00","z":"a"}',
            '{"k":3,"t":"nope","z":5,"extra":1}',
            '{"k":4,"t":"","z":"e"}',
            '{"K":5,"z":"case"}',
            "",
        ],
    )
    schema = spark.createDataFrame([], "k bigint, t timestamp, z string").schema
    rows = sorted(
        (tuple(r) for r in read_landed(spark, tmp_root, schema, lineage=False).collect()), key=lambda r: str(r)
    )
    assert rows == sorted(
        [
            (None, None, None),
            (None, dt.datetime(2024, 1, 1), "a"),
            (3, None, "5"),
            (4, None, "e"),
            (None, None, "case"),
        ],
        key=lambda r: str(r),
    )


def test_write_days_uses_bare_date_directories(spark, tmp_root):
    t = [dt.datetime(2022, 1, d, 9, 30, 15, 123456) for d in (1, 1, 2)]
    df = spark.createDataFrame([(i, t[i]) for i in range(3)] + [(9, None)], "id bigint, modified timestamp")
    days = write_days(df, tmp_root, "modified", file_prefix="crm_customer")
    assert days == ["2022/01/01", "2022/01/02"]
    assert all(n.endswith(".json") for n in os.listdir(f"{tmp_root}/2022/01/01") if not n.startswith("."))
    back = read_landed(spark, tmp_root, df.schema, lineage=False).collect()
    assert sorted((r.id, r.modified) for r in back) == sorted((i, t[i]) for i in range(3))


def test_landing_again_adds_to_days_that_have_files(spark, tmp_root):
    df = spark.createDataFrame([(1, dt.datetime(2022, 1, 1)), (2, dt.datetime(2022, 1, 2))], "id bigint, modified timestamp")
    write_days(df, tmp_root, "modified")
    write_days(df.where("id = 1"), tmp_root, "modified")
    assert sorted(r.id for r in read_landed(spark, tmp_root, df.schema, lineage=False).collect()) == [1, 1, 2]
    assert sorted(os.listdir(tmp_root)) == ["2022"]


def test_glob_selects_days_and_missing_days_give_no_rows(spark, tmp_root):
    for day in ("2022/01/05", "2022/01/15", "2022/02/15"):
        write_file(f"{tmp_root}/{day}/f.json", ['{"id": 1, "modified": "2022-01-05 00:00:00"}'])
    write_file(f"{tmp_root}/2022/01/15/notes.txt", ['{"id": 2}'])
    schema = loads.customer_schema()
    picked = loads.partition_select(spark, tmp_root, "2022/0[1-3]/1?")
    assert sorted(r.land_path for r in picked.collect()) == ["2022/01/15/f.json", "2022/02/15/f.json"]
    assert read_landed(spark, tmp_root, schema, "2023/*/*").count() == 0


def test_lineage_has_one_load_time_and_file_uri(spark, tmp_root):
    write_file(f"{tmp_root}/2022/01/05/a.json", ['{"id": 1}', '{"id": 2}'])
    write_file(f"{tmp_root}/2022/01/06/b.json", ['{"id": 3}'])
    df = read_landed(spark, tmp_root, loads.customer_schema())
    assert df.select("_load_date").distinct().count() == 1
    rel = sorted(r[0] for r in df.select(relative_source(fs.qualify(spark, tmp_root))).collect())
    assert rel == ["2022/01/05/a.json", "2022/01/05/a.json", "2022/01/06/b.json"]


def test_full_load_replaces_the_table(spark, tmp_root):
    root = f"{tmp_root}/lake"
    write_file(f"{root}/2022/01/05/a.json", ['{"id": 1}', '{"id": 1}'])
    write_file(f"{root}/2022/02/05/b.json", ['{"id": 2}'])
    table = f"{tmp_root}/table"
    schema = loads.customer_schema()
    assert loads.full_load(spark, root, table, schema).count() == 3
    assert loads.full_load(spark, root, table, schema, "2022/01/*").count() == 2
    assert read_snapshot(spark, table).count() == 2


def test_row_count_check_fails_on_mismatch(spark):
    df = spark.range(3)
    assert loads.check_row_count(df, 3).first().passed
    with pytest.raises(loads.RowCountError):
        loads.check_row_count(df, 4)


def test_schema_document_round_trip_keeps_nested_types(spark, tmp_root):
    schema = spark.createDataFrame(
        [], "`tier~code` string, amount decimal(18,2), p struct<id:bigint,since:date>, tags array<string>, m map<string,int>"
    ).schema
    save_schema(spark, schema, tmp_root, "raw.crm/spark.raw.crm.x.json")
    assert load_schema(spark, tmp_root, "raw.crm/spark.raw.crm.x.json") == schema
    assert from_document(to_document(schema)) == schema
    assert "\n" in to_document(schema)


def test_publish_hides_everything_old(spark, tmp_root):
    dest = f"{tmp_root}/dest"
    t = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(i, t[i]) for i in range(3)], "id bigint, modified timestamp")
    for rows in (df, df.where(F.col("id") == 0)):
        staged = publish.staging_path(spark, dest)
        write_days(rows, staged, "modified")
        publish.publish(spark, staged)
    current = publish.published(spark, dest)
    assert sorted(os.listdir(f"{current.removeprefix('file:')}/2022/01")) == ["01"]


def test_lines_land_at_their_paths(spark, tmp_root):
    df = spark.createDataFrame(
        [("2022/01/01/a.json", '{"id": 1}'), ("2022/01/01/a.json", ""), ("2022/01/02/b_late.json", "}{")],
        "p string, line string",
    )
    assert write_lines_at(df, tmp_root, "p", "line") == 2
    with open(f"{tmp_root}/2022/01/02/b_late.json", encoding="utf-8") as f:
        assert f.read() == "}{\n"


def test_other_files_in_a_selected_day_are_left_alone(spark, tmp_root):
    schema = "id long, note string"
    spark.createDataFrame([(1, "a"), (2, "b")], schema).coalesce(1).write.json(f"{tmp_root}/2022/03/05")
    fs.write_text(spark, f"{tmp_root}/2022/03/05/readme.txt", '{"id": 3}\n')
    pinned = spark.createDataFrame([], schema).schema
    assert read_landed(spark, tmp_root, pinned, "2022/03/*").count() == 2
    assert read_landed(spark, tmp_root, pinned, "2021/*/*").count() == 0


def test_a_day_in_one_file_is_named_for_the_day(spark, tmp_root):
    rows = spark.createDataFrame([(1, "2022-01-06 10:00:00")], "id long, modified string").selectExpr("id", "to_timestamp(modified) as modified")
    write_days(rows, tmp_root, "modified", file_prefix="crm_customer")
    assert fs.glob(spark, f"{tmp_root}/2022/01/06/*.json")[0].endswith("/crm_customer_20220106.json")


def test_inference_leaves_the_session_alone(spark, tmp_root):
    write_lines_at(spark.createDataFrame([("2022/01/01/a.json", '{"id": 1, "ID": 2, "modified": "2022-01-01 00:00:00"}')], "f string, t string"), tmp_root, "f", "t")
    before = spark.conf.get("spark.sql.caseSensitive")
    schema = loads.infer_pinned_schema(spark, tmp_root)
    assert [(f.name, f.dataType.simpleString()) for f in schema] == [("id", "bigint"), ("modified", "timestamp")]
    assert spark.conf.get("spark.sql.caseSensitive") == before


def test_dataset_is_read_by_name(spark, tmp_root):
    save_schema(spark, loads.customer_schema(), f"{tmp_root}/schemas", "raw.crm/spark.raw.crm.customer.json")
    lines = [("2022/01/01/a.json", '{"id": 1, "title": "Dr"}'), ("2022/01/02/b.json", "not json")]
    write_lines_at(spark.createDataFrame(lines, "f string, t string"), f"{tmp_root}/raw/crm/customer", "f", "t")
    rows = loads.dataset_read(spark, tmp_root, f"{tmp_root}/schemas", "raw", "crm", "customer").collect()
    assert sorted((r.id, r.title) for r in rows if r.id) == [(1, "Dr")] and len(rows) == 2
    with pytest.raises(FileNotFoundError):
        loads.dataset_read(spark, tmp_root, f"{tmp_root}/schemas", "raw", "crm", "unknown")


def test_many_files_are_listed_at_once(spark, tmp_root, monkeypatch):
    def one_folder(*_):
        raise AssertionError("listed a single folder")

    monkeypatch.setattr(fs, "list_names", one_folder)
    rows = spark.createDataFrame([(f"2022/01/{d:02d}/a b%{d}.json", f"line {d}") for d in range(1, 21)], "path string, line string")
    assert write_lines_at(rows, tmp_root, "path", "line") == 20
    assert write_lines_at(rows.where("line = 'line 7'").withColumn("line", F.lit("new")), tmp_root, "path", "line", replace=True) == 1
    found = {r.value for r in spark.read.text(f"{tmp_root}/*/*/*").collect()}
    assert found == {f"line {d}" for d in range(1, 21) if d != 7} | {"new"}


def test_snapshots_take_little_room(spark, tmp_root):
    folder = write_snapshot(spark.range(3), f"{tmp_root}/table")
    parts = [n for n in os.listdir(folder) if n.startswith("part-")]
    assert parts and all(n.endswith(".zstd.parquet") for n in parts)
