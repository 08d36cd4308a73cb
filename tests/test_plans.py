"""Physical plans: built-in expressions only, one exchange for the latest row per key, pruned scans."""

import os

from ebbflow.operators.changes import latest_per_key, valid_changes
from ebbflow.plans import feed_profile
from ebbflow.plans.loads import customer_schema
from ebbflow.sources.landing import read_landed
from ebbflow.sources.tables import read_input


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_shuffles_once_with_a_partial_step(spark, sf001):
    feed = read_input(spark, sf001, "feed_rows")
    p = plan(latest_per_key(valid_changes(feed)))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_max" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(feed_profile.versions_distribution(spark, sf001))
    assert "ReadSchema: struct<id:bigint,modified:timestamp>" in p


def test_partition_glob_reads_only_selected_days(spark, tmp_root):
    for day in ("2022/01/05", "2022/02/05", "2022/03/05"):
        os.makedirs(f"{tmp_root}/{day}")
        with open(f"{tmp_root}/{day}/a.json", "w", encoding="utf-8") as f:
            f.write('{"id": 1}\n')
    files = read_landed(spark, tmp_root, customer_schema(), "2022/0[12]/*").inputFiles()
    assert sorted(f.split("/")[-3] for f in files) == ["01", "02"]
