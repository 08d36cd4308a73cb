"""Synthetic feed: the demo feed's laws, reproducibility across partitionings, and the stage rules."""

import hashlib
import os

from pyspark.sql import functions as F

from ebbflow.operators import synth
from ebbflow.sources.tables import read_input


def vocab(spark, sf001):
    return synth.Vocabulary(read_input(spark, sf001, "word_lists"))


def test_demo_feed_laws(spark, sf001):
    stages = synth.change_feed(spark, vocab(spark, sf001), 100, 10, "2022-01-01", 0)
    feed = stages["feed"]
    rows = feed.collect()
    assert len(rows) == 118
    assert len({r.id for r in rows}) == 100
    assert sum(r.modified > r.created for r in rows) == 18
    per_day = feed.groupBy("day").count().collect()
    assert sorted(r["count"] for r in per_day) == [10] + [12] * 9
    changed = {r.id for r in rows if r.modified > r.created}
    assert changed == {10 * d + k for d in range(9) for k in (0, 1)}


def test_values_are_a_pure_function_of_seed_and_id(spark, sf001):
    v = vocab(spark, sf001)
    a = synth.customers(spark, 500, 7, v)
    b = synth.describe(spark.range(0, 500, 1, 13).withColumnRenamed("id", "id").repartition(5), 7, v)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_hash_and_word_rule_match_plain_python(spark, sf001):
    words = {
        (r.list_name, r.position): r.word for r in read_input(spark, sf001, "word_lists").collect()
    }
    sizes = {}
    for (name, _pos) in words:
        sizes[name] = sizes.get(name, 0) + 1
    row = synth.customers(spark, 3, 0, vocab(spark, sf001)).where(F.col("id") == 2).first()

    def h(field, version=0):
        return int(hashlib.md5(f"0|2|{field}|{version}".encode()).hexdigest()[:8], 16)

    assert row.title == words[("title", h("title") % sizes["title"])]
    assert row.address_city == words[("city", h("address_city") % sizes["city"])]
    assert row.contact_phone == f"555-{h('phone') % 10000:04d}"
    assert row.address_postcode == f"{h('postcode') % 100000:05d}"
    assert row.address_no == str(1 + h("address_no") % 400)
    domain = words[("email_domain", h("email") % sizes["email_domain"])]
    assert row.contact_email == f"{row.first_name.lower()}.{row.last_name.lower()}@{domain}"


def test_changes_keep_everything_but_their_columns(spark, sf001):
    stages = synth.change_feed(spark, vocab(spark, sf001), 40, 10, "2022-01-01", 0)
    inserts = {r.id: r for r in stages["inserts"].collect()}
    for r in stages["change_address"].collect():
        before = inserts[r.id]
        assert (r.title, r.contact_email, r.created) == (before.title, before.contact_email, before.created)
        assert r.modified.date() == r.day
    for r in stages["change_contact"].collect():
        before = inserts[r.id]
        assert (r.address_city, r.address_no, r.created) == (before.address_city, before.address_no, before.created)


def test_environment_holds_the_word_lists(sf001):
    assert os.path.exists(os.path.join(sf001, "word_lists.parquet"))
