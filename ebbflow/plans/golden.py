"""One golden record for all customers who share an e-mail address or a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.model import ADDRESS_COLUMNS, CONTACT_COLUMNS, KEY, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.changes import valid_changes
from ebbflow.plans.current_state import shared_contact_clusters
from ebbflow.session import ensure_utc, scratch_dir
from ebbflow.sources.tables import read_input, read_snapshot, write_snapshot

# Columns that only make sense together are taken from one version; every other column stands alone.
TOGETHER = [CONTACT_COLUMNS, ADDRESS_COLUMNS]
GROUPS = TOGETHER + [[c] for c in TEXT_COLUMNS if not any(c in group for group in TOGETHER)]


def crosswalk(versions: DataFrame, clusters: DataFrame) -> DataFrame:
    """id and golden_id, the smallest id of its cluster, for every id; one without a cluster is its own."""
    ids = versions.select(KEY).distinct()
    return ids.join(clusters.select(KEY, "cluster_id"), KEY, "left").select(KEY, F.coalesce("cluster_id", KEY).alias("golden_id"))


def golden_records(versions: DataFrame, golden_ids: DataFrame) -> DataFrame:
    """For each golden_id its number of members and, for each group of columns, the latest version that fills it.

    A group is filled if one of its values is neither null nor empty. Equally late
    versions are decided by the greatest values, null lowest. A group that no version
    fills is null. Versions are reduced to one row for each id first, so the members of a
    large cluster meet as single rows.
    """

    def latest(group: list[str]):
        filled = F.greatest(F.lit(0), *[F.coalesce(F.length(c), F.lit(0)) for c in group]) > 0
        return F.when(filled, F.struct(SEQUENCE, *group))

    names = [f"group_{i}" for i in range(len(GROUPS))]
    of_id = versions.groupBy(KEY).agg(F.max(SEQUENCE).alias(SEQUENCE), *[F.max(latest(g)).alias(n) for g, n in zip(GROUPS, names, strict=True)])
    merged = of_id.join(golden_ids, KEY).groupBy("golden_id").agg(
        F.count(F.lit(1)).alias("members"), F.max(SEQUENCE).alias(SEQUENCE), *[F.max(n).alias(n) for n in names]
    )
    place = {c: F.col(f"{n}.{c}").alias(c) for g, n in zip(GROUPS, names, strict=True) for c in g}
    return merged.select("golden_id", "members", *[place[c] for c in TEXT_COLUMNS], SEQUENCE)


def golden_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers with a common e-mail address or phone number; writes the crosswalk from every id to its golden record."""
    ensure_utc(spark)
    feed, base = read_input(spark, folder, "feed_rows"), read_input(spark, folder, "base_state")
    versions = valid_changes(feed).select(*PAYLOAD_COLUMNS).unionByName(base.select(*PAYLOAD_COLUMNS))
    path = f"{scratch_dir(spark, 'golden')}/crosswalk"
    write_snapshot(crosswalk(versions, shared_contact_clusters(spark, folder)), path)
    return golden_records(versions, read_snapshot(spark, path))
