"""Publishing a staged dataset over a destination as a whole.

A destination holds numbered versions ``v<N>``; publishing moves a complete
staged tree in as the next version and then writes a ``_PUBLISHED`` marker.
Readers resolve the newest marked version, so after a publish nothing of the
old contents is visible, not even days the new data lacks, and a reader never
sees a half-published tree.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from ebbflow.sources import fs

MARKER = "_PUBLISHED"
_VERSION = re.compile(r"^v(\d+)$")


def _numbers(spark: SparkSession, dest: str) -> list[int]:
    return sorted(int(m.group(1)) for n in fs.list_names(spark, dest) if (m := _VERSION.match(n)))


def staging_path(spark: SparkSession, dest: str) -> str:
    """Where to stage the next version (beside the published ones)."""
    nums = _numbers(spark, dest)
    return f"{dest.rstrip('/')}/v{(nums[-1] + 1) if nums else 1}"


def publish(spark: SparkSession, staged: str) -> str:
    """Mark a fully written staged version as the destination's contents."""
    fs.write_text(spark, f"{staged}/{MARKER}", "")
    return staged


def published(spark: SparkSession, dest: str) -> str | None:
    """The newest published version of a destination, or None."""
    for n in reversed(_numbers(spark, dest)):
        p = f"{dest.rstrip('/')}/v{n}"
        if fs.exists(spark, f"{p}/{MARKER}"):
            return p
    return None
