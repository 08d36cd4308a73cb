"""Pinned schemas: infer once, retype, store as a struct-type document, reuse on every read.

A schema document lives at ``<schema_root>/<stage>.<namespace>/spark.<stage>.<namespace>.<dataset>.json``
and holds indented, multi-line ``StructType`` JSON.  It is read back whole as
one text value, so any field name (``~`` and other punctuation included) and
any nested, decimal, array or map type survives.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ebbflow.sources import fs


@dataclass(frozen=True)
class Dataset:
    """A landed dataset: ``<lake_root>/<stage>/<namespace>/<name>/YYYY/MM/DD/*.json``."""

    lake_root: str
    name: str
    namespace: str = "crm"
    stage: str = "raw"

    @property
    def path(self) -> str:
        return f"{self.lake_root.rstrip('/')}/{self.stage}/{self.namespace}/{self.name}"

    @property
    def schema_file(self) -> str:
        """Schema document name relative to a schema root."""
        return schema_file_name(self.stage, self.namespace, self.name)

    def file_prefix(self) -> str:
        return f"{self.namespace}_{self.name}"


def schema_file_name(stage: str, namespace: str, dataset: str) -> str:
    return f"{stage}.{namespace}/spark.{stage}.{namespace}.{dataset}.json"


def to_document(schema: StructType) -> str:
    """Indented, multi-line struct-type JSON."""
    return json.dumps(json.loads(schema.json()), indent=4)


def from_document(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, schema: StructType, schema_root: str, relative_file: str) -> str:
    """Store (or replace) a schema document; returns its path."""
    path = f"{schema_root.rstrip('/')}/{relative_file}"
    fs.write_text(spark, path, to_document(schema))
    return path


def load_schema(spark: SparkSession, schema_root: str, relative_file: str) -> StructType:
    """Read a schema document back whole (one value, no separator parsing) and parse it."""
    path = f"{schema_root.rstrip('/')}/{relative_file}"
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"no schema stored at {path}")
    text = spark.read.text(path, wholetext=True).first()[0]
    return from_document(text)


def registry_schema(registry: DataFrame, dataset: str) -> StructType:
    """The pinned schema of a dataset from a registry table (schema_file, dataset, schema_json)."""
    row = registry.where(F.col("dataset") == dataset).select("schema_json").limit(2).collect()
    if len(row) != 1:
        raise KeyError(f"dataset {dataset!r} has {'no' if not row else 'more than one'} pinned schema")
    return from_document(row[0][0])


def retype(df: DataFrame, types: dict[str, str | DataType]) -> DataFrame:
    """Retype columns in place; unparseable values become null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def field_rows(schema: StructType) -> list[tuple[int, str, str, bool]]:
    """(position, name, simple type string, nullable) per top-level field."""
    return [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
