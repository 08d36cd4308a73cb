"""JSON Lines encoding and decoding of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.model import TIMESTAMP_TEXT_FORMAT

# Writer options: microsecond times, so no two versions collapse into one by rounding.
JSON_WRITE_OPTIONS = {
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
}


def encode_line(columns: list[str], keep_nulls: bool = False) -> Column:
    """One JSON object per row on one line; line breaks inside texts are escaped."""
    opts = dict(JSON_WRITE_OPTIONS)
    if keep_nulls:
        opts["ignoreNullFields"] = "false"
    return F.to_json(F.struct(*[F.col(c) for c in columns]), opts)


def decode_line(line: Column, schema: StructType) -> Column:
    """Parse one JSON line under ``schema``; fields that do not fit become null."""
    return F.from_json(line, schema, {"mode": "PERMISSIVE"})


def roundtrip(df: DataFrame) -> DataFrame:
    """Encode each row as a JSON line and decode it back under the same schema."""
    schema = df.schema
    lines = df.select(encode_line(df.columns).alias("line"))
    return lines.select(decode_line(F.col("line"), schema).alias("r")).select("r.*")
