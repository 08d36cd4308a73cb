"""Reproducible synthetic customers and change feeds, as DataFrame transforms.

Every value is a pure function of (seed, id, field, version):
``h(f, v)`` is the first eight hex digits of the MD5 of ``'<seed>|<id>|<f>|<v>'``
read as an integer.  A word field takes the word at position ``h mod n`` of its
vocabulary list of ``n`` words, so the rows do not depend on partitioning, the
number of workers or the order of evaluation.

Vocabulary lists are joined by position with a size-checked broadcast; the
customers themselves come from ``spark.range`` and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.model import KEY, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.joins import join_checked

# Column -> vocabulary list for the attributes drawn from word lists.
WORD_FIELDS = {
    "title": "title",
    "first_name": "first_name",
    "last_name": "last_name",
    "job": "job",
    "address_street": "street",
    "address_city": "city",
    "address_country": "country",
}
DOB_START = "1940-01-01"
DOB_SPAN_DAYS = 23725
ADDRESS_NUMBERS = 400
DEFAULT_TIME_OF_DAY = "09:30:15.123456"
DAY_COLUMN = "day"


def h(seed: int, field: str, version: int, key: str = KEY) -> Column:
    """First eight hex digits of md5('<seed>|<id>|<field>|<version>') as a non-negative integer."""
    text = F.concat_ws("|", F.lit(str(seed)), F.col(key).cast("string"), F.lit(field), F.lit(str(version)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


class Vocabulary:
    """Word lists (list_name, position, word) with their sizes."""

    def __init__(self, word_lists: DataFrame):
        self.words = word_lists.select("list_name", "position", "word")
        self.sizes = {r[0]: r[1] for r in self.words.groupBy("list_name").count().collect()}

    def size(self, list_name: str) -> int:
        if not self.sizes.get(list_name):
            raise KeyError(f"word list {list_name!r} is missing or empty")
        return self.sizes[list_name]

    def attach(self, df: DataFrame, list_name: str, index: Column, out: str) -> DataFrame:
        """Add column ``out`` = word at position ``index mod n`` of a list."""
        pos = f"_pos_{out}"
        with_pos = df.withColumn(pos, F.pmod(index, F.lit(self.size(list_name))).cast("int"))
        lookup = self.words.where(F.col("list_name") == list_name).select(
            F.col("position").alias(pos), F.col("word").alias(out)
        )
        return join_checked(with_pos, lookup, pos, "left").drop(pos)


def _draw_contact(df: DataFrame, vocab: Vocabulary, seed: int, version: int) -> DataFrame:
    phone = F.concat(F.lit("555-"), F.lpad(F.pmod(h(seed, "phone", version), F.lit(10_000)).cast("string"), 4, "0"))
    df = vocab.attach(df, "email_domain", h(seed, "email", version), "_domain")
    email = F.concat(F.lower(F.col("first_name")), F.lit("."), F.lower(F.col("last_name")), F.lit("@"), F.col("_domain"))
    return df.withColumns({"contact_phone": phone, "contact_email": email}).drop("_domain")


def _draw_address(df: DataFrame, vocab: Vocabulary, seed: int, version: int) -> DataFrame:
    for col in ("address_city", "address_country", "address_street"):
        df = vocab.attach(df.drop(col), WORD_FIELDS[col], h(seed, col, version), col)
    number = (F.lit(1) + F.pmod(h(seed, "address_no", version), F.lit(ADDRESS_NUMBERS))).cast("string")
    postcode = F.lpad(F.pmod(h(seed, "postcode", version), F.lit(100_000)).cast("string"), 5, "0")
    return df.withColumns({"address_no": number, "address_postcode": postcode})


def customers(spark: SparkSession, n: int, seed: int, vocab: Vocabulary) -> DataFrame:
    """``n`` customers with ids 0..n-1 and their twelve attributes (version 0)."""
    return describe(spark.range(n).withColumnRenamed("id", KEY), seed, vocab)


def describe(ids: DataFrame, seed: int, vocab: Vocabulary) -> DataFrame:
    """Attach the twelve version-0 attributes to any frame holding an ``id`` column."""
    df = ids
    for col in ("title", "first_name", "last_name", "job"):
        df = vocab.attach(df, WORD_FIELDS[col], h(seed, col, 0), col)
    dob = F.date_format(
        F.date_add(F.to_date(F.lit(DOB_START)), F.pmod(h(seed, "dob", 0), F.lit(DOB_SPAN_DAYS)).cast("int")),
        "yyyy-MM-dd",
    )
    df = df.withColumn("dob", dob)
    df = _draw_contact(df, vocab, seed, 0)
    df = _draw_address(df, vocab, seed, 0)
    keep = [c for c in ids.columns if c != KEY]
    return df.select(KEY, *TEXT_COLUMNS, *keep)


def assign_periods(df: DataFrame, start: str, per_day: int) -> DataFrame:
    """Consecutive daily batches of ``per_day`` ids from ``start``."""
    offset = F.floor(F.col(KEY) / F.lit(per_day)).cast("int")
    return df.withColumn(DAY_COLUMN, F.date_add(F.to_date(F.lit(start)), offset))


def at_time(day: Column, time_of_day: str) -> Column:
    return F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(f" {time_of_day}")))


def stamp_audit(df: DataFrame, time_of_day: str = DEFAULT_TIME_OF_DAY) -> DataFrame:
    """created = modified = the row's day at a time of day shared by the whole run."""
    ts = at_time(F.col(DAY_COLUMN), time_of_day)
    return df.withColumns({"created": ts, SEQUENCE: ts})


def pick_prior_rows(df: DataFrame, picks: int = 2) -> DataFrame:
    """For each day after the first, the ``picks`` lowest ids of the previous day, ranked, with their change day.

    A top-k per day: Spark plans a partial group limit before the exchange.
    """
    ranked = df.withColumn("pick", F.row_number().over(Window.partitionBy(DAY_COLUMN).orderBy(KEY)))
    chosen = ranked.where(F.col("pick") <= picks).withColumn("change_day", F.date_add(F.col(DAY_COLUMN), 1))
    days = df.select(F.col(DAY_COLUMN).alias("change_day")).distinct()
    return chosen.join(days, "change_day", "left_semi")


def change_address(picks: DataFrame, vocab: Vocabulary, seed: int, time_of_day: str = DEFAULT_TIME_OF_DAY) -> DataFrame:
    """Rank-1 picks with the five address columns redrawn (version 1), modified moved to the change day."""
    first = picks.where(F.col("pick") == 1)
    changed = _draw_address(first, vocab, seed, 1)
    return changed.withColumn(SEQUENCE, at_time(F.col("change_day"), time_of_day)).select(
        *PAYLOAD_COLUMNS, F.col("change_day").alias(DAY_COLUMN)
    )


def change_contact(picks: DataFrame, vocab: Vocabulary, seed: int, time_of_day: str = DEFAULT_TIME_OF_DAY) -> DataFrame:
    """Rank-2 picks with phone and e-mail redrawn (version 1), modified moved to the change day."""
    second = picks.where(F.col("pick") == 2)
    changed = _draw_contact(second, vocab, seed, 1)
    return changed.withColumn(SEQUENCE, at_time(F.col("change_day"), time_of_day)).select(
        *PAYLOAD_COLUMNS, F.col("change_day").alias(DAY_COLUMN)
    )


def append_changes(inserts: DataFrame, *changes: DataFrame) -> DataFrame:
    """Each day's inserts followed by its changed records: a union, nothing removed."""
    out = inserts.select(*PAYLOAD_COLUMNS, DAY_COLUMN)
    for c in changes:
        out = out.unionByName(c.select(*PAYLOAD_COLUMNS, DAY_COLUMN))
    return out


def change_feed(
    spark: SparkSession,
    vocab: Vocabulary,
    n: int,
    per_day: int,
    start: str,
    seed: int,
    time_of_day: str = DEFAULT_TIME_OF_DAY,
) -> dict[str, DataFrame]:
    """All stages of a synthetic feed: customers, inserts, picks, both changes and the appended feed."""
    base = customers(spark, n, seed, vocab)
    inserts = stamp_audit(assign_periods(base, start, per_day), time_of_day)
    # Picks need only ids and days; attributes are drawn for the picked ids alone.
    slots = stamp_audit(assign_periods(spark.range(n).withColumnRenamed("id", KEY), start, per_day), time_of_day)
    picks = describe(pick_prior_rows(slots), seed, vocab)
    address = change_address(picks, vocab, seed, time_of_day)
    contact = change_contact(picks, vocab, seed, time_of_day)
    return {
        "customers": base,
        "inserts": inserts,
        "picks": picks,
        "change_address": address,
        "change_contact": contact,
        "feed": append_changes(inserts, address, contact),
    }
