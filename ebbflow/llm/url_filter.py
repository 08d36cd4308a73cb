"""URL filters: explicit rules first, and for all other pages the reputation of their host.

Pages with known outcomes are counted for each host. Hosts with few pages say
little, so shares of bad pages are shrunk by empirical Bayes: a beta prior over all
suffixes gives each suffix a mean, which is the prior of its registered domains, and
theirs is the prior of their hosts. How strongly a level is drawn to the one above
follows from how much the groups of that level differ. A host is blocked if its
share of bad pages lies above a limit with high probability.

Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators.joins import join_checked
from ebbflow.session import scratch_dir
from ebbflow.sources.tables import read_input

#: (verdict, host and path); a rule holds for the host, its subdomains, and paths that begin like it.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Hosts are blocked if more than this share of their pages is bad, with 95 % probability.
BAD_SHARE, DEVIATIONS = 0.25, 1.645
#: A prior weighs at least and at most as much as so many pages.
PRIOR_PAGES = (1.0, 1000.0)
LEVELS = ("suffix", "domain", "host")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A country's suffix with a general one before it counts as one suffix, as in example.co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$"
#: Markup that shows no text, with what follows a script's or style's tag up to the next `<`; the signs that junk text is full of.
#: No part reads past a `<`, so the time stays in proportion to the html.
_MARKUP = r"<(?:script|style)[^<>]*>[^<]*|<[^<>]*>"
_SIGNS = "#*$%&|^~"
#: A page is bad if it shows fewer words than this, or more junk signs for each word.
LEAST_WORDS, MOST_SIGNS = 20, 0.5


def with_url_parts(pages: DataFrame) -> DataFrame:
    """`pages` with host and path of `url`; both are empty for a null url and one without `://`."""
    rest = F.expr("if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')")
    part = [F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return pages.withColumns({"host": F.translate(part[0], _UPPER, _LOWER), "path": part[1]})


def rule_for(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; of equally long ones, a blocking rule. Null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda x: (len(x[1]), x[0] == "block")):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def page_outcomes(pages: DataFrame) -> DataFrame:
    """url and `bad`, for every page: does it show next to no words, or mostly signs. A page without html is bad."""
    shown = F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), _MARKUP, " "), "&amp;", "&")
    words = F.size(F.filter(F.split("shown", r"\s+"), lambda x: x != ""))
    signs = F.length("shown") - F.length(F.translate("shown", _SIGNS, ""))
    return pages.select("url", shown.alias("shown")).select("url", ((words < LEAST_WORDS) | (signs > MOST_SIGNS * words)).alias("bad"))


def _prior_pages(groups: DataFrame) -> float:
    """How many pages the prior weighs, from the spread of the groups' bad pages around what is expected of them."""
    spread = (F.col("bad") - F.col("pages") * F.col("expected")) ** 2 / (F.col("expected") * (1 - F.col("expected")))
    pairs = F.sum(F.col("pages") * (F.col("pages") - 1))
    row = groups.where("expected > 0 and expected < 1").agg((F.sum(spread) - F.sum("pages")).alias("extra"), pairs.alias("pairs")).first()
    alike = row.extra / row.pairs if row.pairs else 0.0
    return min(max(1 / alike - 1, PRIOR_PAGES[0]), PRIOR_PAGES[1]) if alike > 0 else PRIOR_PAGES[1]


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """host, pages, bad, share (the expected share of bad pages) and least_share (its lower bound) for every host.

    `outcomes` has url and bad; rows with a null `bad` don't count, repeated ones each do.
    """
    spark, path = outcomes.sparkSession, scratch_dir(outcomes.sparkSession, "host-outcomes")
    known = with_url_parts(outcomes.where("bad is not null").select("url", "bad"))
    counts = known.groupBy("host").agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
    suffix = F.regexp_extract("host", _SUFFIX, 0)
    domain = F.regexp_extract("host", r"[^.]*\.?" + _SUFFIX, 0)
    counts.select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "bad").write.parquet(path)
    hosts = spark.read.parquet(path)
    total = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    overall = (total[1] or 0) / max(1, total[0] or 0)
    above, level = None, hosts
    for at, name in enumerate(LEVELS):
        parent = LEVELS[at - 1] if at else None
        groups = hosts.groupBy(name, *([parent] if parent else [])).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        level = join_checked(groups, above, parent) if parent else groups.withColumn("expected", F.lit(overall))
        weight = _prior_pages(level)
        share = (F.col("expected") * weight + F.col("bad")) / (weight + F.col("pages"))
        level = level.withColumn("share", share)
        above = level.select(name, F.col("share").alias("expected"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.lit(weight + 1) + F.col("pages")))
    return level.select("host", "pages", "bad", "share", (F.col("share") - DEVIATIONS * error).alias("least_share"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, bad_share: float = BAD_SHARE) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of `pages`.

    `outcomes` has url and bad. The longest rule that fits decides; where none does,
    pages of hosts with a bad reputation are blocked. Urls without a host share one
    reputation. Hosts without outcomes are allowed.
    """
    blocked = host_reputations(outcomes).where(F.col("least_share") > bad_share).select("host", F.lit("block").alias("reputation"))
    rule, verdict = rule_for(rules)
    judged = join_checked(with_url_parts(pages.select("page_id", "url")), blocked, "host", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "reputation", F.lit("allow")).alias("verdict"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url; hosts are known by the text that their pages show."""
    pages = read_input(spark, folder, "pages")
    return filter_urls(pages, page_outcomes(pages))
