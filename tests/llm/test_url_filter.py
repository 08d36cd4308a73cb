"""Rules and host reputations on made-up urls."""

import random
import re

from ebbflow.llm import url_filter

PAGES = "page_id long, url string, html string, host int, bad int, verdict string"


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in url_filter.RULES:
        at, _, under = rule.partition("/")
        if (host == at or host.endswith("." + at)) and path.startswith("/" + under):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_longest_rule_decides(spark):
    rng = random.Random(2)
    hosts = ["net", "a.net", "anet", "EXAMPLE.net", "w.Example.com", "example.com", "notexample.com", "x.org", "É.org", "x.org:80", "", "a b"]
    tails = ["", "/", "/en/", "/en", "/de/1?x=/fr/", "/fr/#://", "?/en/", "#a", "/EN/", "/fr/é\n2"]
    urls = [rng.choice(("http", "", "a/b")) + "://" + rng.choice(hosts) + rng.choice(tails) for _ in range(400)]
    urls += [None, "", "example.net/en/", "http:/net/", "://", "http://a.net/" + "x" * 1_000_000]
    pages = spark.createDataFrame([(i, u, None, 1, 2, "x") for i, u in enumerate([*urls, *urls[:5]])], PAGES)
    got = url_filter.filter_urls(pages, spark.createDataFrame([], "url string, bad boolean")).collect()
    assert len(got) == len(urls) + 5
    assert all((r.host, r.path, r.rule, r.verdict) == plain_verdict(([*urls, *urls[:5]])[r.page_id]) for r in got)


def test_few_pages_borrow_the_reputation_of_their_domain(spark):
    outcomes = [(f"http://h{h}.spam.com/{i}", True) for h in range(20) for i in range(10)]
    outcomes += [(f"http://www.good{h}.com/{i}", False) for h in range(50) for i in range(20)]
    outcomes += [("http://new.spam.com/", False), ("http://new.good1.com/", True), ("http://x.good1.com/", None), (None, True)]
    known = spark.createDataFrame(outcomes, "url string, bad boolean")
    shares = {r.host: r for r in url_filter.host_reputations(known).collect()}
    assert len(shares) == 73 and (shares["h1.spam.com"].pages, shares["h1.spam.com"].bad) == (10, 10)
    assert shares["new.spam.com"].share > 0.5 > shares["new.good1.com"].share > shares["www.good1.com"].share
    pages = spark.createDataFrame([(i, u, None, None, None, None) for i, (u, _) in enumerate(outcomes)], PAGES)
    verdicts = {r.host: r.verdict for r in url_filter.filter_urls(pages, known, rules=()).collect()}
    assert verdicts["h3.spam.com"] == "block"
    assert {verdicts[f"www.good{h}.com"] for h in range(50)} | {verdicts["new.good1.com"], verdicts["x.good1.com"]} == {"allow"}


def test_outcomes_come_from_shown_text(spark):
    good = "<html><script>if (a) { b(`${c}`) }</script><p class='#*$'>" + "plain words &amp; more " * 20 + "</p></html>"
    html = [good, "<p>" + "w%%% x&amp;&amp;&amp; " * 30 + "</p>", "<title>few words</title>", "", None, good + "<script " * 100_000, good + "<script>" * 100_000 + "<" * 100_000]
    pages = spark.createDataFrame([(i, str(i), h, None, None, None) for i, h in enumerate(html)], PAGES)
    got = {r.url: r.bad for r in url_filter.page_outcomes(pages).collect()}
    assert [got[str(i)] for i in range(7)] == [False, True, True, True, True, False, False]
