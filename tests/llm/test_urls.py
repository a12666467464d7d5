"""URL parts and rules against plain Python, and the character models on made-up hosts."""

import random
import re

from skirmish.llm.urls import RULES, filter_urls


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.split(r"[?#]", rest[len(host):])[0]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == (name := r.prefix.partition("/")[0]) or host.endswith("." + name)) and path.startswith(r.prefix[len(name):])]
    return max(fits, key=lambda r: len(r.prefix), default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.NET/en/x?q=/de/", "http://example.net/EN/", "x://example.com/de/",
            "http://notexample.com/de/1", "http://a.net", "http://a.net?x/", "http://net/", "http://É.org/fr/a#b", "a://b://c.org/fr/",
            "http://x.org/fr\n/", "http://x.org\n/fr/"]
    rows = filter_urls(spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rule = plain_rule(*plain_parts(urls[r.page_id]))
        assert (r.host, r.path) == plain_parts(urls[r.page_id])
        assert r.rule == (rule and rule.prefix)
        assert r.verdict == (rule.verdict if rule else r.verdict) and r.verdict in ("allow", "block")


def test_models_carry_rules_over_to_other_urls(spark):
    """Made-up hosts: blocked ones sell things, accepted ones are about schools."""
    rng = random.Random(1)
    host = lambda words: "-".join(rng.choice(words) for _ in range(2)) + str(rng.randint(1, 99))
    bad, good = ["casino", "pills", "cheap", "winner"], ["school", "library", "museum", "science"]
    urls = [f"http://{host(bad)}.net/a" for _ in range(300)] + [f"http://{host(good)}.example.net/en/a" for _ in range(300)]
    held_out = [f"http://{host(bad)}.info/a" for _ in range(50)] + [f"http://{host(good)}.info/a" for _ in range(50)]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls + held_out)), "page_id long, url string")).collect()
    right = sum(r.verdict == ("block" if r.page_id < 650 else "allow") for r in rows if r.page_id >= 600)
    assert right >= 90


def test_models_read_site_names_and_queries(spark):
    """Made-up URLs that differ only in the registered name, or only in the query."""
    rng = random.Random(2)
    bad, good = ["casino", "pills", "winner"], ["school", "library", "museum"]
    name = lambda words: rng.choice(words) + str(rng.randint(1, 99))
    site, query = (lambda words, end: f"http://www.{name(words)}.{end}"), (lambda words, end: f"http://www.site.{end}?topic={name(words)}")
    for url in (site, query):
        urls = [url(bad, "net/") if url is site else url(bad, "net/a") for _ in range(300)]
        urls += [url(good, "org/fr/") if url is site else url(good, "org/fr/a") for _ in range(300)]
        held_out = [url(words, "info/a") for words in (bad, good) for _ in range(50)]
        rows = filter_urls(spark.createDataFrame(list(enumerate(urls + held_out)), "page_id long, url string")).collect()
        assert len(rows) == 700
        assert sum(r.verdict == ("block" if r.page_id < 650 else "allow") for r in rows if r.page_id >= 600) >= 90


def test_without_examples_urls_are_allowed(spark):
    schema = "page_id long, url string"
    assert filter_urls(spark.createDataFrame([], schema)).count() == 0
    rows = filter_urls(spark.createDataFrame([(1, "http://a.info/"), (1, "http://a.info/"), (None, None)], schema)).collect()
    assert [r.verdict for r in rows] == ["allow"] * 3
