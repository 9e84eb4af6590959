"""URL rules against plain Python, and templates on made-up hosts."""

import re

from pyspark.sql import functions as F

from pawlytics.llm.jobs import PAGE_RULES, judged_urls
from pawlytics.llm.url_filter import ALLOW, BLOCK, Rule, judge

SCHEMA = "page_id long, url string, host int, template string"


def expected(url):
    """Host, path, rule and verdict (None if no rule fits), by string operations."""
    _, found, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest, maxsplit=1)[0] if found else ""
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in PAGE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def check(df, urls):
    rows = df.collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in (ALLOW, BLOCK)


def test_rules_equal_plain_python(spark):
    urls = [
        None, "", "no scheme.com/", "http://", "http://com", "http://com/", "http://COM/x", "https://Example.com/en/1?a=/b", "https://a.example.com/en",
        "https://www.example.com/en/x#y", "x://m.www.example.com/en//", "http://badexample.com/en/1", "http://a.net/es/1", "http://net/fr/", "http://a.net/de/",
        "http://ÀB.org/é?x", "http://a.com?x=/en/", "http://a.com#/", "a://b://c.com/d", "http://\n.com/\n/x", "http://a.com/" + "x/" * 50_000, "http://a.com/" + "x/" * 50_000,
    ]
    check(judge(spark.createDataFrame([(i, u, 1, "clash") for i, u in enumerate(urls)], SCHEMA), PAGE_RULES), dict(enumerate(urls)))
    assert judge(spark.createDataFrame([], SCHEMA), PAGE_RULES).count() == 0


def test_given_pages(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        found = judged_urls(spark, folder)
        check(found.dropDuplicates(["page_id"]), urls)
        assert found.count() == spark.read.parquet(f"{folder}/pages.parquet").count()


def test_templates_learn_from_labelled_pages(spark):
    """Made-up shop: numbers from 1000 on are labelled by the rules, those from 2000 on are not."""
    urls = [f"http://shop.test/{part}/{n}" for part in ("promo", "deals", "item") for n in [*range(1000, 1060), *range(2000, 2060)]]
    urls += [f"http://shop.test/about/{n}/team" for n in range(40)] + [f"http://other.test/promo/{n}" for n in range(40)]
    rules = [Rule("shop.test", "/promo/1", BLOCK), Rule("shop.test", "/deals/1", BLOCK), Rule("shop.test", "/item/1", ALLOW)]
    found = judge(spark.createDataFrame([(i, u, 1, "") for i, u in enumerate(urls)], SCHEMA), rules).where("rule is null")
    parts = {(r.host, r.part, r.verdict, r.template) for r in found.withColumn("part", F.split("path", "/")[1]).collect()}
    assert parts == {
        ("shop.test", "promo", BLOCK, "/deals|promo/*"),
        ("shop.test", "deals", BLOCK, "/deals|promo/*"),
        ("shop.test", "item", ALLOW, "/item/*"),
        ("shop.test", "about", ALLOW, "/about/*/team"),
        ("other.test", "promo", ALLOW, "/promo/*"),
    }


def test_no_python_on_the_way(spark, medium_dir):
    plan = judged_urls(spark, medium_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
