"""Rules against a plain version; the character model on held-out addresses."""

import random
import re

from pyspark.sql import functions as F

from orderscrub.llm import url_filter

ODD = [None, "", "no scheme", "http://", "http://COM/", "http://x.com", "https://www.Example.com/en/1?x#y", "http://example.com/en/", "http://notexample.com/en/",
       "http://a.example.com/en", "http://a.net/es/1", "http://net/fr/", "http://a.net?://b.com/", "x://é.org/ñ://q.com/", "http://a.org/%20"]


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(r), r, v) for r, v in url_filter.RULES if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def addresses(n, seed=2):
    rng = random.Random(seed)
    name = lambda: "".join(rng.choice("bcdfgl") + rng.choice("aeiou") for _ in range(4))
    return [f"http://{name()}.example.{rng.choice(['com', 'net', 'org'])}/{rng.choice(['en', 'es', 'fr', 'de'])}/{rng.randint(1, 9999)}" for _ in range(n)]


def test_rules_and_repeated_rows(spark):
    rows = list(enumerate(ODD + addresses(300))) + [(0, None), (5, ODD[5])]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("score", F.lit("x"))).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "") for r in got) == sorted((i, *plain(u)[:2], plain(u)[2] or "") for i, u in rows)
    said = {i: plain(u)[3] for i, u in rows}
    assert all(r.verdict == said[r.page_id] for r in got if said[r.page_id])
    assert {r.verdict for r in got} == {"allow", "block"}


def test_model_tells_undecided_addresses_apart(spark):
    # Blocked training addresses sell something; the undecided ones on .org are of either kind.
    rng = random.Random(7)
    good = [f"http://{a}{b}.{{}}/wiki/{a}" for a in ("stone", "river", "garden", "paper") for b in range(200)]
    bad = [f"http://{a}{b}-casino.{{}}/es/win-bonus-{a}" for a in ("stone", "river", "garden", "paper") for b in range(200)]
    urls = [u.format("com") for u in good] + [u.format("net") for u in bad] + [u.format("org") for u in rng.sample(good, 100) + rng.sample(bad, 100)]
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert sum(got[i] == "allow" for i in range(1600, 1700)) >= 95
    assert sum(got[i] == "block" for i in range(1700, 1800)) >= 95


def test_missing_training_data_allows(spark):
    frame = lambda urls: spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert url_filter.filter_urls(frame([])).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(frame(["http://a.org/", None])).collect()} == {"allow"}
