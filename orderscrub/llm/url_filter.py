"""Allow or block web pages by their address: stated rules first, a character language model for the rest.

Addresses that the rules decide are the training data.  Two variable-order
Markov models over characters, one for allowed and one for blocked addresses,
back off from three characters of context to none (Witten-Bell smoothing: the
more different characters follow a context, the more its shorter contexts
count).  An address is scored by the difference of its log-likelihoods, divided
by its length.  One in five of the decided addresses is held out, and the block
threshold is the score that all but a stated share of the held-out allowed ones
exceed.

Everything is built-in SQL functions.  Characters are mapped to an alphabet of
fixed size, so the model has a bounded number of rows however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscrub.llm.tables import read_table, saved

#: Host and path of each rule and its verdict.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters and signs that the model tells apart; digits count as 0, all others as ~.  At most 38**4 rows.
_SIGNS = "/.:-_?=&#%"
_ALPHABET = len(_LOWER) + len(_SIGNS) + 2
_CONTEXT = 3


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for null and for an address without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits an address, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, said in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(said)).otherwise(verdict)
    return name, verdict


def _grams(url: Column) -> Column:
    """Every character of an address behind its context."""
    plain = F.regexp_replace(F.translate(url, _UPPER + "123456789", _LOWER + "0" * 9), f"[^a-z0{_SIGNS}]".replace("-", r"\-"), "~")
    padded = F.concat(F.lit("^" * _CONTEXT), plain)
    return F.transform(F.sequence(F.lit(1), F.char_length(url)), lambda i: F.substring(padded, i, F.lit(_CONTEXT + 1)))


def _likelihood(count: str) -> Column:
    """Smoothed probability of a gram's last character, from counts by gram."""
    chance = F.lit(1.0 / _ALPHABET)
    for length in range(1, _CONTEXT + 1):
        context = Window.partitionBy(F.substring("gram", _CONTEXT + 1 - length, length))
        both = Window.partitionBy(F.substring("gram", _CONTEXT + 1 - length, length + 1))
        kinds = F.size(F.collect_set(F.when(F.col(count) > 0, F.substring("gram", _CONTEXT + 1, 1))).over(context))
        total = F.sum(count).over(context)
        chance = F.when(total > 0, (F.sum(count).over(both) + kinds * chance) / (total + kinds)).otherwise(chance)
    return chance


def filter_urls(pages: DataFrame, rules=RULES, lost: float = 0.01) -> DataFrame:
    """page_id, host, path, rule (null if none fits), score and verdict (allow or block) for every page.

    The longest fitting rule decides.  Other pages are blocked if their score is
    below that of all but a share ``lost`` of the held-out allowed addresses.
    They are allowed if either kind of training address is missing, or the
    address is null or empty.  Rows are kept as they are; a repeated page_id
    gives repeated rows.  Other columns aren't read.
    """
    host, path = address_parts(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    told = split.select("*", rule.alias("rule"), said.alias("said"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))

    count = lambda verdict: F.count_if((F.col("said") == verdict) & ~F.col("held_out")).cast("double")
    grams = told.where(F.length("url") > 0).select("said", "held_out", F.explode(_grams(F.col("url"))).alias("gram"))
    counts = grams.groupBy("gram").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    model = saved(counts.select("gram", (F.log(_likelihood("allowed")) - F.log(_likelihood("blocked"))).alias("gain")))

    # One row for each different address; a page's score is looked up by it.
    parts = told.where(F.length("url") > 0).select("url").distinct().select("url", F.explode(_grams(F.col("url"))).alias("gram"))
    scores = parts.join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("gain").alias("score"))
    judged = saved(told.join(scores, "url", "left"))
    known = judged.agg(F.percentile_approx(F.when(F.col("held_out") & (F.col("said") == "allow"), F.col("score")), lost, 10_000).alias("least"),
                       F.count_if(F.col("said") == "block").alias("blocked")).first()
    least = known["least"] if known["blocked"] and known["least"] is not None else float("-inf")
    verdict = F.coalesce(F.col("said"), F.when(F.col("score") < least, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to allow or block by their address."""
    return filter_urls(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
