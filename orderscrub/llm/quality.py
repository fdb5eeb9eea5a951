"""Quality rules whose cutoffs are set under a guarantee from labelled documents.

Every document gets a few measures, each larger for worse text.  A rule rejects
a document whose measure reaches a cutoff from a fixed ladder.  Cutoffs are set in
each stratum (by default: language) in two steps.  A part of the labelled good
documents chooses them: again and again the cutoff is taken that catches most of the
labelled bad documents left, each good one lost counting ``GOOD_COST`` times.  The
other good documents certify what all rules reject together: cutoffs come down
their ladders to the chosen ones, one after the other, as long as an exact binomial
test shows that the share rejected is below the limit.  Each step rejects more than
the one before, and their order doesn't depend on the documents that certify, so
testing in order needs no correction; over strata the error probability is divided
(Bonferroni).  A stratum with too few labels gets no cutoffs.

Everything is built-in SQL functions; documents are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.tables import read_table, saved

#: Measures (SQL over the columns of ``measured``) and their ladders of cutoffs, loosest first.
RULES = {
    "symbols": ("n_symbols / n_words", (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    "capitals": ("n_capitals / word_chars", (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)),
    "repeated_words": ("n_repeat_words / n_words", (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7)),
    "long_words": ("word_chars / n_words", (5.5, 6.0, 6.5, 7.0, 8.0, 10.0, 12.0)),
    "short_words": ("-word_chars / n_words", (-4.5, -4.25, -4.0, -3.75, -3.5, -3.0, -2.5)),
}

#: Good documents lost that weigh as much as one bad document caught, inverted.
GOOD_COST = 10

#: One in so many labelled good documents chooses cutoffs; the others certify them.
CHOOSING = 4

#: More strata than this are joined by a shuffle instead of a broadcast.
_BROADCAST_STRATA = 10_000

_SPACE = r"[ \t\n\x0B\f\r]+"


def _repeated_words(grams: Column, sorted_grams: Column, n: int) -> Column:
    """Words covered by windows whose hash occurs twice; ``sorted_grams`` holds (hash, place) in order."""
    twin = lambda x, i: (F.get(sorted_grams, i - 1)["hash"] == x["hash"]) | (F.get(sorted_grams, i + 1)["hash"] == x["hash"])
    places = F.sort_array(F.transform(F.filter(sorted_grams, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["place"]))
    add = lambda state, place: F.struct((place + n).alias("end"), (state["words"] + place + n - F.greatest(state["end"], place)).alias("words"))
    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), add, lambda state: state["words"])


def measured(docs: DataFrame, window: int = 8) -> DataFrame:
    """``docs`` without its text, and the counts that rules and reports use (long); a null text has no words."""
    text = F.col("text")
    without = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    kept = [F.col(c) for c in docs.columns if c != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.withColumn("text", F.coalesce(text, F.lit(""))).select(
        *kept, F.array_remove(F.split(text, _SPACE), "").alias("_words"), lines.alias("_lines"),
        without(r"[#*$%&|<>]").alias("n_symbols"), without(r"\p{Lu}").alias("n_capitals"))
    counted = split.select(
        *kept, "n_symbols", "n_capitals", F.size("_words").alias("n_words"), F.char_length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    none = F.array().cast("array<bigint>")
    grams = F.when(F.col("n_words") >= window, F.transform(F.sequence(F.lit(1), F.greatest(F.col("n_words") - window + 1, F.lit(1))),
                                                          lambda i: F.xxhash64(F.slice("_hashes", i, window)))).otherwise(none)
    counts = ["n_symbols", "n_capitals", "n_words", "word_chars", "n_lines", "n_dup_lines"]
    windows = counted.select(*kept, *counts, grams.alias("_grams"))
    pairs = F.transform("_grams", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    ordered = windows.select(*kept, *counts, F.when(repeats, F.sort_array(pairs)).alias("_sorted"))
    repeated = F.coalesce(_repeated_words(F.col("_grams"), F.col("_sorted"), window), F.lit(0))
    return ordered.select(*kept, *[F.col(c).cast("long").alias(c) for c in counts], repeated.cast("long").alias("n_repeat_words"))


def most_rejected(good: Column, share: float, error: float) -> Column:
    """The largest k for which k rejected of ``good`` documents prove a rate below ``share``; -1 if none does.

    k proves it if a binomial variable of that rate is k or less with a
    probability of at most ``error``.  Terms are summed as logarithms.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = good * F.log(F.lit(1 - share))

    def step(state, k):
        term = F.when(k == 0, first).otherwise(state["term"] + F.log((good - k + 1) / k) + odds)
        high = F.greatest(state["total"], term)
        total = F.when(k == 0, first).otherwise(high + F.log(F.exp(state["total"] - high) + F.exp(term - high)))
        return F.struct(term.alias("term"), total.alias("total"), F.when(total <= F.log(F.lit(error)), k).otherwise(state["most"]).alias("most"))

    start = F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(good * share)), start, step, lambda s: s["most"])


def levels() -> Column:
    """For each rule, how many cutoffs of its ladder a document reaches (a document without words: none)."""
    reached = lambda sql, ladder: sum((F.coalesce(F.try_divide(*map(F.expr, sql.split(" / "))) >= c, F.lit(False)).cast("int") for c in ladder), F.lit(0))
    return F.array(*[reached(sql, ladder) for sql, ladder in RULES.values()])


def _few(strata: DataFrame) -> DataFrame:
    """A saved table with a row for each stratum, to be sent to all tasks if it is small: a large stratum then stays where its rows are."""
    return F.broadcast(strata) if strata.count() <= _BROADCAST_STRATA else strata


def certified_cutoffs(labelled: DataFrame, false_rejection: float, error: float) -> DataFrame:
    """stratum and cutoffs: for each rule the least level that it rejects, or null; one row for each stratum.

    ``labelled`` has doc_id, stratum, good (boolean, null is left out) and levels.  All
    rules together reject at most a share ``false_rejection`` of the good
    documents of each stratum, but for a probability of ``error`` over all strata.
    """
    labelled = saved(labelled.where("good is not null").withColumn("chooses", F.pmod(F.xxhash64("doc_id"), F.lit(CHOOSING)) == 0))
    good, bad, steps = F.col("good") & F.col("chooses"), ~F.col("good"), max(len(ladder) for _, ladder in RULES.values())
    level = lambda rule: F.get("levels", F.lit(rule))
    gain = lambda rule, t: F.count_if(bad & (level(rule) >= t)) - GOOD_COST * CHOOSING * F.count_if(good & (level(rule) >= t))
    options = F.array(*[F.struct(gain(rule, t).alias("gain"), F.lit(t).alias("level"), F.lit(rule).alias("rule"))
                        for rule, (_, ladder) in enumerate(RULES.values()) for t in range(1, len(ladder) + 1)])
    strata, chosen, left = labelled.select("stratum").distinct(), [], labelled
    for _ in RULES:  # each time the cutoff that catches most of what is left
        best = saved(left.groupBy("stratum").agg(F.array_max(options).alias("best")).where("best.gain > 0"))
        if best.isEmpty():
            break
        chosen.append(best.select("stratum", F.lit(len(chosen)).alias("place"), "best.rule", "best.level"))
        left = left.join(_few(best), "stratum").where(F.get("levels", F.col("best.rule")) < F.col("best.level")).drop("best")
    none = F.array().cast("array<struct<place: int, rule: int, level: int>>")
    if not chosen:
        return strata.select("stratum", F.array(*[F.lit(None).cast("int")] * len(RULES)).alias("cutoffs"))
    order = reduce(DataFrame.unionByName, chosen).groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("place", "rule", "level"))).alias("order"))
    order = saved(strata.join(order, "stratum", "left").withColumn("order", F.coalesce("order", none)))

    # Cutoffs come down their ladders one step at a time, one rule after the other; a document is lost from a certain step on.
    since = F.array_min(F.transform("order", lambda x: F.when(F.get("levels", x["rule"]) >= x["level"],
                                                              (x["place"] + 1) * steps - (F.get("levels", x["rule"]) - x["level"]))))
    certifying = labelled.where("good and not chooses").join(_few(order), "stratum").withColumn("since", since)
    tallies = certifying.groupBy("stratum").agg(F.count("*").alias("good"), F.array(*[F.count_if(F.col("since") <= k) for k in range(1, steps * len(RULES) + 1)]).alias("lost"))
    most = tallies.withColumn("most", most_rejected(F.col("good"), false_rejection, error / max(1, order.count())))
    allowed = order.join(most.select("stratum", F.size(F.filter("lost", lambda x: x <= F.col("most"))).alias("allowed")), "stratum", "left")
    reached = lambda x: F.when(F.col("allowed") > x["place"] * steps, x["level"] + F.greatest((x["place"] + 1) * steps - F.col("allowed"), F.lit(0)))
    cutoff = lambda rule: F.array_min(F.transform(F.filter("order", lambda x: x["rule"] == rule), reached))
    return allowed.select("stratum", F.array(*[cutoff(rule) for rule in range(len(RULES))]).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``docs`` without its text, and the counts of ``measured``, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 percent of them in 8-word
    windows that occur twice.  kept: neither that nor rejected by a rule.
    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown); without
    labels only base_failed decides.  A null or empty text fails.  A null
    stratum is one of its own.  Repeated documents are judged alike; a document
    labelled twice counts twice.  Columns named like the new ones are dropped.
    """
    new = ["n_symbols", "n_capitals", "n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "levels", "cutoffs", "stratum"]
    within = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    plain = docs.withColumn("_stratum", within).drop(*new)
    counts = saved(measured(plain).withColumnRenamed("_stratum", "stratum").withColumn("levels", levels()))
    good = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    beyond_base = F.transform("levels", lambda level: F.when(failed, 0).otherwise(level))  # cutoffs neither catch nor lose what fails anyway
    cutoffs = saved(certified_cutoffs(counts.select("doc_id", "stratum", beyond_base.alias("levels")).join(good, "doc_id"), false_rejection, error))
    rejected = F.exists(F.arrays_zip("levels", "cutoffs"), lambda x: F.coalesce(x["levels"] >= x["cutoffs"], F.lit(False)))
    return (counts.join(_few(cutoffs), "stratum", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(rejected, F.lit(False)))
            .drop("stratum", "levels", "cutoffs"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that the base rules use."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    found = judge(docs, read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
