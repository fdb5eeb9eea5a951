"""Small documents for the tests, with rows that operators must survive."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                          T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])

WORDS = "the and of to river stone light under garden paper quiet seven north harbour öl été ñandú 12 word".split()


def prose(rng: random.Random, n: int) -> str:
    """Invented prose of ``n`` words."""
    return " ".join(rng.choice(WORDS) + (rng.choice(["", "", "s", "ing", ",", ".\n"])) for _ in range(n))


def texts(seed: int = 1) -> list:
    """Invented texts with copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(seed)
    passage, long = prose(rng, 60), prose(rng, 6000)
    out = [None, "", " \n\t ", "word", "a b", "  x  　y", long, long + " end"]
    for _ in range(30):
        own = prose(rng, rng.randint(1, 200))
        out.append(own)
        if rng.random() < 0.5:
            out.append(f"{prose(rng, 20)} {passage} {prose(rng, 20)}")
        if rng.random() < 0.4:
            out += [own, own.replace("river", "RIVER"), own + " more", f"{own}\n{own}"]
    return out


def documents(spark, rows=None):
    """A table of documents from texts, or from (doc_id, text) pairs."""
    rows = rows if rows is not None else list(enumerate(texts()))
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows], DOCUMENTS)
