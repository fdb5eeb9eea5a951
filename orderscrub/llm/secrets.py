"""Find credentials in texts with regular expressions and a trigram index.

Every rule is a regular expression.  From its parse tree follows a Boolean
query over trigrams (three bytes in a row, in lower case) that any match must
satisfy: ``AKIA...`` needs ``aki`` and ``kia``; an alternation needs the
trigrams of one of its branches.  For a batch of texts an inverted index lists
which texts hold which of the queries' trigrams; postings are intersected and
united as the query says, and only the candidates are searched.  A rule without
mandatory trigrams, such as a run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

import re
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.arrays import flat_bytes, lower, slices
from orderscrub.llm.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: ``group`` of a match must have ``least`` characters."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0
    flags: int = 0


BASE_RULES = (
    Rule("assign", rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, re.IGNORECASE),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", rb"[0-9a-f]{16,}"),
)

#: Published formats of credentials that carry a fixed prefix.
FORMAT_RULES = (
    Rule("github", rb"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", rb"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", rb"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", rb"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", rb"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", rb"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)

ANY = ("and", frozenset())  # a query that every text satisfies


def trigram_query(pattern: bytes, flags: int = 0):
    """The Boolean query that follows from a pattern: ("and" | "or", {trigrams as 3 bytes, or queries})."""

    def joined(kind: str, parts) -> tuple:
        parts = frozenset(parts)
        if kind == "or" and ANY in parts:
            return ANY
        parts -= {ANY}
        return next(iter(parts)) if len(parts) == 1 and isinstance(next(iter(parts)), tuple) else (kind, parts)

    def walk(tree) -> tuple:
        needs, run = [], b""

        def close():
            nonlocal run
            needs.extend(run[i:i + 3] for i in range(len(run) - 2))
            run = b""

        for code, value in tree:
            if code is codes.LITERAL and value < 128:
                run += bytes([value]).lower()
                continue
            if code is codes.AT:  # takes no character
                continue
            close()
            if code is codes.SUBPATTERN:
                needs.append(walk(value[3]))
            elif code is codes.BRANCH:
                needs.append(joined("or", map(walk, value[1])))
            elif code in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[0] > 0:
                needs.append(walk(value[2]))
        close()
        return joined("and", needs)

    return walk(parser.parse(pattern, flags))


def trigrams(query) -> set[bytes]:
    """All trigrams that a query names."""
    return set().union(*({x} if isinstance(x, bytes) else trigrams(x) for x in query[1]))


class Scanner:
    """Compiled rules and the index of the trigrams that their queries name."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern, r.flags)) for r in rules]
        self.named = sorted(set().union(*(trigrams(q) for *_, q in self.rules)))
        self.numbers = np.zeros(1 << 24, np.uint8 if len(self.named) < 255 else np.uint16)
        for i, t in enumerate(self.named):
            self.numbers[int.from_bytes(t, "big")] = i + 1

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[bytes, np.ndarray]:
        """For each named trigram, which texts hold it."""
        folded = lower(data).astype(np.uint32)
        number = self.numbers[(folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]] if len(data) > 2 else np.empty(0, np.uint8)
        at = np.flatnonzero(number)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[text + 1]
        held = np.zeros((len(self.named) + 1, len(offsets) - 1), bool)
        held[number[at[inside]], text[inside]] = True
        return {t: held[i + 1] for i, t in enumerate(self.named)}

    def candidates(self, query, postings: dict, n: int) -> np.ndarray:
        """Texts that satisfy a query."""
        kind, parts = query
        if not parts:
            return np.ones(n, bool)
        each = [postings[x] if isinstance(x, bytes) else self.candidates(x, postings, n) for x in parts]
        return (np.logical_and if kind == "and" else np.logical_or).reduce(each)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By text: (start, rule number, end) in characters, in order."""
        postings, raw, found = self.postings(data, offsets), memoryview(data.tobytes()), {}
        for number, (rule, pattern, query) in enumerate(self.rules):
            for text in np.flatnonzero(self.candidates(query, postings, len(offsets) - 1)).tolist():
                for m in pattern.finditer(raw[offsets[text]:offsets[text + 1]]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.setdefault(text, []).append((m.start(), number, m.end()))
        for text, own in found.items():
            place = np.concatenate([[0], np.cumsum((data[offsets[text]:offsets[text + 1]] & 0xC0) != 0x80)])  # characters before each byte
            found[text] = sorted((int(place[a]), k, int(place[b])) for a, k, b in own)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs``, and ``secrets``: an array of (kind, start, end), by start and then by rule.

    Start and end count characters from 0; end is exclusive.  Matches of one
    rule don't overlap; those of different rules may.  A null or empty text has
    none.  Repeated rows are searched alike.  A column named secrets is replaced.
    """
    docs = docs.drop("secrets")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        scanner = Scanner(rules)
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            secrets = [[] for _ in range(batch.num_rows)]
            for a, b in slices(offsets, 2 << 20):
                own = offsets[a:b + 1]
                for text, spans in scanner.spans(data[own[0]:own[-1]], own - own[0]).items():
                    secrets[a + text] = [{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(secrets, kind)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(search, f"{schema}, secrets array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; texts without secrets stay as they are."""
    found = find_secrets(docs, rules)

    def merge(state, span):
        text, at = state["text"], state["at"]
        gap = F.substring(F.col("text"), at + 1, F.greatest(span["start"].cast("int") - at, F.lit(0)))
        fresh = span["start"] >= at
        return F.struct(F.when(fresh, F.concat(text, gap, F.lit(mark))).otherwise(text).alias("text"), F.greatest(at, span["end"].cast("int")).alias("at"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text")))
    clean = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), merge, rest)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by base kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(told(base), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))
