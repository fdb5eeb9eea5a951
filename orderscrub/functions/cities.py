"""City spelling rules.

Raw city text is misspelt in many ways (swapped or dropped letters, country
suffixes, other case).  The rules below map it to 33 canonical city names.
They are data: five batches, each guarded by a range of the folded text's
first letters, and one patch that wins over every batch.  Inside a batch the
first branch that matches gives the label; a value that falls in a batch but
matches no branch passes through unchanged.  Every guard and branch reads the raw
value, so rules never feed each other.

Up to I, branches look for prefixes and parts of names.  From L on they follow
from the names themselves: the first word of the text is one edit away from the
name, or two that only move letters (``Lonodn``, ``Prtoo``).  So ``Lima`` isn't
Milan, though it has the same letters but one.

Two presets:

* ``corrected`` trims spaces first, reads Cyrillic look-alike letters as the
  Latin letters they imitate (so ``Lisbоn`` with a Cyrillic ``о`` is Lisbon),
  lets values no batch covers pass through, and spells three patterns with
  Latin letters.
* ``as_written`` reproduces the original script: no trimming, values outside
  every batch (initials J and K, leading spaces, digits) become NULL, and the
  three patterns keep the Cyrillic look-alike letters they were typed with.
  From L on both presets follow the names.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscrub.functions import registry
from orderscrub.functions.registry import sql_string
from orderscrub.functions.text import ColumnOrName


@dataclass(frozen=True)
class Branch:
    """One rule: ``label`` applies when the folded text starts with a prefix, contains a part or begins with a word like ``name``."""

    label: str
    prefixes: tuple[str, ...] = ()
    parts: tuple[str, ...] = ()
    name: str = ""


@dataclass(frozen=True)
class Batch:
    """Rules for folded texts ``t`` with ``low <= t < high`` (no upper bound when ``high`` is None)."""

    name: str
    low: str
    high: str | None
    branches: tuple[Branch, ...]


def _b(label: str, prefixes: str = "", parts: str = "") -> Branch:
    return Branch(label, tuple(prefixes.split()), tuple(parts.split()))


#: The names that the rules produce.
CANONICAL_CITIES = (
    "Amsterdam", "Antwerp", "Barcelona", "Bergen", "Berlin", "Birmingham", "Brussels", "Copenhagen", "Dublin", "Geneva", "Glasgow",
    "Gothenburg", "Hamburg", "Leeds", "Lisbon", "London", "Lyon", "Madrid", "Manchester", "Marseille", "Milan", "Munich", "Naples",
    "Oslo", "Paris", "Porto", "Rome", "Rotterdam", "Salzburg", "Stockholm", "Valencia", "Vienna", "Zurich",
)


def _similar(name: str, low: str, high: str | None) -> Batch:
    """A batch for misspellings that begin in a range of letters: those of names with one of these as first or second letter."""
    inside = lambda letter: letter >= low and (high is None or letter < high)
    return Batch(name, low, high, tuple(Branch(c, name=c.lower()) for c in CANONICAL_CITIES if any(map(inside, c[:2].lower()))))


# Up to I: the city rules of the original cleaning script, batch by batch and
# branch by branch in their original order, folded to lower case.  Each line reads
# label, prefixes (text starts with one), parts (text contains one).
# Three parts of the C-I batch hold Cyrillic look-alike letters as typed:
# U+0435 in "pnеh" and "оеnh", U+043E in "оеnh" and "оteh".
CITY_BATCHES_AS_WRITTEN = (
    Batch("a", "a", "b", (
        _b("Antwerp", "", "twe nwerp ntwre ntewr nwt"),
        _b("Amsterdam", "", "msterd msted mstred msterad smte mset mtse"),
        _b("Barcelona", "", "arcelona celon"),
        _b("Hamburg", "", "hmburg"),
        _b("Madrid", "", "mdrid"),
        _b("Manchester", "", "mnchester"),
        _b("Marseille", "", "mrseille"),
        _b("Valencia", "", "vlencia"),
        _b("Salzburg", "", "slzburg"),
        _b("Paris", "", "pris"),
        _b("Naples", "", "nples"),
    )),
    Batch("b", "b", "c", (
        _b("Barcelona", "barcelon", "reclon crelo celno racel arc"),
        _b("Bergen", "berg", "egre rege ereg"),
        _b("Berlin", "berl", "elri reli eril"),
        _b("Birmingham", "birmingh", "irimn rimingh irm"),
        _b("Brussels", "brussel", "rsuse ruses ursse russ"),
    )),
    Batch("c_to_i", "c", "j", (
        _b("Copenhagen", "", "ope pnеh оеnh epnh ehag nhag"),
        _b("Dublin", "", "ubl bul ubi ulb"),
        _b("Geneva", "", "enev gnev enve enea eenv neev"),
        _b("Glasgow", "glas", "lsag lagso alsg"),
        _b("Gothenburg", "goth", "tohen оteh ohte hnbu"),
        _b("Hamburg", "", "ambu mabur amub ambr abmu"),
        _b("Berlin", "ebrlin"),
        _b("Bergen", "ebrgen"),
        _b("Leeds", "eleds"),
        _b("Lisbon", "ilsbon"),
        _b("Milan", "imlan"),
        _b("Vienna", "ivenna"),
        _b("Birmingham", "ibrmingham"),
    )),
    _similar("l_to_n", "l", "o"),
    _similar("o_to_z", "o", None),
)

# The last fix of the original script: raw values starting with this prefix
# become Birmingham, whatever the batches said.
CITY_PATCHES = (_b("Birmingham", "bimringham"),)

# Lower-case Cyrillic letters that look like Latin ones, and the Latin letters they imitate.
LOOKALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "ԝ": "w", "х": "x", "у": "y",
}
LOOKALIKE_FROM = "".join(LOOKALIKES)
LOOKALIKE_TO = "".join(LOOKALIKES.values())


def _latin(text: str) -> str:
    return "".join(LOOKALIKES.get(ch, ch) for ch in text)


def _latinized(batches: tuple[Batch, ...]) -> tuple[Batch, ...]:
    return tuple(
        Batch(
            b.name,
            b.low,
            b.high,
            tuple(
                Branch(br.label, tuple(map(_latin, br.prefixes)), tuple(map(_latin, br.parts)), br.name)
                for br in b.branches
            ),
        )
        for b in batches
    )


# Corrected rules: the same branches with the look-alike letters spelt in Latin.
CITY_BATCHES = _latinized(CITY_BATCHES_AS_WRITTEN)

BATCH_NAMES = tuple(b.name for b in CITY_BATCHES)


def batches_for(preset: str) -> tuple[Batch, ...]:
    if preset == "corrected":
        return CITY_BATCHES
    if preset == "as_written":
        return CITY_BATCHES_AS_WRITTEN
    raise ValueError(f"unknown preset {preset!r}")


def _letters(word: str) -> str:
    return f"array_join(array_sort(split({word}, '')), '')"


def branch_sql(folded: str, branch: Branch) -> str:
    """SQL that tests the folded text for one branch."""
    if branch.name:
        word, name = f"regexp_extract({folded}, '^[a-z]+', 0)", sql_string(branch.name)
        edits = f"levenshtein({word}, {name}, 2)"  # -1 beyond two
        return f"({edits} BETWEEN 0 AND 1 OR {edits} = 2 AND {_letters(word)} = {sql_string(''.join(sorted(branch.name)))})"
    alternatives = []
    if branch.prefixes:
        alternatives.append("^(?:" + "|".join(re.escape(p) for p in branch.prefixes) + ")")
    if branch.parts:
        alternatives.append("(?:" + "|".join(re.escape(p) for p in branch.parts) + ")")
    return f"{folded} RLIKE {sql_string('|'.join(alternatives))}"


def _guard_sql(folded: str, batch: Batch) -> str:
    guard = f"{folded} >= {sql_string(batch.low)}"
    if batch.high is not None:
        guard += f" AND {folded} < {sql_string(batch.high)}"
    return f"({guard})"


def in_batch(folded: Column, batch: Batch) -> Column:
    """Guard of a batch, on the folded (lower-case) text, by code point."""
    guard = folded >= F.lit(batch.low)
    if batch.high is not None:
        guard = guard & (folded < F.lit(batch.high))
    return guard


def batch_sql(raw: str, batch: Batch) -> str:
    """SQL for one batch's dry run: label of the first matching branch, else the text."""
    folded = f"lower({raw})"
    whens = " ".join(
        f"WHEN {branch_sql(folded, br)} THEN {sql_string(br.label)}" for br in batch.branches
    )
    return f"CASE {whens} ELSE {raw} END"


def _folded_sql(value: str, latin: bool) -> str:
    folded = f"lower({value})"
    if latin:
        folded = f"translate({folded}, {sql_string(LOOKALIKE_FROM)}, {sql_string(LOOKALIKE_TO)})"
    return folded


def canonicalize_sql(raw: str, batches: tuple[Batch, ...], patches: tuple[Branch, ...] = CITY_PATCHES,
                     trim: bool = True, uncovered_passes: bool = True, latin: bool = False) -> str:
    """SQL for the guarded rule chain; see ``canonicalize``."""
    value = f"trim({raw})" if trim else raw
    folded = _folded_sql(value, latin)
    whens = [f"WHEN {branch_sql(folded, p)} THEN {sql_string(p.label)}" for p in patches]
    for batch in batches:
        guard = _guard_sql(folded, batch)
        whens += [
            f"WHEN {guard} AND {branch_sql(folded, br)} THEN {sql_string(br.label)}"
            for br in batch.branches
        ]
    covered = " OR ".join(_guard_sql(folded, b) for b in batches)
    whens.append(f"WHEN {covered} THEN {value}")
    tail = f" ELSE {value}" if uncovered_passes else ""
    return "CASE " + " ".join(whens) + tail + " END"


_BATCH_FUNCTIONS = {
    (preset, b.name): registry.define(f"scrub_city_batch_{b.name}_{preset}", "s STRING", "STRING", batch_sql("s", b))
    for preset in ("corrected", "as_written")
    for b in batches_for(preset)
}

STANDARDIZE_CITY = registry.define(
    "scrub_standardize_city", "s STRING", "STRING",
    canonicalize_sql("s", CITY_BATCHES, CITY_PATCHES, trim=True, uncovered_passes=True, latin=True),
)
STANDARDIZE_CITY_AS_WRITTEN = registry.define(
    "scrub_standardize_city_as_written", "s STRING", "STRING",
    canonicalize_sql("s", CITY_BATCHES_AS_WRITTEN, CITY_PATCHES, trim=False, uncovered_passes=False),
)


def apply_batch(c: ColumnOrName, batch: Batch, preset: str = "as_written") -> Column:
    """Label of the first matching branch of one batch, else the text unchanged.

    This is the dry-run view of a batch; the guard is not applied.
    """
    name = _BATCH_FUNCTIONS.get((preset, batch.name))
    if name is None or batch not in batches_for(preset):
        name = registry.define(
            "scrub_city_batch_" + hashlib.sha1(repr(batch).encode()).hexdigest()[:16], "s STRING", "STRING",
            batch_sql("s", batch),
        )
    return registry.call(name, c)


def canonicalize(
    c: ColumnOrName,
    batches: tuple[Batch, ...],
    patches: tuple[Branch, ...] = CITY_PATCHES,
    trim: bool = True,
    uncovered_passes: bool = True,
    latin: bool = False,
) -> Column:
    """Map raw text to a canonical label with guarded rule batches.

    Patches come first, then each batch's branches under its guard; a value in
    a batch that no branch matches keeps its text.  A value outside every batch
    keeps its text when ``uncovered_passes`` is set, else it becomes NULL.
    With ``latin``, look-alike letters are read as Latin for guards and patterns.
    """
    body = canonicalize_sql("s", batches, patches, trim, uncovered_passes, latin)
    name = registry.define("scrub_canonicalize_" + hashlib.sha1(body.encode()).hexdigest()[:16], "s STRING", "STRING", body)
    return registry.call(name, c)


def standardize_city(c: ColumnOrName) -> Column:
    """Canonical city under the corrected rules: trim, batches, patch, pass-through."""
    return registry.call(STANDARDIZE_CITY, c)


def standardize_city_as_written(c: ColumnOrName) -> Column:
    """Canonical city exactly as the original script computes it."""
    return registry.call(STANDARDIZE_CITY_AS_WRITTEN, c)


def rule_ids(batches: tuple[Batch, ...], patches: tuple[Branch, ...] = CITY_PATCHES) -> list[tuple[str, int, str]]:
    """Every rule as (batch name, 1-based branch number, label); patches form the batch ``patch``."""
    out = [("patch", i + 1, p.label) for i, p in enumerate(patches)]
    for b in batches:
        out += [(b.name, i + 1, br.label) for i, br in enumerate(b.branches)]
    return out


def deciding_rule_sql(raw: str, batches: tuple[Batch, ...], patches: tuple[Branch, ...] = CITY_PATCHES,
                      trim: bool = True, latin: bool = False) -> str:
    """SQL naming the rule that decides a value, as ``batch:branch``; a covered but unmatched
    value gives ``batch:0`` and a value outside every batch NULL."""
    value = f"trim({raw})" if trim else raw
    folded = _folded_sql(value, latin)
    whens = [f"WHEN {branch_sql(folded, p)} THEN 'patch:{i + 1}'" for i, p in enumerate(patches)]
    for batch in batches:
        guard = _guard_sql(folded, batch)
        whens += [
            f"WHEN {guard} AND {branch_sql(folded, br)} THEN '{batch.name}:{i + 1}'"
            for i, br in enumerate(batch.branches)
        ]
        whens.append(f"WHEN {guard} THEN '{batch.name}:0'")
    return "CASE " + " ".join(whens) + " END"


DECIDING_RULE = {
    "corrected": registry.define("scrub_city_rule_corrected", "s STRING", "STRING",
                                 deciding_rule_sql("s", CITY_BATCHES, CITY_PATCHES, trim=True, latin=True)),
    "as_written": registry.define("scrub_city_rule_as_written", "s STRING", "STRING",
                                  deciding_rule_sql("s", CITY_BATCHES_AS_WRITTEN, CITY_PATCHES, trim=False)),
}


def deciding_rule(c: ColumnOrName, preset: str = "corrected") -> Column:
    """``batch:branch`` of the rule that decides the city (see ``deciding_rule_sql``)."""
    return registry.call(DECIDING_RULE[preset], c)


def canonical_cities(batches: tuple[Batch, ...] = CITY_BATCHES) -> list[str]:
    """The labels the rules can produce, sorted."""
    labels = {br.label for b in batches for br in b.branches} | {p.label for p in CITY_PATCHES}
    return sorted(labels)
