"""Near-duplicate groups against all pairs; signatures against true similarities."""

import random
import re

import numpy as np
import pytest

from corpus import documents, prose, texts
from orderscrub.llm import near_duplicates


def shingles(text):
    own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def plain_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def near_copies(rng, count, words=60):
    """A chain of texts, each a small change of one before."""
    out = [prose(rng, words).split()]
    for _ in range(count - 1):
        new = list(rng.choice(out))
        new[rng.randrange(len(new))] = f"new{rng.random()}"
        out.append(new)
    return [" ".join(x) for x in out]


@pytest.mark.parametrize("part, hubs", [(1 << 21, 32), (4000, 4), (4000, 1 << 20)])
def test_groups_equal_all_pairs(spark, monkeypatch, part, hubs):
    monkeypatch.setattr(near_duplicates, "PART", part)
    monkeypatch.setattr(near_duplicates, "HUBS", hubs)
    rng = random.Random(11)
    rows = [(13 * i % 4001, t) for i, t in enumerate(texts() + near_copies(rng, 60) + near_copies(rng, 30, 25) + ["A b", "a  B", "a b c"])]
    got = near_duplicates.find_near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_groups(rows)
    assert len(got) == len(rows)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for share in (0.5, 0.75, 0.9):
        errors = []
        for _ in range(40):
            n = 150
            common = rng.integers(0, 2**63, int(n * share), dtype=np.uint64)
            own = [np.concatenate([common, rng.integers(0, 2**63, (n - len(common)) // 2, dtype=np.uint64)]) for _ in range(2)]
            signature = near_duplicates.signatures(np.concatenate(own), np.array([0, len(own[0]), len(own[0]) + len(own[1])]))
            errors.append((signature[0] == signature[1]).mean() - len(common) / (len(common) + 2 * (len(own[0]) - len(common))))
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.05


def test_no_documents_and_no_links(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates.find_near_duplicates(documents(spark, [(4, "one two"), (5, None)])).where("kept").count() == 2
