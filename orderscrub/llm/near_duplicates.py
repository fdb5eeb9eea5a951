"""Group documents whose 5-word shingles agree by 75 percent or more.

1. Documents with the same set of shingles are one representative from here on,
   so a text copied a million times is compared once.
2. SuperMinHash signatures: every shingle ranks the 128 slots in an order of its
   own, one slot a round, and a slot keeps the first shingle to reach it.  Ranks
   of one shingle are correlated, which lowers the estimate's variance, and a
   document stops once all its slots are taken.
3. Banding: documents that agree in one of 32 bands of 4 slots are candidates.
   Two documents at the threshold share a band with a probability of 1 - 5e-6.
   Every member of a band is tied to its smallest, not to all others, and
   connected ties make up a group of candidates.  Ties that copies have in common
   are followed once.
4. Verification: in each group, whole shingle sets are compared and a union-find
   forest joins those over the threshold.  A document already joined isn't compared
   again, so a group of near copies costs little more than one pass.
5. A large group is dealt into parts of bounded size.  A few of its members, the
   *hubs*, go to every part, so that copies of one text are joined across parts
   without comparing the parts.  What is then still apart from the largest tree is
   compared with the whole group, a pair of parts in each task.
6. The trees of all tasks are connected to the final components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.arrays import expand, flat_bytes, gram_hashes, lower, mix, slices, span_hashes, words
from orderscrub.llm.blocks import table
from orderscrub.llm.tables import read_table, saved

#: Slots of a signature and how many of them make a band.
SLOTS, BAND = 128, 4

#: Size of a part of a large group: shingles, where each document counts for some more.
PART, DOCUMENT = 1 << 21, 512

#: One in so many members of a part's size is a hub.
HUBS = 32

_FREE = np.uint32(0xFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted in each, and the offset of each text's set."""
    data = lower(data)
    starts, ends, first = words(data, offsets)
    hashes, counts = span_hashes(data, starts, ends), np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, 0)
    found, text = [gram_hashes(hashes, n)[expand(first[:-1][sizes > 0], sizes[sizes > 0])]], [np.repeat(np.arange(len(sizes)), sizes)]
    for m in range(1, n):  # a shorter text is one shingle
        short = np.flatnonzero(counts == m)
        if len(short):
            found.append(gram_hashes(hashes, m)[first[short]] + np.uint64(m))
            text.append(short)
    found, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[:len(found)]
    return found[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set, one row of SLOTS values; an empty set keeps free slots."""
    out = np.full((len(offsets) - 1, SLOTS), _FREE)
    for a, b in slices(offsets, 100_000):
        own = shingles[offsets[a]:offsets[b]]
        text = np.repeat(np.arange(b - a), np.diff(offsets[a:b + 1]))
        places = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(own), 1))
        taken, active = out[a:b], np.arange(len(own))
        for rank in range(SLOTS):
            if not len(active):
                break
            drawn = mix(own[active] + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = rank + (((drawn >> np.uint64(32)) * np.uint64(SLOTS - rank)) >> np.uint64(32)).astype(np.int64)
            slot = places[active, pick]
            places[active, pick] = places[active, rank]
            free = taken[text[active], slot] == _FREE
            value = np.uint32(rank << 24) | (drawn[free] & np.uint64(0xFFFFFF)).astype(np.uint32)
            np.minimum.at(taken, (text[active[free]], slot[free]), value)
            active = active[(taken == _FREE).any(axis=1)[text[active]]]
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    rows = signature.reshape(len(signature), SLOTS // BAND, BAND).astype(np.uint64)
    out = np.broadcast_to(np.arange(SLOTS // BAND, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(BAND):
        out = mix(out + rows[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    return out


def linked(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of its root in a forest of all links of ``percent`` or more."""
    n = len(offsets) - 1
    _, flat = np.unique(shingles, return_inverse=True)
    sizes, root = np.diff(offsets), np.full(n, -1)
    member = np.zeros(len(shingles) + 1, bool)
    rest = np.arange(n)
    ends = np.cumsum(sizes)
    while len(rest):
        tree, root[rest[0]], rest = [rest[0]], rest[0], rest[1:]
        flat_rest, begin = flat[expand(offsets[:-1][rest], sizes[rest])], np.cumsum(sizes[rest]) - sizes[rest]
        while tree and len(rest):
            one = tree.pop()
            own = flat[offsets[one]:ends[one]]
            member[own] = True
            common = np.add.reduceat(member[flat_rest], begin, dtype=np.int64)
            member[own] = False
            joined = 100 * common >= percent * (len(own) + sizes[rest] - common)
            if joined.any():
                tree += rest[joined].tolist()
                root[rest[joined]] = root[one]
                flat_rest = flat_rest[np.repeat(~joined, sizes[rest])]
                rest = rest[~joined]
                begin = np.cumsum(sizes[rest]) - sizes[rest]
    return root


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) for links (a, b)."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("least"))
        hooked = labels.join(near, labels.node == near.a).select("node", F.least("component", "least").alias("next"), "component")
        onward = labels.select(F.col("node").alias("at"), F.col("component").alias("onward"))
        moved = saved(hooked.join(onward, hooked.next == onward["at"]).select("node", F.least("next", "onward").alias("next"), "component"))
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return labels


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Links join documents of which ``percent`` of the united shingles are common
    (A to Z in lower case; a text of under five words is one shingle).
    component_id is the smallest doc_id that links lead to; that document is
    kept.  A text without words, or null, is linked with nothing.  Rows with
    equal ids count as one document with links of both.  Other columns aren't read.
    """
    docs = docs.select("doc_id", "text")

    def sign(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in slices(offsets, 2 << 20):
                own = offsets[a:b + 1]
                shingles, begin = shingle_sets(data[own[0]:own[-1]], own - own[0])
                total = np.zeros((2, len(shingles) + 1), np.uint64)
                total[0, 1:], total[1, 1:] = np.cumsum(shingles), np.cumsum(mix(shingles + np.uint64(1)))
                keys = (total[:, begin[1:]] - total[:, begin[:-1]]).view(np.int64)
                hashes = bands(signatures(shingles, begin)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, hashes.shape[1], dtype=np.int32), hashes.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(np.diff(begin)), *map(pa.array, keys), lists],
                                                 ["doc_id", "n_shingles", "key1", "key2", "bands"])

    signed = saved(docs.mapInArrow(sign, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"))
    sets = signed.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    first = signed.join(sets, ["doc_id", "key1", "key2"], "left_semi").select("doc_id", F.explode("bands").alias("band"))
    least = first.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most").select("band", "b")
    # The smallest members of a document's bands are tied to the smallest of all; copies of a text repeat most of these ties.
    leaders = first.join(least, "band").groupBy("doc_id").agg(F.collect_set("b").alias("leaders"))
    ties = leaders.select(F.explode(F.array_union("leaders", F.array("doc_id"))).alias("a"), F.array_min("leaders").alias("b"))
    groups = components(ties.where("a > b"))

    weight = F.col("n_shingles") + DOCUMENT
    parts = lambda total: F.ceil(total / PART).cast("int")
    sized = groups.join(sets.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n_shingles")), "node")
    totals = sized.groupBy("component").agg(parts(F.sum(weight)).alias("parts"))
    members = saved(sized.join(totals, "component").withColumn("place", F.xxhash64("node")))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    hub = (F.col("node") == F.col("component")) | (F.pmod("place", F.col("parts") * HUBS) == 0)
    own = F.pmod("place", F.col("parts")).cast("int")
    pair = lambda x, y: F.struct(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    first_pairs = F.transform(F.when(hub, everywhere).otherwise(F.array(own)), lambda x: pair(x, x))

    def collect_sets(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in slices(offsets, 4 << 20):
                own, rows = offsets[a:b + 1], batch.slice(a, b - a)
                shingles, begin = shingle_sets(data[own[0]:own[-1]], own - own[0])
                raw = shingles.tobytes()
                sets = pa.array([raw[8 * i:8 * j] for i, j in zip(begin[:-1].tolist(), begin[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in ("doc_id", "component", "pairs")], sets], ["doc_id", "component", "pairs", "shingles"])

    pair_type = "array<struct<low: int, high: int>>"

    def verify(group):
        group = group.combine_chunks()
        data, offsets = flat_bytes(group["shingles"])
        ids = group["doc_id"].to_numpy()
        root = linked(np.frombuffer(data.tobytes(), np.uint64), offsets // 8, percent)
        at = np.flatnonzero(root != np.arange(len(root)))
        return table(list(zip(ids[at].tolist(), ids[root[at]].tolist())), "a long, b long")

    def links(members):
        """Trees of links among members (node, component) that meet in one of their ``pairs``."""
        found = docs.join(members.select(F.col("node").alias("doc_id"), "component", "pairs"), "doc_id").mapInArrow(
            collect_sets, f"doc_id long, component long, pairs {pair_type}, shingles binary")
        return found.select("doc_id", "component", F.explode("pairs").alias("pair"), "shingles").groupBy("component", "pair").applyInArrow(verify, "a long, b long")

    joined = components(links(members.withColumn("pairs", first_pairs)))

    # Large groups: trees other than the largest (low parts) still have to meet each other and the largest (high parts).
    trees = members.where("parts > 1").join(joined.withColumnRenamed("component", "tree"), "node", "left").withColumn("tree", F.coalesce("tree", "node"))
    largest = trees.groupBy("component", "tree").agg(F.sum(weight).alias("total")).groupBy("component").agg(
        F.max_by("tree", "total").alias("largest"), parts(F.max("total")).alias("high"), parts(F.sum("total") - F.max("total")).alias("low"))
    apart = saved(trees.join(largest.where("low > 0"), "component"))
    if not apart.isEmpty():
        in_low = F.col("tree") != F.col("largest")
        own = F.when(in_low, F.pmod("place", F.col("low"))).otherwise(F.col("low") + F.pmod("place", F.col("high"))).cast("int")
        others = F.sequence(F.lit(0), F.col("low") + F.when(in_low, F.col("high")).otherwise(0) - 1)
        rest = links(apart.withColumn("own", own).withColumn("pairs", F.transform(others, lambda x: pair(F.col("own"), x))))
        joined = components(joined.where("node > component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    alike = sets.select("key1", "key2", F.col("doc_id").alias("first")).join(joined, F.col("first") == joined.node, "left")
    found = signed.drop("bands").join(alike, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exact and near copies among the documents, and the one of each to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
