"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

An LSH forest proposes the pairs: each text has a MinHash signature, cut into labels for
sixteen prefix tries, and texts that share a long enough prefix in any trie are
candidates. The prefix starts at the longest length that is all but sure to find
a pair at the threshold, and is shortened until the links found say that the target recall
is reached. Candidates are then compared exactly.

Groups of copies may be large. Texts with equal shingles are one entry from the
start, candidates are connected through one member of each prefix, and comparing is dealt out in
blocks that return sums and a few edges per text, never all pairs. Large groups held together by chains, such as
pages with a common template, are compared prefix by prefix instead of as a whole.

Words are what white space separates, in lower case (A-Z). A text of one to four
words has one shingle, all of it. Texts that are null or hold no word are like no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketframe.llm.components import components
from marketframe.llm.tables import kept, read

WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 16, 8
#: Chance to find a pair at the threshold that the first prefix length must give, and the share of all links to reach.
FIRST_CHANCE, TARGET_RECALL = 0.995, 0.999
#: Shingles and texts in one block; comparing two blocks fills tables of texts x texts.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2_000

_random = np.random.default_rng(11)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _random.integers(0, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_FLIP = _random.integers(0, 1 << 32, TREES * DEPTH, np.uint64).astype(np.uint32)
_TIMES = _random.integers(0, 1 << 32, TREES * DEPTH, np.uint64).astype(np.uint32) | np.uint32(1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _mix(x: np.ndarray, times: int = 0xFF51AFD7ED558CCD) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(times)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles."""
    raw = np.frombuffer(text, np.uint8)
    blank = np.concatenate([[True], _BLANK[raw], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # a word's hash: its bytes' numbers, mixed with their place in the word, added up
    place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    value = _BYTES[_LOWER[raw]] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    value ^= value >> np.uint64(31)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    words = _mix(total[ends] - total[starts])
    size = min(WORDS, len(words))
    each = sum(words[k : len(words) - size + 1 + k] * _PLACES[k] for k in range(size))
    return np.unique(_mix(each + np.uint64(size)))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set, as the labels of all tries one after the other."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, ((low[start : start + 2048, None] ^ _FLIP) * _TIMES).min(0), out=least)
    return least


_SIGNED = pa.struct([("shingles", pa.int32()), ("same", pa.binary()), ("signature", pa.binary())])


@arrow_udf(
    T.StructType(
        [T.StructField("shingles", T.IntegerType()), T.StructField("same", T.BinaryType()), T.StructField("signature", T.BinaryType())]
    )
)
def _sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of shingles, a 128-bit hash of their set, and the signature; null for texts without words."""
    for batch in batches:
        out = []
        for text in batch.cast(pa.large_binary()):
            found = shingles(text.as_py() or b"")
            same = np.array([_mix(found, t).sum(dtype=np.uint64) for t in (0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15)])
            out.append(
                {"shingles": len(found), "same": same.tobytes(), "signature": signature(found).tobytes()} if len(found) else None
            )
        yield pa.array(out, _SIGNED)


@arrow_udf(T.BinaryType())
def _shingle_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([shingles(t.as_py() or b"").tobytes() for t in batch.cast(pa.large_binary())], pa.binary())


def chance(similarity, depth: int):
    """Chance that two texts share a prefix of ``depth`` in at least one trie."""
    return 1 - (1 - similarity**depth) ** TREES


def prefixes(depth: int) -> Column:
    """Hashes of the first ``depth`` labels in each trie."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.substring("signature", t * (4 * DEPTH) + 1, F.lit(4 * depth)))
    )


def candidate_groups(entries: DataFrame, depth: int) -> DataFrame:
    """(id, root): texts connected by shared prefixes of ``depth`` labels."""
    posted = entries.select("id", F.explode(prefixes(depth)).alias("at"))
    first = posted.groupBy("at").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return components(posted.join(first, "at").select(F.col("id").alias("a"), "b"))


def compared_groups(entries: DataFrame, groups: DataFrame, depth: int) -> DataFrame:
    """Who is compared with whom: (id, copies, shingles, root, tree, before), one row per text and group.

    A connected group that fits in a block is compared as a whole (tree -1). Texts may also be connected by long chains, as
    pages are that share a template. So a larger group is taken apart where that saves comparisons: only texts with a common
    prefix meet, once per trie, and ``before`` holds their prefixes in the earlier tries, where a pair may have met already.
    """
    members = kept(entries.join(groups, "id").select("id", "root", "copies", "shingles", prefixes(depth).alias("prefixes")))
    sizes = members.groupBy("root").agg(F.sum("shingles").alias("total"), F.count("*").alias("texts"))
    large = sizes.where((F.col("total") > BLOCK_SHINGLES) | (F.col("texts") > BLOCK_TEXTS)).select("root", "texts")
    posted = members.join(large, "root").select("*", F.posexplode("prefixes").alias("tree", "at"))
    met = posted.groupBy("root", "texts", "at").agg(F.count("*").cast("double").alias("n"))
    apart = kept(met.groupBy("root", "texts").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).where("pairs < double(texts) * texts").select("root"))
    whole = members.join(apart, "root", "left_anti").select(
        "id", "copies", "shingles", "root", F.lit(-1).alias("tree"), F.lit(None).cast("array<bigint>").alias("before")
    )
    shared = met.where("n > 1").join(apart, "root").select("at")
    by_prefix = posted.join(apart, "root").join(shared, "at").select(
        "id", "copies", "shingles", F.col("at").alias("root"), "tree", F.slice("prefixes", F.lit(1), F.col("tree")).alias("before")
    )
    return kept(whole.unionByName(by_prefix))


def _compare(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each set in ``left`` with each in ``right`` (positions in ``sets``)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], code[shared]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 2048):
        a, b = np.searchsorted(code, (start, start + 2048))
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], code[a:b] - start] = 1
        common += has[left] @ has[right].T
    return common / (sizes[left][:, None] + sizes[right] - common)


def _verify(depth: int):
    """Links within one block, or between two: per text its links, what they stand for, and a linked text with a small id."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("root", sort=False):
            ids, copies, side = group.id.to_numpy(), group.copies.to_numpy(), group.side.to_numpy()
            across = bool(side.any())
            left = np.flatnonzero(side == 0)
            right = np.flatnonzero(side == 1) if across else left
            if not len(left) or not len(right) or len(ids) < 2:
                continue
            alike = _compare([np.frombuffer(s, np.uint64) for s in group["set"]], left, right)
            linked = alike >= THRESHOLD - 1e-6
            if not across:
                np.fill_diagonal(linked, False)
            if group.tree.iloc[0] > 0:
                for earlier in np.stack(group.before.to_list(), axis=1):
                    linked &= earlier[left][:, None] != earlier[right]
            found = np.where(linked, 1 / chance(np.maximum(alike, THRESHOLD), depth), 0)
            least = ids.copy()
            while True:
                new = least.copy()
                np.minimum.at(new, left, np.where(linked, least[right], np.iinfo(np.int64).max).min(1))
                np.minimum.at(new, right, np.where(linked, least[left][:, None], np.iinfo(np.int64).max).min(0))
                if (new == least).all():
                    break
                least = new
            parts = [(left, linked, found, copies[right])] + ([(right, linked.T, found.T, copies[left])] if across else [])
            for own, link, stands, weight in parts:
                out.append(pd.DataFrame({"a": ids[own], "b": least[own], "links": link @ weight, "pairs": link.sum(1), "expected": stands.sum(1)}))
        none = pd.DataFrame({"a": [], "b": [], "links": [], "pairs": [], "expected": []})
        return pd.concat(out) if out else none

    return verify


def verified_links(docs: DataFrame, members: DataFrame, depth: int) -> DataFrame:
    """Compare all texts within each group exactly; large groups in pairs of blocks, small ones several at a time.

    ``members`` comes from :func:`compared_groups`. Each text is read and cut into shingles once, whatever the number of its groups.
    """
    sizes = members.groupBy("root").agg(F.sum("shingles").alias("total"), F.count("*").alias("texts"))
    packs = F.greatest(F.lit(1), F.ceil(F.lit(members.agg(F.sum("shingles")).head()[0] or 0) / BLOCK_SHINGLES))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    place = F.struct("root", "tree", "before", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    # a text has one place, or one per trie; stored, so that Spark knows how small the table is before it moves any text
    placed = kept(members.join(sizes, "root").groupBy("id", "copies").agg(F.collect_list(place).alias("places")))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(placed, "id").dropDuplicates(["id"])
    other = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("own", o).alias("low"), F.greatest("own", o).alias("high")))
    alone = F.struct(F.pmod(F.xxhash64("root"), packs).alias("task"), F.lit(-1).alias("low"), F.lit(-1).alias("high"))
    task = F.when(F.col("blocks") == 1, alone).otherwise(F.struct(F.col("root").alias("task"), "pair.low", "pair.high"))
    dealt = (
        texts.select("id", "copies", "places", _shingle_bytes("text").alias("set"))
        .select("id", "copies", "set", F.inline("places"))
        .withColumn("pair", F.explode(other))
        .withColumn("side", F.when(F.col("own") > F.col("pair.low"), 1).otherwise(0))
        .select("id", "root", "copies", "set", "side", "tree", "before", task.alias("task"))
    )
    return kept(dealt.groupBy("task").applyInPandas(_verify(depth), "a long, b long, links long, pairs long, expected double"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``class_id``, the smallest id it is linked to over any number of links, and ``n_links``.

    ``n_links`` counts the other rows with a similarity of at least the threshold, exact copies included.
    """
    signed = kept(docs.select("doc_id", _sign("text").alias("s")).select("doc_id", "s.*"))
    entries = kept(
        signed.where("same is not null and doc_id is not null")
        .groupBy("same")
        .agg(F.min(F.struct(F.col("doc_id").alias("id"), "shingles", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("same", "first.*", "copies")
    )
    depth = max(d for d in range(1, DEPTH + 1) if d == 1 or chance(THRESHOLD, d) >= FIRST_CHANCE)
    while True:
        links = verified_links(docs, compared_groups(entries, candidate_groups(entries, depth), depth), depth)
        found, expected = links.agg(F.sum("pairs"), F.sum("expected")).head()
        if depth == 1 or not found or found >= TARGET_RECALL * expected:
            break
        depth -= 1
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = components(links.select("a", "b"))
    classes = (
        entries.select("same", "id", "copies")
        .join(counts, "id", "left")
        .join(roots, "id", "left")
        .select("same", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    # texts without words get keys of their own, so that they don't meet in one task
    key = F.coalesce("same", F.col("doc_id").cast("string").cast("binary"))
    return signed.select("doc_id", key.alias("same")).join(classes, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))
