"""Remove passages that already occurred: each byte covered by a 100-byte string that also starts earlier.

Strings of 100 bytes are compared by a sparse suffix array. In every such string the
32-byte gram with the smallest hash is its anchor; equal strings have equal
anchors, so only about one suffix in 35 needs sorting. An anchor stands for all
strings that choose it, which lie side by side in its stretch of text.

First, stretches are matched by hash: of equal ones all but the earliest are
repeats as a whole. Only where an anchor has several different stretches, as at the ends of
shared passages, the text itself is fetched, the suffixes are put in order by
deep-shallow sorting, and their common lengths tell which strings are repeats.

Texts are UTF-8 bytes and null is the empty text. Earlier means a smaller doc_id (null first), or
the same document and an earlier start; rows with the same id count as one document.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketframe.llm.suffix_sort import suffix_order
from marketframe.llm.tables import kept, read

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM
#: Suffixes sorted together; one anchor's are never parted.
SORTED_AT_ONCE = 50_000
#: Text bytes per bucket of the table that documents are looked up in.
BUCKET_BYTES = 32 << 20

_random = np.random.default_rng(17)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64)
_BASE = int(_random.integers(1, 1 << 62)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base % (1 << 64), np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a text's 100-byte strings: their anchors' grams, hashes of the stretches, first and last start, and the anchors' places."""
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32, np.int32))
    value = _BYTES[raw]
    gram, size = value, 1
    while size < GRAM:
        gram = gram[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + gram[size:]
        size *= 2
    gram = _mix(gram)
    least, place, size = gram, np.arange(len(gram), dtype=np.int32), 1
    while size < REACH + 1:
        step = min(size, REACH + 1 - size)
        left = least[:-step] <= least[step:]
        place = np.where(left, place[:-step], place[step:])
        least = np.where(left, least[:-step], least[step:])
        size += step
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    at = place[first]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * _power(_BASE, len(raw)), dtype=np.uint64)])
    stretch = (total[last + LENGTH] - total[first]) * _power(_BASE_INVERSE, len(raw))[first]
    stretch = _mix(stretch + _mix((last - first).astype(np.uint64) * np.uint64(256) + (at - first).astype(np.uint64)))
    return gram[at].view(np.int64), stretch.view(np.int64), first.astype(np.int32), last.astype(np.int32), at


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            found = [anchors(np.frombuffer(t.as_py() or b"", np.uint8)) for t in part["text"].cast(pa.large_binary())]
            ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.record_batch([ids, *map(pa.array, columns)], ["doc_id", "gram", "stretch", "first", "last", "at"])


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """(doc_id, start, end) of the strings among ``rows`` (stretches with equal anchors) that occur earlier."""
    group = rows["gram"].to_numpy()
    first, last, at = (rows[c].to_numpy().astype(np.int64) for c in ("first", "last", "at"))
    before, after = np.zeros((len(group), REACH + 1), np.uint8), np.zeros((len(group), LENGTH + 4), np.uint8)
    size = np.zeros(len(group), np.int64)
    for n, (text, f, a) in enumerate(zip(rows["text"], first, at)):
        raw = np.frombuffer(text.as_py(), np.uint8)
        before[n, 1 : a - f + 1] = raw[: a - f][::-1]
        right = raw[a - f :][:LENGTH]
        after[n, : len(right)], size[n] = right, len(right)
    order = suffix_order(group, after[:, GRAM:][:, : LENGTH - GRAM + 4])
    group, first, last, at, before, after, size = (x[order] for x in (group, first, last, at, before, after, size))
    ids = rows["doc_id"].combine_chunks().take(pa.array(order))
    known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    # all bytes up to the common length are equal to those of the row above
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(1), differ.argmax(1), after.shape[1])
    common = np.concatenate([[0], np.where(group[1:] == group[:-1], np.minimum(common, np.minimum(size[1:], size[:-1])), 0)])
    left, out = np.zeros(len(order), np.uint64), []
    for back in range(REACH + 1):
        if back:
            left = _mix(left * np.uint64(_BASE) + _BYTES[before[:, back]])
        start = at - back
        has = np.flatnonzero((start >= first) & (start <= last))
        if len(has) < 2:
            continue
        alike = np.cumsum(common < LENGTH - back)[has]
        sort = np.lexsort((start[has], known[has], left[has], alike))
        has, alike = has[sort], alike[sort]
        same = (alike[1:] == alike[:-1]) & (left[has][1:] == left[has][:-1])
        # the earliest of equal strings stays, also where rows with the same id repeat it
        leader = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(has)), 0))
        earliest = has[leader]
        later = (known[has] != known[earliest]) | (start[has] != start[earliest])
        out.append(np.stack([has[later], start[has][later]]))
    row, start = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
    return pa.record_batch([ids.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array((start + LENGTH).astype(np.int32))], ["doc_id", "start", "end"])


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in the order of their grams; whole anchors are handled together."""
    held: pa.Table | None = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(held) >= SORTED_AT_ONCE:
            gram = held["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield _repeats(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and len(held):
        yield _repeats(held)


_RESULT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _cut_column(with_text: bool):
    """(text, spans) -> what is removed and what is left; spans are start and end, one after the other."""

    @arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, span in zip(texts.cast(pa.large_binary()), spans):
                text, span = text.as_py() or b"", np.array(span.as_py() or [], np.int64).reshape(-1, 2)
                change = np.zeros(len(text) + 1, np.int64)
                inside = span[span[:, 1] <= len(text)]
                np.add.at(change, inside[:, 0], 1)
                np.add.at(change, inside[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(span) else text
                runs = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
                out.append((len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest(), left if with_text else None))
            yield pa.array([dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), o)) for o in out], _RESULT)

    return cut


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): bytes, removed bytes and runs, a digest of the rest, and the rest itself if asked for."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    # texts are looked up by id twice; a bucketed table saves moving them each time
    name = f"passages_{uuid.uuid4().hex}"
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    docs.select("doc_id", "text").write.bucketBy(min(max(8, -(-size // BUCKET_BYTES)), most), "doc_id").saveAsTable(name)
    texts = spark.table(name)
    found = texts.mapInArrow(_find_anchors, "doc_id long, gram long, stretch long, first int, last int, at int")
    by_gram = W.partitionBy("gram")
    in_order = W.partitionBy("gram", "stretch").orderBy("doc_id", "first")
    matched = kept(
        found.select("*", F.rank().over(in_order).alias("nth"))
        .select("*", (F.min("stretch").over(by_gram) != F.max("stretch").over(by_gram)).alias("several"))
        .where("nth > 1 or several")
    )
    whole = matched.where("nth > 1").select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    places = matched.where("nth = 1").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last", "at")).alias("places"))
    # substring counts bytes in binary values, from 1
    stretch = F.substring(F.col("text").cast("binary"), F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + LENGTH)
    partly = (
        texts.join(places, texts["doc_id"].eqNullSafe(places["doc_id"]))
        .select(texts["doc_id"], "text", F.explode("places").alias("p"))
        .select("doc_id", "p.*", stretch.alias("text"))
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_sort_suffixes, "doc_id long, start int, end int")
    )
    spans = whole.unionByName(partly).groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("spans"))
    cut = _cut_column(with_text)("text", "spans")
    result = kept(
        texts.join(spans, texts["doc_id"].eqNullSafe(spans["doc_id"]), "left")
        .select(texts["doc_id"], cut.alias("c"))
        .select("doc_id", "c.n_bytes", "c.n_removed", "c.n_spans", "c.kept_sha256", *["c.kept"] * with_text)
    )
    spark.sql(f"DROP TABLE {name}")
    return result


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return remove_repeats(read(spark, data_dir, "documents"))
