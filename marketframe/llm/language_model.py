"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

A token is a run of visible characters in lower case (A-Z), and each text closes with an end
token. The model predicts a token from the two before it. Every word has a vector of its own:

- The most frequent words, more of them in a larger corpus, are entries, and so are groups of
  all others by their last two bytes. Entries are predicted from follow-up counts over all
  training texts, first from the token before; the token before that is then told
  apart from what the first one predicts, which is its noise.
- Within a group, a word is predicted from the same two tokens. Groups are dealt out to tasks,
  which learn a vector per word. Given the context's vectors, the estimate separates into one
  small problem per word, solved by a Newton step from the word's count; the noise words'
  part in it is an expectation that is summed up exactly.

All predictions are normalised exactly: over the entries, then over classes of a group's
words, then over the words of a class. As context, a word outside the entries is its group.

Words are told apart by 64-bit hashes. A null text has just the end token. Without training
texts all tokens have probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.tables import fold, kept, read

#: Least number of words that are entries (half the root of the distinct words, if that is more), and groups of other words.
VOCABULARY, ENDINGS = 512, 128
VECTOR, NOISE, STEPS = 32, 20, 200
#: Numbers that describe each of the two context tokens within a group, and occurrences that a word's vector must outweigh.
DESCRIBED, PRIOR = 8, 50
#: Bytes of text looked at together, and tokens of a group that one task takes.
PIECE, DEALT = 4_000_000, 400_000
#: Different words counted before they are handed on.
COUNTED_AT_ONCE = 1_000_000
END = 0

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)
_HASHES = np.random.default_rng(17).integers(1, 1 << 63, 64 * 256, np.uint64)

#: A token on its way to its group's task (``text`` is twice its place in the piece, plus one if it is learned from), and what comes back per text.
_SENT = [("key", "<u8"), ("before", "<u2"), ("earlier", "<u2"), ("text", "<u4")]
_BACK = [("text", "<u4"), ("known", "<u4"), ("logs", "<f4"), ("score", "<f4")]


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending's group and text number of all tokens; the end token's hash is ``END``."""
    raw = np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]), np.uint8)
    first = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])[:-1]
    blank = _BLANK[raw]
    edges = np.flatnonzero(blank != np.concatenate([[True], blank[:-1]]))
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(first, starts, "right") - 1
    close = np.cumsum(np.bincount(text, minlength=len(texts))) + np.arange(len(texts))
    key, group, owner = (np.zeros(len(starts) + len(texts), t) for t in (np.uint64, np.int64, np.int64))
    owner[close] = np.arange(len(texts))
    if len(starts):
        low, size = _LOWER[raw[~blank]], ends - starts
        begin = np.cumsum(size) - size
        place = np.arange(len(low)) - np.repeat(begin, size)
        each = _HASHES[(place & 63) * 256 + low] * (2 * (place >> 6) + 1).astype(np.uint64)
        at = np.arange(len(starts)) + text
        found = np.add.reduceat(each, begin)
        found = (found ^ (found >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        key[at] = np.maximum(found ^ (found >> np.uint64(29)), 1)
        last = begin + size - 1
        group[at] = (low[last] * 7 + np.where(size > 1, low[last - 1], 0) * 31) % ENDINGS
        owner[at] = text
    return key, group, owner


def pieces(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """``texts`` a few megabytes at a time, each piece with its first text's number."""
    start, size, piece = 0, 0, []
    for n, text in enumerate(texts.cast(pa.large_binary())):
        piece.append(text.as_py())
        size += len(piece[-1] or b"")
        if size >= PIECE:
            yield start, piece
            start, size, piece = n + 1, 0, []
    if piece:
        yield start, piece


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, ending, n) over all of ``texts`` (text), added up in each task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list = []

        def merged() -> tuple[np.ndarray, ...]:
            key, group, n = (np.concatenate(c) for c in zip(*seen))
            words, first, at = np.unique(key, return_index=True, return_inverse=True)
            return words, group[first], np.bincount(at, n).astype(np.int64)

        def rows(words, group, n) -> pa.RecordBatch:
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(group), pa.array(n)], ["key", "ending", "n"])

        for batch in batches:
            for _, piece in pieces(batch["text"]):
                key, group, _ = tokens(piece)
                words, first, n = np.unique(key, return_index=True, return_counts=True)
                seen.append((words, group[first], n))
                if sum(len(s[0]) for s in seen) >= COUNTED_AT_ONCE:
                    seen = [merged()]
                    if len(seen[0][0]) >= COUNTED_AT_ONCE // 2:
                        yield rows(*seen.pop())
        if seen:
            yield rows(*merged())

    counted = texts.select("text").mapInArrow(count, "key long, ending long, n long")
    return counted.groupBy("key", "ending").agg(F.sum("n").alias("n"))


def entries(table: tuple[np.ndarray, np.ndarray], key: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Each token's entry, from the frequent words' sorted hashes and their numbers; the end token's is 0."""
    words, number = table
    at = np.minimum(np.searchsorted(words, key), len(words) - 1)
    return np.where(words[at] == key, number[at], len(words) + group)


def contexts(entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries one and two places before each; before a text there are only end tokens."""
    before = np.concatenate([[0], entry[:-1]])
    return before, np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))


def following(texts: DataFrame, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How often each entry (column) comes one place after each other one (row), and two places after, in all of ``texts``."""
    shared, size = texts.sparkSession.sparkContext.broadcast(table), len(table[0]) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * size * size, np.int64)
        for batch in batches:
            for _, piece in pieces(batch["text"]):
                entry = entries(shared.value, *tokens(piece)[:2])
                before, earlier = contexts(entry)
                cell, times = np.unique(np.concatenate([before * size + entry, (size + earlier) * size + entry]), return_counts=True)
                seen[cell] += times
        seen = seen.reshape(2 * size, size)
        some = np.flatnonzero(seen.any(1))
        yield pa.record_batch([pa.array(some), pa.array([seen[r].tobytes() for r in some], pa.binary())], ["row", "seen"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.int64) for s in rows["seen"])
        return pa.table({"row": rows["row"][:1], "seen": pa.array([total.tobytes()], pa.binary())})

    found = np.zeros((2 * size, size))
    for row in texts.select("text").mapInArrow(count, "row long, seen binary").groupBy("row").applyInArrow(add, "row long, seen binary").toLocalIterator():
        found[row.row] = np.frombuffer(row.seen, np.int64)
    return found[:size], found[size:]


def contrast(seen: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Log of how much likelier each entry (column) is after each other one (row) than ``noise`` says, as products of vectors."""
    rng, size = np.random.default_rng(5), len(seen)
    share = (seen / max(seen.sum(), 1)).astype(np.float32)
    from_noise = (NOISE * share.sum(1)[:, None] * noise).astype(np.float32)
    p = [rng.normal(0, 0.1, (size, VECTOR)), rng.normal(0, 0.1, (size, VECTOR)), np.zeros(size)]
    p = [v.astype(np.float32) for v in p]
    moved = [(np.zeros_like(v), np.zeros_like(v)) for v in p]
    for step in range(1, STEPS + 1):
        true = 1 / (1 + np.exp(np.float32(np.log(NOISE)) - p[0] @ p[1].T - p[2]))
        slope = share * (1 - true) - from_noise * true
        for v, g, (mean, square) in zip(p, (slope @ p[1], slope.T @ p[0], slope.sum(0)), moved):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            v += 0.05 * (1 - 0.9 * step / STEPS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return (p[0] @ p[1].T + p[2]).astype(float)


def train(seen: np.ndarray) -> np.ndarray:
    """Log10 probability of each entry (column) after each other one (row), from how often they were seen."""
    noise = (seen.sum(0) + 1) / (seen.sum() + len(seen))
    score = contrast(seen, np.broadcast_to(noise, seen.shape)) + np.log(noise)
    score -= score.max(1, keepdims=True)
    return (score - np.log(np.exp(score).sum(1, keepdims=True))) / np.log(10)


def train_earlier(seen: np.ndarray, earlier: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the token two places before adds to ``predicted`` (log10), and what to take off for each (earlier, before)."""
    first = 10**predicted
    # what the nearer token alone makes of each earlier one
    expected = (seen + 1e-3) @ first
    more = np.clip(contrast(earlier, expected / expected.sum(1, keepdims=True)), -30, 30)
    return more / np.log(10), np.log10(np.exp(more) @ first.T)


def described(table: np.ndarray) -> np.ndarray:
    """The main directions in which the rows of ``table`` differ, as a few numbers per row."""
    left, size, _ = np.linalg.svd(table - table.mean(0), full_matrices=False)
    found = np.zeros((len(table), DESCRIBED))
    found[:, : len(size)] = (left * size)[:, :DESCRIBED]
    return found


def _normalised(context: np.ndarray, vectors: np.ndarray, weight: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of each row's ``chosen`` entry, by weights and products of vectors."""
    bias, out = np.log(weight) - (vectors**2).sum(1) / 2, np.zeros(len(context))
    for start in range(0, len(context), 4096):
        score = context[start : start + 4096] @ vectors.T.astype(np.float32) + bias.astype(np.float32)
        own = score[np.arange(len(score)), chosen[start : start + 4096]]
        top = score.max(1)
        out[start : start + 4096] = own - top - np.log(np.exp(score - top[:, None]).sum(1))
    return out


def predict_words(key: np.ndarray, learned: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 weight of each token's word in its context, and its count, learning from tokens where ``learned`` holds.

    The weights of all words add up to their counts, with one more for each and one for words never seen.
    """
    words, at = np.unique(key[learned], return_inverse=True)
    count = np.bincount(at, minlength=len(words) + 1)
    place = np.searchsorted(words, key)
    word = np.where(np.append(words, np.uint64(0))[place] == key, place, len(words))
    weight = count + 1.0
    if len(words):
        seen = context[learned]
        spread = np.cov(seen.T, bias=True) + 1e-3 * np.eye(seen.shape[1])
        context = ((context - seen.mean(0)) @ np.linalg.inv(np.linalg.cholesky(spread)).T).astype(np.float32)
    # words of like counts form classes, about as many as each has words
    size = int(np.ceil(np.sqrt(len(count))))
    of = np.empty(len(count), np.int64)
    of[np.argsort(-count, kind="stable")] = np.arange(len(count)) // size
    sums = np.column_stack([np.bincount(at, c, len(count)) for c in context[learned].T])
    classes = of.max() + 1
    total = np.column_stack([np.bincount(of, c, classes) for c in sums.T]) / (np.bincount(of, count, classes) + PRIOR)[:, None]
    vectors = sums / (count + PRIOR)[:, None]
    found = _normalised(context, total, np.bincount(of, weight, classes), of[word])
    order = np.argsort(of[word], kind="stable")
    bounds = np.searchsorted(of[word][order], np.arange(classes + 1))
    for c in range(classes):
        some, own = order[bounds[c] : bounds[c + 1]], np.flatnonzero(of == c)
        if len(some):
            found[some] += _normalised(context[some], vectors[own], weight[own], np.searchsorted(own, word[some]))
    return found / np.log(10) + np.log10(weight.sum()), count[word]


def score_texts(docs: DataFrame, learns) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by the model and by word counts, learning from rows where ``learns`` holds."""
    spark, training = docs.sparkSession, docs.where(learns)
    counts = kept(word_counts(training))
    all_tokens, distinct = (v or 0 for v in counts.agg(F.sum("n"), F.count("*")).head())
    top = counts.orderBy(F.col("key") != END, F.desc("n"), "key").limit(max(VOCABULARY, int(distinct**0.5 / 2))).collect()
    words = np.array([r.key for r in top] or [END], np.int64).view(np.uint64)
    number = np.argsort(words)
    table, own = (words[number], number), np.log10([r.n + 1.0 for r in top] or [1.0])
    if all_tokens:
        seen, earlier = following(training, table)
        predicted = train(seen)
        more, less = train_earlier(seen, earlier, predicted)
    else:
        predicted = more = less = np.zeros((len(words) + ENDINGS,) * 2)
    # each group's words and their tokens, without the entries; large groups are dealt out by hash
    weight, inside = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        weight[row.ending], inside[row.ending] = row.n + row.words, row.n
    for row in top:
        weight[row.ending] -= row.n + 1
        inside[row.ending] -= row.n
    parts = np.maximum(np.ceil(inside / DEALT), 1).astype(np.int64)
    shared = spark.sparkContext.broadcast(
        (table, own, *(t.astype(np.float32) for t in (predicted, more, less)), np.log10(weight + parts), parts, np.cumsum(parts) - parts)
    )
    context = spark.sparkContext.broadcast((described(predicted), described(more)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per piece with its texts' own sums, and one per task that its other words go to."""
        table, own, predicted, more, less, weight, parts, first = shared.value
        piece_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, piece in pieces(batch["text"]):
                key, group, text = tokens(piece)
                entry = entries(table, key, group)
                before, earlier = contexts(entry)
                rare = entry >= len(own)
                score = predicted[before, entry].astype(float) + more[earlier, entry] - less[earlier, before]
                score[rare] -= weight[group[rare]]
                logs = np.where(rare, 0, own[np.where(rare, 0, entry)])
                rows = batch.slice(start, len(piece)).select(["doc_id", "learns"])
                sums = [np.bincount(text, v, len(piece)) for v in (np.ones(len(text)), ~rare, logs, score)]
                if not all_tokens:
                    sums[1] = np.zeros(len(piece))
                rows = pa.record_batch([*rows.columns, *map(pa.array, sums)], ["doc_id", "learns", "n_tokens", "n_known", "logs", "score"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as stream:
                    stream.write_batch(rows)
                task = first[group[rare]] + (key[rare] >> np.uint64(40)).astype(np.int64) % parts[group[rare]]
                order = np.argsort(task, kind="stable")
                sent = np.empty(len(order), _SENT)
                learned = np.array(batch["learns"].slice(start, len(piece)).fill_null(False).to_pylist(), np.int64)
                for name, v in zip(sent.dtype.names, (key, before, earlier, text * 2 + learned[text])):
                    sent[name] = v[rare][order]
                tasks, cuts = np.unique(task[order], return_index=True)
                data = [sink.getvalue().to_pybytes(), *(s.tobytes() for s in np.split(sent, cuts[1:]) if len(s))]
                yield pa.record_batch(
                    [pa.array([-1 - piece_id, *tasks.tolist()]), pa.array([piece_id] * len(data)), pa.array(data, pa.binary())], ["task", "piece", "data"]
                )
                piece_id += 1

    def score_words(rows: pa.Table) -> pa.Table:
        """Per piece, what its texts' words in this task add."""
        if rows["task"][0].as_py() < 0:
            return rows.select(["task", "piece", "data"])
        order = np.argsort(rows["piece"].to_numpy())
        sent = [np.frombuffer(rows["data"][int(i)].as_py(), _SENT) for i in order]
        every = np.concatenate(sent)
        near, far = context.value
        score, count = predict_words(every["key"], every["text"] % 2 == 1, np.hstack([near[every["before"]], far[every["earlier"]]]))
        if not all_tokens:
            score[:] = 0
        data, end = [], 0
        for part in sent:
            start, end = end, end + len(part)
            texts, at = np.unique(part["text"] // 2, return_inverse=True)
            back = np.empty(len(texts), _BACK)
            back["text"] = texts
            for name, v in (("known", count[start:end] > 0), ("logs", np.log10(count[start:end] + 1)), ("score", score[start:end])):
                back[name] = np.bincount(at, v)
            data.append(back.tobytes())
        return pa.table({"task": rows["task"], "piece": rows["piece"].take(pa.array(order)), "data": pa.array(data, pa.binary())})

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        with pa.ipc.open_stream(rows["data"][0].as_py()) as stream:
            texts = stream.read_all()
        sums = {n: texts[n].to_numpy().copy() for n in ("n_tokens", "n_known", "logs", "score")}
        for data in rows["data"][1:]:
            back = np.frombuffer(data.as_py(), _BACK)
            for name, of in (("n_known", "known"), ("logs", "logs"), ("score", "score")):
                sums[name][back["text"]] += back[of]
        whole = {n: pa.array(sums[n].astype(np.int64)) for n in ("n_tokens", "n_known")}
        return pa.table({"doc_id": texts["doc_id"], "learns": texts["learns"], **whole, "logs": sums["logs"], "score": sums["score"]})

    sent = docs.select("doc_id", "text", learns.alias("learns")).mapInArrow(send, "task long, piece long, data binary")
    back = sent.groupBy("task").applyInArrow(score_words, "task long, piece long, data binary")
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("learns", T.BooleanType())]
    fields += [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")] + [T.StructField(n, T.DoubleType()) for n in ("logs", "score")]
    return back.groupBy("piece").applyInArrow(add_up, T.StructType(fields)).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(all_tokens + distinct + 1))).alias("base_score"), "score",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of them, by id, is held out from learning."""
    return score_texts(read(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 7) != 2)
