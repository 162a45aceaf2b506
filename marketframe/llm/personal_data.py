r"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Rules find what is written in standard form. A character tagger (bidirectional
LSTM with CRF transitions) learns from labelled spans and adds what it finds
elsewhere. It is shown each text with the rules' spans as they are and once more with them
written in ways that the rules miss, such as phone numbers without a +. What looks like
such a way but has no label is not learned from, neither as personal data nor as clean text. All four kinds hold a digit or an @, so only the surroundings of
such characters are tagged. They are cut into overlapping windows; where windows
overlap their scores are averaged, and one best path over the whole stretch
settles all spans in it.

A null or empty text has no spans. Without any labelled span, only the rules apply.
Offsets count characters, and ends are exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketframe.llm.sequence_tagger import SequenceTagger
from marketframe.llm.tables import read, sampled

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Characters around a digit or @ that are looked at, the windows' length, and how far apart they start.
AROUND, WINDOW, STRIDE = 40, 96, 48
#: Windows learned from, picked by hash.
LEARNED_WINDOWS = 1500
#: Documents that these windows come from, if there are more.
LEARNED_DOCUMENTS = 200_000

_EMAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match never starts inside a run of digits, so looking behind changes no result and keeps long runs fast
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < at and (domain := _EMAIL_DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """Spans in standard form, by kind, then start."""
    found = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Phone numbers without a +, as far as their shape tells.
_UNSURE = re.compile(r"(?<![0-9])(?:[0-9]{1,3}[ ./-]{1,2})?\(?[0-9]{2,4}\)?[ ./-]{0,2}[0-9]{3,4}[ ./-]{1,2}[0-9]{3,4}(?![0-9])")


def _other_form(kind: str, part: str, choice: int) -> str:
    """A span's text in one of the ways that the rules miss."""
    if kind == "email":
        return (part.replace("@", " @ "), part.replace("@", "@ "), part.replace(".", "[.]"))[choice % 3]
    if kind == "ip":
        return part.replace(".", ("[.]", " . ")[choice % 2])
    if kind == "card":
        digits = _digits(part)
        return (".", "  ", " - ", "/")[choice % 4].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    # without the +, and without the country's number where enough is left
    bare = part.lstrip("+")
    home = re.sub(r"\A[0-9]{1,3}[ .-]+", "", bare)
    if choice % 4 and len(_digits(home)) >= 9:
        bare = home
    between = (None, " ", ".", "-", "/")[choice // 4 % 5]
    return bare if between is None else between.join(re.findall(r"[0-9]+", bare))


def in_other_forms(text: str, spans: list[Span], seed: int = 0) -> tuple[str, list[Span]]:
    """``text`` with its spans written in ways that the rules miss, and where they are now; overlapping ones stay as they are."""
    out, moved, end, size = [], [], 0, 0
    for kind, s, e in sorted(spans, key=lambda s: s[1]):
        if s < end or any(o != (kind, s, e) and o[1] < e and s < o[2] for o in spans):
            return text, spans
        new = _other_form(kind, text[s:e], zlib.crc32(text[s:e].encode("utf-8", "replace"), seed))
        out += [text[end:s], new]
        size += s - end
        moved.append((kind, size, size + len(new)))
        size, end = size + len(new), e
    return "".join(out) + text[end:], moved


#: What the tagger sees: signs that matter as themselves, the rest by class.
_SIGNS = "@.-+()_%:/, \n"
PADDING, DIGIT, LOWER, UPPER, OTHER = range(len(_SIGNS), len(_SIGNS) + 5)


def symbols(text: str) -> np.ndarray:
    kind = lambda c: DIGIT if c.isdigit() else UPPER if c.isupper() else LOWER if c.isalpha() else OTHER
    return np.array([at if (at := _SIGNS.find(c)) >= 0 else kind(c) for c in text], np.int64)


def stretches(text: str) -> list[tuple[int, int]]:
    """The surroundings of all digits and @, merged where they touch."""
    out: list[tuple[int, int]] = []
    for m in _TRIGGER.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def window_starts(start: int, end: int) -> range:
    return range(start, max(start + 1, end - WINDOW + STRIDE), STRIDE)


def tags_of(spans: list[Span], start: int, end: int) -> np.ndarray:
    """Tag of each character from ``start`` to ``end``: 0 outside, then first and further characters by kind."""
    tags = np.zeros(end - start, np.int64)
    for kind, s, e in spans:
        k = 1 + 2 * KINDS.index(kind)
        if s < end and e > start:
            tags[max(s - start, 0) : e - start] = k + 1
            if s >= start:
                tags[s - start] = k
    return tags


def spans_of(tags: np.ndarray, offset: int) -> list[Span]:
    found, start = [], None
    for at, tag in enumerate([*tags, 0]):
        if start is not None and (tag == 0 or tag % 2 == 1 or tag != tags[start] + 1):
            found.append((KINDS[(tags[start] - 1) // 2], offset + start, offset + at))
            start = None
        if tag % 2 == 1:
            start = at
    return found


def tagged_spans(tagger: SequenceTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    places = [(row, s, e) for row, text in enumerate(texts) for s, e in stretches(text)]
    codes = [symbols(texts[row][s:e]) for row, s, e in places]
    windows = [(n, w - s) for n, (_, s, e) in enumerate(places) for w in window_starts(s, e)]
    scores = [np.zeros((len(c), len(tagger.p["bias"]))) for c in codes]
    # a window counts most in its middle, where it sees both sides
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    weight = [np.zeros((len(c), 1)) for c in codes]
    for first in range(0, len(windows), 512):
        some = windows[first : first + 512]
        x = np.full((WINDOW, len(some)), PADDING)
        for column, (n, at) in enumerate(some):
            part = codes[n][at : at + WINDOW]
            x[: len(part), column] = part
        emitted = tagger.emissions(x)
        for column, (n, at) in enumerate(some):
            size = min(WINDOW, len(codes[n]) - at)
            scores[n][at : at + size] += emitted[:size, column] * trust[:size]
            weight[n][at : at + size] += trust[:size]
    found: list[list[Span]] = [[] for _ in texts]
    for (row, start, _), total, of in zip(places, scores, weight):
        found[row] += spans_of(tagger.best_path(total / of), start)
    return found


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has what its kind can't do without."""
    kind, start, end = span
    part = text[start:end]
    if kind == "email":
        return bool(re.search(r"\w@\w|\w ?@ ?\w[^@]*\.", part))
    digits = _digits(part)
    return {"ip": len(digits) >= 4 and part.count(".") == 3, "card": 13 <= len(digits) <= 19 and _passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def all_spans(texts: list[str], tagger: SequenceTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the rules' spans, and all spans; tagged ones are added where no rule found anything."""
    out = []
    for text, more in zip(texts, tagged_spans(tagger, texts) if tagger else [[] for _ in texts]):
        base = rule_spans(text)
        new = [m for m in more if _plausible(text, m) and all(m[2] <= s or e <= m[1] for _, s, e in base)]
        out.append((base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def _candidates(batch: pa.Array) -> tuple[list[int], list[str]]:
    """Rows and texts that hold a digit or an @; bytes are tested for the whole batch at once."""
    batch = batch.cast(pa.large_string())
    offsets = np.frombuffer(batch.buffers()[1], np.int64)[batch.offset : batch.offset + len(batch) + 1]
    if not len(batch) or offsets[0] == offsets[-1]:
        return [], []
    raw = np.frombuffer(batch.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    hits = np.flatnonzero((raw - np.uint8(48) < 10) | (raw == 64)) + offsets[0]
    rows = np.unique(np.searchsorted(offsets, hits, "right") - 1).tolist()
    return rows, batch.take(pa.array(rows, pa.int64())).to_pylist()


_WINDOWS = T.ArrayType(T.StructType([T.StructField("x", T.BinaryType()), T.StructField("tags", T.BinaryType())]))


@arrow_udf(_WINDOWS)
def _labelled_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Symbols and tags of each text's windows, labelled by the rules, as written and in other forms."""
    for batch in batches:
        out: list = [None] * len(batch)
        for row, original in zip(*_candidates(batch)):
            found, out[row] = rule_spans(original), []
            for text, spans in [(original, found), in_other_forms(original, found)][: 1 + bool(found)]:
                unsure = [m.span() for m in _UNSURE.finditer(text) if all(m.end() <= s or e <= m.start() for _, s, e in spans)]
                for s, e in stretches(text):
                    for w in window_starts(s, e):
                        end = min(e, w + WINDOW)
                        if not any(a < end and w < b for a, b in unsure):
                            out[row].append({"x": bytes(symbols(text[w:end]).tolist()), "tags": bytes(tags_of(spans, w, end).tolist())})
        yield pa.array(out, pa.list_(pa.struct([("x", pa.binary()), ("tags", pa.binary())])))


def train_from_rules(docs: DataFrame, windows: int = LEARNED_WINDOWS) -> SequenceTagger | None:
    """Learn from at most ``windows`` labelled windows of about ``LEARNED_DOCUMENTS`` of ``docs`` (text), picked by hash."""
    rows = (
        sampled(docs, LEARNED_DOCUMENTS).select(F.explode(_labelled_windows("text")).alias("w"))
        .select("w.*")
        .orderBy(F.xxhash64("x"), "x", "tags")
        .limit(windows)
        .collect()
    )
    return train([(np.frombuffer(r.x, np.uint8), np.frombuffer(r.tags, np.uint8)) for r in rows])


def train(examples: list[tuple[np.ndarray, np.ndarray]]) -> SequenceTagger | None:
    """A tagger from windows of symbols and their tags, or None if no example holds a span."""
    if not any(tags.any() for _, tags in examples):
        return None
    x = np.full((WINDOW, len(examples)), PADDING)
    y = np.zeros_like(x)
    for n, (codes, tags) in enumerate(examples):
        x[: len(codes), n], y[: len(tags), n] = codes, tags
    tagger = SequenceTagger(OTHER + 1, 1 + 2 * len(KINDS))
    tagger.fit(x, y)
    return tagger


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("base", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN))])
_SPARK_FOUND = "struct<base:array<struct<kind:string,start:int,end:int>>,spans:array<struct<kind:string,start:int,end:int>>>"


def span_column(tagger: SequenceTagger | None):
    """A column function: text -> the rules' spans and all spans."""

    @arrow_udf(_SPARK_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            out: list = [{"base": [], "spans": []}] * len(batch)
            rows, texts = _candidates(batch)
            for row, (base, every) in zip(rows, all_spans(texts, tagger)):
                out[row] = {"base": named(base), "spans": named(every)}
            yield pa.array(out, _FOUND)

    return find


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first stands for all."""
    out, end = [], 0
    for kind, s, e in sorted(spans, key=lambda s: (s[1], -s[2])):
        if s >= end:
            out += [text[end:s], f"<{kind.upper()}>"]
        end = max(end, e)
    return "".join(out) + text[end:]


def masked_column(tagger: SequenceTagger | None):
    """A column function: text -> text with all personal data masked; null stays null."""

    @arrow_udf(T.StringType())
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, texts = _candidates(batch)
            changed = {r: mask(t, every) for r, t, (_, every) in zip(rows, texts, all_spans(texts, tagger)) if every}
            out = batch.to_pylist()
            for row, text in changed.items():
                out[row] = text
            yield pa.array(out, pa.string())

    return masked


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("f.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", span_column(train_from_rules(docs))("text").alias("f")).select(
        "doc_id", *map(count, KINDS), F.sha2(written("f.base").cast("binary"), 256).alias("base_sha256"), written("f.spans").alias("spans")
    )
