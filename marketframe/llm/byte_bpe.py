"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A rank file (one base64 token and its rank per line) gives the vocabulary. The
library works on characters, so every byte has a printable stand-in; decoding
looks each id up in the table of byte strings, which restores any text exactly,
also where a character is split over several tokens.

Nulls encode as the empty text: no tokens. Special-token strings in a text are
ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketframe.llm.tables import read

#: How text is cut before merging: contractions, then words, numbers and signs with one leading blank, then blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Memory for the words, and as much for the parts of words, whose ids a worker remembers; when it is full, the worker starts anew.
REMEMBERED_BYTES = 100_000_000
#: What a remembered word takes beside its characters and ids.
WORD_BYTES = 130


def byte_characters() -> list[str]:
    """For each byte, the printable character that stands for it: itself if visible in Latin-1, else from 256 up."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what merging by lower ranks leaves of it."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], limit))
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


_BLANK_BEFORE_BLANK = re.compile(r" (?:\s|\Z)")
_BLANK_BEFORE_WORD = re.compile(r" (?=\S)")


class _Remembered(dict):
    """Results of ``make`` by word, as bytes; emptied when full."""

    def __init__(self, make):
        self.make, self.size = make, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.make(word)
        # a character takes up to four bytes
        size = WORD_BYTES + 4 * len(word) + len(ids)
        if self.size + size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        if size <= REMEMBERED_BYTES:
            self[word] = ids
            self.size += size
        return ids


class ByteBPE:
    """Encoder and decoder for one vocabulary, given as the lines of a rank file."""

    def __init__(self, rank_lines: bytes):
        from tokenizers import models

        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_lines.splitlines() if line)}
        chars = byte_characters()
        spelled = {t: "".join(chars[b] for b in t) for t in ranks}
        merges = [tuple(spelled[p] for p in _merge_of(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        self.model = models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        self.split = regex.compile(SPLIT_PATTERN)
        self.stand_ins = dict(enumerate(chars))
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.digits_of = [str(i) for i in range(len(self.bytes_of))]
        self.pieces = _Remembered(self._merge)
        self.after_blank = _Remembered(lambda word: self._split_and_merge(" " + word))

    def _merge(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.stand_ins)
        return array("i", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _split_and_merge(self, text: str) -> bytes:
        body = text[text.startswith(" ") :]
        if body.isalpha():
            pieces = [text]
        elif body[:-1].isalpha() and body[-1] in ".,;:!?":
            pieces = [text[:-1], text[-1]]
        else:
            pieces = self.split.findall(text)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``."""
        return self.encode_array(text).tolist()

    def encode_array(self, text: str) -> array:
        """Token ids of ``text``, packed.

        A blank followed by a visible character always starts a token, so the
        text is cut there and each different word is split and merged once.
        """
        cut = _BLANK_BEFORE_WORD.split(text) if _BLANK_BEFORE_BLANK.search(text) else text.split(" ")
        ids = self._split_and_merge(cut[0]) + b"".join(map(self.after_blank.__getitem__, cut[1:]))
        return array("i", ids)

    def offsets(self, ids: list[int]) -> np.ndarray:
        """Start and end of each token, in characters of the decoded text.

        A token that holds only part of a character covers that whole character.
        """
        raw = np.frombuffer(self.decode_bytes(ids), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.bytes_of[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ids) else ends
        return np.stack([character[starts], character[ends - 1] + 1], axis=1) if len(ids) else np.zeros((0, 2), int)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; a character cut off at either end becomes the replacement character."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


def rank_file(spark: SparkSession, path: str) -> bytes:
    """The rank file's lines, read once by Spark so that ``path`` may be in any store (a vocabulary is a few MB)."""
    if os.path.isfile(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


def encode_column(text: Column | str, rank_lines: bytes) -> Column:
    """Token ids of each text."""

    @arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBPE(rank_lines)
        for batch in batches:
            ids = [codec.encode_array(t.as_py() or "") for t in batch]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def decode_column(ids: Column | str, rank_lines: bytes) -> Column:
    """The text of each list of token ids."""

    @arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBPE(rank_lines)
        for batch in batches:
            yield pa.array([codec.decode(i.as_py() or []) for i in batch], pa.string())

    return decode(ids)


_DIGESTS = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _digests(codec: ByteBPE, ids: list[int]) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(" ".join(map(codec.digits_of.__getitem__, ids)).encode()).hexdigest(),
        "decoded_sha256": hashlib.sha256(codec.decode_bytes(ids)).hexdigest(),
    }


def round_trip(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the bytes they decode to."""

    @arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBPE(rank_lines)
        for batch in batches:
            yield pa.array([_digests(codec, codec.encode(t.as_py() or "")) for t in batch], _DIGESTS)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def encode_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document; ``ranks`` defaults to the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read(spark, data_dir, "documents"), rank_file(spark, path))
