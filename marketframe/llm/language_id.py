"""Language identification with a blended-spectrum string kernel.

Two texts are alike when they share many different byte n-grams of one to four
bytes. Each text becomes presence bits of hashed n-grams; its kernel values
against a few hundred landmark texts come from one matrix product, the Nystroem
map turns them into features, and kernel ridge regression, one language against
the rest, scores them. Long texts are scored in pieces of equal size whose scores are
averaged, so every part of a text counts and memory stays bounded.

Texts that are null or hold no letter get the language ``und`` with score 0; so
does everything when no labelled text is given to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketframe.llm.tables import fold, read

BUCKETS = 8192
PIECE_BYTES = 4096
PIECES_AT_ONCE = 256
N_GRAMS = (1, 2, 3, 4)

#: Labelled texts learned from, per language, and landmarks among all of them.
TEXTS_PER_LANGUAGE = 600
LANDMARKS = 256
RIDGE = 1e-3

UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

#: Letters in lower case; every other ASCII character as a blank.
_PLAIN = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


def presence(text: np.ndarray, into: np.ndarray) -> None:
    """Set the buckets in ``into`` of all n-grams of ``text`` (bytes)."""
    plain = _PLAIN[text]
    code = np.zeros(len(plain), np.uint32)
    for n in N_GRAMS:
        if len(plain) < n:
            return
        code = (code[: len(plain) - n + 1] << np.uint32(8)) | plain[n - 1 :]
        into[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(19)] = 1


def pieces(batch: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, bytes) of each piece of each text that is not null or empty."""
    for row, text in enumerate(batch.cast(pa.large_binary())):
        if raw := text.as_py():
            raw = np.frombuffer(raw, np.uint8)
            for part in np.array_split(raw, -(-len(raw) // PIECE_BYTES)):
                yield row, part


@dataclass
class LanguageModel:
    """Landmark bits, and per language the weights of their kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(cls, bits: np.ndarray, labels: list[str]) -> LanguageModel:
        """Learn from presence bits (rows x buckets) and their languages, in an order free of meaning."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
        landmarks = bits[np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)].astype(np.float32)
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
        inverse_root = vectors / np.sqrt(np.maximum(values, 1e-6))
        features = _kernel(bits.astype(np.float32), landmarks) @ inverse_root
        wanted = np.array(labels)[:, None] == np.array(languages)
        centre, share = features.mean(0), wanted.mean(0)
        around = features - centre
        ridge = around.T @ around + RIDGE * len(bits) * np.eye(around.shape[1])
        solved = np.linalg.solve(ridge, around.T @ (wanted - share))
        return cls(languages, landmarks, (inverse_root @ solved).astype(np.float32), share - centre @ solved)

    def scores(self, bits: np.ndarray) -> np.ndarray:
        return _kernel(bits, self.landmarks) @ self.weights + self.offset


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair, scaled so that a text's kernel with itself is 1."""
    return (a @ b.T) / np.sqrt(np.outer(np.maximum(a.sum(1), 1), np.maximum(b.sum(1), 1)))


@arrow_udf(T.BinaryType())
def _sample_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Packed presence bits of each text's middle piece."""
    for batch in batches:
        parts: dict[int, list[np.ndarray]] = {}
        for row, part in pieces(batch):
            parts.setdefault(row, []).append(part)
        out: list[bytes | None] = [None] * len(batch)
        for row, found in parts.items():
            bits = np.zeros(BUCKETS, np.uint8)
            presence(found[len(found) // 2], bits)
            out[row] = np.packbits(bits).tobytes()
        yield pa.array(out, pa.binary())


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang): at most ``per_language`` texts of each language, picked by hash."""
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    picked = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n").distinct()
    texts = labelled.select("doc_id", "lang", "text").where(F.col("text").rlike(HAS_LETTER))
    rows = (
        texts.join(F.broadcast(picked), ["doc_id", "lang"])
        .select(F.xxhash64("doc_id").alias("h"), "doc_id", "lang", _sample_bits("text").alias("bits"))
        .toPandas()
        .sort_values(["h", "doc_id"])
    )
    bits = np.unpackbits(np.frombuffer(b"".join(rows.bits), np.uint8).reshape(len(rows), BUCKETS // 8), axis=1)
    return LanguageModel.fit(bits, list(rows.lang))


def language_column(model: LanguageModel):
    """A column function: text -> struct(lang_pred, score)."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            total = np.zeros((len(batch), len(model.languages)))
            rows, sizes, bits = [], [], np.zeros((PIECES_AT_ONCE, BUCKETS), np.float32)

            def flush():
                np.add.at(total, rows, model.scores(bits[: len(rows)]) * np.array(sizes)[:, None])
                bits[: len(rows)] = 0
                rows.clear()
                sizes.clear()

            for row, part in pieces(batch) if model.languages else ():
                presence(part, bits[len(rows)])
                rows.append(row)
                sizes.append(len(part))
                if len(rows) == PIECES_AT_ONCE:
                    flush()
            if rows:
                flush()
            lengths = np.array([len(t.as_py() or b"") for t in batch.cast(pa.large_binary())])
            score = total / np.maximum(lengths, 1)[:, None]
            yield pa.array(
                [
                    {"lang_pred": model.languages[s.argmax()], "score": float(np.clip(s.max(), 0, 1))} if n and len(s) else None
                    for s, n in zip(score, lengths)
                ],
                kind,
            )

    def result(text: str):
        # the letter test stands outside, as Spark may run a column function on rows that a condition leaves out
        found = F.when(F.coalesce(F.col(text).rlike(HAS_LETTER), F.lit(False)), predict(text))
        unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return F.coalesce(found, unknown)

    return result


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and score (0 to 1) of each whole text, beside the columns of ``docs`` that don't clash with them."""
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return (
        docs.select(*keep)
        .withColumn("_language", language_column(model)("text"))
        .select(*keep, "_language.lang_pred", "_language.score")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by id, is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
