"""Pack documents into training sequences: concatenate their tokens, then cut at fixed lengths.

Every task encodes its documents and notes how many of its own tokens come before each. The
totals of the tasks, added up, then give every document its place among the tokens of all
documents, and with it the sequences that it falls into. So documents are encoded once and never
sorted or shuffled; what is added up has one row per task.

All sequences are full but for the rest at the end. That rest is cut into lengths that are
powers of two, the longest first, so that it needs no padding either.

A null text is empty and has only the end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.llm.byte_bpe import SPLIT_PATTERN, byte_characters, rank_file
from marketframe.llm.tables import kept, read

LENGTH = 2048
END = 1
#: Token ids are stored as little-endian unsigned numbers of so many bytes.
ID_BYTES = 4
#: Encoded bytes that a task hands on at once.
BATCH_BYTES = 1 << 23

_LONG_BLANK = re.compile(r"\s{50000}")


class FileTokenizer:
    """Encoder for a tokenizer file (JSON) of the byte-level BPE kind.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a fifth of the time, if merges rank
    by the id that they make; it can't split very long runs of blanks, which the other can.
    """

    def __init__(self, file: str):
        import tiktoken

        self.file, parsed = file, json.loads(file)
        vocabulary, added = parsed["model"]["vocab"], parsed["added_tokens"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parsed["model"]["merges"]]
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"] or merged != sorted(merged):
            raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
        self.special = {t["content"]: t["id"] for t in added}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def patient(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.file)

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50_000 and _LONG_BLANK.search(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        if any(s in text for s in self.special):
            return self.fast.encode(text, allowed_special="all")
        return self.fast.encode_ordinary(text)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """(key, ids, tokens, part, before): each text's ids with the end token, and the tokens before it in its task's part."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    added = "ids binary, tokens long, part int, before long"
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), *T._parse_datatype_string(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, before = FileTokenizer(tokenizer), TaskContext.get().partitionId(), 0
        columns: list[list] = [[], [], [], [], []]

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, to_arrow_schema(schema))], schema.names)

        size = 0
        for rows in batches:
            for key, text in zip(rows["key"].to_pylist(), rows["text"]):
                ids = codec.encode(text.as_py())
                ids.append(end)
                for column, value in zip(columns, (key, array("I", ids).tobytes(), len(ids), part, before)):
                    column.append(value)
                before += len(ids)
                size += ID_BYTES * len(ids)
                if size >= BATCH_BYTES:
                    yield batch()
                    columns, size = [[], [], [], [], []], 0
        yield batch()

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def rest_starts(total: int, length: int = LENGTH) -> list[int]:
    """Where the sequences start that hold what is left of ``total`` tokens after the last full one."""
    at, starts = total - total % length, []
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return starts


def cut(encoded: DataFrame, length: int = LENGTH) -> DataFrame:
    """Pieces of the documents of ``encoded``, a stored table: (key, start, length, ids, doc_tokens, sequence_id, offset).

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's.
    """
    key = encoded.columns[0]
    per_part = encoded.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    # one row per task that encoded, so a single window and a broadcast hold them
    ahead = F.sum("in_part").over(W.orderBy("part")) - F.col("in_part")
    parts = kept(per_part.select("part", "in_part", ahead.alias("ahead")))
    total = parts.agg(F.sum("in_part")).head()[0] or 0
    full = total - total % length
    rest = F.array(*map(F.lit, rest_starts(total, length))).cast("array<bigint>")
    first, last = F.col("first"), F.col("first") + F.col("tokens")
    next_full = (F.floor(first / length) + 1) * length
    last_full = F.least(last - 1, F.lit(full))
    within = F.when(next_full <= last_full, F.sequence(next_full, last_full, F.lit(length).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    cuts = F.concat(F.array(first), within, F.filter(rest, lambda r: (r > first) & (r < last) & (r > full)))

    def piece(at: Column, i: Column) -> Column:
        size = F.coalesce(F.get("cuts", i + 1), last) - at
        start = (at - first).cast("long")
        ids = F.substring(F.col("ids"), (ID_BYTES * start + 1).cast("int"), (ID_BYTES * size).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"))

    place = F.col("first") + F.col("piece.start")
    in_rest = F.size(F.filter(rest, lambda r: r <= place))
    return (
        encoded.join(F.broadcast(parts), "part")
        .withColumn("first", F.col("ahead") + F.col("before"))
        .withColumn("cuts", cuts)
        .select(F.col(key), "first", "tokens", F.explode(F.transform("cuts", piece)).alias("piece"))
        .select(
            F.col(key), "piece.*", F.col("tokens").alias("doc_tokens"),
            F.when(place < full, F.floor(place / length)).otherwise(F.lit(full // length) + in_rest - 1).cast("long").alias("sequence_id"),
            F.when(place < full, place % length).otherwise(place - F.get(rest, in_rest - 1)).cast("long").alias("offset"),
        )
    )


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all ``docs`` in sequences of ``length`` tokens, a power of two."""
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    return cut(kept(encode(docs, tokenizer, key, text)), length)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids, boundaries): the ids of each sequence and, per piece, its document, offset and start, in order."""
    key = pieces.columns[0]
    one = F.struct("offset", F.col(key), "start", "length", "ids")
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    records = F.transform("pieces", lambda p: p.dropFields("ids"))
    return pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(one)).alias("pieces")).select(
        "sequence_id", joined.alias("ids"), records.alias("boundaries")
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of every document with a checksum of their ids; ``tokenizer`` defaults to the 50k byte-level one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read(spark, data_dir, "documents"), rank_file(spark, path).decode())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
