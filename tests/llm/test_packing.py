"""Packed sequences against the documents' own tokens."""

import os
import random

import numpy as np
import pytest

from marketframe.llm import packing


@pytest.fixture(scope="module")
def file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def texts():
    draw = random.Random(0)
    # invented texts, one of them longer than several sequences
    some = ["", None, "same text", "same text", "a <|endoftext|> b", "é漢字 🎉\x85", "word " * 5000, " " * 60_000 + "x"]
    return some + [" ".join(draw.choices(["stone", "it's", "12", "river,", "\n"], k=draw.randint(1, 400))) for _ in range(60)]


@pytest.mark.parametrize("length", [64, 2048])
def test_every_token_lies_in_one_place(spark, file, length):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(file)
    rows = [(i, t, 5, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, ids string").repartition(5)
    pieces = packing.pack(docs, file, length)
    found = pieces.toPandas()
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = found[found.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and (own.doc_tokens == len(ids)).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    sizes = found.groupby("sequence_id").length.sum()
    assert sizes.index.tolist() == list(range(len(sizes))) and (sizes & (sizes - 1) == 0).all() and sizes.max() == length
    assert (sizes.iloc[:-11] == length).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [len(s.ids) // 4 for s in whole] == sizes.tolist()
    assert all(b.offset + b.length <= length for s in whole for b in s.boundaries)


def test_rests_are_powers_of_two():
    for total in (0, 1, 2047, 2048, 2049, 5000):
        starts = [*packing.rest_starts(total), total]
        sizes = np.diff(starts)
        assert sizes.sum() == total % 2048 and all(s & (s - 1) == 0 for s in sizes)


def test_no_documents_make_no_sequences(spark, file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0


def test_rows_without_an_id_are_packed(spark, file):
    docs = spark.createDataFrame([(None, "a"), (None, None)], "doc_id string, text string")
    assert sorted(r.length for r in packing.pack(docs, file).collect()) == [1, 2]
