"""Fill-in-the-middle examples against a plain version, and the wavelet matrix against counting."""

import hashlib
import random
import re

import numpy as np
import pytest

from marketframe.llm import fill_in_middle
from marketframe.llm.wavelet import WaveletMatrix

MADE_UP = ["", None, "a", "é", "a <P> in a text", "<S>", "two  words\n", "\n\n x", "漢字 🎉 < P><", "a word " * 30_000, "same", "same"]


def texts(n=300):
    draw = random.Random(0)
    return MADE_UP + ["".join(draw.choices("ab <>PSM\n\té漢🎉", k=draw.randint(1, 60))) for _ in range(n)]


def plain_version(i, text, unit):
    """Cut text by splitting it into a list of units."""
    text = text or ""
    if unit == "character":
        units = list(text)
    else:
        starts = [m.start() for m in re.finditer(r"(?<![^ \t-\r])[^ \t-\r]" if unit == "word" else r"(?<![^\n])[\s\S]", text)]
        edges = [0, *starts[1:], len(text)] if starts else [0]
        units = [text[a:b] for a, b in zip(edges, edges[1:])]
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_examples_match_a_plain_version_and_give_the_text_back(spark, unit):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, units int")
    made = fill_in_middle.examples(docs, unit=unit)
    out = {r.doc_id: r for r in made.select("*", fill_in_middle.restore("output", "form").alias("back")).collect()}
    assert len(out) == len(rows)
    for i, text, *_ in rows:
        r = out[i]
        if unit == "word" and text and not text.strip():
            assert r.units == 0 and r.back == text
            continue
        assert (r.units, r.form, r.prefix_units, r.middle_units, r.output) == plain_version(i, text, unit)
        assert r.back == (text or "")
    assert {r.form for r in out.values()} == {"plain", "psm", "spm"}


def test_texts_over_several_matrices_are_cut_alike():
    rng = np.random.default_rng(0)
    parts = [t.encode() for t in texts(50) if t and len(t) < 100]
    draws = rng.integers(0, 1 << 32, (len(parts), 2))
    whole = fill_in_middle.find_cuts(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([*map(len, parts)]), draws, "word")
    for i, part in enumerate(parts):
        alone = fill_in_middle.find_cuts(np.frombuffer(part, np.uint8), np.array([len(part)]), draws[i : i + 1], "word")
        assert all((a[0] == b[i]).all() for a, b in zip(alone, whole))


def test_no_documents_give_no_examples(spark):
    assert fill_in_middle.examples(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_are_kept(spark):
    out = fill_in_middle.examples(spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string"))
    assert sorted(r[0] for r in out.select(fill_in_middle.restore("output", "form")).collect()) == ["", "some text"]


def test_symbols_are_counted():
    rng = np.random.default_rng(0)
    for n in (0, 1, 64, 1000):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix, at = WaveletMatrix(symbols, 3), np.arange(n + 1)
        for s in range(8):
            assert (matrix.rank(s, at) == np.concatenate([[0], np.cumsum(symbols == s)])).all()
