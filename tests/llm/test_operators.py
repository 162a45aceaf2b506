"""Corpus operators on small invented texts, against brute force, round trips and held-out rows."""

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import (
    byte_bpe,
    fingerprints,
    language_id,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    repeated_passages,
    suffix_sort,
)
from marketframe.llm.sequence_tagger import SequenceTagger

SCHEMA = "doc_id long, text string, lang string, source string, score double, same string, n long"


def words(seed, n, of="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(of, k=draw.randint(2, 6))) for _ in range(n))


def texts():
    """Invented documents: copies, near copies, nulls, blanks, ties and one long text."""
    base = words(1, 120)
    return [
        (0, base), (1, base), (2, base + " one more"), (3, words(2, 120)), (4, None), (5, ""), (6, " \n\t"), (7, "word"),
        (8, "word"), (9, words(3, 60) + "\n" + base[:300]), (10, "12 34 !?"), (11, words(4, 9000)), (12, "é漢字 🎉 " * 40),
    ]


def frame(spark, rows):
    """Rows with extra columns, two of them named like results."""
    return spark.createDataFrame([(i, t, "xx", f"s{(i or 0) % 2}" if i != 3 else None, 0.5, "a", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_bpe_matches_the_reference_encoder_and_round_trips(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    odd = ["", " ", "a  b\n \n c ", "it's 12 don't!!  ", "<|endoftext|>", "漢字 🎉　x\x1c y", *[t or "" for _, t in texts()]]
    codec = byte_bpe.ByteBPE(ranks)
    for text in odd:
        assert codec.encode(text) == encoder.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text
        assert all(0 <= s < e <= len(text) for s, e in codec.offsets(codec.encode(text)))
    docs = frame(spark, texts())
    back = docs.select("text", byte_bpe.decode_column(byte_bpe.encode_column("text", ranks), ranks).alias("back")).collect()
    assert all((r.text or "") == r.back for r in back)
    digests = {r.doc_id: r for r in byte_bpe.round_trip(docs, ranks).collect()}
    assert digests[4].n_tokens == 0 and digests[0].decoded_sha256 == hashlib.sha256(texts()[0][1].encode()).hexdigest()


def test_remembered_words_take_bounded_memory(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 20_000)
    codec = byte_bpe.ByteBPE(ranks)
    for i in range(300):
        text = " ".join([f"word{i}", "漢" * 500, "x" * 20_000])
        assert codec.decode(codec.encode(text)) == text
        assert sum(4 * len(w) + len(ids) for w, ids in codec.pieces.items()) <= 20_000


def test_languages_are_told_apart(spark):
    rows = [(i, words(i, 40, "abcdefgh" if i % 2 else "qrstuvwx"), "aa" if i % 2 else "bb") for i in range(80)]
    rows += [(100, None, "aa"), (101, "12 !", "bb"), (102, words(5, 9000, "qrstuvwx"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("mine"))
    model = language_id.train(docs.where("doc_id < 50"))
    out = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(out[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(50, 80)) and out[102].lang_pred == "bb"
    assert (out[100].lang_pred, out[101].lang_pred, out[100].score) == ("und", "und", 0.0)
    assert all(0 <= r.score <= 1 for r in out.values())
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def _classes(rows, threshold=0.8):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        k = min(5, len(w))
        sets[i] = set(zip(*[w[j:] for j in range(k)])) if w else set()
    links = {i: set() for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


def test_near_duplicates_match_brute_force(spark):
    rows = [(i, t) for i, t in texts() if i != 12]
    base = words(9, 100).split()
    for i in range(40):
        draw = random.Random(i)
        edited = [w if draw.random() > 0.02 else "zz" for w in base]
        rows.append((100 + i, " ".join(edited)))
    out = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert out == _classes(rows)


def test_two_blocks_are_compared_like_one():
    import pandas as pd

    sets = [near_duplicates.shingles((words(1, 60) + f" {i}" * (i % 3)).encode()).tobytes() for i in range(8)]
    rows = pd.DataFrame({"id": range(8), "root": 0, "copies": 1, "set": sets, "side": 0, "tree": -1, "before": None})
    whole = near_duplicates._verify(5)(rows).groupby("a").links.sum()
    halves = [rows[:4], rows[4:], rows.assign(side=[0] * 4 + [1] * 4)]
    assert (pd.concat([near_duplicates._verify(5)(h) for h in halves]).groupby("a").links.sum() == whole).all()


def test_large_groups_of_short_texts_are_compared_in_bounded_blocks(spark, monkeypatch):
    verify = near_duplicates._verify

    def watched(depth):
        compare = verify(depth)

        def run(rows):
            assert rows.groupby(["root", "side"]).size().max() < 2500
            return compare(rows)

        return run

    monkeypatch.setattr(near_duplicates, "_verify", watched)
    start = words(3, 12)
    docs = spark.createDataFrame([(i, f"{start} {i}") for i in range(5000)], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()} == {(0, 4999)}


@pytest.mark.parametrize("largest", [40, 2000])
def test_chained_groups_are_compared_by_prefix(spark, monkeypatch, largest):
    """Invented pages with a common template of 45% of their words, one in four with a near copy."""
    template, rows = words(5, 90), []
    for i in range(600):
        own = words(1000 + i, 110)
        rows.append((2 * i, f"{template} {own}"))
        if i % 4 == 0:
            rows.append((2 * i + 1, f"{template} {own} and more"))
    compared = []
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", largest)
    groups = near_duplicates.compared_groups

    def watched(*args):
        members = groups(*args)
        compared.append(members.groupBy("root", "tree").count().agg(F.sum(F.col("count") * F.col("count"))).head()[0])
        return members

    monkeypatch.setattr(near_duplicates, "compared_groups", watched)
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in out} == {i: (i - i % 2, int(i % 8 < 2)) for i, _ in rows}
    if largest == 40:
        assert compared[0] < len(rows) ** 2 / 8


def test_language_model_counts_and_beats_word_counts(spark):
    pairs = [f"{a} {a}{a} " * 30 for a in "abcdefghij"]
    rows = [(i, " ".join(random.Random(i).sample(pairs, 5))) for i in range(60)] + [(60, None), (61, ""), (62, "Never seen"), (62, "Never seen")]
    docs = frame(spark, rows)
    out = language_model.score_texts(docs, F.col("doc_id") < 40).collect()
    assert len(out) == len(rows)
    of = {r.doc_id: r for r in out}
    assert of[60].n_tokens == of[61].n_tokens == of[60].n_known == 1
    assert (of[62].n_tokens, of[62].n_known) == (3, 1)
    assert all(of[i].score > of[i].base_score for i in range(40, 60))
    assert {r.base_score for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_language_model_tells_the_token_before_last(spark):
    rows = [(i, f"{a} m {a}") for i, a in enumerate("ab" * 100)] + [(900, "a m a"), (901, "a m b")]
    out = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows), F.col("doc_id") < 900).collect()}
    assert out[900].score > out[901].score + 0.3


def test_context_predicts_rare_words_too(spark):
    # 700 words that each occur 20 times come first, so that those in question are no entries
    common = [(i, " ".join(f"{w}c" for w in range(700))) for i in range(20)]
    rows = common + [(100 + i, "0c redly" if i % 2 else "1c sadly") for i in range(18)] + [(900, "0c redly"), (901, "0c sadly")]
    out = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows), F.col("doc_id") < 900).collect()}
    assert out[900].base_score == pytest.approx(out[901].base_score)
    assert out[900].score > out[901].score + 0.01


def test_word_weights_in_a_context_add_up_to_the_counts():
    rng = np.random.default_rng(0)
    key = np.concatenate([rng.integers(1, 40, 500), np.arange(1, 42)]).astype(np.uint64)
    context = np.concatenate([rng.normal(size=(500, 4)), np.ones((41, 4))])
    weight, count = language_model.predict_words(key, np.arange(541) < 500, context)
    one = dict(zip((key * (count > 0))[500:].tolist(), 10 ** weight[500:]))
    assert sum(one.values()) == pytest.approx(500 + len(one), rel=1e-4)


def test_predictions_are_normalised():
    seen = np.random.default_rng(0).integers(0, 50, (9, 9)).astype(float)
    assert np.allclose((10 ** language_model.train(seen)).sum(1), 1)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8))
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    for query in (0, 100, 200):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(300), apart)) if i != query][:10]
        assert found[found.query_id == query].vec_id.tolist() == best
    assert set(found.query_id) == {0, 100, 200}
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_rules_match_plain_patterns():
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("ab129.@-+ (é_%", k=draw.randint(0, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in personal_data.rule_spans(text) if s[0] == "email"] == emails


def test_tagger_gradient_and_learning():
    tagger = SequenceTagger(5, 3, hidden=4)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    x, y = np.random.default_rng(0).integers(0, 5, (6, 3)), np.random.default_rng(1).integers(0, 3, (6, 3))
    _, grad = tagger.loss_and_gradient(x, y)
    for name, at in (("in_f", (2, 3)), ("back_b", (1, 5)), ("out", (2, 1)), ("step", (0, 2)), ("bias", (1,))):
        losses = []
        for by in (1e-3, -1e-3):
            tagger.p[name][at] += by
            losses.append(tagger.loss_and_gradient(x, y)[0])
            tagger.p[name][at] -= by
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[name][at], abs=2e-3)


def test_personal_data_is_masked(spark):
    # invented contact data
    text = "Write to ab.1@mail.example.com or +1 (555) 555-0100, host 10.0.0.1, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(text,), (None,), ("",), ("clean",), ("9" * 5000,)], "text string")
    assert personal_data.train_from_rules(docs.limit(0)) is None
    out = [r[0] for r in docs.select(personal_data.masked_column(None)("text")).collect()]
    assert out == ["Write to <EMAIL> or <PHONE>, host <IP>, card <CARD>.", None, "", "clean", "9" * 5000]


def test_phone_numbers_without_a_plus_are_masked(spark):
    # invented contact data
    draw = random.Random(4)
    number = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    rows = [(f"{words(i, 12)} {'+1 ' if i % 4 else ''}{number()} {words(i + 900, 12)}",) for i in range(400)]
    tagger = personal_data.train_from_rules(spark.createDataFrame(rows, "text string"))
    new = [f"{words(i, 9)} {number()} {words(i + 900, 9)}" for i in range(2000, 2050)]
    found = [personal_data.mask(t, spans) for t, (_, spans) in zip(new, personal_data.all_spans(new, tagger))]
    assert sum("555" not in t for t in found) >= 45


def test_main_text_of_pages(spark):
    # invented pages
    page = (
        "<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title &amp; more</h1><p>First   line<br>goes on."
        "<p>Second.</p><div class='comments'><p>Nice post!</p></div></article><script>x='</p>'</script><footer>Imprint</footer></body></html>"
    )
    rows = [(i, page.replace("First", f"First {i}")) for i in range(40)] + [(90, None), (91, ""), (92, "<b"), (93, "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    out = {r.page_id: r.text for r in pages.select("page_id", main_text.text_column(main_text.train(pages))("html").alias("text")).collect()}
    assert out[7] == "Title & more\nFirst 7 line goes on.\nSecond."
    assert out[90] == out[91] == out[93] == ""


def test_tags_that_begin_like_skipped_ones_lose_no_text():
    # invented page
    html = (
        "<p>one<svg-icon></svg-icon> two</p><title-bar>three</title-bar><svg/><p>four<svg width='1'/> five</p><select-menu>six</select-menu>"
        "<svg><text>drawn</text></svg><select><option>a</select><p>seven</p><template>later</template><svg><p>eight</p>"
    )
    text = "".join(piece for _, _, piece in main_text.Page(html).pieces)
    assert text.split() == "one twothreefour fivesixseveneight".split()


def test_text_outside_of_elements_is_scored():
    # invented pages
    story = [f"The {w} went on, as far as anyone could tell, until the evening. Then it rained." for w in ("walk", "talk", "game", "song")]
    side = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>More</a></li></ul>"
    learned = []
    for n in range(1, 5):
        body = "".join(f"<p>{s}</p>" for s in story[:n])
        page = main_text.Page(f"<body><nav>{side}</nav><article><h1>Day</h1>{body}</article><footer><p><a href='/i'>Imprint</a></p></footer></body>")
        learned += [[*f, r] for f, r in zip(page.features(), page.roles()) if r is not None] * 20
    model = main_text.BoostedTrees().fit(np.array(learned, float)[:, :-1], np.array(learned, float)[:, -1])
    text = "<br><br>".join(story).replace("anyone", "<b>anyone</b>")
    for html in (f"<html><body><nav>{side}</nav>{text}<footer>{side}</footer></body></html>", f"</div></body></html>{text}", " ".join(story)):
        page = main_text.Page(html)
        assert page.main_text(model.scores(page.features())) == " ".join(story)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, words(i, 20 + i % 50)) for i in range(900)] + [(1000, None), (1001, "")]
    sizes = mixing.word_counts(frame(spark, rows))
    out = mixing.mix(sizes).toPandas()
    assert len(out) == len(rows) and out.copies.between(0, 2).all()
    taken = (out.copies * out["size"]).groupby(out.source.fillna("none")).sum()
    target = out.groupby(out.source.fillna("none")).target.first()
    assert (abs(taken - target) <= 70).all() and target.sum() == pytest.approx(1.5 * out["size"].sum())
    again = mixing.mix(sizes).toPandas()
    assert out.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert mixing.mix(sizes.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(spark):
    rows = texts()
    out = {r.doc_id: r for r in fingerprints.compare_with_edited(frame(spark, rows)).collect()}
    order = sorted(rows, reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and out[i].n_chars == len(text)
    assert out[0].fingerprint == out[1].fingerprint != out[3].fingerprint
    assert out[1].near_next == 1 and all(0 <= r.near_edited <= 1 for r in out.values())


def test_fingerprints_add_up(spark):
    parts = spark.createDataFrame([(0, "A b.\nC d."), (1, "C d.\nA b."), (2, "A b."), (3, "C d.")], "id int, text string")
    a, b, c, d = [r.vector for r in fingerprints.fingerprints(parts).orderBy("id").collect()]
    assert a == b == [x + y for x, y in zip(c, d)]


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n = int(rng.integers(1, 50))
        group, rows = rng.integers(0, 3, n), np.zeros((n, 72), np.uint8)
        rows[:, rng.integers(0, 72, 6)] = rng.integers(0, 3, (n, 6))
        order = [(group[i], rows[i].tobytes()) for i in suffix_sort.suffix_order(group, rows)]
        assert order == sorted(order)


def test_repeated_passages_match_brute_force(spark):
    rows = texts() + [(20 + i, words(50 + i, 20) + words(7, 40) + words(80 + i, 20)) for i in range(6)] + [(40, "ab" * 300)]
    seen, want = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    out = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(frame(spark, rows), with_text=True).collect()}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("passages_")]
    assert out == want


def test_empty_tables_give_empty_results(spark, ranks):
    none = frame(spark, [(0, "x")]).limit(0)
    for found in (
        near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), fingerprints.compare_with_edited(none),
        language_model.score_texts(none, F.lit(True)), byte_bpe.round_trip(none, ranks),
    ):
        assert found.count() == 0
