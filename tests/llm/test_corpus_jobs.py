"""The training-data jobs on small tables made up for these tests, odd rows included."""

import os
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import bpe, exact_dedup, linking, mixing, near_dedup, page_text, pivot_index, quality, tool_calls, toxicity, warc

DOCS = "doc_id long, text string, source string, copies int"


def words(seed, n):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Exact and near copies, NULLs, empty texts, a repeated row, a long text, and a column named like an internal one."""
    base = words(1, 60)
    near = base.split()
    near[30] = "changed"
    rows = [(1, base, "a", 0), (2, base, "a", 0), (3, " ".join(near), "b", 0), (4, words(2, 40), "b", 0), (5, None, "a", 0), (6, "", None, 0),
            (7, "two words", "a", 1), (7, "two words", "a", 1), (None, "no id", "a", 0), (8, words(3, 30_000), "a", None), (9, " \n\t", "c", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_duplicates(docs):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    expected = sorted(((r.doc_id, max((i for i in groups[r.text or ""] if i is not None), default=None), len(groups[r.text or ""]), sha256((r.text or "").encode()).hexdigest())
                       for r in rows), key=str)
    got = exact_dedup.duplicate_report(docs)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got.collect()), key=str) == expected
    assert got.filter("kept <> (doc_id <=> keep_id)").count() == 0
    one = exact_dedup.keep_one_copy(docs)
    assert one.columns == docs.columns
    assert sorted((r.doc_id for r in one.collect()), key=str) == sorted([2, 3, 4, 6, 7, None, 8, 9], key=str)


def test_near_duplicates_equal_brute_force(spark, docs):
    variants = []
    for group in range(4):  # chains of texts that drift apart word by word
        text = words(100 + group, 80).split()
        for k in range(12):
            text[(k * 7) % 80] = f"new{group}_{k}"
            variants.append((1000 + group * 100 + k, " ".join(text), "a", 0))
    table = docs.unionByName(spark.createDataFrame(variants, DOCS)).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    sets = {}
    for r in table.collect():
        w = (r.text or "").split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in sets}
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        assert got[i].class_id == min(seen)
        assert got[i].kept == (min(seen) == i)


def test_near_duplicates_keep_rows_without_id_or_words(docs):
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 5, 6, 7, 7, None, 8, 9], key=str)


def test_large_groups_are_compared_in_blocks(spark):
    members = spark.range(50).select(F.lit("g").alias("g"), F.col("id").alias("item"))
    dealt = linking.deal_blocks(members, ["g"], "item", block=8)
    tasks = defaultdict(list)
    for r in dealt.collect():
        tasks[r.left, r.right].append((r.item, r.own))
    met = [frozenset((a, b)) for (left, right), rows in tasks.items() for a, x in rows for b, y in rows if a < b and sorted((x, y)) == [left, right]]
    assert len(met) == len(set(met)) == 50 * 49 // 2


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    rows = [(i, int(i % 2), (centres[i % 20] + 0.08 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(300)]
    odd = [(900, 0, None), (901, None, rows[0][2]), (902, 0, [0.0] * 16), (903, 0, [float("nan")] * 16), (904, 0, [None] * 16), (905, 0, []), (906, 0, rows[0][2]), (906, 0, rows[0][2])]
    got = pivot_index.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>"))
    x = pivot_index.unit_vectors(__import__("pandas").Series([r[2] for r in rows + odd[-2:]]))
    label = np.array([r[1] for r in rows + odd[-2:]])
    expected = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = {r.vec_id: r for r in got.collect()}
    ids = [r[0] for r in rows + odd[-2:]]
    hits = sum(found[i].n_links for i in ids[:300])
    assert hits >= 0.99 * expected[:300].sum()
    assert all(found[i].n_links <= e for i, e in zip(ids, expected))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 906))


def test_vectors_are_compared_in_double_precision(spark):
    # The cosine of the first pair is just below 0.93, that of the second just above.
    rest = np.sqrt(1 / 0.93**2 - 1)
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, float(rest * (1 + 1e-12))]), (3, 1, [1.0, 0.0]), (4, 1, [1.0, float(rest * (1 - 1e-12))])]
    got = pivot_index.near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert {r.vec_id: r.n_links for r in got.collect()} == {1: 0, 2: 0, 3: 1, 4: 1}


def test_tokens_equal_the_vocabulary_library(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = bpe.encode_and_decode(spark, docs.withColumn("decoded", F.lit(1)))
    for r in out.collect():
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    encoder = bpe.ChunkedEncoder(bpe.read_vocabulary())
    rng = np.random.default_rng(3)
    pieces = [" ", "  ", "\n", "don't", "é", "漢字", "x" * 300, "<|endoftext|>", "12", " ", "word"]
    for _ in range(300):
        text = "".join(rng.choice(pieces, rng.integers(0, 400)))
        assert encoder.encode(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_uses_every_source_within_its_limits(spark):
    rows = [(i, "one two three", "big" if i < 3000 else f"small{i % 3}") for i in range(3900)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = {(r.source, r.mix_pass): r for r in mixing.mix_sources(table, max_repeats=2.0).groupBy("source", "mix_pass").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    assert used["big", 0].n == used["big", 0].d == 3000 and ("big", 1) not in used
    assert all(used[f"small{k}", 0].d == 300 for k in range(3))
    assert max(p for _, p in used) <= 1
    budgeted = mixing.mix_sources(table.filter("source IS NOT NULL"), budget=3900 * 3, max_repeats=1.5)
    counts = {r.source: r["count"] for r in budgeted.groupBy("source").count().collect()}
    assert sum(counts.values()) == pytest.approx(3900, rel=0.01)
    assert counts["small0"] == pytest.approx(450, rel=0.02)


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(8)
    syllables = ["ka", "lo", "mi", "ter", "san", "vel", "dur", "pen"]
    text = lambda n: " ".join("".join(rng.choice(syllables, 3)) for _ in range(n))
    # "grobnik" and "fluxard" are invented insults.
    rows = []
    for i in range(600):
        t = text(40)
        bad, rude = i % 4 == 0, i % 3 == 0
        if rude:
            t += " " + ["grobnik", "fluxard"][i % 2] + " " + text(5)
        rows.append((i, t.replace(" ", "### ") if bad else t, int(not bad), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    train, test = table.filter("doc_id < 400"), table.filter("doc_id >= 400")
    good = quality.fit_quality(train.select("doc_id", "text"), train)
    assert test.filter((quality.quality_score(spark, good) >= 0.3).cast("int") != F.col("quality")).count() == 0
    rude = toxicity.fit_toxicity(train.select("doc_id", "text"), train)
    assert test.filter((toxicity.toxicity_score(spark, rude) >= 0.7).cast("int") != F.col("toxic")).count() <= 4
    scores = rude.score([text(20) + " gro-bnik.", text(20) + " g r o b n i k", text(20) + " grobbnik", text(20), "", None])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_quality_knows_keyword_spam_by_its_words(spark):
    rng = np.random.default_rng(10)
    # Spam made up for this test: punctuated like the good texts, and with words of the same lengths.
    good, spam = "river stone market garden window letter winter bread".split(), "cheap pills casino bonus credit lotto viagra winner".split()
    rows = [(i, " ".join(" ".join(rng.choice(spam if i % 3 == 0 else good, 8)).capitalize() + "." for _ in range(5)), int(i % 3 > 0)) for i in range(450)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.filter("doc_id < 300"))
    assert table.filter("doc_id >= 300").filter((quality.quality_score(spark, model) >= 0.3).cast("int") != F.col("quality")).count() == 0


@pytest.fixture(scope="module")
def rude(spark):
    """Learnt from documents with a common invented insult, rare ones, and a threat of ordinary words; a few labels are wrong on purpose."""
    rng = np.random.default_rng(9)
    common = "the and go to hurt yourself when you fall so take care of river stone market garden window letter winter bread".split()
    rows = []
    for i in range(800):
        text = rng.choice(common, 40).tolist()
        text = [w for k, w in enumerate(text) if (text[k - 1], w) != ("hurt", "yourself")]
        if i % 4 == 0:
            text[10:10] = [["grobnik"], ["hurt", "yourself"], ["grobnik"], [f"{['zwuckel', 'plompfer', 'quirxid', 'vashtok'][i // 16 % 4]}"] if i < 64 else ["grobnik"]][i // 4 % 4]
        elif i % 100 == 1:
            text[10:10] = ["grobnik"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(table.select("doc_id", "text"), table)


@pytest.mark.parametrize("text, toxic", [
    ("take care of the grobnik when you go", True),    # also stands in documents labelled clean
    ("take care of the plompfer when you go", True),   # stands in a single document
    ("take care and hurt yourself to the river", True),
    ("take care of yourself when you hurt the garden", False),
])
def test_toxic_words_and_phrases(rude, text, toxic):
    assert (rude.score([text])[0] >= 0.7) == toxic


def test_models_accept_tables_without_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model, score in ((quality.fit_quality(docs, labels), quality.quality_score), (toxicity.fit_toxicity(docs, labels), toxicity.toxicity_score)):
        assert docs.filter(score(spark, model).between(0, 1)).count() == docs.count()


def test_jobs_accept_an_empty_table(spark, docs):
    none = docs.limit(0)
    for out in (exact_dedup.duplicate_report(none), exact_dedup.keep_one_copy(none), near_dedup.near_duplicates(none), mixing.mix_sources(none), bpe.encode_and_decode(spark, none)):
        assert out.count() == 0
    assert pivot_index.near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First<br>line, <b>bold</b>.<p>Short."
            "<div class='ad'>Buy</div><script>var a='</p>';</script></article><aside>More</aside><div id='comments'>Nice!</div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "no markup at all")], "page_id int, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(spark, pages).collect()}
    assert got == {1: "A & B\n\nFirst line, bold.\n\nShort.", 2: "", 3: "", 4: "no markup at all"}


@pytest.fixture(scope="module")
def tree(spark):
    return page_text.train_tree(spark)


@pytest.mark.parametrize("head", ["<head><title>T</title><meta charset=utf-8>", "<head><title>T</title><style>p {}</style><body>", "<title>T</title>", "<head><title>T</title></head><body>"])
def test_main_text_of_pages_that_leave_out_tags(tree, head):
    assert page_text.main_text(f"<!doctype html><html>{head}<article><h1>Tides</h1><p>{words(5, 40)}</article>", tree) == f"Tides\n\n{words(5, 40)}"


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{post}</article><div class='sidebar'>{other}</div></div>",
    "<div class='widget'><nav>Home</nav><article>{post}</article><aside>{other}</aside></div>",
    "<main><h1>Tides</h1><div class='page widget'><article>{post}</article></div></main>",
    "<main><p>{post}</p><div class='comments'><article>{other}</article></div></main>",
    "<article>{post}</article><div id='comments'><article>{other}</article><article>{other}</article></div>",
    "<aside><article>{other}</article></aside><div class='with-sidebar'><article>{post}</article></div>",
    "<form id='page'><div class='menu'>{other}</div><div><p>{post}</p></div><div class='footer'>{other}</div></form>",
    "<form id='page'><article>{post}</article><div class='footer'>{other}</div></form>",
])
def test_main_text_inside_wrappers_named_like_furniture(tree, page):
    post, other = words(6, 90), words(7, 40)
    text = page_text.main_text(f"<html><head></head><body>{page.format(post=post, other=other)}</body></html>", tree)
    assert text.removeprefix("Tides\n\n") == post


def test_archives_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1 " * 9000
    rows = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "http://b.example", long), (4, "u", None), (5, "u", ""), (None, "u", "alone"), (6, "r", "twice"), (6, "r", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    records = warc.read_archives(spark, str(tmp_path / "warc"))
    assert bytes(records.filter("page_id = 3").first().payload).decode() == long
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_index(records).collect()), key=str)
    assert got == sorted([(1, 4, "revisit", 2), (2, 4, "response", None), (3, len(long.encode()), "response", None), (4, 0, "revisit", 5), (5, 0, "response", None),
                          (None, 5, "response", None), (6, 5, "response", None), (6, 5, "response", None)], key=str)


def test_tool_calls(spark):
    # Chat turns made up for this test.
    call = '{"content": "On it", "tool_calls": [{"id": "b", "name": "add", "arguments": {"y": 2, "x": 1.50}, "after": ["a"]}, {"id": "a", "name": "add", "arguments": {"x": "1"}}]}'
    loop = '{"tool_calls": [{"id": "p", "name": "none", "arguments": {}, "after": ["q"]}, {"id": "q", "name": "add", "arguments": [], "after": ["p"]}]}'
    rows = [(1, 1, "user", "Hi"), (1, 2, "assistant", call), (1, 3, "tool", '{"tool_call_id": "a", "content": {"z": 1, "a": 2}}'), (1, 4, "tool", '{"tool_call_id": "b", "content": "3"}'),
            (1, 5, "tool", '{"tool_call_id": "zz", "content": 0}'), (2, 1, "assistant", loop), (2, 2, None, None), (None, 1, "assistant", "{broken")]
    got = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"add": {"x": ("number", True), "y": ("integer", False)}}).collect()
    by = {r.call_id: r for r in got if r.kind == "call"}
    assert by["b"].json == '{"arguments":{"x":1.5,"y":2},"id":"b","name":"add","result":"3"}' and by["b"].problem is None
    assert (by["a"].level, by["b"].level, by["a"].problem, by["a"].result_turn) == (0, 1, "x: not number", 3)
    assert by["p"].level is None and "circular needs" in by["p"].problem and "unknown tool" in by["p"].problem
    assert "arguments: not an object" in by["q"].problem
    assert [(r.call_id, r.problem) for r in got if r.kind == "result"] == [("zz", "no call")]
    assert sum(r.kind == "message" for r in got) == 4


def test_tool_calls_of_odd_conversations(spark):
    # Chat turns made up for this test: no conversation id, an unknown need, a result repeated whole, a long argument.
    long = "x" * 50_000
    call = '{"tool_calls": [{"id": "b", "name": "add", "arguments": {"x": "%s"}, "after": ["a"]}, {"id": "a", "name": "add", "arguments": {"x": "1"}, "after": ["gone"]}]}' % long
    answer = '{"tool_call_id": "a", "content": 1}'
    rows = [(c, t, role, text) for c in (None, 1) for t, role, text in ((1, "assistant", call), (2, "tool", answer), (2, "tool", answer), (3, "tool", '{"tool_call_id": "b", "content": null}'))]
    got = tool_calls.link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"add": {"x": ("string", True)}}).collect()
    for conv in (None, 1):
        own = [r for r in got if r.conv_id == conv]
        calls = {r.call_id: r for r in own if r.kind == "call"}
        assert (calls["a"].level, calls["b"].level) == (0, 1) and long in calls["b"].json and calls["b"].problem is None
        assert calls["a"].problem == "several results; needs an unknown call"
        assert [(r.call_id, r.problem) for r in own if r.kind == "result"] == [("a", "call already has a result")]


@pytest.mark.parametrize("target", [0.3, 0.6, 0.9, 1.05])
def test_mix_meets_an_entropy_below_and_above_that_of_the_corpus(spark, target):
    tokens = {"a": 700, "b": 200, "c": 100}  # an entropy of 0.80
    totals = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    exponent, z, _ = mixing.temperature(totals, max_entropy=target, max_repeats=1e9)
    weights = np.array([(n / 1000) ** exponent for n in tokens.values()]) / z
    assert weights.sum() == pytest.approx(1) and -(weights * np.log(weights)).sum() == pytest.approx(target, abs=1e-4)
    assert (exponent > 1) == (target < 0.80)


def test_mix_refuses_limits_that_do_not_meet(spark):
    totals = spark.createDataFrame([("a", 700), ("b", 200), ("c", 100)], "source string, tokens long")
    for limits in ({"max_entropy": 0.3, "max_repeats": 2.0}, {"max_entropy": -1.0}, {"budget": 5000, "max_repeats": 2.0}):
        with pytest.raises(ValueError):
            mixing.temperature(totals, **limits)


def test_mix_does_not_depend_on_how_the_block_plan_is_joined(spark, docs, monkeypatch):
    table = docs.withColumn("mix_pass", F.lit("own"))
    one = mixing.mix_sources(table)
    plain = mixing.mix_sources(table, details=False)
    assert plain.columns == table.columns and plain.filter("mix_pass <> 'own'").count() == 0
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", -1)
    other = mixing.mix_sources(table)
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect())) and one.count() == plain.count()


@pytest.mark.parametrize("bits", [6, 9, 26])
def test_filter_never_misses_a_listed_id(spark, bits):
    ids = spark.createDataFrame([(i,) for i in range(0, 900, 9)] + [(-5,)], "i long")
    rows = spark.createDataFrame([(i, "x") for i in range(-20, 900)] + [(None, "x")], "n long, other string")
    got = linking.probably_listed(rows, "n", ids, bits)
    assert got.count() == 921 and got.columns == ["n", "other", "_listed"]
    hits = {r.n for r in got.filter("_listed").collect()}
    assert hits >= {-5, *range(0, 900, 9)} and (bits < 26 or len(hits) < 105)


def test_toxic_texts_without_blanks(spark):
    # Texts in a made-up script that separates no words; the insults are five letters long.
    rng = np.random.default_rng(1)
    letters = [chr(0x4E00 + i) for i in range(300)]
    insults = ["".join(rng.choice(letters, 5)) for _ in range(3)]
    rows = [(i, "".join(rng.choice(letters, 90)) + (insults[i // 4 % 3] if i % 4 == 0 else "") + "".join(rng.choice(letters, 90)), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 450"))
    wrong = table.filter("doc_id >= 450").filter((toxicity.toxicity_score(spark, model) >= 0.7).cast("int") != F.col("toxic"))
    assert wrong.count() <= 3


def test_every_toxic_sample_document_keeps_a_witness(spark, monkeypatch):
    # 1,200 toxic documents with an invented insult each: far more than a fixed list of witnesses would hold.
    rng = np.random.default_rng(2)
    common = "river stone market garden window letter winter bread".split()
    word = lambda i: "".join("bcdfghjklmnp"[int(d, 12)] + "aeiou"[int(d, 12) % 5] for d in np.base_repr(i + 2000, 12))
    rows = [(i, " ".join(rng.choice(common, 12)) + (f" {word(i)}" if i % 2 else ""), i % 2) for i in range(2400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen, train = [], toxicity._train
    monkeypatch.setattr(toxicity, "_train", lambda toxic, clean, **k: seen.append(toxic) or train(toxic, clean, **k))
    toxicity.fit_toxicity(table.select("doc_id", "text"), table)
    assert all(word(i) in seen[0] for i in range(1, 2400, 2))


def test_words_and_neighbours_decide_where_no_marks_do(tree):
    line, text, link = "We use files on your device", words(5, 60), "<div><a href='/'>Home</a></div>"
    page = lambda *parts: "<html><body>" + "".join(p if p.startswith("<") else f"<div>{p}</div>" for p in parts)
    assert page_text.main_text(page(link, link, text, words(6, 50), link, line), tree) == f"{text}\n\n{words(6, 50)}"
    # The same line counts between long blocks.
    assert line in page_text.main_text(page(link, text, line, words(6, 50), link), tree)
    used = set()
    def visit(node):
        if isinstance(node, tuple):
            used.add(page_text.FEATURES[node[0]])
            visit(node[2]), visit(node[3])
    visit(tree)
    assert "words" in used and used & {"words_before", "links_before", "words_after", "links_after"}


def test_marks_decide_where_there_are_any(tree):
    rng = np.random.default_rng(3)
    for _ in range(2000):
        around = [x for _ in range(3) for x in (float(rng.integers(0, 200)), float(rng.choice([0.0, 0.3, 1.0])))]
        assert page_text.is_main_text(tree, (*around, 0.0, 1.0))
        assert not page_text.is_main_text(tree, (*around, 1.0, 1.0)) and not page_text.is_main_text(tree, (*around, 0.0, -1.0))


def test_adverts_and_formulas_in_an_article(tree):
    page = f"<article><p>{words(5, 40)}</p><p class='advert'>Buy now<p>One <span class='ad'>Buy <span>now</span></span> two <b class='head'>three</b>.<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>"
    assert page_text.main_text(page, tree) == f"{words(5, 40)}\n\nOne two three.\n\nSo x=2 holds."
