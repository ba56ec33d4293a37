"""The corpus pipeline, and the page and chat jobs, on odd and on empty tables made up for these tests."""

import numpy as np
import pytest

import corpus_pipeline
from vitrina.llm import bpe, page_text, tool_calls, warc

#: ``digest``, ``item``, ``label``, ``rank``, ``mix_pass`` and ``decoded`` are also names of columns that the stages use inside.
DOCS = "doc_id long, text string, source string, digest string, item long, label string, `rank` int, mix_pass int, decoded string"


def words(seed, n):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


def table(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    good = {i: words(i, 60) for i in range(1, 120)}
    poor = {i: words(i, 60).replace(" ", "### ") for i in range(200, 280)}
    texts = good | poor
    texts |= {300: good[1], 301: good[2] + " changed", 302: None, 303: "", 304: words(9, 40_000)}
    rows = [(i, t, "web" if i % 3 else None, "d", i % 2, None, 1, 9, "own") for i, t in texts.items()]
    base = table(spark, tmp_path, rows + rows[:1], [(i, int(i < 200), 0) for i in [*good, *poor]])
    out = corpus_pipeline.run(spark, base)
    assert out.columns == ["doc_id", "text", "source", "digest", "item", "label", "rank", "mix_pass", "decoded", "token_ids"]
    got = out.collect()
    # Of equal texts the largest id stays, of similar ones the smallest.
    assert {r.doc_id for r in got} == set(good) - {1} | {300, 303, 304}
    encoder = bpe.ChunkedEncoder(bpe.read_vocabulary())
    assert all(encoder.decode(r.token_ids) == r.text == texts[r.doc_id] for r in got)
    assert all((r.digest, r.item, r.label, r["rank"], r.mix_pass, r.decoded) == ("d", r.doc_id % 2, None, 1, 9, "own") for r in got)


def test_pipeline_accepts_tables_without_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, table(spark, tmp_path, [], [])).count() == 0


def test_page_and_chat_jobs_accept_tables_without_rows(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(spark, pages).count() == 0
    warc.write_archives(pages, str(tmp_path / "warc"))
    assert warc.archive_index(warc.read_archives(spark, str(tmp_path / "warc"))).count() == 0
    assert tool_calls.link_tool_calls(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), {}).count() == 0


def test_broken_archives_are_reported():
    record = warc.page_records(1, "http://a.example", b"x" * 40_000, False, "2024-09-01T00:00:00Z")
    assert len(record) == 3
    found = [r for part in record for r in warc.read_records(part + warc.END.encode())]
    assert [r["segment"] for r in found] == [1, 2, 3] and len({r["origin_id"] for r in found}) == 1
    with pytest.raises(ValueError):
        list(warc.read_records(record[0][:-5] + warc.END.encode()))
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
