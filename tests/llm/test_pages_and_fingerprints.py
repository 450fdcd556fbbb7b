import gzip
from collections import Counter

from eventmarts.llm import fingerprints, web_archive
from eventmarts.llm.decontamination import words_of
from eventmarts.llm.page_text import extract_text, page_text
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents

PAGE = """<html><head><title>no</title><body><p>One<p>Two <b>bold</b>,<br>next<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
<table><tr><th>Name<th>Count<tr><td>fig and date<td>22<td hidden>no</table><!-- no --><pre>a  b
  c</pre><div style="display: none">no</div><script>if (a < b) "</p>"</script>1 &lt; 2"""


def test_layout_of_visible_text():
    assert page_text(PAGE) == "\n".join([
        "One", "", "Two bold,", "next", "", "- a", "- b", "  1. x", "  2. y", "",
        "Name          Count", "fig and date  22", "", "a  b", "  c", "", "1 < 2"])


def test_broken_and_deep_pages(spark):
    pages = [None, "", "<", "a < b", "</p></div>x", "<div>" * 5000 + "deep", "<p title='>'>t", "<!-- open", "<table><td>c"]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id int, html string, text string")
    got = [r.text for r in extract_text(rows).orderBy("page_id").collect()]
    assert got == [None, "", "<", "a < b", "x", "deep", "t", "", "c"]


def test_tables_nested_ten_thousand_deep_and_a_page_of_megabytes():
    assert page_text("<table><tr><td>a<td>" * 10_000 + "deep").split() == ["a"] * 10_000 + ["deep"]
    rows = "".join(f"<tr><td>{i}<td>{'word ' * 9}" for i in range(60_000))
    lines = page_text(f"<table>{rows}</table>").split("\n")
    assert len(lines) == 60_000 and lines[-1] == "59999  " + ("word " * 9).strip()


def test_formulas_and_labels_of_drawings_are_shown():
    page = """<p>So <math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>no</annotation></math> holds.
        <svg><title>no</title><defs><text>no</text></defs><text>axis</text><path d="M0"/><text>label</text></svg>"""
    assert page_text(page) == "So a+b holds. axis label"


def test_empty_tables_of_pages_and_responses(spark):
    assert extract_text(spark.createDataFrame([], "page_id int, html string")).collect() == []
    fields = "record_id string, target_uri string, date string, http_headers string, payload string"
    assert web_archive.derive_records(spark.createDataFrame([], fields)).collect() == []


def test_derived_records_refer_to_their_response(spark, tmp_path):
    # Made up for the test.
    rows = [("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", "<p>été"), (None,) * 5]
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, http_headers string, payload string")
    records = web_archive.derive_records(responses)
    got = {(r.refers_to, r.type): r for r in records.collect()}
    assert len(got) == 4 and len({r.record_id for r in got.values()}) == 4
    metadata, text = got["<urn:1>", "metadata"], got["<urn:1>", "conversion"]
    assert text.content == "été" and metadata.source_digest == text.source_digest
    assert "sourceStatus: HTTP/1.1 200 OK\r\nsource-Server: s\r\n" in metadata.content
    web_archive.write_archive(records.where("type = 'conversion' and target_uri is not null"), str(tmp_path / "out"))
    file, = [p for p in (tmp_path / "out").glob("*.gz") if gzip.open(p).read()]
    head, body = gzip.open(file).read().split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: conversion\r\n") and b"Content-Length: 5" in head
    assert body == "été".encode() + b"\r\n\r\n"


def test_fingerprints_follow_the_share_of_common_terms(spark):
    words = [[f"w{i * 40 + k}" for k in range(120)] for i in range(12)]
    texts = [" ".join(w) for w in words] + [" ".join(reversed(words[0]))] + ODD_TEXTS
    docs = documents(spark, texts)
    terms = fingerprints.lexicon(docs, most_share=0.5)
    counts = Counter(w for t in texts for w in set(words_of(t)))
    assert terms == sorted(w for w, n in counts.items() if 2 <= n <= len(texts) / 2)
    made = docs.select("doc_id", fingerprints.fingerprint(terms, F.col("text")).alias("print"))
    prints = {r.doc_id: r.print for r in made.collect()}
    pairs = spark.createDataFrame([(prints[0], prints[i]) for i in (12, 1, 2, 8)], "a string, b string")
    same, near, far, none = [r[0] for r in pairs.coalesce(1).select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and same > near > far >= none == 0
    assert prints[13] == prints[14] and set(prints[13]) == {"0"}
    assert fingerprints.lexicon(docs.limit(0)) == []


def test_only_what_a_browser_hides_is_left_out():
    for shown in ('title="the hidden cost"', 'style="overflow: hidden !important"', 'aria-hidden="true"', "data-hidden=1", 'title="display:none"'):
        assert page_text(f"<p {shown}>seen</p>") == page_text("<p>seen</p>"), shown
    for unseen in ("hidden", 'class=a HIDDEN=""', 'style="color: red; display : none"', "style='visibility:hidden !important;'", "style=display:none"):
        assert page_text(f"<p {unseen}>not seen</p><p>seen</p>") == page_text("<p>seen</p>"), unseen
