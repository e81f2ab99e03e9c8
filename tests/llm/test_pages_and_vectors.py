"""Web archives, main text, nearest neighbours and the pipeline."""

import hashlib
import io
import time
import zipfile

import numpy as np
import pytest

import corpus_pipeline
from tallyframe.llm import maintext, neighbours, warczip


class Source(io.BytesIO):
    def size(self):
        return len(self.getbuffer())


def record(i, payload, refers_to=None):
    return warczip.Record(i, f"http://site.example/{i}\r\nX: y", len(payload), hashlib.sha1(payload).hexdigest(), refers_to, None if refers_to else payload)


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 50])
def test_records_are_read_by_range(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # a low limit makes the ZIP64 fields appear in a small file
    out = io.BytesIO()
    records = [record(1, b"a" * 5000), record(2, b""), record(3, "é\r\n\r\n".encode() * 9), record(4, b"a" * 5000, 1)]
    warczip.write_package(out, records, "2020-01-01T00:00:00Z")
    wanted = [r._replace(url=r.url.replace("\r\n", "%0D%0A")) for r in records]
    assert list(warczip.read_package(Source(out.getvalue()))) == wanted
    assert list(warczip.read_package(Source(out.getvalue()), {3})) == wanted[2:3]


def test_repeated_pages_are_revisits(spark):
    big, small = "ü" * 600, "s" * 999
    pages = [(1, "u", big), (5, None, big), (3, "u", big), (7, "u", small), (8, "u", small), (9, "u", None), (10, "u", "only" * 300)]
    folder = warczip.write(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3))
    rows = {r.record_id: r for r in warczip.read(spark, folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 5, 3: 5, 5: None, 7: None, 8: None, 9: None, 10: None}
    for i, url, html in pages:
        data = (html or "").encode()
        assert (rows[i].url, rows[i].payload_bytes, rows[i].payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
    empty = warczip.write(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert warczip.read(spark, empty).count() == 0


def test_pages_without_an_id_are_read_back(spark):
    shared, unnamed = "a" * 2000, "b" * 2000
    pages = [(None, "p", shared), (4, "q", shared), (None, "r", unnamed), (None, "s", unnamed), (None, None, None)]
    folder = warczip.write(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2))
    rows = [(r.record_id, r.url, r.refers_to, r.payload and r.payload.decode()) for r in warczip.read(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted([(None, "p", 4, None), (4, "q", None, shared), (None, "r", None, unnamed),
                                            (None, "s", None, unnamed), (None, None, None, b"")], key=str)


# --- main text; the pages are made up ---

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div><nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>
<article><h1>A  title</h1><p>First &amp; best <b>wo</b>rd<br>here, and some more text to read.<div class="ad">Buy now</div>
<p>Second paragraph, which is also long enough to read.</article>
<section id="comments"><h3>Comments</h3><p>I liked this article very much, thanks.</p></section><footer>&copy; site</footer>"""


def test_main_text_of_a_page():
    model = maintext.train()
    found = list(maintext.texts(model, [PAGE, "", "<", "<p class='"]))
    assert found[0] == "A title First & best word here, and some more text to read. Second paragraph, which is also long enough to read."
    assert found[1] == ""
    layouts, exact = maintext._Layouts(77), 0
    for _ in range(100):
        drawn = layouts.page()
        page, plain = maintext.Page(drawn), maintext.Page(drawn.replace(layouts.MARK, ""))
        wanted = maintext.joined(plain, [t.startswith(layouts.MARK) or tag != "#text" for t, tag in zip(page.text, page.tag)])
        exact += next(maintext.texts(model, [drawn.replace(layouts.MARK, "")])) == wanted
    assert exact >= 80


@pytest.mark.parametrize("broken", ["<a ", "<a", '<a "x" ', """<a '<b " """])
def test_long_broken_markup_is_read_in_one_pass(broken):
    """A megabyte of deliberately broken tags; reading it again from every tag would take hours."""
    start = time.perf_counter()
    page = maintext.Page("<p>before</p>" + broken * (1_000_000 // len(broken)))
    assert "before" in page.text and time.perf_counter() - start < 5


def test_nothing_is_kept_inside_a_dropped_node():
    page = maintext.Page("<div><p>a</p></div><div><p>b</p></div>")
    keep = maintext.kept(page, [1, -5, 1, 2, 1, -2, 3])
    assert keep == [True, False, False, False, True, True, True]


# --- nearest neighbours ---

def test_recall_and_exclusions(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(1000, None), (1100, [0.0] * 64), (1200, [float("nan")] * 64), (1300, [1.0]), (1400, [None] * 64)]
    vectors = vectors.unionByName(spark.createDataFrame(odd, vectors.schema))
    rows = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    good = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if r.vec_id < 1000}
    asked = [i for i in good if i % 50 == 0]
    assert {r.query_id for r in rows} == set(asked) and {r["rank"] for r in rows} == set(range(1, 11))
    hits = 0
    for query in asked:
        true = sorted((np.sqrt(((v - good[query]) ** 2).sum()), i) for i, v in good.items() if i != query)[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == query)
        assert all(np.isclose(s, np.sqrt(((good[i] - good[query]) ** 2).sum())) for _, i, s in own)
        hits += len({i for _, i in true} & {i for _, i, _ in own})
    assert hits >= 0.9 * 10 * len(asked)


def test_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [(r["rank"], r.vec_id) for r in neighbours.nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest(few.where("false"), few.where("false")).count() == 0


# --- pipeline ---

def test_stages_pass_documents_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    assert 0.5 * before < docs.count() <= before
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() == docs.count()
