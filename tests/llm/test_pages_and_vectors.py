"""Web archives, page text and vectors against plain versions, on made-up rows."""

import base64
import gzip
import hashlib
import zlib

import numpy as np

from tripkit.llm import vectors, warc, wrappers

PAGES = "page_id long, url string, html string, record_id string"


def test_archives_give_back_every_capture(spark, scratch):
    html = ["<p>é</p>", "", None, "<p>é</p>", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\nabc", "x\r\n\r\n" * 50, "z" * 100_000, ""]
    rows = [(i, None if i == 1 else f"http://made-up.example/ {i}\r\nA: b", h, "clash") for i, h in enumerate(html)]
    warc.write(spark.createDataFrame(rows, PAGES), f"{scratch}/archive")
    got = {int(r.metadata["page"]): r for r in warc.captures(spark, f"{scratch}/archive").collect()}
    assert len(got) == len(html)
    first = {}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        original = first.setdefault(payload, i)
        row = got[i]
        assert row.record_type == ("response" if original == i else "revisit") and row.request is not None
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert int(row.metadata["payloadlength"]) == len(payload)
        if original == i:
            assert bytes(row.response.payload) == payload
        else:
            assert row.refers_to == f"<urn:capture:{original}:response>"


def test_broken_archive_ends_with_its_last_whole_record():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\na\r\n\r\n\r\n\r\n"
    assert len(list(warc.records(record + record[:-8]))) == 1
    assert list(warc.records(b"")) == []
    assert list(warc.records(record[:30])) == []
    # Packed whole or record by record, cut off or damaged.
    whole, single = gzip.compress(record * 50), gzip.compress(record)
    assert len(list(warc.records(whole))) == len(list(warc.records(single * 50))) == 50
    for end in range(10, len(whole)):
        readable = len(zlib.decompressobj(31).decompress(whole[:end]))
        assert len(list(warc.records(whole[:end]))) == (readable + 4) // len(record)
    assert len(list(warc.records(single * 3 + single[:20]))) == 3
    assert len(list(warc.records(single * 3 + b"\x1f\x8b made up"))) == 3


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav>menu</nav><div id=content><h1>T &amp; {0}</h1>"
            "<p>one <b>two {0}</b><p>three<br>four<div class='comments'><p>bad</div><span class=ad>buy</span></div>"
            "<div>Same everywhere</div><aside>z</aside><script>x('<p>')</script></body>")
    rows = [(i, "http://a.example/x", page.format(i), None) for i in range(6)] + [(6, None, None, None), (7, "odd", "", None)]
    got = {r.page_id: r for r in wrappers.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3].text == "T & 3\n\none two 3\n\nthree four"
    assert got[6].text == got[7].text == "" and len(got) == 8
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert wrappers.main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_wrapper_generalises_over_pages(spark):
    # Made up: a repeated group, an optional one and a text that never differs.
    pages = ["<ul><li>a</li><li>b</li></ul><div>same</div>", "<ul><li>c</li></ul><hr><h2>once</h2><div>same</div>",
             "<ul><li>d</li></ul><div>same</div>"]
    rows = [(i, "http://a.example/", p, None) for i, p in enumerate(pages)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {0: "a\n\nb", 1: "c\n\nonce", 2: "d"}


def test_template_text_inside_an_article_is_left_out(spark):
    # Made-up pages; the class names tell what stands beside the article.
    page = "<div class='{1}'><article><h1>Title {0}</h1><p>Text {0}</p><div>Read our letter</div></article></div>"
    kinds = ["has-sidebar", "no-sidebar", "page", "sidebar-left"]
    rows = [(i, "http://a.example/", page.format(i, kinds[i % 4]), None) for i in range(12)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Title {i}\n\nText {i}" for i in range(12)}


def test_headings_that_recur_inside_articles_stay(spark):
    # Made-up recipes with the same headings on every page, with and without an article tag.
    for opened, closed in (("<article>", "</article>"), ("<div id=text>", "</div>")):
        page = ("<div id=top><h3>Our kitchen</h3></div>" + opened + "<header class='entry-header'><h1>Dish {0}</h1></header>"
                "<h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Cook {0}</p><h4>Read on</h4>" + closed)
        rows = [(i, "http://a.example/", page.format(i), None) for i in range(12)]
        got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, PAGES)).collect()}
        assert got == {i: f"Dish {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nCook {i}" for i in range(12)}


def test_quotes_in_tags():
    # Made-up tags: values that hold ">" and quotes that are never closed.
    for tag in ("<p title='a > b'>", '<p title="it\'s > x" id=a>', '<p title="open>', "<p title='open>", '<p a="x"b>', "<p title=it's>"):
        assert wrappers.article(tag + "one</p><p class=\"b\">two 'q' \"r\"</p>", frozenset()) == "one\n\ntwo 'q' \"r\"", tag


def test_rare_templates_of_a_large_host_are_learned(spark):
    # Made-up pages: what is a menu in the rare layout is the article's place in the common one.
    common = "<div id=top>Welcome</div><div id=body><p>Common {0}</p></div>"
    rare = "<div id=body><p>Home</p><p>Contact</p></div><div id=story>Rare {0}</div><div id=end>All rights</div>"
    rows = [(i, "http://a.example/", (rare if i % 50 == 7 else common).format(i), None) for i in range(300)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Rare {i}" if i % 50 == 7 else f"Common {i}" for i in range(300)}


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(300, 24))
    rows[100:220] = rows[0] + random.normal(size=(120, 24)) * 0.12
    rows[220] = rows[221]
    listed = [list(map(float, r)) for r in rows] + [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(listed)), "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert len(got) == len(listed) and all(got[i].n_links == 0 and got[i].kept for i in range(300, 306))
    found = sum(got[i].n_links for i in range(300))
    assert found == near.sum()
    assert got[221].component_id == 220
    assert vectors.near_duplicates(frame.where("vec_id < 0")).count() == 0


def test_every_link_is_found_across_packs(spark, monkeypatch):
    # Pairs just above the limit, with packs so small that most lie apart.
    monkeypatch.setattr(vectors, "PACK", 150)
    random = np.random.default_rng(5)
    one, other = random.normal(size=(2, 600, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.concatenate((one, 0.9001 * one + np.sqrt(1 - 0.9001**2) * other, np.repeat(one[:1], 200, axis=0)))
    near = rows @ rows.T >= 0.9
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert all(got[i + 600].component_id <= i for i in range(600))


def test_links_between_two_directions_are_found(spark, monkeypatch):
    # All vectors lie around two directions; each one in the middle links to both sides.
    monkeypatch.setattr(vectors, "PACK", 10)
    angles = np.concatenate((np.zeros(30), np.full(5, np.arccos(0.97)), np.full(30, np.arccos(0.97) + np.arccos(0.901))))
    plane = np.linalg.qr(np.random.default_rng(8).normal(size=(64, 2)))[0]
    rows = np.stack((np.cos(angles), np.sin(angles)), axis=1) @ plane.T
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    assert [got[i].n_links for i in range(65)] == [34] * 30 + [64] * 5 + [34] * 30
    assert {r.component_id for r in got.values()} == {0}


def test_vectors_are_stored_once_whatever_their_number(spark, monkeypatch):
    # Packs meet by being read again, so what is written doesn't grow with the pairs.
    written = {}
    keep = vectors.stored

    def stored(df, name):
        written[name] = keep(df, name)
        assert name != "found" or "CartesianProduct" in df._jdf.queryExecution().executedPlan().toString()
        return written[name]
    monkeypatch.setattr(vectors, "stored", stored)
    monkeypatch.setattr(vectors, "PACK", 256)
    rows = np.random.default_rng(4).normal(size=(2000, 32)).tolist()
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    assert vectors.near_duplicates(frame).count() == 2000
    assert written["packs"].count() == 8
    assert written["packs"].selectExpr("sum(size(rows))").first()[0] == 2000
