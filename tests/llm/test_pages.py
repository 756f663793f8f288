"""Page text and web archives. All pages are made up for these tests."""

import hashlib
import io
import zipfile
from functools import reduce

import pytest

from linkrank.llm import page_text, web_archive

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
<div class="menu">Home</div><div id="content"><h2>Title {0}</h2><p>Fish &amp; <b>chips</b><br>{0} {1}<p>Second&nbsp;{0}</p>
</div><div class="cookie-notice">We use cookies</div><section class="comments"><p>Nice {0}</p></section>
<aside>More</aside><form><p>Mail</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text_without_article_elements(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(i, "word " * 20)) for i in range(6)]
    pages += [(6, None, None), (7, None, ""), (8, "x", "<article><p>Only &lt;this&gt;</article><p>not"), (9, "x", "plain < text")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    for i in range(6):
        assert found[i] == f"Title {i}\nFish & chips {i} {' '.join(['word'] * 20)}\nSecond {i}"
    assert [found[i] for i in (6, 7, 8, 9)] == ["", "", "Only <this>", "plain < text"]


def test_each_layout_of_a_host_has_its_own_wrapper(spark):
    side = "<div class='box'><p>Old town times</p><p>Read daily since 1900</p></div>"
    ends = "<p>All rights belong to us</p><p>Write to the editor</p>"
    pages = []
    for i in range(40):
        body = "".join(f"<p>Story {i} part {part} {'word ' * (i % 7)}</p>" for part in range(3))
        rare = i % 7 == 0
        html = f"<div id='post-{i}'>{body}{ends}</div>{side}" if rare else f"{side}<table><tr><td><center>{body}</center></table>"
        pages.append((i, "http://b.example/", f"<html><body>{html}</body></html>"))
    pages += [(100 + i, "http://c.example/", pages[1][2]) for i in range(9)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(40):
        assert found[i] == "\n".join(" ".join(f"Story {i} part {part} {'word ' * (i % 7)}".split()) for part in range(3))
    # Copies of one page don't tell its template from its text.
    assert {found[100 + i].splitlines()[-1] for i in range(9)} == {found[1].splitlines()[-1]}


def test_page_tables_may_be_empty_or_have_more_columns(spark):
    schema = "page_id long, url string, html string, host string, text string, layout int, region string"
    rows = [(1, "http://a.example/", "<p>one</p>", "h", "t", 1, "r"), (None, None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, schema)
    assert sorted(r.text for r in page_text.extract_text(frame).collect()) == ["", "one"]
    assert page_text.extract_text(frame.limit(0)).count() == 0


def test_wrapper_has_slots_repeats_and_options():
    pages = ["<div><p>same</p></div>", "<div><p>same</p><ul><li>a<li>b</ul></div>", "<div><p>other</p></div>"]
    wrapper = reduce(page_text.align, [page_text.read_page(page)[0] for page in pages])
    assert [(f.name, f.pages, f.fixed) for f in wrapper if "+" in f.name] == [("(p)+", 3, False), ("(li)+", 1, True)]


def test_archives_hold_every_page(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "u", big), (5, None, big), (3, "v", big), (2, "w", "small"), (4, "w", "small"), (6, "x", None)]
    packages = web_archive.write_packages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive")
    )
    found = {r.page_id: r for r in web_archive.read_packages(packages).collect()}
    for page_id, url, html in rows:
        row, payload = found[page_id], (html or "").encode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if page_id in (1, 3) else ("response", None))
        assert row.record_type == "revisit" or row.payload == payload


def test_directories_of_large_packages(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"x" * 50)
        package.writestr("b", b"y" * 40)
    members = web_archive.zip_members(file, len(file.getvalue()))
    assert {name: web_archive.read_range(file, *member) for name, member in members.items()} == {"a": b"x" * 50, "b": b"y" * 40}


def test_changed_payloads_are_noticed():
    record = web_archive.warc_record(1, "u", b"text", 4, hashlib.sha1(b"text").hexdigest(), None)
    assert web_archive.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError):
        web_archive.parse_record(record.replace(b"text\r\n", b"test\r\n"))
