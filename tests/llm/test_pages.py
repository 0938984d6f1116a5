"""Main text and WARC derivatives of small pages. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import zlib

from trafficlens.llm.main_text import block_features, extract_text, is_content, text_blocks, trained_tree
from trafficlens.llm.warc_derivatives import derivatives, derive, plain_text, write_warc
from trafficlens.session import run_dir

ARTICLE = "<h1>Title &amp; more</h1><p>First  <b>part</b>\n goes on.</p><p>Ti.</p>"
PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    f"<div class='ad'>Buy this now and save</div><article>{ARTICLE}<section class='comments'><p>Nice words from a reader</p></section></article>"
    "<form><label>Mail</label><button>Send</button></form><footer>&copy; someone</footer></body></html>"
)


def test_main_text_is_the_article(spark):
    plain = "<div><p>" + "long text " * 30 + "</p><p>" + "more text " * 30 + "</p></div><ul><li><a href=x>link</a></li></ul>"
    pages = [PAGE, None, "", "<p", "<nav>menu</nav>", plain, "<article><p>cut off text</p><p cla"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert got[0] == "Title & more\nFirst part goes on.\nTi."
    assert [got[i] for i in (1, 2, 3, 4)] == [""] * 4 and got[6] == "cut off text"
    assert got[5] == "\n".join([("long text " * 30).strip(), ("more text " * 30).strip()])


def main_text(html):
    blocks, tree = text_blocks(html), trained_tree()
    return [b.text for b, features in zip(blocks, block_features(blocks)) if is_content(tree, features)]


def test_short_blocks_count_by_their_neighbours():
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/all>All posts</a></li></ul>"
    long = ["one " * 40, "two " * 12, "three " * 60]
    content = f"<h1>Short title</h1><p>{long[0]}</p><h2>Next part</h2><p>{long[1]}</p><p>It rained.</p><p>{long[2]}</p><p>The end.</p>"
    kept = ["Short title", long[0].strip(), "Next part", long[1].strip(), "It rained.", long[2].strip(), "The end."]
    assert main_text(f"<body><div>{menu}</div><div>{content}</div></body>") == kept
    assert main_text(f"<body>{menu}<p>More</p>{menu}<p>Contact us</p></body>") == []


def test_names_of_wrappers_do_not_hide_the_article():
    text = "<h1>Title</h1><p>" + "word " * 30 + "</p>"
    kept = ["Title", ("word " * 30).strip()]
    for name in ("content-sidebar-wrap", "has-sidebar", "no-comments banner-top"):
        assert main_text(f"<div class='{name}'><div>{text}</div></div>") == kept
    for tag in ("main", "article"):
        assert main_text(f"<div class='page sidebar'><{tag}>{text}</{tag}><div id=comments>{text}</div></div>") == kept
    other = "<article><p>" + "other " * 20 + "</p></article>"
    for name in ("sidebar", "related-posts", "site_footer", "comment-list"):
        assert main_text(f"<div class='{name}'>{other}</div><article>{text}</article><div class='{name}'>{other}</div>") == kept
        assert main_text(f"<div>{text}</div><div class='x {name}'><p>{'other ' * 20}</p></div>") == kept


def test_end_tags_may_be_left_out():
    long = ("word " * 30).strip()
    for head in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<head><noscript><style>p{}</style><body>"):
        assert main_text(f"<html>{head}<p>{long}<p>Short one.<p>{long}") == [long, "Short one.", long]
    assert main_text(f"<head><title>T</title>{long}") == [long]
    assert main_text(f"<p class=ad>Buy this now<p>{long}<p hidden>Not shown<h2>Next</h2>{long}") == [long, "Next", long]
    assert main_text(f"<ul><li class=share>Tell others<li>{long}</ul><hr class=ad>{long}") == [long, long]
    assert main_text(f"<table><tr><td class=menu>Places<td>{long}<tr><td>{long}</table>") == [long, long]


def test_short_items_between_paragraphs_stay():
    long = ["one " * 40, "two " * 35, "three " * 60]
    items = ["2 eggs", "salt", "a little milk", "flour", "oil"]
    page = f"<ul><li><a href=/>Home</a></li></ul><div><p>{long[0]}<ul>{''.join(f'<li>{i}' for i in items)}</ul><p>{long[1]}<p><a href=/x>{'linked ' * 11}</a> here<p>{long[2]}</div>"
    kept = [long[0].strip(), *items, long[1].strip(), "linked " * 11 + "here", long[2].strip()]
    footer = "<div>© 2026 Some Company. All rights reserved.</div>"
    assert main_text(f"<body>{page}{footer}") == kept
    assert main_text(f"<body><article>{page[page.index('<div>') :]}</article>{footer}") == kept


def test_comments_are_left_out_under_their_common_names():
    text = "<p>" + "word " * 30 + "</p>"
    for name in ("comment-thread", "user-comments", "comments-container", "readerComments", "comments__list", "post-comments", "page-footer", "copyright"):
        other = f"<div class='{name}'><p>{'other ' * 20}</p></div>"
        assert main_text(f"<article>{text}{other}</article>") == main_text(f"<div>{text}</div>{other}") == [("word " * 30).strip()], name
    for name in ("post", "article-body", "entry-content", "page", "blog-post", "user-guide", "text-block"):
        assert main_text(f"<div class='{name}'>{text}</div>") == [("word " * 30).strip()], name


def test_plain_text_of_loosely_written_pages():
    assert plain_text("<html><head><title>T</title><body><p title='a > b'>One</p><nav>Two</nav><script>x</script>") == "One\nTwo"
    assert plain_text("<head><meta charset=utf-8><p>No head end &amp; no body") == "No head end & no body"


def response(html, kind="text/html; charset=utf-8", name="<urn:uuid:1>"):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Own: yes\r\n\r\n{html}".encode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_derived_records_refer_to_their_response(spark, tmp_path):
    rows = [(1, response(PAGE)), (2, response("x", "image/png", "<urn:uuid:2>")), (3, None), (4, b"junk"), (5, b"")]
    derived = derivatives(spark.createDataFrame(rows, "page_id long, record binary"))
    got = {(r.page_id, r.record_type): r for r in derived.collect()}
    assert set(got) == {(1, "metadata"), (1, "conversion"), (2, "metadata")}
    text = got[1, "conversion"]
    assert text.refers_to == "<urn:uuid:1>" and text.record.endswith(plain_text(PAGE))
    metadata = got[1, "metadata"].record
    assert f"conversion: {text.record_id}" in metadata and "http-x-own: yes" in metadata
    for record in got.values():
        block = record.record.split("\r\n\r\n", 1)[1]
        assert len(block.encode()) == record.content_length
    folder = run_dir(spark, "test-warc")
    write_warc(derived, folder)
    whole = "".join(r.value for r in spark.read.text(folder, wholetext=True).collect())
    assert whole.count("WARC/1.0\r\n") == 3 and whole.endswith("\r\n\r\n")


def test_bodies_are_decoded_as_they_were_sent():
    page = f"<p>{'Some text. ' * 900}</p>".encode()
    text = ("Some text. " * 900).strip()
    raw = zlib.compressobj(wbits=-15)
    chunked = b"%x;a=b\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n"
    packed = gzip.compress(page)
    sent = [
        ("Transfer-Encoding: chunked", chunked % (7, page[:7], len(page) - 7, page[7:])),
        ("Transfer-Encoding: chunked", page),
        ("Content-Encoding: gzip", packed),
        ("Content-Encoding: gzip", gzip.compress(page[:99]) + gzip.compress(page[99:])),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", chunked % (9, packed[:9], len(packed) - 9, packed[9:])),
    ]
    for kind in ("text/html", "application/xhtml+xml"):
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n"
        for fields, body in sent:
            found = derive(f"{head}{fields}\r\n\r\n".encode() + body)
            assert [r["record"].split("\r\n\r\n", 1)[1] for r in found[1:]] == [text], fields
        assert len(derive(f"{head}Content-Encoding: br\r\n\r\n".encode() + page)) == 1


def test_repeated_header_fields_are_all_kept():
    head = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n\r\n"
    record = derive(f"{head}HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nVia: x\r\nSet-Cookie: b=2\r\n\r\n".encode())[0]["record"]
    lines = [line for line in record.splitlines() if line.startswith(("source-warc-con", "http-set", "http-via"))]
    assert lines == ["source-warc-concurrent-to: <a>", "source-warc-concurrent-to: <b>", "http-set-cookie: a=1", "http-via: x", "http-set-cookie: b=2"]
