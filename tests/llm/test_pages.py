"""Archives and main texts of made-up pages."""

from __future__ import annotations

import hashlib
import random

from goalline.llm import html_text, warc
from goalline.session import run_folder
from tests.llm.conftest import prose

PAGES = "page_id long, url string, html string, digest string, path string"


def test_archives_split_anywhere_give_every_record_once(spark):
    same = prose(1, 100)
    html = {1: same, 2: None, 3: "", 4: same, 5: "short", 6: "short", 7: "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 20, 8: prose(2, 50_000)}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a/{i}\nx", h, "d", "p") for i, h in html.items()], PAGES)
    files = warc.write_archives(pages, run_folder(spark, "warc-test"))
    for split in (37, 1000, 1 << 20):
        rows = {r.record_id: r for r in warc.read_archives(files, split).collect()}
        assert len(rows) == len(html)
        for i, text in html.items():
            row, body = rows[f"<urn:page:{i}>"], (text or "").encode()
            assert row.payload_bytes == len(body) and row.payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
            assert row.record_type == ("revisit" if i == 4 else "response") and row.refers_to == ("<urn:page:1>" if i == 4 else None)
            assert row.payload == (None if i == 4 else body)
    assert warc.archived_pages(pages.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, None, "x", "d", "p"), (1, None, "y", "d", "p")], PAGES)
    assert {(r.page_id, r.payload_bytes) for r in warc.archived_pages(unnamed).collect()} == {(None, 1), (1, 1)}


ARTICLE = (
    "<html><head><title>no</title></head><body class='with-menu'><div id=top-banner>no</div><ul class=nav><li>no</ul>"
    "<div class='wrap'><div class='post-{n}'><h1>Head &amp; line</h1><p>One <b>bold</b>ly <a href='>'>link</a>.<p>{text}"
    "<script>var x = '</p>no';</script><!-- <p>no --><form>no</form><div class='comments'><p>no</p></div></div>"
    "<aside>no no no</aside></div><footer>no</footer></body></html>"
)


def test_main_text_without_what_surrounds_it(spark):
    texts = {i: prose(i, 40) for i in range(5)}
    rows = [(i, "https://www.A.example/x", ARTICLE.format(n=i, text=t), "d", "p") for i, t in texts.items()]
    rows += [(10, None, None, "d", "p"), (11, "not an address", "", "d", "p"), (12, None, "plain  &lt;text", "d", "p")]
    rows += [(13, "https://www.a.example", "<p>other <i>template</i></p><p>two", "d", "p")]
    rows += [(14, None, "<div>" * 3000 + "deep", "d", "p"), (15, None, "a < b <unclosed 'quote", "d", "p")]
    found = {r.page_id: r for r in html_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert {i: found[i].text for i in texts} == {i: f"Head & line One boldly link. {t}" for i, t in texts.items()}
    assert [found[i].text for i in (10, 11, 12, 13, 14)] == ["", "", "plain <text", "other template two", "deep"]
    assert found[15].text.startswith("a < b") and all(r.n_chars == len(r.text) for r in found.values())


def test_a_short_page_follows_its_host():
    long, short = "<article><p>" + prose(1, 50) + "</article><div><p>sign up</div>", "<article><p>Hi.</article><div><p>sign up now</div>"
    path = "/".join(html_text.read_page(long).paths[html_text.main_container(html_text.read_page(long))])
    assert path == "article"
    assert html_text.text_at(html_text.read_page(short), path) == "Hi."


def test_wrappers_named_after_what_surrounds_the_text_are_kept():
    for wrapper in ("div class='content with-sidebar'", "div class=has-comments", "div class=sidebar-layout", "form"):
        for inner in ("article", "div"):
            page = html_text.read_page(f"<{wrapper}><{inner}><p>{prose(1, 40)}</{inner}><div class=sidebar><p>no</div></div>")
            assert html_text.text_at(page, None) == prose(1, 40)


def test_headings_and_sections_beside_the_longest_part_stay():
    long, short = prose(1, 60), prose(2, 20)
    for source in (
        f"<article><h1>Head</h1><p>{short}</p><div class=body><p>{long}</div></article>",
        f"<div><h1>Head</h1><section><p>{short}</section><section><p>{long}</section></div>",
    ):
        assert html_text.text_at(html_text.read_page(source), None) == f"Head {short} {long}"


def main_text(source: str) -> str:
    return html_text.text_at(html_text.read_page(source), None)


def test_names_that_only_contain_a_word_for_surroundings_keep_their_text():
    parts = [prose(i, 20) for i in range(3)]
    built = "".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in parts)
    assert main_text(f"<article><h1>T</h1>{built}</article>") == "T " + " ".join(parts)
    assert main_text(f"<div>{built}</div>") == " ".join(parts)
    for name in ("notice-board", "share-price", "post has-comments", "content-sidebar-wrap", "entry-header"):
        assert main_text(f"<div><p>{parts[0]}</p><div class='{name}'><p>{parts[1]}</p></div></div>") == f"{parts[0]} {parts[1]}"


def test_surroundings_and_reader_comments_go_whatever_their_length_and_tag():
    short, long = prose(1, 10), prose(2, 200)
    for name in ("comments", "comment-list", "site-footer", "cookie-notice", "related-posts", "sidebar", "ad ad-3"):
        for tag in ("div", "section", "ul"):
            assert main_text(f"<div class=post><p>{short}</p></div><{tag} class='{name}'><p>{long}</p></{tag}>") == short
    comments = f"<article class='comment-body' id=comment-7><p>{long}</p></article>" * 3
    assert main_text(f"<div class=post><p>{short}</p></div>{comments}") == short
    assert main_text(f"<article><div class=header><h1>T</h1></div><p>{short}</p><ol id=comments>{comments}</ol></article>") == f"T {short}"


def test_attributes_of_any_length_are_no_text():
    data = "<p>no</p>" * 5000
    assert main_text(f"""<p data-x="{data}" data-y='{data}'>yes</p><p title=don't>it's "so"</p>""") == """yes it's "so\""""


def test_plain_pages_equal_their_parts():
    rng = random.Random(5)
    for _ in range(200):
        kept, source = [], []
        for k in range(rng.randint(1, 12)):
            text = prose(rng.randrange(10**6), rng.randint(3, 30))
            tag = rng.choice(("p", "h2", "li", "blockquote", "nav", "aside", "footer", "script", "div class=ad", "div class=comments"))
            source.append(f"<{tag}>{text}</{tag.split()[0]}>\n")
            kept += [text] * (tag in ("p", "h2", "li", "blockquote"))
        assert main_text(f"<header>{prose(1, 5)}</header><article>{''.join(source)}</article>") == " ".join(kept)
