import html
import os
import re

from tidegraph.llm.page_text import extract_main_text
from tidegraph.llm.queries import page_main_text
from tidegraph.llm.text import read_text_table


def test_article_pages_match_a_direct_reading(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pages = {r["page_id"]: r["html"] for r in read_text_table(spark, data, "pages").collect()}
    got = {r["page_id"]: r["text"] for r in page_main_text(spark, data).collect()}
    assert set(got) == set(pages)
    for page, source in pages.items():
        article = re.split(r"</article>|<footer>", source.partition("<article>")[2])[0]
        article = re.sub(r"<[^>]*\Z", "", article)
        blocks = [re.sub(r"<[^>]+>", " ", b) for b in re.split(r"</?(?:p|h1)>", article)]
        want = "\n".join(t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t)
        assert got[page] == want, page


def test_template_is_deduced_without_article_tags(spark):
    page = ("<div class=x1>Home of news</div><div class=x2><p>Story {0} begins</p><p>and &amp; ends {0}.</p></div>"
            "<div class=comments>Reader says {0}</div><div class=x3>All rights kept</div><script>var a='</p>';</script>")
    rows = [(i, f"http://a.test/{i}", page.format(i * 7)) for i in range(6)]
    rows += [(10, "http://b.test/", "<p>Lone page</p><nav>Menu</nav>"), (11, None, None), (12, "http://c.test", ""), (10, "http://b.test/", "<b>x")]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    got = [(r["page_id"], r["text"]) for r in extract_main_text(pages).collect()]
    assert sorted(got) == sorted([(i, f"Story {i * 7} begins\nand & ends {i * 7}.") for i in range(6)]
                                 + [(10, "Lone page"), (10, "x"), (11, ""), (12, "")])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_texts_that_a_host_repeats_inside_its_articles_are_left_out(spark):
    page = ("<article><h1>Title {0}</h1><p>Story {0} begins<p>and ends {0}.</p>{1}<ul><li>Point {0}<li>Follow us</ul>"
            "<blockquote>Read our letter</blockquote></article>")
    rows = [(i, f"http://a.test/{i}", page.format(i, "<p class=offer>Buy one now</p>" if i % 2 else "")) for i in range(8)]
    rows += [(i, f"http://b.test/{i}", "<article><p>One story</p><p>on all pages</p></article>") for i in range(10, 14)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Title {i}\nStory {i} begins\nand ends {i}.\nPoint {i}" for i in range(8)}
                   | {i: "One story\non all pages" for i in range(10, 14)})


def test_versions_of_one_story_keep_all_paragraphs(spark):
    page = "<article><h1>Story {0}</h1><p>{1}</p><p>Ends as {2}.</p></article><footer>Host</footer>"
    story = [(i, page.format("X", "The same beginning on three pages.", i)) for i in range(3)]
    others = [(i, page.format(i, f"Another beginning {i}.", i)) for i in range(3, 12)]
    rows = [(i, f"http://a.test/{i}", html) for i, html in story + others]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [f"Story X\nThe same beginning on three pages.\nEnds as {i}." for i in range(3)]
    assert got[5] == "Story 5\nAnother beginning 5.\nEnds as 5."
