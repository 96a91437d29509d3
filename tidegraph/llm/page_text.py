"""Main text of web pages by template deduction over the pages of a host.

Pages of one host come from a few templates.  Section tags and texts that
occur equally often on each page (the same *occurrence vector*) form an
equivalence class, and a class whose texts lie inside its own sections is
part of the template.
What the template leaves open are its slots; the main text is what fills those
outside menus, notices and the like, and only those inside an article where a
page marks one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.joins import join_written
from tidegraph.llm.markup import text_blocks
from tidegraph.session import materialize

# A template is deduced from at least this many pages.
MIN_PAGES = 3
# Sections that hold an article, by tag or role.
ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?=[./]|$)")
# Sections that never belong to it, by tag, or by a whole word of a class, id or role.
ASIDE = re.compile(
    r"(?:^|/)(?:head|title|nav|header|footer|aside|form|dialog|menu|select|button|textarea)(?=[./]|$)"
    r"|[.\-_](?:ad|ads|advert|advertisement|banner|sponsored|promo|nav|navbar|navigation|menu|breadcrumbs?|header|"
    r"footer|sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|"
    r"disqus|contentinfo|complementary|search)(?=[./\-_]|$)")

TOKEN_SCHEMA = "host string, token long, section string, is_text boolean, page long, times long"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; pages without one share the empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def token_of(section: str, text: str) -> int:
    """A signed 64-bit hash that names a section tag or a text within it."""
    value = xxhash.xxh64_intdigest(f"{section}\n{text}")
    return value - (1 << 64) if value >> 63 else value


def article_part(section: str) -> str | None:
    """The path below the outermost article, or None outside articles."""
    found = ARTICLE.search(section)
    return section[found.end():] if found and not ASIDE.search(section[:found.start()]) else None


def host_templates(pages: DataFrame, page_col: str, url_col: str, html_col: str) -> DataFrame:
    """``host`` and ``fixed`` (hashes of template texts) per host.

    Occurrence vectors are compared by a combined hash of their (page, count)
    entries, which Spark combines before it shuffles; no host's pages meet in one task.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for host, page, source in zip(*(c.to_pylist() for c in batch.columns)):
                counts = Counter(text_blocks(source or ""))
                counts["html", ""] += 1
                out += [(host, token_of(section, text), section, bool(text), page, times)
                        for (section, text), times in counts.items()]
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64()))],
                ["host", "token", "section", "is_text", "page", "times"])

    found = pages.select(host_of(F.col(url_col)).alias("host"), F.xxhash64(page_col, url_col).alias("page"),
                         html_col).mapInArrow(tokens, TOKEN_SCHEMA)
    vectors = (found.groupBy("host", "token", "section", "is_text")
               .agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("times").alias("total"), F.count("*").alias("support"))
               .where(F.col("support") >= MIN_PAGES))
    tags = F.collect_set(F.when(~F.col("is_text"), F.col("section")))
    texts = F.collect_list(F.when(F.col("is_text"), F.struct("token", "section")))
    classes = (vectors.groupBy("host", "vector", "total", "support").agg(tags.alias("tags"), texts.alias("texts")))
    nested = F.filter("texts", lambda t: F.exists("tags", lambda tag: t["section"].startswith(tag)))
    return (classes.select("host", nested["token"].alias("texts"))
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed")))


def main_text(page: str, fixed: frozenset[int]) -> str:
    """Text of the page's open slots outside menus and notices; of those inside an article, if there are any."""
    blocks = [(section, text, article_part(section)) for section, text in text_blocks(page) if text]
    article = [(section, text) for section, text, part in blocks if part is not None and not ASIDE.search(part)]
    filled = [text for section, text in article if token_of(section, text) not in fixed]
    # An article of which nothing is left is itself on several pages.
    if article:
        return "\n".join(filled or [text for _, text in article])
    return "\n".join(text for section, text, _ in blocks
                     if not ASIDE.search(section) and token_of(section, text) not in fixed)


def extract_main_text(pages: DataFrame, page_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Pages of hosts with fewer than three pages have no deduced template and go
    by their section tags alone.  A null page has an empty text; a null URL
    stays null and its page counts to the empty host.  Repeated rows stay.
    """
    schema = f"{page_col} long, {url_col} string, text string, n_chars long"
    templates = host_templates(pages, page_col, url_col, html_col)
    sources = pages.select(F.col(page_col), F.col(url_col), F.col(html_col), host_of(F.col(url_col)).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, sources, fixed = batch.columns
            texts = [main_text(source or "", frozenset(known or ()))
                     for source, known in zip(sources.to_pylist(), fixed.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), urls.cast(pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [page_col, url_col, "text", "n_chars"])

    return (join_written(sources, materialize(templates), "host", "left")
            .select(page_col, url_col, html_col, "fixed").mapInArrow(extract, schema))
