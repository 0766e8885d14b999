"""Main text of web pages, by the container that the pages of a host agree on.

Each page names the generalised path, tags and classes, of the deepest container
that holds all its text outside furniture.  The pages of a host vote, and every
page is then read again along the winning path; a page with text outside that
container uses its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.frames import text_chunks, written
from tempora.session import ship_package
from tempora.sources.tables import read_table

#: Comments, declarations, elements whose content is not text, and tags.  A tag ends before the next one
#: begins, so that pages full of unclosed tags are read in linear time.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
CLASSES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = frozenset(
    "html body main article section div table tbody thead tfoot tr td th ul ol dl figure blockquote details "
    "nav header footer aside form button menu dialog address fieldset".split()
)
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr figcaption caption summary".split())
LEFT_OUT = frozenset("nav footer aside button menu dialog".split())
#: Words in a class, id or role that mark what surrounds an article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|"
    r"side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|replies|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|widget|toolbar|complementary|"
    r"contentinfo|site-header|page-header)(?:$|[\s_-])",
    re.I,
)
#: What a class says about the page around it, as in "has-sidebar" or "post-with-comments".
STATE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without|hide|show)[_-]\S*", re.I)

KEPT, IN_FORM, OUT = range(3)


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's text blocks outside its furniture: container path, text, characters in links.

    Forms are furniture, unless they hold most of the text: some sites put the
    whole page into one.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    in_form: list[bool] = []
    stack: list[tuple[str, str, int]] = []  # tag, step of the path, whether it is left out
    pieces: list[str] = []
    linked = in_link = at = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            state = stack[-1][2] if stack else KEPT
            if text and state != OUT:
                blocks.append((tuple(step for _, step, _ in stack), text, linked))
                in_form.append(state == IN_FORM)
            pieces.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            linked += len(text.strip()) * bool(in_link)

    for token in TOKEN.finditer(html):
        say(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not closing
        if tag not in BLOCKS:
            continue
        end_block()
        in_link = False
        if tag not in CONTAINERS:
            continue
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif not token[4].endswith("/"):
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in CLASSES.finditer(token[4])}
            classes = sorted(re.sub(r"\d+", "N", names.get("class", "")).lower().split())
            around = stack[-1][2] if stack else KEPT
            within_article = any(t == "article" for t, _, _ in stack)
            left_out = (
                tag in LEFT_OUT
                or (tag == "header" and not within_article)
                or (tag not in ("html", "body", "article", "main") and bool(FURNITURE.search(STATE.sub(" ", " ".join(names.values())))))
            )
            state = OUT if left_out else IN_FORM if tag == "form" else KEPT
            stack.append((tag, ".".join([tag, *classes]), max(around, state)))
    say(html[at:])
    end_block()
    if sum(len(b[1]) * (1 if f else -1) for b, f in zip(blocks, in_form, strict=True)) > 0:
        return blocks
    return [b for b, f in zip(blocks, in_form, strict=True) if not f]


def article_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> str:
    """Path of the deepest container that holds every text block that is not mostly links."""
    prose = [path for path, text, linked in blocks if len(text) > 2 * linked]
    return "/".join(commonprefix(prose or [path for path, _, _ in blocks]))


def inside(path: str, container: str) -> bool:
    return not container or f"{path}/".startswith(f"{container}/")


def main_text(html: str, winning: str | None) -> str:
    """The blocks under the winning path if it holds the page's whole article, or under the page's own container."""
    blocks = read_blocks(html)
    container = article_container(blocks)
    if winning and inside(container, winning):
        container = winning
    return "\n\n".join(text for path, text, _ in blocks if inside("/".join(path), container))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url`` and ``text``, one row for each row of ``pages``.

    Null html gives an empty text.  Pages without a url share one host.  A tie
    between paths goes to the one that sorts last.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", host.alias("host"), "html")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [article_container(read_blocks(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = source.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = written(
        counted.groupBy("host").agg(F.max(F.struct("n", "path"))["path"].alias("winning")), "page-paths"
    )
    fields = pages.schema
    schema = T.StructType([fields["page_id"], fields["url"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_chunks(batch, "html"):
                rows = zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
                texts = [main_text(html or "", winning) for html, winning in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], schema.names
                )

    joined = source.join(winners, "host", "left").select("page_id", "url", "html", "winning")
    return joined.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for all pages."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
