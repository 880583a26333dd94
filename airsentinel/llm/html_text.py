"""Main text of web pages: a conditional random field over the page's leaf blocks.

A page is cut into leaf blocks, the texts between tags that start or end a block. Each has
features of its ancestors (tags, words in their class, id and role) and of its text
(length, share in links, closing punctuation). A linear-chain model labels the blocks as main
text or not, and those of the main text are joined in page order.

The model learns from pages whose markup says what is what: blocks within `article` or
`main` are main text, unless something in between is a menu, notice, form and so on. Copies of
these pages without the telling tags, and with blocks of other parts moved inside, teach it
to do without them, and so do some invented pages, which also serve where no page has such markup.

A null or empty page, and one without main text, gives an empty text. Repeated rows each keep
their row; in training, equal pages count once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.crf import Chain
from airsentinel.llm.page_samples import invented_page
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|[!?][^>]*>)""", re.S)
HINT = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"}
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr ins del big".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Invented pages to learn from.
INVENTED = 60
#: Tags that end an open tag of the same kind.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
OTHER_WORDS = re.compile(r"(?i)\b(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|sidebar|side|footer|header|"
                         r"comments?|repl(?:y|ies)|cookies?|consent|notice|newsletter|subscribe|share|social|related|"
                         r"breadcrumbs?|login|search|form|popup|modal|widget|complementary|contentinfo)\b")
MAIN_WORDS = re.compile(r"(?i)\b(article|main|content|post|entry|story|text|body)\b")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: float

    def features(self) -> list[str]:
        size = len(self.text)
        length = next((n for n in (20, 80, 200) if size < n), 1000)
        return ["any", *self.path, f"under {length}", f"links {round(3 * self.linked)}",
                f"stop {self.text[-1:] in '.!?…'}", f"in {self.path[-1] if self.path else ''}"]


def _ancestor(name: str, attributes: str) -> tuple[str, ...]:
    """What a tag tells about the blocks inside it."""
    words = re.sub(r"[_-]", " ", " ".join(HINT.findall(attributes))) if attributes else ""
    marks = ["<heading>" if re.fullmatch("h[1-6]", name) else f"<{name}>"]
    if name in OTHER_TAGS or OTHER_WORDS.search(words):
        marks.append("other")
    if name in ("article", "main") or MAIN_WORDS.search(words):
        marks.append("main")
    return tuple(marks)


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's texts between block tags, with white space made single and trimmed."""
    html = html or ""
    blocks: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at = links = linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            path = tuple(dict.fromkeys(mark for _, marks in opened for mark in marks))
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while tag := TAG.search(html, at):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += (tag.start() - at) * bool(links)
        at = tag.end()
        if not tag[2]:
            continue
        name, ending = tag[2].lower(), tag[1]
        if name == "a":
            links = 0 if ending else 1
        if name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        if ending:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == name:
                    del opened[depth:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            if opened and opened[-1][0] == name and name in SIBLINGS:
                opened.pop()
            opened.append((name, _ancestor(name, tag[3])))
    parts.append(html[at:])
    close()
    return blocks


def marked_labels(blocks: list[Block]) -> list[int] | None:
    """1 for main text by the page's own markup; None if the page marks none."""
    labels = [int("main" in b.path and ("<article>" in b.path or "<main>" in b.path) and "other" not in b.path)
              for b in blocks]
    return labels if any(labels) else None


def fit_extractor(pages: DataFrame, max_pages: int = 200, html_col: str = "html") -> Chain:
    """Train on at most `max_pages` pages that mark their main text, those of the lowest hash, and
    on `INVENTED` pages."""
    marked = (pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash"))
              .where(F.col("html").rlike("(?i)<(article|main)[ >]")))
    # The hashes are found first, so that only the pages taken travel to the driver.
    chosen = [r[0] for r in marked.select("hash").distinct().orderBy("hash").limit(max_pages).collect()]
    rows = (marked.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.first("html").alias("html"))
            .orderBy("hash").select("html").collect() if chosen else [])
    rng = random.Random(5)
    examples = []
    for _ in range(INVENTED):
        html, main = invented_page(rng)
        blocks = leaf_blocks(html)
        examples.append(([b.features() for b in blocks], [int(b.text in main) for b in blocks]))
    for (html,) in rows:
        blocks = leaf_blocks(html)
        labels = marked_labels(blocks)
        if labels is None:
            continue
        examples.append(([b.features() for b in blocks], labels))
        others = [b for b, label in zip(blocks, labels) if not label] or blocks[:1]
        bare, told = [], []
        for block, label in zip(blocks, labels):
            keep = rng.random() < 0.3
            path = block.path if keep else tuple(m for m in block.path if m not in ("<article>", "<main>", "main"))
            bare.append(Block(block.text, path, block.linked).features())
            told.append(label)
            if label and rng.random() < 0.3:
                stray = rng.choice(others)
                bare.append(Block(stray.text, (*path, "<div>", "other"), stray.linked).features())
                told.append(0)
        examples.append((bare, told))
    return Chain().fit(examples)


def main_text(html: str | None, model: Chain) -> str:
    blocks = leaf_blocks(html)
    labels = model.decode([b.features() for b in blocks])
    return "\n".join(b.text for b, label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, model: Chain, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, model) for h in batch.astype(object).where(batch.notna(), None)], dtype=object)

    return pages.withColumn(text_col, text(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (extract_text(pages, fit_extractor(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
