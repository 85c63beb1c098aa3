"""Main text of web pages by templates deduced from each site's pages.

Pages of a site are made from one template. Its tokens are elements and lines of
text. Tokens with the same number of occurrences on every page form an equivalence
class, and classes that stand on nearly all pages make up the template: elements
that occur once frame its slots, one inside the other, and lines are the template's
own text. The slot with the article is the one to extract.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored
from reviewlake.llm.urls import host_of

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_ASIDE = frozenset("nav footer aside form button select dialog menu".split())
# Elements that hold a single block of text, never a whole article.
_SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
#: Class names, ids or roles, or words in them, that mark what is not article text.
_ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies disqus footer menu modal nav navbar navigation newsletter notice notification popup promo "
                         "promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_MAIN = ("article", "main")
# Never left out for their names, which tell what else is on the page.
_WHOLE = frozenset(["html", "body", *_MAIN])


class Block(NamedTuple):
    """A block of text with the names of the elements around it; ``aside`` if one
    of them is a menu, form, advert or the like."""

    text: str
    around: tuple[str, ...]
    aside: bool


def blocks_of(html: str) -> tuple[list[Block], Counter]:
    """The blocks of a page in order, and how often each element occurs. Elements
    are named by tag and by class, id and role without digits; those meant for the
    main text also by tag alone, as their classes often tell the topic.

    An element is left out if a name of it is one of the listed. If a name only has
    such a word in it, like ``with-sidebar``, the element is kept where it holds the
    main element or most of the text."""
    blocks, seen, stack, held, at = [], Counter(), [], [], 0
    doubtful = []  # for each element with such a name: characters, holds the main element

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            aside = any(s[2] for s in stack)
            around = [s[3] for s in stack if s[3] is not None]
            for i in around:
                doubtful[i][0] += 0 if aside else len(text)
            blocks.append((Block(text, tuple(name for s in stack for name in s[1]), aside), around))

    for found in _TOKEN.finditer(html):
        held.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                held.append(" ")
            continue
        close()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        names = re.findall(r"[a-z]+", " ".join(_NAMED.findall(found[4])).lower())
        if tag == "p":  # a paragraph ends the one before it
            while stack and stack[-1][0] == "p":
                stack.pop()
        labels = {".".join([tag, *names]), tag} if tag in _MAIN else {".".join([tag, *names])}
        seen.update(labels)
        if tag not in _VOID:
            inside = any(s[0] in _MAIN for s in stack)
            if tag in _MAIN:
                for s in stack:
                    if s[3] is not None:
                        doubtful[s[3]][1] = True
            whole = {n for value in _NAMED.findall(found[4]) for n in value.strip("\"'").lower().split()}
            aside = tag in _ASIDE or tag == "header" and not inside or tag not in _WHOLE and not _ASIDE_NAMES.isdisjoint(whole)
            number = None
            if not aside and tag not in _WHOLE and not _ASIDE_NAMES.isdisjoint(names):
                number = len(doubtful)
                doubtful.append([0, False])
            stack.append((tag, labels, aside, number))
    held.append(html[at:])
    close()
    total = sum(len(b.text) for b, _ in blocks if not b.aside)
    out = {i for i, (chars, holds_main) in enumerate(doubtful) if not holds_main and chars * 2 <= total}
    return [b._replace(aside=True) if not out.isdisjoint(around) else b for b, around in blocks], seen


def _line(text: str) -> str:
    return f"#{zlib.crc32(text.encode()):08x}{len(text)}"


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on a page, the characters of article text within it
    and on the whole page, and whether it holds the page's heading, if there is one."""
    schema = pa.schema([("host", pa.string()), ("page_id", pa.int64()), *[(n, pa.string() if n == "token" else pa.int64())
                                                                        for n in ("token", "times", "chars", "whole", "headed")]])
    for batch in batches:
        rows = []
        for host, page, html in zip(*[batch[c].to_pylist() for c in ("host", "page_id", "html")]):
            blocks, seen = blocks_of(html or "")
            chars, kept = Counter(), [b for b in blocks if not b.aside]
            for block in kept:
                chars.update(dict.fromkeys(block.around, len(block.text)))
            whole = sum(len(b.text) for b in kept)
            heading = next((set(b.around) for b in kept if any(n.split(".")[0] == "h1" for n in b.around)), seen.keys())
            rows += [(host, page, token, times, chars[token], whole, int(token in heading)) for token, times in seen.items()]
            rows += [(host, page, token, times, 0, 0, 0) for token, times in Counter(_line(b.text) for b in blocks).items()]
        columns = list(zip(*rows)) or [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, slots, own in zip(*[batch[c].to_pylist() for c in ("html", "slots", "own")]):
            blocks, seen = blocks_of(html or "")
            slot = next((s for s in slots or () if s in seen), None)
            # An element meant for the main text holds none of the template's own.
            fixed = () if slot in _MAIN else set(own or ())
            inside = [b.text for b in blocks if not b.aside and (slot is None or slot in b.around)]
            # Where nothing else is left, the page is a copy of most others, not a template.
            texts.append("\n".join([t for t in inside if _line(t) not in fixed] or inside if fixed else inside))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def site_templates(pages: DataFrame, least_pages: int = 3, support: float = 0.9, layout: float = 0.05) -> DataFrame:
    """(host, slots, own) for every host of ``pages`` (host, page_id, html): the
    elements that frame the article, innermost first, and the template's own lines.

    Every host is a site; those of fewer than ``least_pages`` different pages count as
    one site together. Tokens with equal counts on all pages have equal sums of a hash
    of page and count, so classes are found by adding up, whatever a site's size. A
    class with elements that ``layout`` of the pages have is one of the site's layouts.
    Slots are elements of such classes that occur once on a page, and hold its heading
    and most of the text or are meant to. A template's own lines are those of its
    classes, and any that ``support`` of the pages have.
    """
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.xxhash64("html")).alias("kinds"))
    sites = stored(sizes.withColumn("site", F.when(F.col("kinds") >= least_pages, F.col("host")).otherwise("")), "sites")
    sums = ("pages", "times", "chars", "whole", "headed")
    totals = [*[F.sum(c).alias(c) for c in sums], F.bit_xor("places").alias("places")]
    counted = pages.select("host", "page_id", "html").mapInArrow(
        _occurrences, "host string, page_id long, token string, times long, chars long, whole long, headed long")
    of_host = (counted.withColumn("pages", F.lit(1)).withColumn("places", F.xxhash64("page_id", "times"))
               .groupBy("host", "token").agg(*totals))
    of_site = sites.groupBy("site").agg(F.sum("n").alias("all"), F.sum("kinds").alias("kinds"))
    tokens = stored(of_host.join(sites.select("host", "site"), "host").groupBy("site", "token").agg(*totals).join(of_site, "site")
                    .filter((F.col("pages") >= F.col("all") * layout) & ((F.col("pages") >= least_pages) | (F.col("pages") >= F.col("all") * support))),
                    "page-tokens")
    same = ["site", "pages", "times", "places"]
    line = F.col("token").startswith("#")
    classes = tokens.groupBy(*same).agg(F.count(F.lit(1)).alias("members"), F.count_if(~line).alias("elements"))
    tokens = tokens.join(classes, same)
    slots = (tokens.filter(~line & (F.col("times") * support <= F.col("pages")) & (F.col("members") > 1))
             .withColumn("meant", F.col("token").isin(*_MAIN))
             .filter(F.col("meant") | (~F.substring_index("token", ".", 1).isin(*_SINGLE) & (F.col("chars") * 2 > F.col("whole"))
                                       & (F.col("headed") >= F.col("pages") * support)))
             .groupBy("site").agg(F.sort_array(F.collect_list(F.struct(
                 ~F.col("meant"), F.col("chars") / F.col("pages"), "token")))["token"].alias("slots")))
    own = (tokens.filter(line & (F.col("kinds") >= least_pages) & ((F.col("elements") > 0) | (F.col("pages") >= F.col("all") * support)))
           .groupBy("site").agg(F.collect_list("token").alias("own")))
    return sites.join(slots, "site", "left").join(own, "site", "left").select("host", "slots", "own")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, which has
    ``page_id``, ``url`` and ``html``.

    ``text`` is the article: its blocks in order, one per line, character references
    decoded and white space turned into single spaces. Menus, forms, adverts,
    comments and the template's own lines are left out.

    A null or empty page, or one without such text, has an empty ``text``. Pages
    without a host count as a small site. Repeated rows are all returned. An empty
    table gives an empty frame. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"))
    templates = stored(site_templates(rows), "page-templates")
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "slots", "own")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
