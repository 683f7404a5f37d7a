"""Main text of web pages by deducing the template that pages of one host share.

A token is an element with its place in the page, or a block of text with its place. Its occurrence vector says how often
it stands on each page of a host. Tokens with equal vectors form an equivalence class. A class whose tokens stand once on
each of its pages, always in the same order, is part of the template if it nests with the other classes: between two
neighbouring tokens of the one lies all or nothing of the other. What differs from page to page fills the template's
slots, and the innermost element of the template that holds most of it is the article's. Text that all pages share lies
outside. Menus, notices and the like inside the article's element are told by their elements and names.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import stored
from tidemark.llm.url_filter import with_host_and_path

#: Elements within a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea noscript iframe template title svg".split())
#: Elements, and names in their class, id or role, that never hold an article's own text.
BOILERPLATE = set("head nav footer aside button select menu dialog".split()) | RAW
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that such names are joined with, as in ``comment-list``.
FILLERS = set("area bar block bottom box container content inner item items left list main page right section site slot top unit wrapper".split())
CONTAINERS = set("article main section div td body".split())
#: Elements that end an open one of their own kind, unless one of BORDERS lies between.
BORDERS = set("article aside body dl footer form header main nav ol section select table ul".split())
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: As browsers read them: a quote opens a value only right behind the equals sign.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[\s/]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+|=)*+)>|<[a-zA-Z/!?][^>]*\Z""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: Why an element's text is left out.
SHOWN, FORM, HIDDEN = range(3)


class Block(NamedTuple):
    text: str
    token: int
    path: tuple[int, ...]  # tokens of the elements around it
    in_form: bool


class Element(NamedTuple):
    name: str
    token: int
    state: int


def names_of(attributes: str) -> list[str]:
    """What an element is called by its class, id and role."""
    if "=" not in attributes:
        return []
    found = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)]
    return [name for key, value in found if key in ("class", "id", "role") for name in value.lower().split()]


def is_boilerplate(names: list[str]) -> bool:
    """``comment-list`` is, ``related-work`` isn't: every word of the name has to fit."""
    words = [set(re.findall("[a-z]+", name)) for name in names]
    return any(w & BOILERPLATE_NAMES and w <= BOILERPLATE_NAMES | FILLERS for w in words)


def token(label: str, parent: int) -> int:
    return xxhash.xxh64_intdigest(label, parent) >> 1


def parse(page: str | None) -> tuple[list[Block], list[int], dict[int, str]]:
    """The text blocks outside boilerplate, all tokens in page order, and the element name of those that are elements.

    Broken and cut-off pages are read as far as they go.
    """
    page = page or ""
    blocks: list[Block] = []
    tokens: list[int] = []
    elements: dict[int, str] = {}
    open_: list[Element] = []
    text: list[str] = []
    muted: list[str] = []  # open inline elements within one that is boilerplate

    def end_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        state = open_[-1].state if open_ else SHOWN
        if line and state != HIDDEN:
            tokens.append(token(line, open_[-1].token if open_ else 0))
            blocks.append(Block(line, tokens[-1], tuple(e.token for e in open_), state == FORM))
        text.clear()
        muted.clear()

    def close(names: set[str], borders: set[str] = frozenset()) -> None:
        at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].name in names | borders), None)
        if at is not None and open_[at].name in names:
            end_block()
            del open_[at:]

    at = 0
    while match := TAG.search(page, at):
        if not muted:
            text.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if name in INLINE:
            if match[1]:
                if name in muted:
                    del muted[len(muted) - 1 - muted[::-1].index(name) :]
            elif name == "br":
                text.append(" ")
            elif name not in VOID and (muted or is_boilerplate(names_of(match[3]))):
                muted.append(name)
        elif match[1]:
            close({name})
        else:
            end_block()
            close({"p"}, BORDERS)  # a paragraph holds no other block
            close(SELF_CLOSING.get(name, set()), BORDERS)
            names = names_of(match[3])
            around = open_[-1] if open_ else Element("", 0, SHOWN)
            state = around.state
            if name in BOILERPLATE or is_boilerplate(names):
                state = HIDDEN
            elif name == "header" and not any(e.name in ("article", "main") for e in open_):
                state = HIDDEN
            elif name == "form":
                state = max(state, FORM)
            elif name in ("article", "main") and state == FORM:
                state = SHOWN
            tokens.append(token(".".join([name, *names]), around.token))
            elements[tokens[-1]] = name
            if name in RAW:
                end = re.compile(rf"</{name}\s*>|\Z", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name not in VOID:
                open_.append(Element(name, tokens[-1], state))
    if not muted:
        text.append(page[at:])
    end_block()
    # A form around most of the text is the page's frame.
    in_forms = sum(len(b.text) for b in blocks if b.in_form)
    if 2 * in_forms <= sum(len(b.text) for b in blocks):
        blocks = [b for b in blocks if not b.in_form]
    return blocks, tokens, elements


def nested_template(tokens: list[int], classes: list[list[int]]) -> set[int]:
    """Tokens of the classes that hold on this page: in their usual order, and nested. Large classes come first."""
    place = {t: i for i, t in enumerate(tokens)}
    kept: list[list[int]] = []
    for members in sorted(classes, key=len, reverse=True):
        places = [place[t] for t in members if t in place]
        if len(places) < len(members) or places != sorted(places):
            continue

        def apart(inner: list[int], outer: list[int]) -> bool:
            """Whether all of ``inner`` lies between two neighbours of ``outer``, or before or behind them."""
            return bisect(outer, inner[0]) == bisect(outer, inner[-1])

        if len(places) == 1 or all(apart(places, other) or apart(other, places) for other in kept):
            kept.append(places)
    return {tokens[i] for places in kept for i in places}


def article(page: str | None, classes: list[list[int]] | None) -> str:
    """The blocks of the article's slot, joined by empty lines."""
    blocks, tokens, elements = parse(page)
    template = nested_template(tokens, classes or [])
    # What other pages have too says nothing about where the article is, unless a page is mostly a copy of another.
    own = [b for b in blocks if b.token not in template]
    if 3 * sum(len(b.text) for b in own) < sum(len(b.text) for b in blocks):
        own = blocks
    inside: Counter[int] = Counter()
    for block in own:
        for t in set(block.path):
            inside[t] += len(block.text)
    total = sum(len(b.text) for b in own)
    depth = {t: n for b in own for n, t in enumerate(b.path)}
    slots = [t for t in inside if t in template and elements[t] in CONTAINERS]
    named = [t for t in slots if elements[t] in ("article", "main")]
    full = [t for t in slots if 4 * inside[t] >= 3 * total]
    slot = max(named, key=inside.__getitem__) if named else max(full, key=depth.__getitem__) if full else None
    return "\n\n".join(b.text for b in blocks if slot is None or slot in b.path)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token, over a part of the pages: a hash of the occurrence vector, pages, most on one page, places."""
    names = ["host", "token", "vector", "pages", "most", "places"]
    for batch in batches:
        found: dict[tuple[str, int], list[int]] = {}
        for host, key, page in zip(*(c.to_pylist() for c in batch.columns)):
            tokens = parse(page)[1]
            place = {t: i for i, t in enumerate(tokens)}
            for t, n in [*Counter(tokens).items(), (EVERY_PAGE, 1)]:
                vector = found.setdefault((host, t), [0, 0, 0, 0])
                vector[0] ^= xxhash.xxh64_intdigest(f"{key} {n}") >> 1
                vector[1] += 1
                vector[2] = max(vector[2], n)
                vector[3] += place.get(t, 0)
        rows = [(*key, *vector) for key, vector in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(zip(*rows))], names)


#: A token that stands on every page, to count the pages of a host.
EVERY_PAGE = 0
PARTS = 16


def host_templates(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per host: its template as ``classes`` of tokens, each in its usual order.

    ``pages`` has ``host``, the id and ``html``. A class counts from a tenth of its host's pages on, which bounds the
    template by the size of a page, and from two pages on, as one page shows nothing about what pages share; a host's only
    page has its elements as template.
    """
    counts = pages.select("host", F.col(id_col).cast("string"), "html").mapInArrow(
        _token_counts, "host string, token long, vector long, pages long, most long, places long"
    )
    tokens = stored(counts.groupBy("host", "token").agg(
        F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"), F.max("most").alias("most"), F.sum("places").alias("places")
    ), "page-tokens")
    hosts = tokens.filter(F.col("token") == EVERY_PAGE).select(
        "host", F.col("pages").alias("on_host"), F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part")
    )
    classes = (
        tokens.filter(f"most = 1 and token != {EVERY_PAGE}")
        .withColumn("part", F.pmod("token", F.lit(PARTS)).cast("int"))
        .join(hosts, ["host", "part"])  # a host with much of the table is dealt to several tasks
        .filter("10 * pages >= on_host and pages >= least(2, on_host)")
        .groupBy("host", "vector")
        .agg(F.array_sort(F.collect_list(F.struct((F.col("places") / F.col("pages")).alias("place"), "token"))).alias("t"))
    )
    return classes.groupBy("host").agg(F.collect_list("t.token").alias("classes"))


@F.arrow_udf(T.StringType())
def _article(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([article(p.as_py(), t.as_py()) for p, t in zip(pages, templates)], pa.string())


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, URL and ``text``, the article's blocks in page order, parted by empty lines.

    White space within a block becomes one space. A null, empty or textless page has an empty text; pages without a
    host share one template.
    """
    rows = with_host_and_path(pages.select(id_col, F.col(url_col).alias("url"), F.col(html_col).alias("html"))).drop("path")
    # Written first, so that Spark knows whether the templates are small enough to send to the pages.
    templates = stored(host_templates(rows, id_col), "templates")
    return rows.join(templates, "host", "left").select(id_col, F.col("url").alias(url_col), _article("html", "classes").alias("text"))
