"""The main text of web pages, with wrappers inferred from the pages of each host."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import work_root

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|[^<]++|<", re.S
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements that another of the same sort ends when their end tag is left out.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Drawings and formulas, and the elements that end one whose end tag is left out.
FOREIGN = {"svg", "math"}
ENDS_FOREIGN = re.compile(r"<(?:p|div|h[1-6]|ul|ol|dl|table|pre|blockquote|center|menu|body)\b", re.I)
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track"}
#: Elements and roles that hold no part of an article.
NOISE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "fieldset", "head"}
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu"}
#: Parts of class names and ids that mark what surrounds an article.
NOISE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promoted promotion "
    "promotions banner sidebar aside nav navbar navigation menu breadcrumb breadcrumbs footer masthead topbar toolbar "
    "cookie cookies consent gdpr notice notices disclaimer alert popup modal overlay newsletter subscribe subscription "
    "signup signin login share sharing social related recommended recommendations trending comment comments "
    "commentlist respond reply replies disqus pagination pager widget widgets form search skip copyright".split()
)
#: Parts of ids that say where an element stands, not what it is about.
LAYOUT_NAMES = set("area bar block box container content inner left links list outer posts right section wrap wrapper".split())
#: Prefixes that only say what else is on the page, as in `has-sidebar`, or what it is about, as in `category-social`.
ABOUT = {"has", "with", "no", "is", "without", "category", "tag"}
#: Text is part of a host's template if so many different pages, and this share of the host's, have it at one place.
PAGES_TO_TRUST, SHARE_TO_TRUST = 3, 0.3
#: The same within an article or main element.
PAGES_TO_TRUST_INSIDE, SHARE_TO_TRUST_INSIDE = 5, 0.9
#: Surroundings with a smaller share of a host's changing text do not count.
LEAST_SHARE = 0.01


@dataclass
class Block:
    """A run of text between block elements."""

    path: tuple[str, ...]
    text: str
    #: Whether its elements or their roles surround an article.
    noise: bool
    #: The paths of elements around it whose names say the same.
    named: tuple[str, ...]
    #: Which article and which main element it lies in (0: none).
    article: int
    main: int


def _noisy(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element, by its tag or role, surrounds an article."""
    if tag in NOISE_TAGS or (tag == "header" and not inside):
        return True
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    return attributes.get("role", "").lower() in NOISE_ROLES


def _noisy_name(tag: str, attributes: dict[str, str], inside: bool) -> bool:
    """Whether an element, by its class names or id, surrounds an article.

    Headings and inline elements of an article are named for what they say, and
    so are ids in it that hold any other word, as in `related-work`.
    """
    if tag in ("html", "body", "main") or tag in HEADINGS or (inside and tag not in BLOCKS):
        return False
    own_id = attributes.get("id", "")
    if inside and not NOISE_NAMES.union(LAYOUT_NAMES).issuperset(p.lower() for p in NAME_PARTS.findall(own_id)):
        own_id = ""
    for name in f"{attributes.get('class', '')} {own_id}".split():
        parts = [p.lower() for p in NAME_PARTS.findall(name)]
        if parts and parts[0] not in ABOUT:
            if any(p in NOISE_NAMES or p == "header" and not inside and tag != "article" for p in parts):
                return True
    return False


@lru_cache(20_000)
def _element(tag: str, rest: str, inside: bool) -> tuple[str, bool, bool, bool]:
    """Signature, noise, noise by name and main mark of an element."""
    attributes = {}
    if rest.strip(" /"):
        for name, a, b, c in ATTRIBUTE.findall(rest):
            attributes.setdefault(name.lower(), unescape(a or b or c))
    names = re.sub(r"[\d/]+", "", attributes.get("class") or attributes.get("id") or "")
    main = tag == "main" or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
    noise, named = _noisy(tag, attributes, inside), _noisy_name(tag, attributes, inside)
    return f"{tag}.{names}" if names else tag, noise, named, main


def _unmark(blocks: list[Block], around: dict[int, tuple[str, ...]]) -> None:
    """Take back names that mark the article itself, or what holds it.

    `around` has the named elements around each article and main element.  A
    main element is never noise.  An article is none if no other is free of
    such names and it is longer than all that is.
    """
    cleared = {n for b in blocks if b.main and not b.noise for n in around[b.main]}
    sizes: dict[int, int] = defaultdict(int)
    free = 0
    for b in blocks:
        if not b.noise:
            sizes[b.article] += len(b.text)
            free += len(b.text) * cleared.issuperset(b.named)
    sizes.pop(0, None)
    if sizes and not any(cleared.issuperset(around[a]) for a in sizes):
        longest = max(sizes, key=sizes.get)
        if sizes[longest] > free:
            cleared.update(around[longest])
    if cleared:
        for b in blocks:
            b.named = tuple(n for n in b.named if n not in cleared)


def blocks_of(html: str) -> list[Block]:
    """The blocks of text of a page, in order, each with the elements around it."""
    out: list[Block] = []
    # (tag, signature, noise, named, article, main, skipped) of the open elements; of inline ones only the skipped.
    stack: list[tuple[str, str, bool, tuple[str, ...], int, int, bool]] = [("", "", False, (), 0, 0, False)]
    around: dict[int, tuple[str, ...]] = {}
    pending: list[str] = []
    marks, at, size = 0, 0, len(html)

    def flush() -> None:
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            pending.clear()
            if text:
                shown = [s for s in stack if not s[6]]
                _, _, noise, named, article, main, _ = shown[-1]
                out.append(Block(tuple(s[1] for s in shown[1:]), text, noise, named, article, main))

    while at < size:
        token = TOKEN.match(html, at)
        at = token.end()
        closing, tag, rest = token.groups()
        if tag is None:
            text = token[0]
            if (text[0] != "<" or text == "<") and not stack[-1][6]:
                pending.append(text)
            continue
        tag = tag.lower()
        if closing:
            if tag in BLOCKS:
                flush()
            if any(s[0] == tag for s in stack[1:]):
                while stack[-1][0] != tag:
                    stack.pop()
                stack.pop()
            continue
        if tag == "br":
            pending.append(" ")
        if tag in RAW and not rest.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            after = end.end() if end else size
            text = ENDS_FOREIGN.search(html, at, after) if tag in FOREIGN else None
            # A drawing may hold such elements as labels, in an element of their own.
            at = text.start() if text and "<foreignobject" not in html[at : text.start()].lower() else after
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        if tag in BLOCKS:
            flush()
            if stack[-1][0] == "p" or (stack[-1][0][:1] == "h" and stack[-1][0][1:].isdigit()):
                stack.pop()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in LISTS:
                    break
                if stack[depth][0] in SIBLINGS.get(tag, ()):
                    del stack[depth:]
                    break
        _, _, noise, named, article, main, skipped = stack[-1]
        signature, own_noise, own_named, own_main = _element(tag, rest, bool(article or main))
        if own_named:
            named += ("/".join([*(s[1] for s in stack[1:] if not s[6]), signature]),)
        if tag in BLOCKS:
            marks += 1
            if tag == "article" or own_main:
                around[marks] = named
            article, main = article or (marks if tag == "article" else 0), main or (marks if own_main else 0)
            stack.append((tag, signature, noise or own_noise, named, article, main, False))
        elif skipped or own_noise or own_named:
            stack.append((tag, signature, noise or own_noise, named, article, main, True))
    flush()
    _unmark(out, around)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the cluster's shared folder and read back: computed once, and of known size."""
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


BLOCK_COLUMNS = ["host", "page", "path", "place", "size", "free"]


def _place(block: Block) -> int:
    """A hash of what a block says and where."""
    return _hash("/".join(block.path) + "\n" + block.text)


def _within(path: str, region: str) -> bool:
    return not region or path == region or path.startswith(region + "/")


@dataclass
class Template:
    """What the wrapper of a host tells about a page's blocks."""

    #: Hashes of blocks that are part of the template; `inside`: even within an article or main element.
    fixed: frozenset[int]
    inside: frozenset[int]
    #: The innermost surroundings that hold most of the text that changes from page to page.
    region: str
    #: Surroundings that hold most of it, whatever their names say.
    trusted: frozenset[str]
    #: Whether enough different pages were seen to tell the region.
    sure: bool


def _region(slots: dict[str, int]) -> str:
    """The innermost of the surroundings `slots` that holds most of the text."""
    region = ""
    while slots:
        depth = region.count("/") + 1 if region else 0
        inner = [k for k in slots if k and k.count("/") == depth and _within(k, region)]
        # A headline beside the text keeps both together.
        best = max(inner, key=lambda k: (slots[k], k), default=None)
        heads = any(re.search(r"(^|/)h1(\.|$)", k) and _within(k, region) and not _within(k, best) for k in slots)
        if best is None or slots[best] < 0.7 * slots.get(region, 0) or heads or re.search(r"(^|/)(p|li|h\d|td)(\.|$)", best):
            break
        region = best
    return region


NO_TEMPLATE = Template(frozenset(), frozenset(), "", frozenset(), False)


@lru_cache(1000)
def stored_template(wrapper: str | None) -> Template:
    if not wrapper:
        return NO_TEMPLATE
    parts = json.loads(wrapper)
    whole = {s["path"]: s["size"] for s in parts["slots"]}
    free = {s["path"]: s["free"] for s in parts["slots"] if s["free"]}
    trusted = frozenset(k for k, size in whole.items() if k and size > 0.5 * whole[""])
    # Without names that speak against it, the text is looked for among the rest only.
    region = _region(free if free.get("", 0) > 0.5 * whole.get("", 0) else whole)
    return Template(frozenset(parts["fixed"]), frozenset(parts["inside"]), region, trusted, parts["pages"] >= PAGES_TO_TRUST)


def _article_path(block: Block) -> str:
    """The surroundings of a block's article element, with the first of the element's own names."""
    depth = next((i for i, step in enumerate(block.path) if step.split(".")[0] == "article"), len(block.path) - 1)
    return "/".join([*block.path[:depth], block.path[depth].split()[0]])


def _without_template(blocks: list[Block], template: Template) -> list[Block]:
    """The blocks that change from page to page, with the headings right above them, which pages may share."""
    kept: list[Block] = []
    below: Block | None = None
    for b in reversed(blocks):
        fixed = _place(b) in (template.inside if b.article or b.main else template.fixed)
        if fixed and below and b.path and b.path[-1].split(".")[0] in HEADINGS:
            fixed = b.path[:-1] != below.path[: len(b.path) - 1]
        below = None if fixed else b
        if not fixed:
            kept.append(b)
    return kept[::-1]


def main_text(blocks: list[Block], template: Template = NO_TEMPLATE) -> str:
    """The text of a page's article, without noise and template.

    The host's wrapper tells the region where text changes.  If article elements
    reach into it, the longest and all others of its kind beside it are the
    text, else a main element, else the region itself.
    """
    rest = [b for b in blocks if not b.noise and template.trusted.issuperset(b.named)]
    rest = _without_template(rest, template)
    marked = any(b.article or b.main for b in rest)
    # A few pages do not tell a region well enough to overrule elements.
    region = template.region if template.sure or not marked else ""
    inner = [b for b in rest if _within("/".join(b.path), region)] or rest
    for mark in ("article", "main"):
        sizes: dict[int, int] = defaultdict(int)
        for b in inner:
            sizes[getattr(b, mark)] += len(b.text)
        sizes.pop(0, None)
        if sizes:
            longest = max(sizes, key=sizes.get)
            own = [b for b in rest if getattr(b, mark) == longest]
            if mark == "article":
                kind = _article_path(own[0])
                own = [b for b in rest if b.article and _article_path(b) == kind]
            return "\n".join(b.text for b in own)
    return "\n".join(b.text for b in inner)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): one wrapper for each host of `pages` (host, html).

    For each block of text, by its surroundings and what it says, the different
    pages of the host that have it are counted; copies of a page count once.
    What enough of them share is template, and the rest fills the slots between.
    Counts are summed over all pages of a host, however they are spread.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                own = [b for b in blocks_of(html.as_py()) if not b.noise]
                page = _hash("\n".join(b.text for b in own))
                rows += {(host, page, "/".join(b.path), _place(b), len(b.text), not b.named) for b in own}
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], BLOCK_COLUMNS)

    given = pages.where("host is not null and html is not null").select("host", "html")
    found = given.mapInArrow(blocks, "host string, page long, path string, place long, size long, free boolean")
    found = stored(found.groupBy("host", "page", "path", "place", "size").agg(F.max("free").alias("free")), "page_blocks")
    hosts = found.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    counted = found.groupBy("host", "path", "place", "size").agg(F.count("*").alias("n_pages"), F.max("free").alias("free"))

    def shared(least: int, share: float) -> Column:
        return (F.col("n_pages") >= least) & (F.col("n_pages") >= share * F.col("all_pages"))

    marked = counted.join(hosts, "host").select(
        "*",
        shared(PAGES_TO_TRUST, SHARE_TO_TRUST).alias("fixed"),
        shared(PAGES_TO_TRUST_INSIDE, SHARE_TO_TRUST_INSIDE).alias("inside"),
    )
    template = marked.where("fixed").groupBy("host").agg(
        F.collect_set("place").alias("fixed"), F.collect_set(F.when(F.col("inside"), F.col("place"))).alias("inside")
    )
    chars = F.col("size") * F.col("n_pages")
    slots = marked.where("not fixed").groupBy("host", "path").agg(
        F.sum(chars).alias("size"), F.sum(F.when(F.col("free"), chars).otherwise(0)).alias("free")
    )
    steps = F.split("path", "/")
    outer = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    around = slots.select("host", F.explode(F.array_distinct(outer)).alias("path"), "size", "free")
    around = around.groupBy("host", "path").agg(F.sum("size").alias("size"), F.sum("free").alias("free"))
    whole = around.where("path = ''").select("host", F.col("size").alias("whole"))
    kept = around.join(whole, "host").where((F.col("size") >= LEAST_SHARE * F.col("whole")) | F.col("path").rlike(r"(^|/)h1(\.[^/]*)?$"))
    places = kept.groupBy("host").agg(F.collect_list(F.struct("path", "size", "free")).alias("slots"))
    none = F.array().cast("array<bigint>")
    whole_wrapper = F.struct(
        F.coalesce("slots", F.array().cast("array<struct<path:string,size:bigint,free:bigint>>")).alias("slots"),
        F.coalesce("fixed", none).alias("fixed"),
        F.coalesce("inside", none).alias("inside"),
        F.col("all_pages").alias("pages"),
    )
    return hosts.join(places, "host", "left").join(template, "host", "left").select("host", F.to_json(whole_wrapper).alias("wrapper"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of every page: page_id, url, text, n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, by their elements, roles and names, and by
    the wrapper of the page's host: text that a good share of a host's different
    pages repeat at the same place belongs to its template, unless it is a heading
    right above text of the page's own.  References are decoded, white
    space within a block is one space, and blocks are joined by line breaks.

    `pages` has page_id, url and html; other columns are ignored.  A null or
    empty html gives an empty text.  A page without a url, or whose url names no
    host, is read by its elements alone.  Repeated rows are returned each.  An
    empty table gives no rows.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(blocks_of(html.as_py() or ""), stored_template(wrapper.as_py()))
                for html, wrapper in zip(batch.column("html"), batch.column("wrapper"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    joined = hosted.join(stored(infer_wrappers(hosted), "wrappers"), "host", "left").select("page_id", "url", "html", "wrapper")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
