"""Main text of web pages, by a consensus on each host's page layout.

Pages of one host share templates. Each page's containers are scored by the
running text they hold; the page votes for or against each one's path, the
chain of tags and classes that leads to it, with numbers generalised. The paths
that win on a host are then used to extract every page of that host, so a
page with little text or a long comment still gives its article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.sources.saved import saved

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?]|<(/?)([a-zA-Z][^\s/>]*)", re.S)
# The rest of a tag: a quoted value may hold a ">".
ATTRIBUTES = re.compile(r"""((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>""")
PLAIN_ATTRIBUTES = re.compile("([^>]*)>")
LINK = re.compile(r"\bhref\s*=", re.I)
HIDDEN = re.compile(r"""\btype\s*=\s*["']?hidden""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title svg iframe select".split())
BOILERPLATE = RAW | set("aside button dialog footer head header menu nav".split())
CONTAINERS = set("article body div main section td".split())
BLOCKS = CONTAINERS | BOILERPLATE | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr html li ol p pre "
    "summary table tbody tfoot th thead tr ul".split())
# Elements that end an open paragraph, and those closed by a sibling.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "a": {"a"}}
# Words in a class, id or role that name something other than the article.
NOISE = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
            "footer header masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
            "social sponsor sponsored subscribe widget".split())
# Elements whose names tell about the page, like "no-sidebar", not what they are.
NEVER_NOISE = set("html body main article".split())
FIELDS, FIELD_NAMES = set("input select textarea".split()), set("label legend".split())
# A form around a page has more running text than so many characters for each of its fields.
FIELD_TEXT = 40
# So many characters of running text are a paragraph, whatever the rest of the page holds.
PARAGRAPH = 100
# Paths on a smaller share of a host's pages are judged by each page itself.
COMMON_PATH = 0.01


@dataclass(slots=True)
class Element:
    """An open element; ``skipped`` inside anything that isn't main text."""

    tag: str
    path: int
    skipped: bool
    container: int
    linked: bool = False
    boilerplate: bool = False
    doubt: int = -1


@dataclass(slots=True)
class Doubt:
    """A form, or an element named like something other than the article."""

    at: int  # where its tag ends
    parent: int  # the doubtful element around it
    running: int = 0  # characters outside links and other doubtful elements
    fields: int = 0
    heads: bool = False  # whether it holds a main heading or an article


@dataclass(slots=True)
class Container:
    """A box of the page. ``path`` stands for the tags and classes that lead to it."""

    path: int
    parent: int
    whole_page: bool = False


@dataclass
class Page:
    """Text blocks in page order, each with the container around it."""

    containers: list[Container] = field(default_factory=lambda: [Container(0, -1, True)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # container, text, characters in links


def _attribute(pattern: re.Pattern, text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", " ".join(a or b or c for a, b, c in pattern.findall(text)).lower())


def wrappers(doubts: list[Doubt], outside: int) -> frozenset[int]:
    """Where the doubtful elements begin that are wrapped around the article.

    They hold at least half of the running text, and the main heading or an
    article, unless there is no other text at all, and more than the names of
    fields. ``outside`` counts the running characters in no doubtful element.
    """
    running, heads, fields = ([getattr(doubt, name) for doubt in doubts] for name in ("running", "heads", "fields"))
    for n in reversed(range(len(doubts))):
        if (parent := doubts[n].parent) >= 0:
            running[parent] += running[n]
            heads[parent] |= heads[n]
            fields[parent] += fields[n]
    everything = outside + sum(doubt.running for doubt in doubts)
    found = set()
    for n, doubt in enumerate(doubts):
        if ((doubt.parent < 0 or doubt.parent in found) and 0 < everything <= 2 * running[n] and (heads[n] or not outside)
                and running[n] > FIELD_TEXT * fields[n]):
            found.add(n)
            outside += doubt.running
    return frozenset(doubts[n].at for n in found)


def read_page(html: str, wrapped: frozenset[int] | None = None) -> Page:
    """The blocks of text outside scripts, menus, notices and the like.

    Elements that begin at ``wrapped`` count whatever their names are; by
    default, those that turn out to be wrapped around the article.
    """
    page, doubts = Page(), []
    stack, still_open = [Element("", 0, False, 0)], Counter()
    parts: list[str] = []
    in_links = 0

    def end_block() -> None:
        nonlocal in_links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            page.blocks.append((stack[-1].container, text, in_links))
        parts.clear()
        in_links = 0

    def close() -> str:
        tag = stack.pop().tag
        still_open[tag] -= 1
        return tag

    at, attributes = 0, ATTRIBUTES
    while True:
        match = MARKUP.search(html, at)
        is_tag = match and not match[0].startswith("<!--")
        rest = attributes.match(html, match.end()) if is_tag else None
        if is_tag and not rest:
            # An unclosed quote hides every tag from here on: quotes no longer count.
            attributes = PLAIN_ATTRIBUTES
            rest = attributes.match(html, match.end())
            if not rest:
                match = None  # no tag ends any more, so what follows is text
        text, inner = html[at:match.start() if match else len(html)], stack[-1]
        if not inner.skipped:
            parts.append(text)
            in_links += len(text) if inner.linked else 0
        elif inner.doubt >= 0 and not inner.boilerplate and not inner.linked:
            doubts[inner.doubt].running += len(text.strip())
        if not match:
            break
        at, tag = (rest or match).end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS and not inner.skipped:
            end_block()
        if match[1]:
            if still_open[tag]:
                while close() != tag:
                    pass
            continue
        if tag in FIELDS and inner.doubt >= 0 and not HIDDEN.search(rest[1]):
            doubts[inner.doubt].fields += 1
        if tag in VOID or rest[1].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        while len(stack) > 1 and (stack[-1].tag in SIBLINGS.get(tag, ()) or stack[-1].tag == "p" and tag in BLOCKS):
            close()
        parent = stack[-1]
        names = _attribute(NAMES, rest[1]) if rest[1] else []
        path, container, doubt, noisy = parent.path, parent.container, parent.doubt, not NOISE.isdisjoint(names)
        boilerplate = parent.boilerplate or tag in BOILERPLATE or tag in FIELD_NAMES and still_open["form"] > 0
        ruled_out = (noisy and tag not in NEVER_NOISE or tag == "form") and at not in (wrapped or ())
        if ruled_out and not boilerplate:
            doubts.append(Doubt(at, doubt))
            doubt = len(doubts) - 1
        if doubt >= 0 and (tag in ("h1", "main") or tag == "article" and not noisy):
            doubts[doubt].heads = True
        skipped = parent.skipped or boilerplate or ruled_out
        if tag in CONTAINERS and not skipped:
            classes = ".".join(re.sub(r"\d+", "0", name) for name in _attribute(CLASS, rest[1]))
            # A number in place of the whole path, which grows with the depth.
            path = int.from_bytes(blake2b(f"{path}/{tag}.{classes}".encode(), digest_size=8).digest(), signed=True)
            page.containers.append(Container(path, container, tag == "body"))
            container = len(page.containers) - 1
        linked = parent.linked or tag == "a" and LINK.search(rest[1]) is not None
        stack.append(Element(tag, path, skipped, container, linked, boilerplate, doubt))
        still_open[tag] += 1
    if not stack[-1].skipped:
        end_block()
    if wrapped is None and doubts:
        found = wrappers(doubts, sum(max(0, len(text) - links) for _, text, links in page.blocks))
        return read_page(html, found) if found else page
    return page


def path_votes(page: Page) -> dict[int, bool]:
    """Whether each path with text of its own holds part of the article.

    Its running text must exceed its link text and be a paragraph, or a tenth
    of what the page's best path has.
    """
    scores: Counter[int] = Counter()
    for container, text, in_links in page.blocks:
        scores[page.containers[container].path] += len(text) - 2 * in_links
    least = min(PARAGRAPH, max(scores.values(), default=0) / 10)
    return {path: score > 0 and score >= least for path, score in scores.items()}


def text_under(page: Page, host_votes: dict[int, bool] | None = None) -> str:
    """The blocks of the containers that hold the article, joined by spaces.

    The host's verdict on a path counts; the page itself judges other paths,
    and all if the host's leave it without text. Smaller boxes within an
    article's box belong to it, and so do headings and the like beside its
    boxes, unless they are mostly links.
    """
    own = path_votes(page)

    def under(votes: dict[int, bool]) -> list[str]:
        containers = page.containers
        chosen = [votes.get(container.path, False) for container in containers]
        around = [False] * len(containers)
        for n in reversed(range(1, len(containers))):
            around[containers[n].parent] |= chosen[n] or around[n]
        unlinked = Counter()
        for container, text, in_links in page.blocks:
            unlinked[container] += len(text) - 2 * in_links
        within = []
        for n, container in enumerate(containers):
            inherited = container.parent >= 0 and within[container.parent] and not containers[container.parent].whole_page
            within.append(chosen[n] or inherited)
        return [text for n, text, _ in page.blocks if within[n] or around[n] and unlinked[n] > 0]

    return " ".join(under(own | (host_votes or {})) or under(own))


def layout_votes(html: pa.Array) -> pa.Array:
    """Each page's verdict on its paths; path 0, the page itself, always has one."""
    votes = [{0: False} | path_votes(read_page(text or "")) for text in html.to_pylist()]
    return pa.array([[{"path": path, "chosen": chosen} for path, chosen in page.items()] for page in votes],
                    pa.list_(pa.struct([("path", pa.int64()), ("chosen", pa.bool_())])))


def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
    """Each page's text by its host's verdicts."""
    verdicts = ({path["path"]: path["chosen"] for path in host or ()} for host in paths.to_pylist())
    return pa.array([text_under(read_page(text or ""), host) for text, host in zip(html.to_pylist(), verdicts)], pa.string())


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case.

    Empty for null and for addresses without ``://``.
    """
    host = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and, in ``paths``, whether each common path of its pages holds article text.

    It does if at least half of the pages that have text there say so. Pages
    without a host don't vote. Only paths on at least a hundredth of a host's
    pages are listed, so a list doesn't grow with the number of pages.
    """
    votes = pages.select(url_host("url").alias("host"), F.explode(arrow_udf(
        layout_votes, "array<struct<path:bigint,chosen:boolean>>")("html")).alias("vote")).filter("host <> ''")
    counted = votes.groupBy("host", "vote.path").agg(F.count("*").alias("pages"), F.count_if("vote.chosen").alias("votes"))
    counted = saved(counted, "path-votes")
    sizes = counted.filter("path = 0").select("host", F.col("pages").alias("all_pages"))
    common = counted.join(sizes, "host").filter(F.col("pages") >= COMMON_PATH * F.col("all_pages"))
    verdict = F.struct("path", (2 * F.col("votes") >= F.col("pages")).alias("chosen"))
    return common.filter("path <> 0").groupBy("host").agg(F.collect_list(verdict).alias("paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page; null and empty pages give empty text.

    Takes page_id, url and html and ignores other columns. Repeated rows each
    vote and each come out.
    """
    paths = saved(host_paths(pages), "host-paths").withColumnRenamed("host", "voted_host")
    rows = pages.select("page_id", "url", "html")
    return (rows.join(paths, url_host(rows["url"]) == F.col("voted_host"), "left")
            .select("page_id", "url", arrow_udf(extract, "string")("html", "paths").alias("text")))
