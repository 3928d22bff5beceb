"""The main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host share a template. A page's tags and texts are aligned with the wrapper of those seen
before, and what differs makes the wrapper more general: texts that differ become slots, parts that
some pages lack become optional, and runs of alike parts become one repeated group. The result is one
regular expression without alternatives, such as

    <body>(<div.lead>#</div>)?<div.post><h1>#</h1>(<p>#</p>)+</div></body>

Wrappers can be merged in any order, so each task folds its own pages and the rest is a tree of merges.
The wrapper shows where a host keeps its articles: in the marked element, or else in the deepest one
that holds most of the text. It also shows short texts that are the same on every page, which belong
to the template. Menus, adverts, comments and the like are told by their tags, roles and class names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S
)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in "script style textarea title noscript template iframe svg xmp noembed noframes".split()}
SPACES = {"br", "td", "th"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXTUAL = HEADINGS | set("# p li dt dd pre blockquote td th tr tbody table ul ol dl figcaption".split())
# An opening tag ends these elements if they are open, up to the nearest of the second list.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}
ENDS |= {"td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
OUTSIDE_TAGS = set("head nav footer aside form button select dialog menu".split())
OUTSIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar note".split())
# Class names and ids of parts that aren't the article, as whole words.
OUTSIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advert[a-z]+|adsense|sponsor(ed|s)?|promo(tion|s)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter"
    r"|subscribe|subscription|signup|login|sidebar|side|rail|widgets?|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|toolbar|topbar|masthead"
    r"|header|footer|comments?|comment[a-z]+|replies|respond|disqus|share|sharing|social|related|recommended|outbrain|taboola|skip|hidden)(?![a-z])"
)
DEEPEST = 60
FIXED_PAGES, FIXED_WORDS = 20, 8
WRAPPERS_AT_ONCE = 256
HOSTS_AT_ONCE = 2000


class Element:
    """An element of a page with its ``parts`` in order: elements, and texts as (block, text, is it a link)."""

    def __init__(self, parent: Element | None, tag: str, attributes: dict[str, str]):
        self.tag, self.parts = tag, []
        names = re.sub(r"([a-z])([A-Z])", r"\1-\2", f"{attributes.get('class', '')} {attributes.get('id', '')}").lower()
        self.marked = tag in ("article", "main") or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
        label = ".".join([tag, *re.findall("[a-z][a-z-]*", names)]) + "@" * self.marked
        self.path = f"{parent.path}/{label}" if parent else ""
        self.within = self.marked or bool(parent and parent.within)  # an element marked as article
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
        self.outside = tag in OUTSIDE_TAGS or hidden or attributes.get("role", "").lower() in OUTSIDE_ROLES
        self.outside |= tag == "header" and not self.within  # an article's own header holds its title
        self.named_outside = not self.marked and tag != "body" and bool(OUTSIDE_NAMES.search(names))

    def settle(self, whole: int) -> tuple[int, bool]:
        """Characters and marked articles inside. Parts named like a menu or advert are taken for one
        unless they hold an article or most of the ``whole`` page, as a "with-sidebar" layout does."""
        found = [p.settle(whole) if isinstance(p, Element) else (len(p[1]), False) for p in self.parts if not (isinstance(p, Element) and p.outside)]
        chars, article = sum(n for n, _ in found), self.marked or any(a for _, a in found)
        self.outside |= self.named_outside and not article and chars < 0.8 * whole
        return chars, article

    def texts(self) -> Iterator[tuple[str, int, str]]:
        """(path, block, text) of all that isn't outside."""
        for part in self.parts:
            if not isinstance(part, Element):
                yield self.path, *part[:2]
            elif not part.outside:
                yield from part.texts()

    def wrapper(self) -> list | None:
        """The element as a wrapper of its own; None if it has no text."""
        parts = [p.wrapper() if isinstance(p, Element) else _slot(p) for p in self.parts if not (isinstance(p, Element) and p.outside)]
        parts = _fold(filter(None, parts))
        return _node(self.path.rpartition("/")[2], parts) if parts else None


def read(html: str | None) -> Element:
    """A page's elements. Nesting beyond DEEPEST levels is ignored, not its text."""
    html, at, block = html or "", 0, 0
    open_ = [Element(None, "", {})]
    while at < len(html):
        found = TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            open_[-1].parts.append((block, unescape(text), any(e.tag == "a" for e in open_)))
        if not found:
            break
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            block += 1
        if tag in SPACES:
            open_[-1].parts.append((block, " ", False))
        if end:
            place = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), len(open_))
            del open_[place:]
        elif tag in RAW:
            close = RAW[tag].search(html, at)
            at = close.end() if close else len(html)
        elif tag not in EMPTY:
            _close(open_, tag)
            if len(open_) < DEEPEST:
                given = {n.lower(): a or b or c for n, a, b, c in ATTRIBUTE.findall(attributes)} if len(attributes) > 1 else {}
                open_.append(Element(open_[-1], tag, given))
                open_[-2].parts.append(open_[-1])
    page = open_[0]
    page.settle(page.settle(0)[0])
    return page


def _close(open_: list[Element], tag: str) -> None:
    """End what an opening tag ends: a list item the one before it, any block a paragraph."""
    ended, within = ENDS.get(tag, (set(), set()))
    if tag not in INLINE:
        ended = ended | {"p"}
    for i in range(len(open_) - 1, 0, -1):
        if open_[i].tag in ended:
            del open_[i:]
        elif open_[i].tag in within or open_[i].tag not in INLINE:
            break


# A wrapper is a list: label, can it be missing, can it repeat, pages seen, characters, those in
# links, the text if it is always the same, and the wrappers inside. Slots for text are called #.
LABEL, OPTIONAL, REPEATED, PAGES, CHARS, LINKS, FIXED, INSIDE = range(8)


def _slot(part: tuple[int, str, bool]) -> list | None:
    text = part[1].strip()
    return ["#", False, False, 1, len(text), len(text) * part[2], text if len(text.split()) <= FIXED_WORDS else None, []] if text else None


def _node(label: str, parts: list[list]) -> list:
    return [label, False, False, 1, sum(p[CHARS] for p in parts), sum(p[LINKS] for p in parts), None, parts]


def _labels(parts: list[list]) -> str:
    return "(" + " ".join(p[LABEL] for p in parts) + ")"


def _fold(parts: Iterable[list]) -> list[list]:
    """``parts`` with each run of alike parts, or of alike pairs, as one repeated group."""
    out: list[list] = []
    for part in parts:
        out.append(part)
        if len(out) > 1 and out[-2][LABEL] == part[LABEL]:
            out[-2:] = [_merged(out[-2], part, True)]
        elif len(out) > 2 and out[-3][LABEL] == _labels(out[-2:]):
            out[-3:] = [_merged(out[-3], _node(_labels(out[-2:]), out[-2:]), True)]
        elif len(out) > 3 and _labels(out[-4:-2]) == _labels(out[-2:]):
            out[-4:] = [_merged(*(_node(_labels(pair), pair) for pair in (out[-4:-2], out[-2:])), True)]
    return out


def _merged(a: list, b: list, repeated: bool = False) -> list:
    """The wrapper of all that two wrappers with one label match."""
    pages = max(a[PAGES], b[PAGES]) if repeated else a[PAGES] + b[PAGES]
    fixed = a[FIXED] if a[FIXED] == b[FIXED] and not repeated else None
    inside = _aligned(a[INSIDE], b[INSIDE])
    return [a[LABEL], a[OPTIONAL] or b[OPTIONAL], repeated or a[REPEATED] or b[REPEATED], pages, a[CHARS] + b[CHARS], a[LINKS] + b[LINKS], fixed, inside]


def _aligned(a: list[list], b: list[list]) -> list[list]:
    """One sequence for two: parts with equal labels in equal order merge, the others become optional."""
    left, right = [p[LABEL] for p in a], [p[LABEL] for p in b]
    if left == right:
        return [_merged(x, y) for x, y in zip(a, b)]
    out = []
    for same, i, j, k, m in SequenceMatcher(None, left, right, False).get_opcodes():
        if same == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[*p[:OPTIONAL], True, *p[REPEATED:]] for p in a[i:j] + b[k:m]]
    return _fold(out)


def expression(wrapper: list) -> str:
    """A wrapper as the regular expression it stands for."""
    inside = "".join(map(expression, wrapper[INSIDE]))
    label, sign = wrapper[LABEL], {(True, False): "?", (False, True): "+", (True, True): "*"}.get((wrapper[OPTIONAL], wrapper[REPEATED]), "")
    text = label if label == "#" else inside if not label or label[0] == "(" else f"<{label}>{inside}</{label.split('.')[0].rstrip('@')}>"
    return f"({text}){sign}" if sign else text


def _paths(wrapper: list, above: str = "", repeated: bool = False) -> Iterator[tuple[str, list, bool]]:
    """(path, wrapper, can it repeat) of a wrapper and all inside; a repeated group adds nothing to a path."""
    path = above if wrapper[LABEL][:1] in ("(", "#", "") else f"{above}/{wrapper[LABEL]}"
    repeated = repeated or wrapper[REPEATED]
    yield path, wrapper, repeated
    for part in wrapper[INSIDE]:
        yield from _paths(part, path, repeated)


def rules(wrapper: list) -> tuple[str, list[list[str]]]:
    """Where the articles are (a path), and the texts of the template inside, as (path, text)."""
    tag = lambda path: re.split("[.@]", path.rpartition("/")[2])[0]
    every = list(_paths(wrapper))
    region = ""
    marked: dict[str, tuple[int, str]] = {}
    for path, w, _ in every:
        if path.endswith("@"):
            kind = tag(path) if tag(path) in ("article", "main") else "other"
            marked[kind] = max(marked.get(kind, (0, "")), (w[CHARS], path))
    for kind in ("article", "other", "main"):
        if not region and marked.get(kind, (0, ""))[0] >= 0.2 * wrapper[CHARS]:
            region = marked.get(kind, (0, ""))[1]
    while not region.endswith("@"):
        # Into the one element that holds most of the text outside links, down to paragraphs.
        sizes: dict[str, int] = {}
        for path, w, _ in every:
            if path.rpartition("/")[0] == region and path != region and w[LABEL][:1] not in ("(", "#", ""):
                sizes[path] = sizes.get(path, 0) + w[CHARS] - w[LINKS]
        best = max(sizes, key=sizes.get, default="")
        if not best or tag(best) in TEXTUAL or tag(best) in INLINE or sizes[best] < 0.7 * sum(sizes.values()):
            break
        region = best
    fixed = [
        [path, w[FIXED]] for path, w, repeated in every
        if w[FIXED] and w[PAGES] >= FIXED_PAGES and not repeated and not HEADINGS & {tag(f"/{part}") for part in path.split("/")}
    ]
    return region, fixed


def article(page: Element, region: str, fixed: set[tuple[str, str]]) -> str:
    """The text inside ``region`` without ``fixed`` texts, one line per block."""
    blocks: dict[int, list[str]] = {}
    for path, block, text in page.texts():
        if (path == region or path.startswith(region + "/")) and (path, text.strip()) not in fixed:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def host_wrappers(pages: DataFrame, staging: Staging) -> DataFrame:
    """(host, wrapper as JSON) of the pages (host, html) of each host."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for name, html in zip(batch["host"], batch["html"]):
                wrapper = read(html).wrapper()
                if wrapper:
                    found[name] = _merged(found[name], wrapper) if name in found else wrapper
            if len(found) > HOSTS_AT_ONCE:
                yield _rows(found)
                found = {}
        yield _rows(found)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return _rows({rows["host"].iloc[0]: reduce(_merged, map(json.loads, rows["wrapper"]))})

    kinds = "host string, wrapper string"
    found = staging.keep(pages.select("host", "html").mapInPandas(run, kinds))
    while (most := found.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        some = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // WRAPPERS_AT_ONCE))).alias("some")
        found = staging.keep(found.groupBy("host", some).applyInPandas(merge, kinds))
    return found


def _rows(wrappers: dict[str, list]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)


def extract(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    text is the article alone, one line per block (paragraph, heading, list item, table row), with
    character references decoded and white space inside a block as one space. It is empty for pages
    without any, such as a null or empty html. Pages whose url has no host share a wrapper. A page
    without text where its host keeps the articles is searched on its own. Repeated rows each
    get their text; other columns are ignored.
    """
    staging = Staging(pages.sparkSession)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "rules": [json.dumps(rules(json.loads(w))) for w in batch["wrapper"]]}, dtype=object)

    name = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", name.alias("host"))
    # Spark sends the hosts' rules to every task if their files are small, and joins by host otherwise.
    known = staging.keep(host_wrappers(pages, staging).mapInPandas(learn, "host string, rules string"))

    @F.pandas_udf("string")
    def text(html: pd.Series, found: pd.Series) -> pd.Series:
        out, parsed = [], {}
        for page, rule in zip(html, found):
            root = read(page)
            if rule not in parsed:
                region, fixed = json.loads(rule) if rule else ("", [])
                parsed[rule] = region, set(map(tuple, fixed))
            out.append(article(root, *parsed[rule]) or article(root, rules(root.wrapper() or _node("", []))[0], set()))
        return pd.Series(out, dtype=object)

    found = pages.join(known, "host", "left").select("page_id", "url", text("html", "rules").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
