"""Extract the main text of web pages by deducing each site's template.

A site's pages come from a template that wraps changing content. Element paths that
occur once on most pages of a host are the template's frame, and the text in them its
slots. Slots are judged by their role (menu, footer, advert and so on), by the frame
having an article, and by their text being the same on pages with different contents.
A page then yields the text of the remaining slots.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize, text_or_empty

_TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBERED = re.compile(r"[^\W_]*\d[^\W_]*")
_ARTICLE = re.compile(r"/(?:article|main)(?:\.[^/]*)?$")
#: Elements that structure a page; paths are made of these.
_SECTIONS = frozenset("""html head title body nav header footer aside main article section div form menu dialog ul ol table figure
button select svg noscript template iframe""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Different page contents that must share a text before it counts as the template's.
VARIETY = 3
#: Elements that never hold main text.
_ASIDE_TAGS = frozenset("head title nav footer aside form menu dialog button select svg noscript template iframe".split())
#: Words in class, id or role that mark a part as something other than main text.
_ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent gdpr
notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar side footer header masthead
toolbar comment comments respond replies disqus share sharing social related recommended newsletter subscribe signup login search
widget pagination pager skip""".split())
#: Of these, words for parts whose articles are not the page's own, such as comments and teasers.
_FOREIGN_WORDS = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion comment comments respond replies
disqus related recommended widget""".split())
#: Last words of compound names that tell nothing of the content: ``share-buttons`` is about sharing, ``share-price`` about a price.
_PLAIN_HEADS = frozenset("""area article articles bar block body bottom box btn button buttons card cards container content count counts form
grid header icon icons inner item items label left link links list message meta module news panel placeholder post posts reading right row
section slot stories story text title tools top unit wrap wrapper""".split())


@lru_cache(maxsize=100_000)
def _section(name: str, attributes: str) -> str:
    """An element's part of a path: its tag, and its roles without what differs by page, such as the number in ``post-123``."""
    if name in ("html", "body"):
        return name
    roles = {w for r in _ROLE.findall(attributes) for w in _NUMBERED.sub("#", "".join(r).lower().replace("/", "-")).split()}
    return f"{name}.{' '.join(sorted(roles))}" if roles else name


class Slots:
    """Text pieces of a page with the path of sections they lie in."""

    def __init__(self, page: str):
        self.pieces: list[tuple[str, str]] = []
        self.paths: list[str] = []
        stack: list[tuple[str, str]] = []
        path, at = "", 0
        for match in _TOKENS.finditer(page):
            if match.start() > at:
                self.pieces.append((path, page[at:match.start()]))
            at = match.end()
            closing, name = match.group(2), (match.group(3) or "").lower()
            if not name:
                continue
            if name not in _INLINE:
                self.pieces.append((path, " "))
            if name in _VOID:
                continue
            if closing:
                if name in _SECTIONS and any(name == open_name for open_name, _ in stack):
                    while stack:
                        open_name, path = stack.pop()
                        if open_name == name:
                            break
                continue
            if name in _SECTIONS and not match.group(4).endswith("/"):
                stack.append((name, path))
                path = f"{path}/{_section(name, match.group(4))}"
                self.paths.append(path)
        if at < len(page):
            self.pieces.append((path, page[at:]))


def _is_about_aside(role: str) -> bool:
    """Whether a compound name inside an article is, by its head word, about something other than main text."""
    words = re.split(r"[_-]+", role)
    while len(words) > 1 and (words[-1] in _PLAIN_HEADS or not words[-1].isalpha()):
        words.pop()
    return words[-1] in _ASIDE_WORDS and words[-1] != "header"


@lru_cache(maxsize=100_000)
def is_aside(path: str) -> bool:
    """Whether some section on the path is, by its tag or role, not main text.

    An article's own header belongs to it. A role such as ``with-sidebar`` tells of
    another part, not of this one.
    """
    inside_article = False
    for section in path.split("/")[1:]:
        name, _, roles = section.partition(".")
        if name in _ASIDE_TAGS or name == "header" and not inside_article:
            return True
        own = [role for role in roles.split() if not role.startswith(("with-", "has-", "no-"))]
        if name not in ("html", "body", "main", "article") and (
                any(map(_is_about_aside, own)) if inside_article else any(_ASIDE_WORDS & set(re.split(r"[_-]+", r)) for r in own)):
            return True
        inside_article |= name in ("article", "main")
    return False


@lru_cache(maxsize=100_000)
def _wrapped(path: str) -> str | None:
    """The path from its article or main element on, if what lies around that can wrap a whole page."""
    sections = path.split("/")[1:]
    names = [section.partition(".")[0] for section in sections]
    at = names.index("main") if "main" in names else names.index("article") if "article" in names else None
    if at is None:
        return None
    around = {word for section in sections[:at] if not section.startswith(("html", "body")) for role in section.partition(".")[2].split()
              if not role.startswith(("with-", "has-", "no-")) for word in re.split(r"[_-]+", role)}
    if names[at] == "article" and (_FOREIGN_WORDS & around or _ASIDE_TAGS - {"form"} & set(names[:at]) or "header" in names[:at]):
        return None
    return "/" + "/".join(sections[at:])


def _unwrapped(slots: Slots) -> list[tuple[str, str]]:
    """The pieces with paths that begin below a section around the whole page: one that holds its header, menu or footer."""
    around = {path.rpartition("/")[0] for path in slots.paths if re.search(r"/(header|nav|footer)(\.[^/]*)?$", path)}
    around = {path for path in around if is_aside(path) and not _ASIDE_TAGS - {"form"} & {s.partition(".")[0] for s in path.split("/")}}
    outer = min(around, key=len, default=None)
    return [] if outer is None else [(path[len(outer):], text) for path, text in slots.pieces if f"{path}/".startswith(f"{outer}/")]


def _clean(text: str) -> str:
    return " ".join((html.unescape(text) if "&" in text else text).split())


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and path in a batch: pages, the most occurrences on one, least and greatest text hash, and some page contents.

    Contents are hashes of all text that is not aside. ``VARIETY`` of them are enough to tell whether there are so many.
    """
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
            slots, counts, texts = Slots(page), defaultdict(int), defaultdict(list)
            for path in slots.paths:
                counts[path] += 1
                if _ARTICLE.search(path):
                    # Also by tags alone, since an article's classes may name its topic.
                    counts["=" + re.sub(r"\.[^/]*", "", path)] += 1
            for path, text in slots.pieces:
                texts[path].append(text)
            content = xxhash.xxh3_64_intdigest(_clean("".join(text for path, text in slots.pieces if not is_aside(path)))) >> 1
            for path, n in counts.items():
                text = xxhash.xxh3_64_intdigest(_clean("".join(texts[path]))) >> 1 if path in texts else 0
                known = found.setdefault((host, path), [0, 0, text, text, set()])
                known[:4] = known[0] + 1, max(known[1], n), min(known[2], text), max(known[3], text)
                if len(known[4]) < VARIETY:
                    known[4].add(content)
        rows = [(*key, *known[:4], list(known[4])) for key, known in found.items()]
        columns = list(zip(*rows)) or [()] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
            ["host", "path", "seen", "most", "least", "greatest", "contents"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: whether its frame has an ``article``, and the ``fixed`` paths, whose text never changes.

    ``pages`` has host and html. Text counts as fixed only if pages of at least ``VARIETY`` different contents have it:
    copies of one page share its story too.
    """
    on_pages = pages.groupBy("host").agg(F.count("*").alias("pages"))
    paths = (pages.mapInArrow(_occurrences, "host string, path string, seen long, most long, least long, greatest long, contents array<long>")
             .groupBy("host", "path").agg(
        F.sum("seen").alias("seen"), F.max("most").alias("most"), (F.min("least") == F.max("greatest")).alias("same_text"),
        F.size(F.array_distinct(F.flatten(F.collect_list("contents")))).alias("contents")))
    frame = paths.join(on_pages, "host").where("most = 1 and 2 * seen > pages")
    return frame.groupBy("host").agg(
        F.max(F.col("path").rlike("/(article|main)(\\.[^/]*)?$")).alias("article"),
        F.collect_list(F.when(F.col("same_text") & (F.col("contents") >= VARIETY), F.col("path"))).alias("fixed"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, article, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "article", "fixed"))):
            slots = Slots(page)
            constant = set(fixed or ())
            main = [(path, text) for path, text in slots.pieces if not is_aside(path)]
            inside = [text for path, text in main if re.search(r"/(article|main)\b", path)]
            if any(text.strip() for text in inside):
                texts.append(_clean("".join(inside if article is not False else [t for path, t in main if path not in constant])))
                continue
            text = _clean("".join(text for path, text in main if path not in constant))
            # No article in plain sight: it may lie in a form or a layout element around the page.
            parts = [(below, piece) for path, piece in slots.pieces if (below := _wrapped(path)) and not is_aside(below)]
            wrapped = _clean("".join(piece for _, piece in parts))
            if len(wrapped) > len(text) or wrapped and any(below.startswith("/main") for below, _ in parts):
                text = wrapped
            elif not text:
                text = _clean("".join(piece for below, piece in _unwrapped(slots) if not is_aside(below)))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, ``text`` (empty if there is none) and its length ``n_chars``.

    A null html gives an empty text. Pages without a host in their url share a
    template. Repeated rows give a row each.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit("")).alias("host"),
                        text_or_empty("html").alias("html"))
    templates = materialize(deduce_templates(rows.select("host", "html")), "templates")
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "article", "fixed")
            .mapInArrow(_extract, pages.select("page_id", "url").withColumn("text", F.lit("")).schema)
            .withColumn("n_chars", F.length("text").cast("long")))
