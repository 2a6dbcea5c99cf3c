"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates. A wrapper lists the places of a page
(paths of tags with their classes) and says which ones are fixed: there, nearly
every text recurs on other pages. All other places are slots, whether they stand
on each page, on some, or several times on one. Recurring texts of fixed places
belong to the template, apart from headings between slots, which are the article's
own ("Ingredients"); the article is in the slots, and tags and class words only
choose among those. Wrappers are counted over all pages, for each host and
for each page layout of a host.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm import words
from tripkit.llm.graphs import stored

# Different pages that a recurring text stands on, and the percentage of such texts in a fixed place.
PROOF, FIXED = 3, 90
# The layout that stands for all pages of a host.
ANY = 0
# Wrappers up to this many characters in all are sent to every task.
SMALL = 8_000_000

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*)("
                   # Quoted values may hold ">"; a quote that is never closed ends with its tag.
                   r"(?:[^>\"']|\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>]))*+(?=>)|[^>]*+)>|<[!?/][^>]*>|[^<]+|<", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Tags that run inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside form button head menu dialog".split())
# Words in a class, id or role that mark parts around an article.
# After "has-" or "no-" they tell what stands beside a part.
MARKS = re.compile(r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|notice|alert|gdpr|"
                   r"sidebar|side|menu|nav(?:bar|igation)?|breadcrumbs?|footer|header|masthead|comments?|replies|disqus|share|sharing|social|"
                   r"related|recommended|newsletter|subscribe|signup|login|popup|modal|overlay|widget|toolbar|pagination|search|"
                   r"complementary|contentinfo)(?:$|[\s_-])", re.I)
# Parts of the article itself, whatever their names end with.
OWN = re.compile(r"\b(?:entry|post|article|story|content|recipe)[_-](?:header|head|title|side|notice)\b", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption".split())
SPACES = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")


@dataclass
class Text:
    """One block of text and where it stands.

    ``article`` is set inside an article, ``outside`` in a part whose tag and
    ``marked`` in one whose class words say that it is not the article.
    """

    place: tuple[str, ...]
    text: str
    article: bool
    outside: bool
    marked: bool


def read(source: str) -> list[Text]:
    """Blocks of text of a page.

    Unclosed tags are closed by the next one that cannot be inside them.
    """
    blocks: list[Text] = []
    # Open containers: tag, label, inside an article, outside by tag, by class words.
    stack: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]
    line: list[str] = []

    def end_block() -> None:
        if line:
            text = SPACES.sub(" ", html.unescape("".join(line))).strip()
            line.clear()
            if text:
                blocks.append(Text(tuple(s[1] for s in stack[1:]), text, *stack[-1][2:]))

    for token in TOKEN.finditer(source):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                line.append(token[0])
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "wbr", "img", "input"):
                line.append(" ")
            marks = NAMED.findall(token[4]) if not token[2] and token[4] else ()
            if not any(MARKS.search(OWN.sub("", m.strip("\"'"))) for m in marks) or name in VOID:
                if not (token[2] and stack[-1][0] == name):
                    continue
        end_block()
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
            continue
        if stack[-1][0] == "p" or name in ("li", "tr", "td", "th", "dd", "dt", "option") and stack[-1][0] == name:
            stack.pop()
        marks = " ".join(m.strip("\"'") for m in NAMED.findall(token[4])) if token[4] else ""
        if name not in VOID:
            # Numbers in names tell pages apart, not places.
            label = f"{name} {DIGITS.sub('0', marks)}" if marks else name
            _, _, article, outside, marked = stack[-1]
            article = article or name in ("article", "main")
            others = OWN.sub("", marks)
            stack.append((name, label, article,
                          outside or name in OUTSIDE or name == "header" and not article and others == marks,
                          marked or name not in ("html", "body") and bool(others and MARKS.search(others))))
    end_block()
    return blocks


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def layout(blocks: list[Text]) -> int:
    """Identity of the parts that a page first splits into."""
    places = list(dict.fromkeys(b.place for b in blocks))
    depth = 0
    while len({p[:depth + 1] for p in places}) == 1 and len(places[0]) > depth:
        depth += 1
    return _hash(*("/".join(p) for p in dict.fromkeys(p[:depth + 1] for p in places)))


def article(source: str, template: frozenset[tuple[int, int]]) -> str:
    """Blocks of the main text joined by blank lines."""
    blocks = [b for b in read(source) if not b.outside]
    fixed = set()
    if template:
        of = layout(blocks)
        keys = [_hash(*b.place, b.text) for b in blocks]
        fixed = {i for i, k in enumerate(keys) if (ANY, k) in template or (of, k) in template}
    # A page that holds nothing but template text is its own article.
    chosen = _chosen(blocks, [i for i in range(len(blocks)) if i not in fixed]) or _chosen(blocks, list(range(len(blocks))))
    if chosen:
        # Headings of the article recur on other pages too, but stand between texts that don't.
        kept = set(chosen)
        headings = [i for i in fixed if chosen[0] < i < chosen[-1] and HEADINGS.intersection(
            part.split(" ", 1)[0] for part in blocks[i].place[-1:])]
        chosen = sorted(kept.union(i for i in headings if not blocks[i].marked
                                   and blocks[i].article == blocks[chosen[0]].article))
    return "\n\n".join(blocks[i].text for i in chosen)


def _chosen(blocks: list[Text], among: list[int]) -> list[int]:
    """Blocks inside an article if there is one; class words never empty it."""
    plain = [i for i in among if not blocks[i].marked] or [i for i in among if blocks[i].article]
    return [i for i in plain if blocks[i].article] or plain


def _texts(batch: pa.RecordBatch):
    """Each page's different texts by place, as hashes."""
    rows = []
    for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
        blocks = [b for b in read(source.as_py() or "") if not b.outside]
        if blocks:
            # Copies of one page would make its article look like template text.
            page, of = _hash(*(b.text for b in blocks)), layout(blocks)
            rows += [(host, of, place, text, page) for place, text in
                     dict.fromkeys((_hash(*b.place), _hash(*b.place, b.text)) for b in blocks)]
    names = ("host", "layout", "place", "text", "page")
    columns = list(zip(*rows)) or [()] * len(names)
    yield pa.record_batch([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], names=list(names))


def templates(pages: DataFrame) -> DataFrame:
    """Template texts of each host, as pairs of layout and text.

    ``pages`` has ``host`` and ``html``; all of them are counted.
    """
    texts = pages.select("host", "html").mapInArrow(
        words.per_batch(_texts), "host string, layout long, place long, text long, page long")
    group = ["host", "layout", "place"]
    counts = stored(texts.withColumn("layout", F.explode(F.array(F.lit(ANY).cast("long"), "layout"))).distinct()
                    .groupBy(*group, "text").agg(F.count("*").alias("n")), "texts")
    recurring = F.col("n") >= PROOF
    fixed = (counts.groupBy(*group).agg(F.sum("n").alias("all"), F.sum(F.when(recurring, F.col("n"))).alias("again"))
             .where(100 * F.col("again") >= FIXED * F.col("all")).select(*group))
    return (counts.where(recurring).join(fixed, group, "left_semi").groupBy("host")
            .agg(F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "layout", "text"))), " ").alias("template")))


def _extract(batch: pa.RecordBatch):
    known: dict[str | None, frozenset[tuple[int, int]]] = {None: frozenset()}
    for at in range(0, batch.num_rows, 500):
        part = batch.slice(at, 500)
        texts = []
        for source, template in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
            if template not in known:
                known[template] = frozenset(tuple(map(int, pair.split(":"))) for pair in template.split())
            texts.append(article(source or "", known[template]))
        yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                               pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``url``,
    ``text`` (blocks in page order, joined by a blank line; empty if there are
    none) and ``n_chars``. Menus, headers, footers, sidebars, notices, adverts,
    forms, comments and texts of the host's template are left out. NULL html is
    an empty page, pages with a NULL url share one host, repeated pages are
    extracted each, and other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", host.alias("host"), "html")
    wrappers = stored(templates(source), "wrappers")
    size = wrappers.agg(F.sum(F.length("host") + F.length("template"))).first()[0] or 0
    joined = source.join(F.broadcast(wrappers) if size <= SMALL else wrappers, "host", "left")
    return joined.select(F.col("page_id").cast("long"), "url", "html", "template").mapInArrow(
        words.per_batch(_extract), "page_id long, url string, text string, n_chars long")
