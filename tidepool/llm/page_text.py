"""Main text of web pages.

A page is cut into text blocks at its block-level tags.  The words of all pages of a
host go into one suffix array, and neighbours in its order show the longest passages
that pages share.  Whole blocks in passages that pages with different texts of their
own share are boilerplate; what is left is the main text.  Markup then checks this:
where a page marks its article, that is the main text, without the menus, notices,
forms, adverts and reader comments inside it, and blocks marked as such never are.
Phrases inside a block stay, and so do copies of an article: pages that share all their
text keep it, and of a long passage on several pages at least the first page's copy stays.

Only whole blocks are removed, so suffixes start at blocks, and inside long ones every
``LONG`` words.  Each holds up to ``LONG`` words; longer passages go on in the suffixes
of their later blocks.  The array is sorted in slices, over all tasks, so a host can
have any size; the few rows at the edges of each slice are shown to the other slices.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.url_rules import host_of
from tidepool.session import work_path
from tidepool.sources.tables import in_buckets, read_table

#: Words that a repeated run has at least.
RUN = 6
#: Words from which a repeated run may be an article.
LONG = 50
#: Suffixes in a slice of the sorted array.
SLICE = 50_000
#: Starts that a task gathers before it passes them on.
PLACES = 1_000_000
#: Elements whose text is never read; without an end tag, only ``CODE`` reaches to the end of the page.
CODE, SILENT, FOREIGN = "script|style", "noscript|template|textarea|select|iframe|object|title", "svg|math"
#: Elements around the main text.
CHROME = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Elements that may hold blocks, so that their end tags matter.
HOLDERS = CHROME | {"article", "main", "header", "div", "section", "ul", "ol", "dl", "table", "figure", "body"}
BLOCKS = HOLDERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "pre", "blockquote",
                    "address", "figcaption", "hr", "center", "fieldset", "summary", "details", "html", "hgroup", "search", "option"}
#: Class names, ids and roles made of these words only mark chrome.  Those of ``GUESTS`` can hold articles that are not the page's own.
GUESTS = set("ad ads advert advertisement advertising comment comments disqus promo promoted related reply replies respond sponsor sponsored".split())
HINTS = GUESTS | set("banner breadcrumb breadcrumbs consent cookie cookies footer menu modal nav navbar navigation newsletter notice notices "
                     "pagination popup share sharing sidebar social subscribe toolbar widget".split())
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<({CODE})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<({SILENT})(?=[\s/>])[^>]*>.*?</\2\s*>"""
                  rf"""|<({FOREIGN})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?</\3\s*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?/][^>]*>""", re.S | re.I)
_HINT = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _kind(name: str, attributes: str) -> str:
    """What an element is: article, header, chrome, hinted or guests (chrome unless it holds the article), or nothing of these."""
    if name in ("article", "main"):
        return "article"
    if name == "header" or name in CHROME and name != "form":
        return "header" if name == "header" else "chrome"
    names = " ".join("".join(m) for m in _HINT.findall(attributes)).lower().split() if attributes and name != "body" else ()
    marks = [words for n in names if (words := set(re.findall("[a-z]+", n))) and words <= HINTS]
    return "guests" if any(words & GUESTS for words in marks) else "hinted" if marks or name == "form" else ""


def _roles(elements: list[tuple[int, str]], holders: set[int]) -> list[str]:
    """main, chrome or nothing for each (parent, kind); ``holders`` are not chrome, as they hold the article."""
    roles = [""]
    for i, (parent, kind) in enumerate(elements[1:], 1):
        up = roles[parent]
        if up == "chrome" or kind == "chrome" or kind == "header" and up != "main" or kind in ("hinted", "guests") and i not in holders:
            roles.append("chrome")
        else:
            roles.append("main" if kind == "article" else up)
    return roles


def _marked_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """The text blocks in page order, and the role of each: main, chrome or nothing."""
    page, at, parts = page or "", 0, []
    blocks: list[tuple[str, int]] = []
    elements, held = [(0, "")], [("", 0)]
    holders: set[int] = set()
    guests: set[int] = set()

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            blocks.append((text, held[-1][1]))

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        if name not in HOLDERS:
            continue
        if tag["end"]:
            if name in (n for n, _ in held):
                while held.pop()[0] != name:
                    pass
        elif not tag["attributes"].endswith("/"):
            kind = _kind(name, tag["attributes"])
            if kind == "article":
                into = holders
                for _, i in reversed(held):
                    if elements[i][1] in ("chrome", "header"):
                        break
                    into = guests if elements[i][1] == "guests" else into
                    into.add(i)
            elements.append((held[-1][1], kind))
            held.append((name, len(elements) - 1))
    parts.append(page[at:])
    close()
    roles = _roles(elements, holders)
    if guests and not any(roles[i] == "main" for _, i in blocks):
        roles = _roles(elements, holders | guests)
    return [t for t, _ in blocks], [roles[i] for _, i in blocks]


def blocks_of(page: str | None) -> tuple[list[str], list[str]]:
    """(blocks of the marked article, blocks outside any article or chrome), each in page order."""
    blocks, roles = _marked_blocks(page)
    return [b for b, r in zip(blocks, roles) if r == "main"], [b for b, r in zip(blocks, roles) if not r]


def _covered(sizes: list[int], runs: Iterable[tuple[int, int]]) -> list[bool]:
    """Whether runs, each (first word, words), cover each block in full."""
    words, at, out = {i for start, n in runs for i in range(start, start + n)}, 0, []
    for n in sizes:
        out.append(all(i in words for i in range(at, at + n)))
        at += n
    return out


def _boilerplate(sizes: list[int], repeated: Iterable[tuple[int, int]], common: Iterable[tuple[int, int]]) -> list[bool]:
    """Whether each block goes: ``repeated`` runs cover it and, if it stands among ``LONG`` such words or more, ``common`` ones too."""
    gone, often, i = _covered(sizes, repeated), _covered(sizes, common), 0
    for same, run in groupby(list(gone)):
        n = len(list(run))
        if same and sum(sizes[i:i + n]) >= LONG:
            gone[i:i + n] = often[i:i + n]
        i += n
    return gone


def _sizes(blocks: Iterable[str]) -> list[int]:
    return [b.count(" ") + 1 for b in blocks]


def _starts(blocks: Iterable[str], roles: Iterable[str]) -> list[tuple[int, int, int, bool]]:
    """Where suffixes start: (first word, words up to the next start, end of the suffix, whether in the marked article).

    Suffixes end where the marked article begins or ends.
    """
    out, at = [], 0
    for marked, run in groupby(zip(_sizes(blocks), roles), lambda b: b[1] == "main"):
        sizes = [n for n, _ in run]
        end = at + sum(sizes)
        for n in sizes:
            out += [(i, min(LONG, at + n - i), end, marked) for i in range(at, at + n, LONG)]
            at += n
    return out


def _words(host: str, blocks: Iterable[str]) -> tuple[str, list[str]]:
    """Host and words without the character that separates them in the array's keys, where it sorts before all others."""
    return host.replace("\0", ""), " ".join(blocks).replace("\0", "\ufffd").split(" ")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, read back from files, so that they are worked out once."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _suffixes(stored: DataFrame, path: str) -> DataFrame:
    """(page, id, at, marked, key) of the suffixes whose first ``RUN`` words another page of the host has at a start, too.

    A key is the host and the suffix's words.  It ends in the first longer block that no other page begins alike.
    """
    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def grouped() -> pd.DataFrame:
            rows = pd.DataFrame(places, columns=["start", "page", "at"]).drop_duplicates().sort_values("start")
            starts, first = np.unique(rows["start"].to_numpy(), return_index=True)
            pages, at = (np.split(rows[c].to_numpy(), first[1:]) for c in ("page", "at"))
            return pd.DataFrame({"start": starts, "pages": pages, "at": at})

        places: list[tuple[int, int, int]] = []
        for batch in batches:
            for page, host, blocks, roles in zip(batch["page"], batch["host"], batch["blocks"], batch["roles"]):
                host, words = _words(host, blocks)
                places += [(xxhash.xxh64_intdigest("\0".join((host, *words[at:at + RUN])).encode("utf-8", "surrogatepass")) >> 24, page, at)
                           for at, _, end, _ in _starts(blocks, roles) if end - at >= RUN]
            if len(places) >= PLACES:
                yield grouped()
                places.clear()
        if places:
            yield grouped()

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page, first, host, blocks, roles, known in zip(*(batch[c] for c in ("page", "id", "host", "blocks", "roles", "known"))):
                if known is None:
                    continue
                host, words = _words(host, blocks)
                known, stop = set(known), len(words)
                for at, n, end, marked in reversed(_starts(blocks, roles)):
                    if at in known:
                        rows.append((page, first, at, marked, "\0".join((host, *words[at:min(at + LONG, end, stop)]))))
                    elif n >= RUN:
                        stop = at + RUN - 1
            yield pd.DataFrame(rows, columns=["page", "id", "at", "marked", "key"])

    # A task tells of each start once, with all its pages, so a menu of a large host is few rows.  Starts are short
    # hashes: two that clash only let a suffix into the array that shares nothing there.
    starts = stored.select("page", "host", "blocks", "roles").mapInPandas(begin, "start long, pages array<long>, at array<int>")
    same = Window.partitionBy("start")
    shared = (starts.withColumn("a", F.min(F.array_min("pages")).over(same)).withColumn("b", F.max(F.array_max("pages")).over(same))
              .where("a < b").select(F.explode(F.arrays_zip("pages", "at")).alias("place")))
    known = shared.groupBy(F.col("place.pages").alias("page")).agg(F.collect_set("place.at").alias("known"))
    firsts = stored.groupBy("page").agg(F.min("id").alias("first"))
    # Of equal pages only the first is read.  As a filter, this would become a second join key, for which Spark moves all texts.
    chosen = F.when(F.col("id").eqNullSafe(F.col("first")), F.col("known")).alias("known")
    extended = (stored.join(_written(known, f"{path}/known"), "page").join(firsts, "page").select("page", "id", "host", "blocks", "roles", chosen)
                .mapInPandas(extend, "page long, id long, at int, marked boolean, key string"))
    return _written(extended, f"{path}/suffixes")


def _shared_words(a: str, b: str) -> int:
    """How many words two keys have in common from their start; none if their hosts differ."""
    if a == b:
        return a.count("\0")
    n = -1
    for x, y in zip(a.split("\0"), b.split("\0")):
        if x != y:
            break
        n += 1
    return max(n, 0)


def _met(recent: dict[int, str], owner: int, key: str) -> None:
    """Notes the last key of an owner; three owners are enough to find two others for any row."""
    recent.pop(owner, None)
    recent[owner] = key
    if len(recent) > 3:
        del recent[next(iter(recent))]


def longest_shared(suffixes: DataFrame, slices: int, path: str) -> DataFrame:
    """Sorts suffixes (page, id, at, key, owner) into an array and finds the longest passages they begin with.

    ``length`` is how many words another owner's suffix begins with, too, and ``common``
    how many those of two other owners do; ``passage`` stands for the words up to there.
    In sorted order these are the nearest suffixes of other owners.  The result is kept in ``path``.
    """
    array = suffixes.select("page", "id", "at", "key", "owner").repartitionByRange(slices, "key", "owner").sortWithinPartitions("key", "owner").persist()

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[int, str] = {}
        last: dict[int, str] = {}
        for batch in batches:
            for owner, key in zip(batch["owner"], batch["key"]):
                if len(first) < 3:
                    first.setdefault(owner, key)
                _met(last, owner, key)
        rows = [(True, i, *row) for i, row in enumerate(last.items())] + [(False, i, *row) for i, row in enumerate(reversed(first.items()))]
        yield pd.DataFrame([(TaskContext.get().partitionId(), *row) for row in rows], columns=["slice", "last", "place", "owner", "key"])

    ends = array.select("owner", "key").mapInPandas(edges, "slice int, last boolean, place int, owner long, key string").collect()
    around: dict[tuple[int, bool], dict[int, str]] = {}
    for last in (True, False):
        recent: dict[int, str] = {}
        of_slice = groupby(sorted((r for r in ends if r["last"] == last), key=lambda r: (r.slice if last else -r.slice, r.place)), lambda r: r.slice)
        for part, rows in of_slice:
            around[part, last] = dict(recent)
            for r in rows:
                _met(recent, r.owner, r.key)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        rows = pd.concat(batches, ignore_index=True)
        owners, keys, part = rows["owner"].tolist(), rows["key"].tolist(), TaskContext.get().partitionId()
        found: list[dict[int, int]] = [{} for _ in keys]
        for before, order in ((True, range(len(keys))), (False, reversed(range(len(keys))))):
            recent = dict(around[part, before])
            for i in order:
                for other in [o for o in reversed(recent) if o != owners[i]][:2]:
                    found[i][other] = max(found[i].get(other, 0), _shared_words(keys[i], recent[other]))
                _met(recent, owners[i], keys[i])
        best = [(*sorted(f.values(), reverse=True), 0, 0)[:2] for f in found]
        yield rows[["page", "id", "at"]].assign(length=[b[0] for b in best], common=[b[1] for b in best],
                                                passage=["\0".join(k.split("\0")[:b[1] + 1]) for k, b in zip(keys, best)])

    found = array.mapInPandas(compare, "page long, id long, at int, length int, common int, passage string")
    found = _written(found.withColumn("passage", F.xxhash64("passage")), path)
    array.unpersist()
    return found


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, shared_words) of each row: its main text, one line per block; empty if it has none.

    ``shared_words`` counts the words of the text in blocks that other pages of the host
    repeat, as copies of an article do.  Character references are decoded and white space
    inside a block is one space.  A null page is empty.  Equal pages of a host count as
    one page when repeated passages are sought.  Other columns are ignored.
    """
    spark, path = pages.sparkSession, work_path(pages.sparkSession, "page-text")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [_marked_blocks(p) for p in batch["html"]]
            yield batch.drop(columns="html").assign(blocks=[b for b, _ in both], roles=[r for _, r in both])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    stored = in_buckets(rows.mapInPandas(read, "id long, url string, host string, blocks array<string>, roles array<string>")
                        .withColumn("page", F.xxhash64("host", "blocks", "roles")), "page", f"{path}/blocks")
    suffixes = _suffixes(stored, path)
    slices = suffixes.count() // SLICE + 1

    repeated = in_buckets(longest_shared(suffixes.withColumn("owner", F.col("page")), slices, f"{path}/shared")
                          .groupBy("page").agg(F.collect_set(F.array("at", "length")).alias("repeated")), "page", f"{path}/repeated")

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page": batch["page"], "rest": [[b for b, c in zip(blocks, _covered(sizes, runs)) if not c]
                                                                for blocks, sizes, runs in zip(batch["hashes"], batch["sizes"], batch["repeated"])]})

    # Hosts where every page marks its article need no verdict on boilerplate.
    unmarked = _written(stored.where(~F.array_contains("roles", "main") & F.array_contains("roles", "")).select("host").distinct(), f"{path}/unmarked")
    outlines = stored.select("host", "page", F.transform("blocks", lambda b: F.xxhash64(b)).alias("hashes"),
                             F.transform("blocks", lambda b: F.size(F.split(b, " "))).alias("sizes")).join(unmarked, "host", "left_semi")
    # What a page has besides its repeated blocks tells pages of one design from copies of one article.
    rests = _written(outlines.join(repeated, "page").mapInPandas(rest, "page long, rest array<long>")
                     .select("page", F.xxhash64("rest").alias("owner")).distinct(), f"{path}/rests")
    # What stands in a marked article is no sign of boilerplate elsewhere.
    design = longest_shared(suffixes.where("not marked").join(rests, "page"), slices, f"{path}/design").where(F.col("length") >= RUN)
    first = design.where(F.col("common") >= RUN).groupBy("passage").agg(F.min("id").alias("first"))
    later = (F.col("common") >= RUN) & ~F.col("id").eqNullSafe(F.col("first"))
    boilerplate = (design.join(first, "passage", "left").groupBy("page")
                   .agg(F.collect_set(F.array("at", "length")).alias("design"), F.collect_set(F.when(later, F.array("at", "common"))).alias("common")))

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = [], []
            for blocks, roles, runs, of_design, common in zip(*(batch[c] for c in ("blocks", "roles", "repeated", "design", "common"))):
                sizes = _sizes(blocks)
                shared = _covered(sizes, () if runs is None else runs)
                gone = [False] * len(sizes) if of_design is None else _boilerplate(sizes, of_design, common)
                main, other = ([i for i, r in enumerate(roles) if r == role] for role in ("main", ""))
                kept = main or [i for i in other if not gone[i]] or other
                texts.append("\n".join(blocks[i] for i in kept))
                counts.append(sum(sizes[i] for i in kept if shared[i]))
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "shared_words": counts})

    told = _written(boilerplate, f"{path}/told")
    return (stored.join(repeated, "page", "left").join(told, "page", "left").mapInPandas(own, "id long, url string, text string, shared_words long")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "shared_words"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``, its length in characters and its words that other pages of the host repeat."""
    return main_text(read_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "shared_words")
