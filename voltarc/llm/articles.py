"""Main text of web pages: what the markup declares as something else goes, then what the pages of a host repeat.

A page is cut into blocks of text. Menus, footers, forms, adverts, comments and the
like are left out where tags, classes or ids name them. The words that remain
of all pages of a host are laid end to end in a suffix array, whose neighbours
show the runs that many different pages share: template text that no tag gives
away. Blocks made of such runs are removed, unique ones stay.

The pages of a large host are dealt over several arrays, equal pages into the
same one, and the counts of their runs are added up.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..tables import table_path
from .text import NOT_BLANK, covered, span_hashes, text_blocks, window_hashes, window_starts, word_spans
from .urls import split_url

#: Words in the shortest run that counts as repeated; a power of two.
RUN_WORDS = 8
#: Pages of a host go to one suffix array for each of so many characters.
SHELF_CHARS = 1 << 20

#: Elements whose content is not read as text.
_RAW = "script|style|title|textarea|noscript|template|iframe|xmp|svg|object|video|audio|canvas"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^<>]*(?:/>|>.*?(?:</(?P=raw)\b[^<>]*>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-z][^<>]*(?:>|\Z)""", re.I | re.S)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: These part words but not blocks.
_SPACED = {"br", "img", "td", "th"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open paragraph.
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that end when another of the same name opens beside them.
_REPEATED = {"li", "dt", "dd", "option", "tr", "td", "th"}
_BESIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Parts of classes, ids and roles that name something beside the article.
_BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer form "
    "login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended related search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
_NO_PART = {"has", "with", "no", "without", "is"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|\Z)|display\s*:\s*none""", re.I)


def _is_beside(name: str, attributes: str) -> bool:
    """Whether a tag says that its element isn't part of the article."""
    if name in _BESIDE:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for match in _NAMES.finditer(attributes):
        for label in next(filter(None, match.groups()), "").lower().split():
            parts = re.split("[^a-z]+", label)
            if parts[0] not in _NO_PART and not _BESIDE_WORDS.isdisjoint(parts):
                return True
    return bool(_HIDDEN.search(attributes))


def text_of_page(page: str) -> tuple[list[str], bool]:
    """Blocks of a page outside elements that are declared as no part of the article, and whether the page declares its article.

    A page that does gives only the blocks inside; ``main`` counts where no ``article`` has text.
    """
    blocks: dict[str, list[str]] = {"article": [], "main": [], "": []}
    parts: list[str] = []
    open_: list[tuple[str, bool, str]] = []  # name, whether it lies beside the article, and the root that it lies in
    names: Counter[str] = Counter()
    beside, root, at = False, "", 0

    def close(name: str) -> None:
        nonlocal beside, root
        while names[name]:
            last = open_.pop()[0]
            names[last] -= 1
            if last == name:
                break
        beside, root = open_[-1][1:] if open_ else (False, "")

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks[root].append(text)

    for tag in _TAG.finditer(page):
        if not beside and tag.start() > at:
            parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _SPACED:
            parts.append(" ")
        elif name not in _INLINE:
            end_block()
        if tag["end"]:
            close(name)
            continue
        if name in _VOID:
            continue
        if name in _ENDS_PARAGRAPH and names["p"]:
            close("p")
        elif name in _REPEATED and open_ and open_[-1][0] == name:
            close(name)
        declared = _is_beside(name, tag["attributes"] or "")
        if name in ("main", "article") and not declared:
            # Menus and footers hold no article, so one that is still open was never closed.
            if not any(n == "aside" or (b and n not in _BESIDE) for n, b, _ in open_[:50]):
                beside = False
            root = "article" if "article" in (name, root) else "main"
        # A header of the article holds its title; one of the page does not.
        beside = beside or declared or (name == "header" and not root)
        open_.append((name, beside, root))
        names[name] += 1
    if not beside:
        parts.append(page[at:])
    end_block()
    found = blocks["article"] or blocks["main"]
    return (found, True) if found else (blocks[""], False)


def _read(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[tuple[pa.RecordBatch, list[list[str]], np.ndarray, np.ndarray, np.ndarray]]:
    """Pages in bounded parts: rows, blocks, whether the article is declared, 16-bit hashes of their words, and words before each page."""
    for rows, _, _ in text_blocks(batches, "html"):
        read = [text_of_page(x or "") for x in rows.column("html").to_pylist()]
        texts = pa.RecordBatch.from_arrays([pa.array(["\n".join(blocks) for blocks, _ in read], pa.string())], ["text"])
        start = 0
        for part, data, offsets in text_blocks([texts]):
            begin, end, first = word_spans(data, offsets, NOT_BLANK)
            some = read[start : start + part.num_rows]
            yield (rows.slice(start, part.num_rows).select(keep), [b for b, _ in some], np.array([d for _, d in some], bool),
                   span_hashes(data, begin, end).astype(np.uint16), first)
            start += part.num_rows


def repeated_runs(pages: pa.Table, arrays: int) -> pa.Table:
    """Runs of ``RUN_WORDS`` words and the number of different pages that hold them, by a suffix array over all pages.

    ``pages`` has ``words`` (16-bit hashes). Of a host in several ``arrays``, runs on one page count too, unless few pages of this one hold them.
    """
    words = [np.frombuffer(x, np.uint16) for x in dict.fromkeys(pages.column("words").to_pylist())]
    first = np.r_[0, np.cumsum([len(x) for x in words])]
    stream = np.concatenate(words)
    # Sorting by pairs of ranks doubles the words by which suffixes are ordered, up to those of the shortest run that counts.
    rank, span = stream.astype(np.int64), 1
    while span < RUN_WORDS and len(rank) > span:
        rank = np.unique((rank[:-span] << 32) | rank[span:], return_inverse=True)[1]
        span *= 2
    starts, owner = window_starts(first, RUN_WORDS)
    order = np.lexsort((owner, rank[starts])) if len(starts) else starts
    rank, owner = rank[starts][order], owner[order]
    new = np.r_[True, rank[1:] != rank[:-1]][: len(rank)]
    groups = np.flatnonzero(new)
    pages_of = np.add.reduceat(new | np.r_[True, owner[1:] != owner[:-1]][: len(rank)], groups, dtype=np.int64) if len(groups) else groups
    least = max(1 if arrays > 1 else 2, len(words) // 8)
    some = np.flatnonzero(pages_of >= least)
    runs = window_hashes(stream.astype(np.uint64), RUN_WORDS)[starts[order[groups[some]]]]
    return pa.table({"pages": pa.array([len(words)], pa.int64()), "runs": pa.array([runs.view(np.int64)], pa.list_(pa.int64())), "counts": pa.array([pages_of[some]], pa.list_(pa.int64()))})


def _template_runs(pages: DataFrame, weak: tuple[int, float], strong: tuple[int, float]) -> DataFrame:
    """Per host the runs that are template text on pages without a declared article (``runs``), and inside one (``strong_runs``)."""
    spark = pages.sparkSession
    sizes = f"{new_run_folder(spark, 'hosts')}/sizes"
    arrays = F.ceil(F.sum(F.length("html")) / SHELF_CHARS).cast("long").alias("arrays")
    pages.groupBy("host").agg(arrays, F.count("*").alias("n")).where(f"n >= {weak[0]}").select("host", "arrays").write.parquet(sizes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, words, first in _read(batches, ["host"]):
            cells = pa.array([words[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("host"), cells], ["host", "words"])

    streams = pages.join(spark.read.parquet(sizes).select("host"), "host", "left_semi").select("host", "html").mapInArrow(read, "host string, words binary").where("length(words) > 0")
    # Read back, the sizes have a known size themselves: Spark broadcasts them if they are few.
    dealt = streams.join(spark.read.parquet(sizes), "host").withColumn("array", F.pmod(F.xxhash64("words"), "arrays"))

    def count(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        host, arrays, _ = key
        found = repeated_runs(group, arrays.as_py())
        return found.add_column(0, "host", pa.array([host.as_py()], pa.string()))

    counted = dealt.groupBy("host", "arrays", "array").applyInArrow(count, "host string, pages long, runs array<long>, counts array<long>").checkpoint()
    run = counted.select("host", F.explode(F.arrays_zip("runs", "counts")).alias("x")).groupBy("host", F.col("x.runs").alias("run")).agg(F.sum("x.counts").alias("n"))
    totals = counted.groupBy("host").agg(F.sum("pages").alias("pages"))
    enough = lambda rule: (F.col("n") >= rule[0]) & (F.col("n") > rule[1] * F.col("pages"))
    return run.join(totals, "host").where(enough(weak)).groupBy("host").agg(
        F.collect_list("run").alias("runs"), F.collect_list(F.when(enough(strong), F.col("run"))).alias("strong_runs"))


def extract_articles(pages: DataFrame, weak: tuple[int, float] = (3, 0.5), strong: tuple[int, float] = (10, 0.75)) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the main text, blocks parted by an empty line) and ``n_chars`` of every page.

    Runs of words are template text if at least so many different pages of the host
    hold them, and more than such a share of its pages: ``weak`` on pages that do not
    declare their article, ``strong`` inside a declared one, where passages that
    several articles quote must stay. A block goes when such runs cover more than half of its words.

    A null or empty page has an empty text. Pages without a host are not compared
    with others; repeated pages count as one.
    """
    spark = pages.sparkSession
    host = F.nullif(split_url(F.col("url"))[0], F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    runs = f"{new_run_folder(spark, 'hosts')}/runs"
    _template_runs(pages.where("host is not null"), weak, strong).write.parquet(runs)
    names = ["page_id", "url", "text", "n_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pages, declared, words, first in _read(batches, ["page_id", "url", "runs", "strong_runs"]):
            starts, owner = window_starts(first, RUN_WORDS)
            hashes = window_hashes(words.astype(np.uint64), RUN_WORDS)[starts].view(np.int64)
            bounds = np.searchsorted(owner, np.arange(len(pages) + 1))
            texts = []
            for k, (blocks, inside) in enumerate(zip(pages, declared)):
                known = rows.column("strong_runs" if inside else "runs")[k]
                if known.is_valid and len(known):
                    own = slice(bounds[k], bounds[k + 1])
                    hit = np.isin(hashes[own], known.values.to_numpy())
                    shared = covered(np.flatnonzero(hit), RUN_WORDS, int(first[k + 1] - first[k]))
                    ends = np.cumsum([0, *(b.count(" ") + 1 for b in blocks)])
                    hits = np.diff(np.r_[0, np.cumsum(shared)][ends])
                    blocks = [b for b, n, size in zip(blocks, hits, np.diff(ends)) if 2 * n <= size]
                texts.append("\n\n".join(blocks))
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names)

    kind = pages.schema["page_id"].dataType.simpleString()
    # The list of runs is broadcast if it is small, and then no page moves.
    return pages.join(spark.read.parquet(runs), "host", "left").select("page_id", "url", "html", "runs", "strong_runs").mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(spark.read.parquet(table_path(folder, "pages")))
