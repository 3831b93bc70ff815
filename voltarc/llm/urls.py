"""URL filter: explicit rules, and beyond them a tree of path templates per host.

Segments that vary become wildcards, which turns the paths of a host into few
templates. Sibling templates that the labels do not tell apart share their
evidence, and a template is blocked when its smoothed share of blocked pages is
high. Everything is aggregated per template before it is joined.

Where no rule fits, a page counts as blocked for its template when its text is poor
or its URL names spam. One such page does not decide: most of its template must agree.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..tables import table_path
from .quality import base_failed, measure_texts

#: (host, start of the path, verdict): each holds for the host and all its subdomains.
Rule = tuple[str, str, str]
DOMAIN_RULES: list[Rule] = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Words of hosts and paths that name spam: one of the first, or two different ones of the second.
SPAM_WORDS = ["casino", "casinos", "cialis", "jackpot", "poker", "porn", "sportsbook", "viagra", "xxx"]
SPAM_HINTS = ["ad", "ads", "adult", "bet", "bets", "betting", "bonus", "cash", "cheap", "click", "deals", "free", "loan", "loans", "pharmacy",
              "pills", "replica", "sex", "slots", "track", "tracker", "tracking", "win", "winner"]

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\b[^<>]*>|\Z)|<(?P<end>/?)(?P<name>[a-z][a-z0-9]*)[^<>]*>?", re.I | re.S)
_INLINE = {"a", "abbr", "b", "code", "em", "font", "i", "mark", "s", "small", "span", "strong", "sub", "sup", "u"}
_BESIDE, _MAIN = {"nav", "aside", "footer"}, {"main", "article"}

#: Segments that are a number, a date, an id or a hash, with any file ending.
_VARIABLE = r"^([0-9][0-9_.-]*|[0-9a-fA-F-]{16,}|(?=.*[0-9].*[0-9].*[0-9]).{12,})(\.[a-z]{2,5})?$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    rest = F.coalesce(F.try_element_at(F.split(url, "://", 2), F.lit(2)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    tried = []
    for domain, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        tried.append(F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tried) if tried else F.lit(None).cast("struct<rule:string,verdict:string>")


def _generalised(pages: DataFrame, least_values: int) -> DataFrame:
    """Adds ``template``: all segments of the path, with ``*`` for variable ones."""
    pages = pages.withColumn("segments", F.split(F.regexp_replace("path", "^/|/$", ""), "/"))
    levels = pages.select("host", F.posexplode("segments").alias("level", "segment"))
    values = levels.groupBy("host", "level").agg(F.count("*").alias("n"), F.approx_count_distinct("segment").alias("distinct"))
    # A level is variable in a host when it has many values and few pages for each.
    varied = values.where((F.col("distinct") >= least_values) & (F.col("n") < 4 * F.col("distinct"))).groupBy("host").agg(F.collect_set("level").alias("varied"))
    wild = lambda x, k: F.when(F.coalesce(F.array_contains("varied", k), F.lit(False)) | x.rlike(_VARIABLE), "*").otherwise(x)
    return pages.join(varied, "host", "left").withColumn("template", F.transform("segments", wild)).drop("segments", "varied")


def template_verdicts(pages: DataFrame, least_share: float = 0.5, prior: float = 0.1, weight: float = 5.0, z: float = 1.96,
                      least_values: int = 20) -> DataFrame:
    """Adds ``blocked`` to pages with ``host``, ``path`` and ``label`` (1 blocked, 0 allowed, null unknown).

    The share of a template is ``(blocked + prior * weight) / (pages + weight)``, so unlabelled pages count as
    not blocked. Siblings, equal but for their last literal segment, are merged if their ``z`` intervals lie on the same side of
    ``least_share`` or all hold it; the merged pages then decide together.
    """
    pages = _generalised(pages, least_values)
    counts = pages.groupBy("host", "template").agg(F.count("*").alias("n"), F.sum(F.coalesce("label", F.lit(0))).alias("bad"))
    share = lambda bad, n: (bad + prior * weight) / (n + weight)
    own = share(F.col("bad"), F.col("n"))
    margin = z * F.sqrt(own * (1 - own) / (F.col("n") + weight))
    side = F.when(own - margin > least_share, 1).when(own + margin < least_share, -1).otherwise(0)
    last = F.coalesce(F.array_max(F.transform("template", lambda x, k: F.when(x != "*", k + 1))), F.lit(0))
    replaced = F.concat(F.slice("template", 1, F.col("last") - 1), F.array(F.lit("?")), F.slice("template", F.col("last") + 1, F.size("template")))
    parent = F.when(F.col("last") > 0, replaced).otherwise(F.col("template"))
    merged = counts.withColumns({"side": side, "last": last}).withColumn("parent", parent)
    pooled = merged.groupBy("host", "parent", "side").agg(F.sum("n").alias("all"), F.sum("bad").alias("all_bad"))
    verdicts = merged.join(pooled, ["host", "parent", "side"]).select("host", "template", (share(F.col("all_bad"), F.col("all")) >= least_share).alias("blocked"))
    return pages.join(verdicts, ["host", "template"])


def visible_text(page: str) -> str:
    """Text of an HTML page without scripts, title, navigation, asides and footers; block elements start lines."""
    out, at, beside = [], 0, None
    for m in _TAG.finditer(page):
        if beside is None:
            out.append(page[at : m.start()])
        at, name = m.end(), (m["name"] or "").lower()
        if beside and (name in _MAIN or (m["end"] and name == beside)):
            beside = None
        elif beside is None and name in _BESIDE and not m["end"]:
            beside = name
        if name not in _INLINE:
            out.append("\n")
    return html.unescape("".join(out) + (page[at:] if beside is None else ""))


def names_spam(host: Column, path: Column) -> Column:
    """Whether host and path hold a word of ``SPAM_WORDS`` or two of ``SPAM_HINTS``."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+")
    listed = lambda known: F.size(F.array_intersect(words, F.array(*map(F.lit, known))))
    return (listed(SPAM_WORDS) >= 1) | (listed(SPAM_HINTS) >= 2)


def poor_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``poor``: whether the text in ``html`` fails the base quality rules or has over one symbol in ten words.

    Null without a page to read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(x.as_py()) if x.is_valid and x.as_py().strip() else None for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array([x is not None for x in texts]), pa.array(texts, pa.string())],
                                             [*keep, "readable", "text"])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep), "readable boolean, text string"])
    measured = measure_texts(pages.select(*keep, "html").mapInArrow(read, schema), [*keep, "readable"])
    return measured.select(*keep, F.when(F.col("readable"), base_failed() | (10 * F.col("n_symbols") > F.col("n_words"))).alias("poor"))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides. Elsewhere the page's template does, which learns from the pages that rules decided,
    from spam words in URLs and, if there is a column ``html``, from the quality of the pages' texts.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    kept = ["page_id", "host", "path"]
    source = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    split = poor_pages(pages.select("page_id", host.alias("host"), path.alias("path"), source.alias("html")), kept)
    ruled = split.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    own = F.when(names_spam(F.col("host"), F.col("path")), True).otherwise(F.col("poor"))
    label = F.when(F.col("found").isNotNull(), F.col("found.verdict") == "block").otherwise(own)
    judged = template_verdicts(ruled.withColumn("label", label.cast("int")).drop("poor").checkpoint())  # so that pages are read once
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the domain rules, and by its host's templates where none fits."""
    return filter_urls(spark.read.parquet(table_path(folder, "pages")), DOMAIN_RULES)
