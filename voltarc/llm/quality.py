"""Quality rules whose cut-offs follow the corpus instead of being fixed.

Each text is measured once. Per language and source, quantile sketches of the
measures are built in one aggregation; sources with few documents use the merged
sketches of their language. A text is rejected when a measure lies far outside
what is usual for its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..tables import table_path
from .text import NOT_BLANK, covered, mix, span_hashes, sums_by_row, text_blocks, window_hashes, window_starts, word_spans

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IN_LINE = np.arange(256) != 0x0A
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Each measure with the least spread that counts, and the count it is divided by with how far that may be off in any text:
#: two symbols, two repeated lines or twenty characters say nothing about a short text.
MEASURES = {"symbols_per_word": (0.01, "n_words", 2), "dup_line_share": (0.01, "n_lines", 2), "chars_per_word": (0.1, "n_words", 20)}


def _same_in_text(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a text holds the same hash earlier, and whether it holds it more than once."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    turn = np.argsort(keys, kind="stable")
    again = np.r_[False, keys[turn][1:] == keys[turn][:-1]][: len(keys)]
    earlier, several = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[turn], several[turn] = again, again | np.r_[again[1:], False][: len(keys)]
    return earlier, several


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and counts of words, characters in words, symbols, lines, repeated lines and repeated words.

    Words are separated by ASCII white space. Lines without a word don't count.
    Repeated words lie in five-word windows that the text holds more than once.
    All counts of a null text are 0.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            begin, end, first = word_spans(data, offsets, NOT_BLANK)
            in_word = np.r_[0, np.cumsum(NOT_BLANK[data])]
            from_, to, lines = word_spans(data, offsets, _IN_LINE)
            filled = in_word[to] > in_word[from_]
            line_rows = np.repeat(np.arange(rows.num_rows), np.diff(lines))[filled]
            earlier, _ = _same_in_text(span_hashes(data, from_, to)[filled], line_rows)
            starts, owners = window_starts(first, 5)
            _, several = _same_in_text(window_hashes(span_hashes(data, begin, end), 5)[starts], owners)
            repeated = covered(starts[several], 5, len(begin))
            character = NOT_BLANK[data] & ((data & 0xC0) != 0x80)
            counts = [np.diff(first), sums_by_row(character, offsets), sums_by_row(_SYMBOL[data], offsets),
                      np.bincount(line_rows, minlength=rows.num_rows), np.bincount(line_rows[earlier], minlength=rows.num_rows),
                      sums_by_row(repeated, first)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), *map(pa.array, counts)], [*keep, *_COUNTS])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} long" for c in _COUNTS)])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def usual_ranges(measured: DataFrame, factor: float = 4.0, least_docs: int = 100) -> DataFrame:
    """Per ``lang`` and ``source``, the range of each measure: ``<measure>_low`` and ``<measure>_high``.

    A range ends ``factor`` times the distance from median to outer tenth away from
    the median, so what over a tenth of a group shows is usual there, and a measure that
    is zero in nearly all of it has a narrow range. Groups of fewer than ``least_docs``
    documents get their language's.
    """
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("docs"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES))
    both = sketches.join(merged, "lang")
    bounds = []
    for m, (least, _, _) in MEASURES.items():
        sketch = F.when(F.col("docs") >= least_docs, F.col(m)).otherwise(F.col(f"{m}_all"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.9))
        bounds += [(middle - factor * F.greatest(middle - low, F.lit(least))).alias(f"{m}_low"),
                   (middle + factor * F.greatest(high - middle, F.lit(least))).alias(f"{m}_high")]
    return both.select("lang", "source", *bounds)


def judge_quality(docs: DataFrame, factor: float = 4.0, least_docs: int = 100) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    Documents without language or source form groups of their own. A document
    fails on the fixed base rules or when a measure leaves its group's usual range.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    words = F.greatest("n_words", F.lit(1))
    measured = measure_texts(named, ["doc_id", "lang", "source"]).withColumns({
        "symbols_per_word": F.col("n_symbols") / words, "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "chars_per_word": F.col("word_chars") / words,
    }).checkpoint()  # a few numbers a document, so that texts are read once
    usual = F.lit(True)
    for m, (_, per, off) in MEASURES.items():
        margin = off / F.greatest(per, F.lit(1))
        usual &= F.col(m).between(F.col(f"{m}_low") - margin, F.col(f"{m}_high") + margin)
    judged = measured.join(usual_ranges(measured, factor, least_docs), ["lang", "source"])
    return judged.select("doc_id", *_COUNTS, base_failed().alias("base_failed"), (~base_failed() & usual).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(folder, "documents")))
