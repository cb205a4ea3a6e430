"""Quality filters that remove per-host boilerplate lines and flag documents with too little remaining content."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    content_key,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.groups import (
    salted_join,
    join_results,
    deduplicate_by_key,
    stored,
    aggregate_by_keys,
)
from wickline.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    range_coverage_mask,
    to_list_array,
    mix64,
    distinct_hash_mask,
    lengths_to_run_ids,
    lengths_to_run_positions,
    duplicate_hash_mask,
    sum_runs,
    translate,
)

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MEASURES_SCHEMA = (
    "".join(f"{name} long, " for name in MEASURES)
    + "lines array<struct<number int, line long, words long>>"
)
_SYMBOL_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_documents`` distinct documents of its host, or in more than
    ``max_host_percent`` of them and at least ``min_documents``. A document fails the base checks if it has fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of its words are in repeated n-grams. It is also
    rejected if line removal leaves fewer than ``min_words`` words or drops more than ``max_removed_percent`` of them.
    """

    max_documents: int = 10
    max_host_percent: int = 50
    min_documents: int = 3
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, positions = words.windows(REPEAT_WINDOW)
    ngram_ends = np.flatnonzero(positions >= REPEAT_WINDOW - 1)
    ngram_ends = ngram_ends[
        duplicate_hash_mask(
            ngram_hashes[ngram_ends], lengths_to_run_ids(words.counts)[ngram_ends]
        )
    ]
    return words.sums(
        range_coverage_mask(
            len(ngram_hashes), ngram_ends - (REPEAT_WINDOW - 1), ngram_ends
        )
    )


def _normalized_hashes(lines: pa.Array) -> np.ndarray:
    """Hash each line, ignoring case, whitespace, ASCII punctuation and digit values."""
    words = Words.of(pc.utf8_lower(lines), ALPHANUMERIC_TABLE)
    hashes = replace(words, data=translate(words.data, _DIGITS_AS_ZERO)).hashes()
    return words.sums(
        mix64(hashes + lengths_to_run_positions(words.counts).view(np.uint64)).view(
            np.int64
        )
    )


def _compute_measures(texts: pa.Array) -> dict:
    words = Words.of(texts)
    split_texts = pc.split_pattern(texts, "\n")
    text_bytes = np.diff(words.text_bounds)
    line_counts = split_texts.value_lengths().to_numpy()
    words_per_line = Words.of(split_texts.flatten()).counts
    has_words = words_per_line > 0
    lines = split_texts.flatten().filter(has_words)
    doc_indices = lengths_to_run_ids(line_counts)[has_words]
    is_duplicate = ~distinct_hash_mask(
        lines.dictionary_encode().indices.to_numpy(), doc_indices
    )
    line_fields = [
        lengths_to_run_positions(line_counts)[has_words].astype(np.int32),
        _normalized_hashes(lines),
        words_per_line[has_words],
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.sums(words.stops - words.starts)
        - sum_runs(words.data & 0xC0 == 0x80, text_bytes),
        "n_symbols": sum_runs(translate(words.data, _SYMBOL_TABLE), text_bytes),
        "n_dup_lines": np.bincount(doc_indices[is_duplicate], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "lines": to_list_array(
            pa.StructArray.from_arrays(line_fields, ["number", "line", "words"]),
            sum_runs(has_words, line_counts),
        ),
    }


def _find_boilerplate_lines(
    pages: DataFrame, lines: DataFrame, limits: LineThresholds
) -> DataFrame:
    """Return the lines of each host that exceed a frequency threshold, with their occurrence counts."""
    doc_freq = F.count_distinct("page").alias("holders")
    min_doc_freq = min(limits.min_documents, limits.max_documents + 1)
    candidates = stored(
        aggregate_by_keys(lines, ["host", "line"], doc_freq).filter(
            F.col("holders") >= min_doc_freq
        ),
        "lines",
    )
    hosts = aggregate_by_keys(candidates, ["host"]).join(
        pages.groupBy("host").agg(F.count("*").alias("documents")), "host"
    )
    exceeds_percent = 100 * F.col("holders") > limits.max_host_percent * F.col(
        "documents"
    )
    return salted_join(candidates, hosts, ["host"], "line").filter(
        (F.col("holders") > limits.max_documents) | exceeds_percent
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return the ``text`` column with the lines at the given zero-based positions removed."""

    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda variable so the split is evaluated once rather than once per line.
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        F.transform(F.array(F.split("text", "\n")), join_remaining)[0]
    )


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag whether each document passes the quality filters.

    These metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated 8-grams).
    ``base_failed`` marks documents that fail the base checks, including null and empty texts. ``n_removed_lines``
    and ``n_removed_words`` count what was removed. ``kept`` marks documents that pass the base checks and retain
    enough content after removal.

    Identical texts within a host count as one document, so duplicates do not inflate line frequencies. Null hosts
    are grouped as one host.
    """
    host_name = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    key = content_key(host_name)
    texts = docs.select(key.alias("key"), F.xxhash64(host_name).alias("host"), "text")
    with_measures = with_struct_fields(
        texts, batch_udf(_compute_measures, _MEASURES_SCHEMA)(sanitized_text())
    )
    pages = deduplicate_by_key(with_measures, "host", "lines", *MEASURES)
    pages = stored(pages.withColumn("page", F.monotonically_increasing_id()), "pages")

    lines = pages.select("page", "host", F.inline("lines"))
    removed = salted_join(
        lines, _find_boilerplate_lines(pages, lines, limits), ["host", "line"], "page"
    ).groupBy("page")
    removed = removed.agg(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("lost")
    )
    joined, result_col = join_results(
        docs, key, pages.drop("lines").join(removed, "page", "left")
    )

    page = F.col(result_col)
    n_removed = F.nvl(page.lost, F.lit(0))
    base_failed = (page.n_words < limits.min_words) | (
        100 * page.n_repeat_words > limits.max_repeat_percent * page.n_words
    )
    too_much_removed = (page.n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * page.n_words
    )
    output_columns = {measure: page[measure] for measure in MEASURES} | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_much_removed,
        "n_removed_lines": F.size(F.nvl(page.numbers, F.array())).cast("long"),
        "n_removed_words": n_removed,
        "text": _remove_lines(page.numbers),
    }
    return joined.withColumns(output_columns).drop(result_col)
