"""Benchmark decontamination: remove passages that match test items from training documents.

The items' normalized words are indexed in a generalized suffix automaton. Streaming a document through it gives
the longest match ending at each word. A match is a hit once it reaches the length threshold or covers enough of
an item. A large benchmark is sharded into automata built in parallel, and each document pass searches several.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    content_key,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.groups import join_results, deduplicate_by_key, stored
from wickline.llm.suffix_automaton import FlatAutomaton, SuffixAutomaton
from wickline.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    lengths_to_offsets,
    range_coverage_mask,
    to_list_array,
    lengths_to_run_ids,
    lengths_to_run_positions,
)

_HITS_SCHEMA = "hit_words array<int>, item_ids array<string>"
_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start int, end int>>, clean_text string"

# The windows ending at each state form a linked list: ``first_windows`` holds the heads, ``next_windows`` the pointers.
_INDEX_SCHEMA = (
    "lengths array<int>, links array<int>, keys array<long>, targets array<int>, vocabulary array<string>, "
    "first_windows array<int>, next_windows array<int>, window_sizes array<int>, window_items array<array<int>>, "
    "item_ids array<string>"
)
_NO_WINDOW = -1

# Long runs of in-vocabulary words are searched in overlapping segments with this stride.
_SEGMENT_WORDS = 96


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for hits and contaminated documents.

    A match is a hit if it is at least ``words`` words long or covers ``item_percent`` of an item. A document is
    contaminated if it has a hit and hits cover at least ``document_percent`` of its words.
    """

    words: int = 13
    item_percent: int = 100
    document_percent: int = 5

    def window(self, item_word_count: int) -> int:
        """Return the minimum hit length, in words, for an item of the given length."""
        return max(
            1, min(self.words, math.ceil(item_word_count * self.item_percent / 100))
        )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)


def _find_runs(
    mask: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of True in ``mask``. Runs never cross text boundaries."""
    continues_run = (
        mask & np.roll(mask, 1) & (lengths_to_run_positions(word_counts) > 0)
    )
    return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
        mask & ~np.roll(continues_run, -1)
    )


def _build_index(thresholds: MatchThresholds, items: pa.Table) -> pa.Table:
    """Build the suffix automaton and window lists for a shard of items, as one row of ``_INDEX_SCHEMA``."""
    words = _words(items["text"].combine_chunks())
    tokens = words.strings().dictionary_encode()
    sequences = to_list_array(tokens.indices, words.counts).to_pylist()
    automaton = SuffixAutomaton(sequences)

    items_by_window: dict[tuple[int, int], list[int]] = {}
    for item_index, sequence in enumerate(sequences):
        window_size = thresholds.window(len(sequence))
        for state in set(automaton.window_states(sequence, window_size)):
            items_by_window.setdefault((state, window_size), []).append(item_index)
    windows_by_state: dict[int, list[int]] = {}
    for window_id, (state, _) in enumerate(items_by_window):
        windows_by_state.setdefault(state, []).append(window_id)
    first_windows = [_NO_WINDOW] * len(automaton.links)
    next_windows = [_NO_WINDOW] * len(items_by_window)
    for state in np.argsort(automaton.lengths)[1:].tolist():
        first_windows[state] = first_windows[automaton.links[state]]
        for window_id in windows_by_state.get(state, ()):
            next_windows[window_id], first_windows[state] = (
                first_windows[state],
                window_id,
            )

    window_columns = {
        "first_windows": first_windows,
        "next_windows": next_windows,
        "window_sizes": [window_size for _, window_size in items_by_window],
    }
    columns = {
        **automaton.flat()._asdict(),
        "vocabulary": tokens.dictionary,
        **{name: np.array(values, np.int32) for name, values in window_columns.items()},
        "window_items": pa.array(items_by_window.values(), pa.list_(pa.int32())),
        "item_ids": items["item_id"].combine_chunks(),
    }
    return pa.table(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
    )


class _ItemIndex:
    """A searchable, zero-copy view of one row of ``_INDEX_SCHEMA``."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.automaton = FlatAutomaton(
            *(row[name].flatten().to_numpy() for name in FlatAutomaton._fields)
        )
        window_columns = ("first_windows", "next_windows", "window_sizes")
        self.firsts, self.nexts, self.sizes = (
            row[name].flatten().to_numpy() for name in window_columns
        )
        self.vocabulary = row["vocabulary"].flatten()
        self.items = row["window_items"].flatten()
        self.item_ids = row["item_ids"].flatten()

    def windows_in(
        self, words: pa.Array, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and ids of the windows that occur in ``words``, in batches."""
        if not len(self.sizes):
            return
        tokens = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        min_window_size = self.sizes.min()
        # An out-of-vocabulary word resets the automaton, so runs shorter than the smallest window cannot contain a hit.
        starts, run_ends = _find_runs(tokens >= 0, word_counts)
        segment_counts = np.maximum(
            (run_ends + 1 - starts - min_window_size) // _SEGMENT_WORDS + 1, 0
        )
        starts = np.repeat(
            starts, segment_counts
        ) + _SEGMENT_WORDS * lengths_to_run_positions(segment_counts)
        stops = np.minimum(
            starts + _SEGMENT_WORDS + self.sizes.max() - 1,
            np.repeat(run_ends, segment_counts) + 1,
        )
        match_batches = (
            batch[:, batch[2] >= min_window_size]
            for batch in self.automaton.longest_matches(tokens, starts, stops)
        )
        positions, states, match_lengths = np.hstack(
            [np.zeros((3, 0), np.int64), *match_batches]
        )
        window_ids = self.firsts[states]
        while (has_window := window_ids != _NO_WINDOW).any():
            positions = positions[has_window]
            match_lengths = match_lengths[has_window]
            window_ids = window_ids[has_window]
            is_hit = self.sizes[window_ids] <= match_lengths
            yield positions[is_hit], window_ids[is_hit]
            window_ids = self.nexts[window_ids]


def _search_indexes(
    words: Words, indexes: Broadcast
) -> tuple[np.ndarray, list[set[str]]]:
    """Return a mask of the words hit by any index, and the ids of the matching items for each text."""
    word_strings = words.strings()
    text_ids = lengths_to_run_ids(words.counts)
    hit_mask = np.zeros(len(text_ids), bool)
    item_ids = [set() for _ in words.counts]
    for index in map(_ItemIndex, indexes.value):
        for positions, window_ids in index.windows_in(word_strings, words.counts):
            hit_mask |= range_coverage_mask(
                len(hit_mask), positions - index.sizes[window_ids] + 1, positions
            )
            packed_pairs = np.unique(text_ids[positions] << 32 | window_ids)
            items = index.items.take(packed_pairs % 2**32)
            packed_pairs = np.unique(
                (packed_pairs >> 32)[pc.list_parent_indices(items)] << 32
                | items.flatten().to_numpy()
            )
            for text_id, item_id in zip(
                (packed_pairs >> 32).tolist(),
                index.item_ids.take(packed_pairs % 2**32).to_pylist(),
            ):
                item_ids[text_id].add(item_id)
    return hit_mask, [ids - {None} for ids in item_ids]


def _find_hits(docs: DataFrame, indexes: Broadcast) -> DataFrame:
    """Run one search pass and return the hit word positions and matching item ids for each distinct text."""

    def search_batch(texts: pa.Array) -> dict:
        words = _words(texts)
        hit_mask, item_ids = _search_indexes(words, indexes)
        return {
            "hit_words": to_list_array(
                lengths_to_run_positions(words.counts)[hit_mask], words.sums(hit_mask)
            ),
            "item_ids": item_ids,
        }

    hits = with_struct_fields(
        docs.select(content_key().alias("key"), "text"),
        batch_udf(search_batch, _HITS_SCHEMA)(sanitized_text()),
    )
    hits = stored(deduplicate_by_key(hits, "hit_words", "item_ids"), "hits")
    indexes.unpersist()
    return hits


def _remove_spans(text: str, spans: list[dict]) -> str:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _finalize_hits(
    texts: pa.Array,
    indexes: Broadcast,
    prior_hit_words: pa.ListArray,
    prior_item_ids: pa.ListArray,
) -> dict:
    """Run the final search pass, merge in the hits from prior passes, and remove all hit spans from the texts."""
    words = _words(texts)
    hit_mask, item_ids = _search_indexes(words, indexes)
    hit_mask[
        lengths_to_offsets(words.counts)[pc.list_parent_indices(prior_hit_words)]
        + prior_hit_words.flatten().to_numpy()
    ] = True
    run_starts, run_ends = _find_runs(hit_mask, words.counts)
    offsets = pa.StructArray.from_arrays(
        words.span_offsets(run_starts, run_ends), ["start", "end"]
    )
    spans = to_list_array(
        offsets,
        np.bincount(lengths_to_run_ids(words.counts)[run_starts], minlength=len(texts)),
    ).to_pylist()
    return {
        "n_words": words.counts,
        "n_hit": words.sums(hit_mask),
        "item_ids": [
            sorted(ids.union(prior_ids or ()))
            for ids, prior_ids in zip(item_ids, prior_item_ids.to_pylist())
        ],
        "spans": spans,
        "clean_text": [
            _remove_spans(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ],
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = 2**20,
    automata_per_pass: int = 12,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, the hit ``spans``, ``clean_text`` (spans removed) and ``contaminated``.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lowercased. ``benchmark`` has
    ``item_id`` and ``text``; ``item_ids`` holds distinct, sorted strings. An item with a null id produces hits but is
    not listed, and an item with no words matches nothing. A null text has no words and stays null.

    Items are hash-partitioned into shards of about ``automaton_bytes`` of text, and each shard's automaton is about
    nine times that size. ``automata_per_pass`` automata are broadcast at a time, and documents are shuffled only if
    multiple passes are needed. Neither setting affects the result.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / automaton_bytes)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), num_shards))

    def broadcast_indexes(first_shard: int) -> Broadcast:
        shards = items.filter(
            F.col("part").between(first_shard, first_shard + automata_per_pass - 1)
        )
        indexes = shards.groupBy("part").applyInArrow(
            lambda shard: _build_index(thresholds, shard), _INDEX_SCHEMA
        )
        return docs.sparkSession.sparkContext.broadcast(indexes.toArrow().to_batches(1))

    prior_hits = F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    temp_columns = []
    if num_shards > automata_per_pass:
        hits_per_pass = (
            _find_hits(docs, broadcast_indexes(first_shard))
            for first_shard in range(automata_per_pass, num_shards, automata_per_pass)
        )
        merge_aggregates = [
            F.flatten(F.collect_list(column_name)).alias(column_name)
            for column_name in ("hit_words", "item_ids")
        ]
        hits = (
            reduce(DataFrame.union, hits_per_pass)
            .groupBy("key", "group_rows")
            .agg(*merge_aggregates)
        )
        docs, hits_column = join_results(docs, content_key(), hits)
        prior_hits = F.col(hits_column)
        temp_columns = [hits_column]

    final_indexes = broadcast_indexes(0)
    finalize_udf = batch_udf(
        lambda texts, *hits: _finalize_hits(texts, final_indexes, *hits), _RESULT_SCHEMA
    )
    result = with_struct_fields(
        docs,
        finalize_udf(sanitized_text(), prior_hits["hit_words"], prior_hits["item_ids"]),
    ).drop(*temp_columns)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= thresholds.document_percent * F.col("n_words")
    )
    return result.withColumns(
        {"clean_text": F.nvl("clean_text", "text"), "contaminated": is_contaminated}
    )
