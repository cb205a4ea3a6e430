"""Test vectorized word tokenization against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wickline import settings
from wickline.llm.columns import iter_text_slices
from wickline.llm.groups import with_group_aggregates
from wickline.llm.words import ALPHANUMERIC_TABLE, NON_WHITESPACE_TABLE, Words

TEXTS = st.lists(st.text("aaab\x00é\U0001f600.  \n\u00a0", max_size=40), max_size=6)


@given(
    TEXTS,
    st.sampled_from(
        [
            (NON_WHITESPACE_TABLE, r"[^ \t-\r]+"),
            (ALPHANUMERIC_TABLE, r"[^\x00-/:-@\[-`{-\x7f]+"),
        ]
    ),
)
def test_words_and_offsets_match_regex(texts, table_and_pattern):
    lookup_table, pattern = table_and_pattern
    words = Words.of(pa.array(["sliced off", *texts])[1:], lookup_table)
    matches = [match for text in texts for match in re.finditer(pattern, text)]
    indices = np.arange(len(matches))
    assert words.strings().to_pylist() == [match[0] for match in matches]
    assert words.counts.tolist() == [len(re.findall(pattern, text)) for text in texts]
    assert list(zip(*words.span_offsets(indices, indices))) == [
        match.span() for match in matches
    ]


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_windows_are_equal(texts, window_size):
    tokenized = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    windows = [
        tuple(words[max(0, last + 1 - window_size) : last + 1])
        for words in tokenized
        for last in range(len(words))
    ]
    hashes = Words.of(pa.array(texts, pa.string())).windows(window_size)[0].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_slices_cover_all_rows_and_respect_size_limit():
    texts = pa.array(["x" * size for size in (3, 3, 50, 0, 0, 4, 9, 1)])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 10)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[:-1])) < 10 for batch in batches)


def test_skewed_key_is_spread_across_partitions_with_correct_aggregates(session):
    skewed_df = session.range(30_000).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id)")
    )
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.applied(session, shuffle_join_conf):
        joined_df = with_group_aggregates(
            skewed_df, ["key"], "id", F.count("*").alias("size")
        )
        table = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert sorted(table["id"].to_pylist()) == list(range(30_000))
    assert np.array_equal(
        table["size"], np.where(table["key"].to_numpy() < 0, 10_000, 1)
    )
    assert np.bincount(table["task"]).max() < 3_000
