"""Rank ids within their group using compressed bitmaps instead of sorting the rows.

A group's ids are the set bits of a bitmap, split into containers of 64 words of 64 bits. Only non-empty containers
are stored, and each keeps only its non-zero words, marked in the ``occupied`` mask. The popcount index has two
levels: the number of ids ``before`` each container, and the number of ids before each word within it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.groups import stored
from wickline.operators.blocks import Blocks


def _count_bits_below(word: str, position: str) -> str:
    """Return SQL that counts the set bits of ``word`` below ``position``, taken modulo 64."""
    return f"bit_count({word} & ~shiftleft(-1L, int({position} & 63)))"


def build_id_bitmaps(df: DataFrame, group_column: str, id_column: str) -> DataFrame:
    """Build each group's bitmap containers and popcount index. Groups and ids must be non-null; ids may be negative.

    Bits are combined map-side before the shuffle. Only the container sizes are sorted, in parallel blocks.
    """
    bit_mask = F.expr(f"shiftleft(1L, int({id_column} & 63))")
    words_df = df.groupBy(group_column, F.shiftright(id_column, 6).alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    containers_df = words_df.groupBy(
        group_column, F.shiftright("word", 6).alias("container")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(word & 63))) AS occupied"),
        F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"),
        F.expr("sum(bit_count(bits)) AS ids"),
    )
    prefix_sums_sql = "aggregate(words, array(0), (sums, bits) -> array_append(sums, element_at(sums, -1) + bit_count(bits)))"
    containers_df = stored(
        containers_df.withColumn("popcounts", F.expr(prefix_sums_sql)), "containers"
    )
    blocks = Blocks.plan(containers_df, [group_column], "container")
    return stored(
        blocks.running(
            blocks.assign(containers_df), totals={"before": F.col("ids")}
        ).drop("block"),
        "bitmaps",
    )


def with_rank(
    df: DataFrame, bitmaps_df: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    """Add ``rank``, the number of smaller distinct ids in the row's group. Each join key covers at most 4,096 ids."""
    word_index = _count_bits_below("occupied", f"shiftright({id_column}, 6)")
    rank_sql = f"before + popcounts[{word_index}] + {_count_bits_below(f'words[{word_index}]', id_column)} AS rank"
    keyed_df = df.withColumn("container", F.shiftright(id_column, 12))
    return keyed_df.join(
        bitmaps_df.hint("shuffle_hash"), [group_column, "container"]
    ).selectExpr(*df.columns, rank_sql)
