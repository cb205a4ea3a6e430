"""Builders for small document tables. All texts are synthetic test data."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ko", "mi", "ru", "sel", "tan", "vo", "zi"], repeat=3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "ÉTÉ été İstanbul ẞ \u00a0no\u2003break\u0085 \x1c\x00 \U0001f600\U0001f600 漢字かな交じり文",
    "line\n\nline\r\nline\n",
    "<|endoftext|> it's   they'll \n\n x",
    "x" * 30_000,
    "ab " * 10_000,
]


def random_text(
    seed: int, num_words: int, vocabulary: Sequence[str] = tuple(WORDS)
) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_df(session: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))
    return session.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(session: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(session, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(
    output_dir, texts: Sequence[str | None], **extra_tables: Sequence[dict]
) -> str:
    """Write the texts as a single-source ``documents`` table, plus any extra tables, and return the directory."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["xx"] * len(texts), pa.string()),
        "source": pa.array(["host"] * len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    for table_name, rows in extra_tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def load_sample_and_edge_case_texts(
    data_dir: str, *extra_texts: str
) -> list[str | None]:
    return [
        *(row["text"] for row in read_sample_table(data_dir, "documents")),
        *EDGE_CASE_TEXTS,
        *extra_texts,
    ]
