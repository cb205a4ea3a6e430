"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the output of the previous one. Every stage except the last returns only the columns of
``documents``. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import byte_pairs
from wickline.llm.decontamination import find_contamination
from wickline.llm.groups import stored
from wickline.llm.jaccard_join import drop_near_duplicates
from wickline.llm.language_id import (
    UNDETERMINED,
    fit_trigram_model,
    identify_language,
    is_identified,
)
from wickline.llm.secret_ledger import SecretScanCache, redact_secrets
from wickline.llm.tables import DOCUMENT_COLUMNS, read_table, spread
from wickline.llm.tokenizer_files import read_ranks
from wickline.storage.scratch import generate_unique_path


def _to_document_schema(docs: DataFrame, changed_condition: str) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` for rows whose text changed."""
    n_chars = F.when(F.expr(changed_condition), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is unknown or uncertain, using ``lang`` as labels and ``source`` as the host.

    Texts without letters, including null and empty texts, have no language and are dropped. A row's ``lang`` may be
    null, null sources count as a single host, and duplicate rows are kept or dropped together. If no row has a
    ``lang``, there are no training labels and all rows are kept.
    """
    model = fit_trigram_model(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if model.languages != (UNDETERMINED,):
        docs = identify_language(spread(docs), model, host="source").filter(
            is_identified()
        )
    return docs.select(*DOCUMENT_COLUMNS)


def keep_one_per_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Only one row is kept per id. Null and blank texts never count as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(spread(docs).select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with only minor overlap.

    Null and empty texts are unchanged, and an empty benchmark changes nothing. Duplicate rows get the same result.
    """
    overlap_df = find_contamination(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _to_document_schema(
        overlap_df.filter("NOT contaminated").withColumn("text", F.col("clean_text")),
        "n_hit > 0",
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]``. All rows are kept, including duplicates, and null texts stay null."""
    scanned_df = SecretScanCache(
        spark, generate_unique_path(spark, "secret-ledger")
    ).scan(spread(docs))
    return _to_document_schema(redact_secrets(scanned_df), "size(secrets) > 0")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether the tokens decode back to the original text.

    Produces one output row per input row, including duplicates. Null and empty texts have no tokens.
    """
    encoded_df = byte_pairs.encode(
        spread(docs), byte_pairs.Vocabulary.from_ranks(read_ranks()), round_trip=True
    )
    round_trip_ok = F.col("decoded") == F.nvl("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "ids", round_trip_ok.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_duplicate_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
