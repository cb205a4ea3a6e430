"""Queries that run each corpus operator on the full tables in a data directory, with compact results for comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import byte_pairs, lm_scoring
from wickline.llm.decontamination import find_contamination
from wickline.llm.embedding_dedup import find_cosine_components
from wickline.llm.groups import stored
from wickline.llm.jaccard_join import find_jaccard_components
from wickline.llm.language_id import fit_trigram_model, identify_language, is_identified
from wickline.llm.lexical_search import rank_documents
from wickline.llm.line_frequency import MEASURES, remove_frequent_lines
from wickline.llm.neighbour_vote import fit_neighbour_model, score_by_neighbours
from wickline.llm.personal_data import PII_KINDS, find_personal_data
from wickline.llm.secret_ledger import SecretScanCache
from wickline.llm.secret_rules import BASE_RULES
from wickline.llm.spans import format_spans
from wickline.llm.tables import read_table, spread
from wickline.llm.tokenizer_files import read_ranks
from wickline.llm.toxicity import fit_toxicity, score_toxicity
from wickline.llm.web_pages import extract_page_texts
from wickline.llm.word_baseline import compute_unigram_scores
from wickline.storage.scratch import generate_unique_path

# Reference DuckDB SQL that defines the expected results of two queries. It is not designed to scale.
BEST_DOCUMENTS_SQL = r"""
WITH
    texts AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
    terms AS (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    ),
    postings AS (
        SELECT
            doc_id, term, count(*) AS tf,
            sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
        FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
    ),
    corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(tf) AS length FROM postings),
    impacts AS (
        SELECT doc_id, term, floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * size // length))) AS impact
        FROM postings, corpus
    )
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM (
    SELECT item_id, impacts.doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE terms.doc_id IS NULL GROUP BY ALL HAVING score > 0
)
QUALIFY rank <= 10
"""

EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id != b.vec_id
            AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
    ),
    reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings ANTI JOIN (FROM links WHERE other < vec_id) USING (vec_id)
        UNION
        SELECT other, origin FROM reached JOIN links USING (vec_id)
    )
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the fold, based on the CRC-32 of its id. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def _build_span_report(
    scanned: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, along with all spans formatted as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_jaccard_components(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, holding out a fifth of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, "passages")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty scan cache."""
    scanned = SecretScanCache(spark, generate_unique_path(spark, "secret-ledger")).scan(
        _read_documents(spark, data_dir)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        scanned,
        F.col("secrets"),
        F.filter("secrets", lambda span: span.kind.isin(kinds)),
        kinds,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under self-attention and unigram models; a fifth is held out."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", _in_fold(1, 5).alias("held_out"), "text"
    )
    tokenizer = lm_scoring.SubwordTokenizer(read_ranks())
    is_train = ~F.col("held_out")
    tokenized = lm_scoring.tokenize(docs, tokenizer).drop("text")
    tokenized = stored(
        tokenized.withColumn("row", F.monotonically_increasing_id()), "subwords"
    )
    scored = lm_scoring.score_texts(
        tokenized, lm_scoring.fit_language_model(tokenized.filter(is_train), tokenizer)
    )
    lm_scores = scored.select("row", "score", "n_subwords", "perplexity")
    return (
        compute_unigram_scores(tokenized, tokenizer, is_train)
        .join(lm_scores.hint("shuffle_hash"), "row")
        .drop("row")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and host, using a model trained on the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_trigram_model(docs, docs.select("doc_id", F.col("lang").alias("label")))
    pages = extract_page_texts(spread(read_table(spark, data_dir, "pages"), "page_id"))
    predictions = identify_language(
        pages, model, host="host", declared="declared"
    ).withColumnRenamed("doc_id", "page_id")
    return predictions.select(
        "page_id",
        "host",
        "declared",
        "language",
        "probability",
        is_identified().alias("kept"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.from_ranks(read_ranks())
    return byte_pairs.encode(
        _read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document. The counts and digest cover only unobfuscated spans."""
    scanned = find_personal_data(_read_documents(spark, data_dir))
    spans = F.col("personal_data")
    return _build_span_report(
        scanned, spans, F.filter(spans, lambda span: ~span.disguised), PII_KINDS
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after per-source boilerplate removal."""
    cleaned = remove_frequent_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the kNN classifier, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_neighbour_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_by_neighbours(docs, model), held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by integer BM25 score."""
    return rank_documents(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at cosine similarity 0.93, and flag the ones to keep."""
    return find_cosine_components(read_table(spark, data_dir, "embeddings"))
