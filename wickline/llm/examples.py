"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import settings
from wickline.llm.columns import sanitized_text
from wickline.llm.groups import stored


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_type: str, max_examples: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null labels, null ids and ids with no matching document are ignored. A
    duplicated id yields one example, with its maximum label and text. Only the sampled ids are broadcast.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast(label_type)).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels = stored(
        deduplicated_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    # Prefilter to the lowest hashes, about twice the sample size, because the final ranking runs in a single task.
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample_fraction = (2 * max_examples + 100) / max(matched_labels.count(), 1)
    sampled_labels = (
        matched_labels.filter(uniform_hash <= sample_fraction)
        .orderBy(uniform_hash, "doc_id")
        .limit(max_examples)
    )
    labelled_texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    num_partitions = min(
        settings.get_shuffle_partitions(docs.sparkSession), 1 + max_examples // 1_000
    )
    examples = (
        labelled_texts.repartition(num_partitions, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return stored(examples, "examples")
