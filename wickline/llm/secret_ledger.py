"""Incremental secret scanning of all document versions, with each distinct text scanned once per rule version.

Each distinct text is a blob, keyed by its SHA-256. The cache records which rule versions have run on each blob and
their findings. Later scans therefore run existing rules only on new blobs, and only new or changed rules on old blobs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.groups import (
    low_footprint_writes,
    salted_join,
    stored,
    aggregate_by_keys,
)
from wickline.llm.secret_rules import DEFAULT_RULES, SecretRule
from wickline.llm.spans import redact_spans
from wickline.storage.folders import SharedDirectory

# Broadcast up to this many content hashes (32 bytes each), so that a small update shuffles only its own texts.
MAX_BROADCAST_BLOBS = 100_000

_FINDINGS_SCHEMA = "findings array<struct<rule string, start int, end int, secret_start int, secret_end int>>"
_ENTRY_SCHEMA = f"blob binary, rules array<string>, {_FINDINGS_SCHEMA}"


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


class SecretScanCache:
    """An append-only Parquet table of scan results. It stores offsets, never the secrets themselves.

    Each row is self-contained, so interrupted scans and duplicate writes are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.folder = SharedDirectory(spark, path)
        self.rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the versions of the ``rules`` that ran and their ``findings``."""
        self.folder.make("")
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.folder.path)

    def scan(
        self, doc_versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the cache and add ``secrets`` to each document version, ordered by start and then by rule.

        ``key_cols`` lists the columns that identify a version, such as a path and a revision. Each secret has the
        ``kind``, ``start`` and ``end`` of its match, and the ``secret_start`` and ``secret_end`` of its value.
        Null and empty texts map to the same blob, which has no secrets.
        """
        blobs = stored(
            aggregate_by_keys(
                doc_versions.select(_content_hash().alias("blob")), ["blob"]
            ),
            "blobs",
        )
        self._record(doc_versions, self._unseen(blobs))
        hash_col = temp_column_name()
        secrets = blobs.join(self._findings(), "blob", "left").select(
            F.col("blob").alias(hash_col),
            "group_rows",
            F.nvl("secrets", F.array()).alias("secrets"),
        )
        hashed_docs = doc_versions.drop("secrets").withColumn(hash_col, _content_hash())
        return salted_join(
            hashed_docs, secrets, [hash_col], F.struct(*key_cols), "left"
        ).drop(hash_col)

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with the missing rule versions in ``rules``."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.array_except(
            F.lit(list(self.rules)).cast("array<string>"), F.nvl("seen", F.array())
        )
        pending_blobs = blobs.join(applied_rules, "blob", "left").select(
            "blob", missing_rules.alias("rules")
        )
        return stored(pending_blobs.filter(F.size("rules") > 0), "unseen")

    def _record(self, doc_versions: DataFrame, pending_blobs: DataFrame) -> None:
        rules = self.rules
        num_pending = pending_blobs.count()
        if num_pending == 0:
            return

        def scan_batch(texts: pa.Array, pending_rules: pa.ListArray) -> dict:
            findings = [[] for _ in texts]
            row_indices = pc.list_parent_indices(pending_rules)
            rule_versions = pending_rules.flatten()
            for version, rule in rules.items():
                rows = row_indices.filter(pc.equal(rule_versions, version))
                for row in np.asarray(
                    rows.filter(
                        pc.match_substring_regex(texts.take(rows), rule.pattern)
                    )
                ):
                    findings[row] += [
                        (version, *offsets) for offsets in rule.find(texts[row].as_py())
                    ]
            return {"findings": findings}

        texts = doc_versions.select(
            _content_hash().alias("blob"), sanitized_text().alias("text")
        )
        if num_pending <= MAX_BROADCAST_BLOBS:
            texts = texts.join(
                F.broadcast(pending_blobs.select("blob")), "blob", "left_semi"
            )
        pending_texts = texts.dropDuplicates(["blob"]).join(pending_blobs, "blob")
        with low_footprint_writes(self.spark):
            scanned = with_struct_fields(
                pending_texts, batch_udf(scan_batch, _FINDINGS_SCHEMA)("text", "rules")
            )
            scanned.drop("text").write.mode("append").parquet(self.folder.path)

    def _findings(self) -> DataFrame:
        """Return the ``secrets`` found in each blob by the current rule versions, omitting blobs with none."""
        rule_order = F.array_position(
            F.lit(list(self.rules)).cast("array<string>"), F.col("rule")
        ).cast("int")
        findings = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("order", rule_order)
            .filter("order > 0")
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self.rules.values()]).cast("array<string>"),
            F.col("order"),
        )
        secret = F.struct(
            kind.alias("kind"), "start", "end", "secret_start", "secret_end"
        ).alias("secret")
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "order", secret))
        )
        return findings.groupBy("blob").agg(sorted_findings["secret"].alias("secrets"))


def redact_secrets(scanned: DataFrame) -> DataFrame:
    """Replace the value of each of the ``secrets`` in ``text`` with ``[SECRET]``. Other texts are unchanged."""
    value_spans_sql = "transform(secrets, found -> struct('secret' kind, found.secret_start start, found.secret_end end))"
    return scanned.withColumn("text", redact_spans(F.expr(value_spans_sql)))
