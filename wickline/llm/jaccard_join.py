"""An exact Jaccard self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li, SIGMOD 2018).

1. Identical sets are deduplicated, and sets with too many corpus-unique shingles to match anything are pruned.
2. The remaining sets sort their shingles by ascending frequency for prefix filtering. Two similar sets share at
   least one prefix shingle, or at least two if the prefixes are extended by one.
3. Light sets, up to a size boundary, enumerate the two-shingle subsets of that prefix. Heavy sets scan the
   inverted lists of its shingles. The boundary is chosen to minimize the combined cost.
4. Candidate sets are packed into tiles of bounded size, and candidate tile pairs are verified by exact overlap. This
   emits a count and one spanning edge per set, so even thousands of near-duplicates never produce a row per pair.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import batch_udf, sanitized_text, with_struct_fields
from wickline.llm.groups import (
    salted_join,
    stored,
    aggregate_by_keys,
    with_group_aggregates,
)
from wickline.llm.overlap_tiles import spanning_tile_links, tile_links
from wickline.llm.words import (
    Words,
    to_list_array,
    mix64,
    distinct_hash_mask,
    lengths_to_run_ids,
    sum_runs,
)
from wickline.operators.components import connected_components

# Cost of an inverted-list entry relative to a subset row. Entries are cheaper as they are merged by tile before pairing.
_LIST_ENTRY_COST = 1 / 64
# All of a set's subsets are built in one row before being exploded, so sets with a longer prefix are always heavy.
_MAX_LIGHT_PREFIX_LENGTH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold must be 1 to 100 percent"
            )

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a set of size ``n_shingles`` needs to be linked to another set."""
        return F.expr(f"(n_shingles * {self.percent} + 99) div 100")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated into one array, and the shingle count per text."""
        words = Words.of(pc.ascii_lower(texts))
        window_hashes, positions = words.windows(self.shingle_words)
        text_ids = lengths_to_run_ids(words.counts)
        is_shingle = (
            positions >= np.minimum(words.counts, self.shingle_words)[text_ids] - 1
        )
        shingles = window_hashes[is_shingle]
        text_ids = text_ids[is_shingle]
        is_distinct = distinct_hash_mask(shingles, text_ids)
        return shingles[is_distinct], np.bincount(
            text_ids[is_distinct], minlength=len(texts)
        )


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with its set size, its fingerprint and whether it ``may_link`` to another set.

    Corpus-wide frequencies are counted for a fixed hash range of shingles, somewhat wider than the fraction by which
    two linked sets may differ. This sample usually contains enough unique shingles to prune a document.
    """
    sample_percent = 1.7 * (100 - similarity.percent)

    def compute_sketches(batch: pa.Array) -> dict:
        shingles, sizes = similarity.shingle_sets(batch)
        is_sampled = shingles % 100 < sample_percent
        return {
            "n_shingles": sizes,
            "sum": sum_runs(shingles.view(np.int64), sizes),
            "mixed_sum": sum_runs(mix64(shingles).view(np.int64), sizes),
            "probes": to_list_array(
                shingles[is_sampled].view(np.int64), sum_runs(is_sampled, sizes)
            ),
        }

    sketch_schema = "n_shingles long, sum long, mixed_sum long, probes array<long>"
    sketches = stored(
        with_struct_fields(
            texts, batch_udf(compute_sketches, sketch_schema)("text")
        ).drop("text"),
        "sketches",
    )
    probes = sketches.select("doc_id", F.explode("probes").alias("probe"))
    unique_probes_by_doc = (
        aggregate_by_keys(probes, ["probe"], F.min("doc_id").alias("doc_id"))
        .filter("group_rows = 1")
        .groupBy("doc_id")
    )
    version = F.struct(
        "content",
        "n_shingles",
        F.struct("n_shingles", "sum", "mixed_sum").alias("fingerprint"),
    )
    documents = aggregate_by_keys(
        sketches, ["doc_id"], F.max(version).alias("version")
    ).select("*", "version.*")
    can_reach_overlap = (
        F.col("n_shingles") - F.nvl("n_unique", F.lit(0)) >= similarity.least_overlap()
    )
    may_link = (F.col("n_shingles") > 0) & (
        can_reach_overlap | (F.col("group_rows") > 1)
    )
    document_stats = documents.join(
        unique_probes_by_doc.agg(F.count("*").alias("n_unique")), "doc_id", "left"
    )
    return stored(
        document_stats.select("doc_id", "version.*", may_link.alias("may_link")),
        "documents",
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> dict:
        shingles, sizes = similarity.shingle_sets(batch)
        return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

    return stored(
        with_struct_fields(
            texts, batch_udf(compute_shingles, "shingles array<long>")("text")
        ).drop("text"),
        "sets",
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the prefix (rarest shared shingles) and equivalence class of each set with enough shared shingles.

    Equivalent sets have the same size and differ only in shingles that no other set contains, e.g. filled-in forms.
    They link to the same other sets, so the smallest id represents the class, with its document count as ``weight``.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_frequencies = aggregate_by_keys(
        postings, ["shingle"], F.count("*").alias("holders")
    ).filter("holders > 1")
    shared_by_set = (
        salted_join(postings, shingle_frequencies, ["shingle"], "set_id")
        .repartition("set_id")
        .groupBy("set_id")
    )
    sorted_shingles = shared_by_set.agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")
    )
    sets_with_sizes = sorted_shingles.join(
        sets.select("set_id", "n_shingles", "copies").hint("shuffle_hash"), "set_id"
    )
    overlap_slack = F.size("shared") - similarity.least_overlap()
    profiles = sets_with_sizes.filter(overlap_slack >= 0).select(
        "set_id",
        "n_shingles",
        "copies",
        F.size("shared").alias("n_shared"),
        F.slice("shared", 1, overlap_slack + 2).alias("prefix"),
        F.struct(
            "n_shingles", F.xxhash64("shared"), F.xxhash64("shared.shingle")
        ).alias("likeness"),
    )
    class_aggregates = [F.min("set_id").alias("node"), F.sum("copies").alias("weight")]
    return stored(
        with_group_aggregates(
            stored(profiles, "profiles"), ["likeness"], "set_id", *class_aggregates
        ),
        "prefixes",
    )


def choose_size_boundary(nodes: DataFrame) -> int:
    """Return the maximum light-set size that minimizes estimated cost, using four size buckets per power of two."""
    prefix_length = F.size("prefix").cast("long")
    list_entries = F.aggregate(
        F.slice("prefix.holders", 1, prefix_length - 1),
        F.lit(0.0),
        lambda acc, frequency: acc + frequency,
    )
    subset_cost = prefix_length * (prefix_length - 1) / 2
    scan_cost = prefix_length - 1 + _LIST_ENTRY_COST * list_entries
    size_buckets = nodes.groupBy(F.floor(4 * F.log2("n_shingles")))
    bucket_costs = size_buckets.agg(
        F.max("n_shingles"), F.max(prefix_length), F.sum(subset_cost - scan_cost)
    )
    extra_cost, candidates = 0.0, [(0.0, 0)]
    for _, max_size, max_prefix_length, cost_delta in sorted(bucket_costs.collect()):
        if max_prefix_length > _MAX_LIGHT_PREFIX_LENGTH:
            break
        extra_cost += cost_delta
        candidates.append((extra_cost, max_size))
    return min(candidates)[1]


def _build_signatures(
    nodes: DataFrame, similarity: SimilarityConfig, boundary: int
) -> DataFrame:
    """Return each set's subset and inverted-list signatures, with ``seeks`` marking those it probes for candidates.

    A light set that is large enough to link to a heavy one is also added to the inverted lists, but does not scan
    them. A set that can link through a single shingle always scans, as two-shingle subsets would miss that match.
    """
    is_light = F.col("n_shingles") <= boundary
    scans_lists = ~is_light | (similarity.least_overlap() < 2)
    is_indexed = scans_lists | (
        100 * F.col("n_shingles") >= similarity.percent * (boundary + 1)
    )
    subset_signatures = F.expr(
        "flatten(transform(rarest, (b, i) -> transform(slice(rarest, 1, i), a -> xxhash64(a, b))))"
    )
    list_signatures = F.slice(
        "rarest", 1, F.col("n_shared") - similarity.least_overlap() + 1
    )

    def build_entries(
        condition: Column, signatures: Column, is_probe: Column
    ) -> Column:
        selected = F.when(condition, signatures).otherwise(F.array())
        return F.transform(
            selected,
            lambda signature: F.struct(
                signature.alias("signature"), is_probe.alias("seeks")
            ),
        )

    entries = F.concat(
        build_entries(is_light, subset_signatures, F.lit(True)),
        build_entries(is_indexed, list_signatures, scans_lists),
    )
    return nodes.withColumn("rarest", F.col("prefix.shingle")).select(
        "node", F.inline(entries)
    )


def _compute_set_components(
    prefixes: DataFrame, links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked set's connected component and the number of documents in other sets that it links to."""
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(
        links.filter("node != root").select("node", "root").distinct()
    )
    links_within_class = 100 * F.col("n_shared").cast(
        "long"
    ) >= similarity.percent * F.expr("2 * n_shingles - n_shared")
    neighbour_count = F.nvl("partners", F.lit(0)) + F.when(
        links_within_class, F.expr("weight - copies")
    ).otherwise(0)
    nodes = (
        aggregate_by_keys(prefixes, ["node"])
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    linked_sets = salted_join(prefixes, nodes, ["node"], "set_id").filter(
        neighbour_count > 0
    )
    return linked_sets.select(
        "set_id",
        F.nvl("component", "node").alias("component"),
        neighbour_count.alias("partners"),
    )


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    ``n_links`` is the number of other documents a document is linked to, and ``component_id`` is the smallest id in
    its connected component. Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size forms one shingle; a null or blank text has no shingles and no links. Rows are deduplicated by id, keeping
    the text with the highest hash; rows with a null id and all other columns are dropped. ``boundary`` overrides the
    maximum size of a light set and does not affect the result. Empty input returns no rows.

    Counting links is quadratic in the size of a near-duplicate cluster. With ``count_links=False``, ``n_links`` is
    omitted and the same components are computed at a cost linear in that size.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", sanitized_text().alias("text")
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    duplicate_aggregates = [
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
    ]
    members = stored(
        with_group_aggregates(
            _prefilter_documents(texts, similarity),
            ["fingerprint"],
            "doc_id",
            *duplicate_aggregates,
        ),
        "members",
    )
    candidate_texts = texts.join(
        members.filter("may_link AND doc_id = set_id").hint("shuffle_hash"),
        ["doc_id", "content"],
    )
    sets = _build_shingle_sets(
        candidate_texts.dropDuplicates(["doc_id", "content"]), similarity
    )

    prefixes = _build_prefixes(sets, similarity)
    nodes = prefixes.filter("set_id = node")
    signatures = _build_signatures(
        nodes, similarity, choose_size_boundary(nodes) if boundary is None else boundary
    )
    node_sets = sets.join(nodes.select("set_id", "node", "weight"), "set_id")
    links = (tile_links if count_links else spanning_tile_links)(
        node_sets, signatures, similarity.percent
    )
    set_components = _compute_set_components(prefixes, links, similarity)

    exact_duplicate_count = F.when(
        F.col("n_shingles") > 0, F.col("copies") - 1
    ).otherwise(0)
    set_stats = aggregate_by_keys(members, ["set_id"]).join(
        set_components, "set_id", "left"
    )
    doc_components = salted_join(members, set_stats, ["set_id"], "doc_id").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.nvl("component", "set_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (exact_duplicate_count + F.nvl("partners", F.lit(0))).alias("n_links"),
    )
    return doc_components if count_links else doc_components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest id in each component, plus all rows with a null id. All columns are preserved."""
    representative_ids = (
        find_jaccard_components(docs, similarity, count_links=False)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    representative_docs = docs.join(
        representative_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    deduplicated = representative_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.xxhash64(sanitized_text())).alias("row")
    )
    return deduplicated.select("row.*").unionByName(
        docs.filter(F.col("doc_id").isNull())
    )
