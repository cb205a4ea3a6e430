"""Language identification that combines all evidence about a document using Bayes' rule.

The likelihood is the product of the text's byte trigram likelihood and the likelihood of the language declared in
its markup. The prior is estimated from other documents on the same host, with hierarchical smoothing over domain,
top-level domain (TLD) and corpus. Both the priors and the reliability of declarations are estimated from the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    batch_udf,
    content_key,
    map_slices,
    sanitized_text,
    with_struct_fields,
)
from wickline.llm.examples import sample_labelled_examples
from wickline.llm.groups import (
    salted_join,
    join_results,
    deduplicate_by_key,
    stored,
    aggregate_by_keys,
    with_group_aggregates,
)
from wickline.llm.web_pages import (
    COUNTRY_LANGUAGES,
    extract_registered_domain,
    extract_tld,
)
from wickline.llm.words import to_list_array, sum_runs, translate, to_utf8_buffer

UNDETERMINED = "und"

# Pseudo-count, in documents, that weights each level's prior against the counts of the level below.
SMOOTHING = 10.0
# Prior probability mass that a country-code TLD assigns to its language, before any documents are counted.
COUNTRY_PRIOR_WEIGHT = 0.5

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_TRIGRAM_NOISE_RATE = 0.05
_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)


@dataclass(frozen=True)
class TrigramModel:
    """Hashed trigram counts per language. The last language is a catch-all for unknown languages.

    Only observed ``cells`` are stored, so model size scales with the training data, not the number of languages.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    counts: np.ndarray

    def log_likelihoods(self, language_index: int) -> np.ndarray:
        """Return one language's log-likelihood per bucket. The distribution is uniform if it has no trigrams."""
        cell_range = slice(
            *np.searchsorted(
                self.cells, [language_index * _BUCKETS, (language_index + 1) * _BUCKETS]
            )
        )
        counts = np.full(_BUCKETS, 1e-9)
        counts[self.cells[cell_range] % _BUCKETS] = self.counts[cell_range]
        return np.log(
            (1 - _TRIGRAM_NOISE_RATE) * counts / counts.sum()
            + _TRIGRAM_NOISE_RATE / _BUCKETS,
            dtype=np.float32,
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and the trigram count per text."""
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    letters = translate(data, _LETTER_TABLE).astype(np.uint32)
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    buckets = trigrams[letters > 0] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), sum_runs(letters > 0, np.diff(offsets))


def fit_trigram_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TrigramModel:
    """Fit trigram counts on up to ``max_examples`` documents, using the ``label`` column of ``labels`` as the language."""
    known_labels = labels.filter(F.col("label").cast("string") != UNDETERMINED)
    examples = sample_labelled_examples(docs, known_labels, "string", max_examples)
    languages = sorted(
        row.label for row in examples.select("label").distinct().collect()
    )

    def count_trigrams(texts: pa.Array, text_labels: pa.Array) -> dict:
        buckets, trigram_counts = _hash_trigrams(texts)
        language_ids = np.repeat(
            pc.index_in(text_labels, pa.array(languages)).cast(pa.int64()),
            trigram_counts,
        )
        return dict(
            zip(
                ["cell", "count"],
                pc.value_counts(language_ids * _BUCKETS + buckets).flatten(),
            )
        )

    cells = (
        map_slices(
            examples.select("text", "label"), count_trigrams, "cell long, count long"
        )
        .groupBy("cell")
        .sum("count")
    )
    cell_ids, totals = cells.toArrow().sort_by("cell").columns
    return TrigramModel(
        (*languages, UNDETERMINED), cell_ids.to_numpy(), totals.to_numpy()
    )


def _text_likelihoods(model: TrigramModel) -> Column:
    """Return a struct of ``likelihood``, normalized to sum to 1, and ``votes``, a copy zeroed for texts without letters."""

    def compute_likelihoods(texts: pa.Array) -> dict:
        buckets, trigram_counts = _hash_trigrams(texts)
        tables = map(model.log_likelihoods, range(len(model.languages)))
        # Trigrams overlap, so each byte has been counted three times.
        log_probs = (
            np.column_stack(
                [sum_runs(table.take(buckets), trigram_counts) for table in tables]
            )
            / 3
        )
        likelihood = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        lengths = np.full(len(texts), len(model.languages))
        votes = likelihood * (trigram_counts > 0)[:, None]
        return {
            "likelihood": to_list_array(likelihood.ravel(), lengths),
            "votes": to_list_array(votes.ravel(), lengths),
        }

    return batch_udf(
        compute_likelihoods, "likelihood array<double>, votes array<double>"
    )(sanitized_text())


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _l1_normalize(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return _bind_once(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return _bind_once(vector, divide_by_sum)


def _elementwise_sum(col_name: str, length: int) -> Column:
    return F.array(
        *(F.nvl(F.sum(F.col(col_name)[i]), F.lit(0.0)) for i in range(length))
    )


def _updated(prior: Column, votes: Column | str, child_votes: str) -> Column:
    """Return one level's Dirichlet posterior, excluding ``child_votes``, which are counted at the level below."""
    other_votes = F.zip_with(
        votes, child_votes, lambda total, child: F.greatest(total - child, F.lit(0.0))
    )
    return _l1_normalize(
        F.zip_with(other_votes, prior, lambda count, prob: count + SMOOTHING * prob)
    )


def _biased_prior(
    language: Column, languages: Column, weight: float, base: Column
) -> Column:
    """Assign ``weight`` to ``language`` and distribute the remaining mass over all languages according to ``base``."""
    return F.zip_with(
        languages,
        base,
        lambda name, prob: F.when(name == language, weight).otherwise(0)
        + (1 - weight) * prob,
    )


def _compute_host_priors(
    evidence: DataFrame, languages: tuple[str, ...], corpus_votes: list[float]
) -> DataFrame:
    """Return each host's summed ``host_votes`` and its ``prior`` from the domain, TLD and corpus levels."""
    n_languages = len(languages)
    language_array = F.lit(list(languages))
    hosts = aggregate_by_keys(
        evidence, ["host"], _elementwise_sum("votes", n_languages).alias("host_votes")
    )
    hosts = stored(
        hosts.withColumns(
            {"domain": extract_registered_domain("host"), "suffix": extract_tld("host")}
        ),
        "hosts",
    )
    suffixes = aggregate_by_keys(
        hosts,
        ["suffix"],
        _elementwise_sum("host_votes", n_languages).alias("suffix_votes"),
    )
    hosts = with_group_aggregates(
        hosts,
        ["domain"],
        "host",
        _elementwise_sum("host_votes", n_languages).alias("domain_votes"),
    )
    hosts = salted_join(hosts, suffixes, ["suffix"], "host")

    tld_languages = F.create_map(
        *(F.lit(name) for entry in COUNTRY_LANGUAGES.items() for name in entry)
    )
    prior = _updated(
        F.lit([1 / n_languages] * n_languages), F.lit(corpus_votes), "suffix_votes"
    )
    prior = _l1_normalize(
        _biased_prior(
            F.try_element_at(tld_languages, "suffix"),
            language_array,
            COUNTRY_PRIOR_WEIGHT,
            prior,
        )
    )
    prior = _updated(
        _updated(prior, "suffix_votes", "domain_votes"), "domain_votes", "host_votes"
    )
    return hosts.select("host", "group_rows", "host_votes", prior.alias("prior"))


def identify_language(
    docs: DataFrame,
    model: TrigramModel,
    host: str | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Add the most probable ``language`` of each text and its ``probability``.

    ``host`` and ``declared`` optionally name the columns holding the host name and the declared language code.
    Null declarations are ignored, and null hosts are grouped as one host. Texts that match no known language are
    labelled ``und``. Texts without letters, including null and empty ones, are ``und`` with probability 0. Ties are
    broken by language name. Duplicate texts with the same host and declaration are counted once.
    """
    host_name = (
        F.nvl(F.lower(F.col(host).cast("string")), F.lit("")) if host else F.lit("")
    )
    declared_lang = F.lower(F.col(declared)) if declared else F.lit(None).cast("string")
    declared_lang = F.when(declared_lang.isin(*model.languages), declared_lang).when(
        declared_lang != "", UNDETERMINED
    )
    key = content_key(host_name, declared_lang)
    n_languages = len(model.languages)
    language_array = F.lit(list(model.languages))

    evidence = docs.select(
        key.alias("key"), host_name.alias("host"), declared_lang.alias("claim"), "text"
    )
    evidence = with_struct_fields(evidence, _text_likelihoods(model))
    evidence = stored(
        deduplicate_by_key(evidence, "host", "claim", "likelihood", "votes"), "evidence"
    )

    # Estimate declaration accuracy from the texts, smoothed with a prior of 9 correct out of 10.
    matching_votes = F.sum(
        F.element_at(
            "votes", F.array_position(language_array, F.col("claim")).cast("int")
        )
    )
    declared_votes = F.sum(
        F.when(F.col("claim").isNotNull(), _array_sum(F.col("votes")))
    )
    accuracy_expr = F.nvl((matching_votes + 9) / (declared_votes + 10), F.lit(0))
    corpus_votes, accuracy = evidence.agg(
        _elementwise_sum("votes", n_languages), accuracy_expr
    ).first()
    with_priors = salted_join(
        evidence,
        _compute_host_priors(evidence, model.languages, corpus_votes),
        ["host"],
        "key",
    )

    posterior = _updated(F.col("prior"), "host_votes", "votes")
    for factor in (
        F.col("likelihood"),
        _biased_prior(
            F.col("claim"),
            language_array,
            accuracy,
            F.lit([1 / n_languages] * n_languages),
        ),
    ):
        posterior = F.zip_with(posterior, factor, lambda left, right: left * right)
    max_posterior = F.array_max("posterior")
    has_letters = F.array_max("votes") > 0
    best_language = F.element_at(
        language_array, F.array_position("posterior", max_posterior).cast("int")
    )
    predictions = with_priors.withColumn("posterior", _l1_normalize(posterior)).select(
        "key",
        "group_rows",
        F.when(has_letters, best_language).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letters, max_posterior).otherwise(0.0).alias("probability"),
    )
    joined, result_col = join_results(docs, key, predictions)
    return joined.withColumns(
        {field: F.col(result_col)[field] for field in ("language", "probability")}
    ).drop(result_col)


def is_identified(min_probability: float = 0.8) -> Column:
    """Return whether ``identify_language`` predicted a known language with at least ``min_probability``."""
    return (F.col("language") != UNDETERMINED) & (
        F.col("probability") >= min_probability
    )
