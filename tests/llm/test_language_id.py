"""Test that host priors and declared languages resolve ambiguous texts, and that unambiguous text overrides both."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_df,
    random_text,
    read_sample_table,
)
from wickline.llm import queries
from wickline.llm.language_id import fit_trigram_model, identify_language
from wickline.llm.tables import read_table
from wickline.llm.web_pages import (
    extract_registered_domain,
    extract_page_texts,
    extract_tld,
)

VOCABULARIES = {
    "de": "und nicht schön zwischen über machen wirklich hotel".split(),
    "fr": "avec toujours beaucoup être où voilà quelque hotel".split(),
}
SCHEMA = "doc_id long, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(session):
    rows = [
        (doc_id, " ".join(words), lang)
        for doc_id, (lang, words) in enumerate(VOCABULARIES.items())
    ]
    train_df = make_df(session, rows, "doc_id long, text string, label string")
    return fit_trigram_model(train_df, train_df)


def test_combines_text_host_and_declared_language_signals(session, model):
    french = random_text(0, 30, VOCABULARIES["fr"])
    german = random_text(0, 30, VOCABULARIES["de"])
    cases = [
        ("hotel", "www.nord.example", None, "de"),
        ("hotel", "www.sud.example", None, "fr"),
        ("hotel", "new.nord.example", None, "de"),
        ("hotel", "new.sud.example", None, "fr"),
        ("hotel", "alone.de", None, "de"),
        ("hotel", "alone.fr", None, "fr"),
        ("hotel", "one.test", "de", "de"),
        ("hotel", "other.test", "FR", "fr"),
        (french, "www.nord.example", "de", "fr"),
        (german, None, "sw", "de"),
        ("совсем другой язык без примеров", "www.nord.example", "de", "und"),
        ("12 + 30", "www.nord.example", "de", "und"),
        (None, None, None, "und"),
    ]
    rows = [case[:3] for case in cases]
    for host, lang in [("www.nord.example", "de"), ("www.sud.example", "fr")]:
        rows += [
            (random_text(seed, 30, VOCABULARIES[lang]), host, lang)
            for seed in range(1, 30)
        ]
    docs = make_df(session, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)
    predictions = collect_sorted_by_id(
        identify_language(docs, model, "host", "declared")
    )[: len(cases)]
    assert [row["language"] for row in predictions] == [case[3] for case in cases]
    assert predictions[0]["probability"] > predictions[2]["probability"] > 0.6
    assert predictions[-1]["probability"] == predictions[-2]["probability"] == 0


def test_held_out_accuracy_on_sample_corpus(session, data_dir):
    docs = read_table(session, data_dir, "documents")
    model = fit_trigram_model(
        docs,
        docs.filter("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("label")),
    )
    predictions = collect_sorted_by_id(
        identify_language(docs.filter("doc_id % 2 = 1"), model, host="source")
    )
    assert np.mean([row["language"] == row["lang"] for row in predictions]) > 0.98


def test_sample_page_predictions_mostly_match_declared_language(session, data_dir):
    predictions = queries.page_languages(session, data_dir).collect()
    assert len(predictions) == read_table(session, data_dir, "pages").count()
    assert (
        np.mean([row.language == row.declared for row in predictions if row.declared])
        > 0.95
    )


def reference_buckets(text):
    letters = (
        b"\0"
        + re.sub(rb"[^a-z\x80-\xff]", b"\0", (text or "").lower().encode())
        + b"\0"
    )
    trigrams = (letters[i - 1 : i + 2] for i in range(len(letters)) if letters[i])
    return np.array(
        [int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams],
        int,
    )


def reference_languages(documents, pages):
    """Classify each page with Bayes' rule, assuming distinct (text, host, declared) tuples and no country-code TLDs."""
    languages = [*sorted({row["lang"] for row in documents}), "und"]
    counts = np.full((len(languages), 2**16), 1e-9)
    for row in documents:
        np.add.at(
            counts[languages.index(row["lang"])], reference_buckets(row["text"]), 1
        )
    log_probs = np.log(0.95 * counts / counts.sum(axis=1, keepdims=True) + 0.05 / 2**16)

    soft_counts = defaultdict(float)
    hierarchies = {}
    declared_likelihoods = []
    for page in pages:
        text, host, declared = page
        if len(buckets := reference_buckets(text)):
            scores = log_probs[:, buckets].sum(axis=1) / 3
            host_labels = host.split(".")
            likelihood = (
                np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
            )
            hierarchies[page] = [
                "corpus",
                ("suffix", host_labels[-1]),
                ("domain", *host_labels[-2:]),
                ("host", host),
                page,
            ]
            for level in hierarchies[page]:
                soft_counts[level] = soft_counts[level] + likelihood
            declared_likelihoods += (
                [likelihood[languages.index(declared) if declared in languages else -1]]
                if declared
                else []
            )
    reliability = (sum(declared_likelihoods) + 9) / (len(declared_likelihoods) + 10)
    predictions = dict.fromkeys(pages, ("und", 0))
    for page, hierarchy in hierarchies.items():
        posterior = np.full(len(languages), 1 / len(languages))
        declared = page[2] if page[2] in [*languages, None] else "und"
        for level, child_level in zip(hierarchy, hierarchy[1:]):
            posterior = soft_counts[level] - soft_counts[child_level] + 10 * posterior
            posterior /= posterior.sum()
        posterior *= soft_counts[page] * (
            reliability * (np.array(languages) == declared)
            + (1 - reliability) / len(languages)
        )
        predictions[page] = languages[posterior.argmax()], pytest.approx(
            posterior.max() / posterior.sum(), abs=1e-4
        )
    return predictions


def test_page_languages_matches_bayes_reference(session, data_dir):
    pages = collect_sorted_by_id(
        extract_page_texts(read_table(session, data_dir, "pages"))
    )
    pages = [(row["text"], row["host"], row["declared"]) for row in pages]
    expected = reference_languages(read_sample_table(data_dir, "documents"), set(pages))
    predictions = queries.page_languages(session, data_dir).orderBy("page_id").collect()
    assert [(row.language, row.probability) for row in predictions] == [
        expected[page] for page in pages
    ]


def test_short_text_probabilities_match_reference_with_priors_and_declared_languages(
    session, model
):
    documents = [
        {"lang": lang, "text": " ".join(words)} for lang, words in VOCABULARIES.items()
    ]
    texts = ["hotel", "hotel hotel", "tel", "und", "avec", "ho", "42"]
    declared_langs = [None, "de", "fr", "sw", None]
    pages = [
        (
            texts[n % 7],
            f"h{n % 4}.d{n % 6}.{'org' if n % 3 else 'net'}",
            declared_langs[n % 5],
        )
        for n in range(60)
    ]
    docs = make_df(
        session, [(doc_id, *page) for doc_id, page in enumerate(pages)], SCHEMA
    )
    predictions_df = identify_language(docs, model, "host", "declared")
    expected = reference_languages(documents, set(pages))
    assert [
        (row["language"], row["probability"])
        for row in collect_sorted_by_id(predictions_df)
    ] == [expected[page] for page in pages]


def test_distinguishes_hundreds_of_languages(session):
    rows = [
        (
            n,
            random_text(
                n, 60, [chr(0x4E00 + 64 * (n // 2) + offset) for offset in range(5)]
            ),
            f"l{n // 2}",
        )
        for n in range(400)
    ]
    docs = make_df(session, rows, "doc_id long, text string, label string")
    predictions_df = identify_language(
        docs.filter("doc_id % 2 = 1"),
        fit_trigram_model(docs, docs.filter("doc_id % 2 = 0")),
    )
    assert predictions_df.filter("language = label").count() == 200


def test_parses_html_and_urls(session):
    pages = [
        (
            0,
            "HTTPS://ann@Shop.Example.co.uk.:8/a?b",
            '<html x="1" LANG=de-AT><script>"<p>"</script><p>Tag&amp;</p>',
        ),
        (
            1,
            "example.fr/x",
            '<meta http-equiv="Content-Language" content="fr"><!-- <b> -->oui<style>open',
        ),
        (2, None, None),
        (3, "", ""),
        (
            4,
            "a.example",
            f'<html class="{"x" * 2_000_000}" lang="es">{"<b></b>" * 200_000}fin',
        ),
    ]
    texts_df = extract_page_texts(
        make_df(session, pages, "page_id long, url string, html string")
    )
    result_df = texts_df.orderBy("doc_id").select(
        "host",
        extract_registered_domain("host"),
        extract_tld("host"),
        "declared",
        F.trim("text"),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("shop.example.co.uk", "example.co.uk", "uk", "de", "Tag"),
        ("example.fr", "example.fr", "fr", "fr", "oui"),
        (None,) * 5,
        ("", "", "", None, ""),
        ("a.example", "a.example", "example", "es", "fin"),
    ]
