"""Test that secret scanning is incremental and matches a regex reference. All credentials are fake."""

import re
from dataclasses import replace

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    load_sample_and_edge_case_texts,
    sha256,
    write_corpus,
)
from wickline.llm import queries, secret_ledger
from wickline.llm.secret_ledger import SecretScanCache, redact_secrets
from wickline.llm.secret_rules import BASE_RULES

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TRICKY_TEXTS = [
    "token=token = abcdefgh, \U0001f600 PassWord': 'abcde' API_KEY:abcdef toKen=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X' * 16}y {'a' * 23} secret={'0f' * 12}",
]


def reference_report(doc_id: int, text: str) -> dict:
    findings = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for rule_index, kind, pattern, min_length in [
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ]:
        matches = re.finditer(pattern, text)
        findings += [
            (match.start(), rule_index, kind, match.end())
            for match in matches
            if len(match[0]) >= min_length
        ]
    spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)
    )
    counts = {f"n_{kind}": spans.count(kind) for kind in ("assign", "access", "hex")}
    return {"doc_id": doc_id, **counts, "base_sha256": sha256(spans), "spans": spans}


def test_report_matches_regex_reference(session, data_dir, tmp_path):
    texts = load_sample_and_edge_case_texts(data_dir, *TRICKY_TEXTS, *TRICKY_TEXTS)
    expected = [
        reference_report(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_by_id(
            queries.secret_findings(session, write_corpus(tmp_path, texts))
        )
        == expected
    )


def test_scans_only_uncached_blob_and_rule_version_pairs(
    session, tmp_path, monkeypatch
):
    history = [
        ("a", 1, "token=abcdef"),
        ("a", 2, "clean"),
        ("b", 2, "token=abcdef"),
        ("a", 3, "token=abcdef"),
    ]

    def scan(rows: list, rules: tuple) -> tuple[list, int]:
        cache = SecretScanCache(session, str(tmp_path / "ledger"), rules)
        findings_df = cache.scan(
            make_df(session, rows, "path string, revision int, text string"),
            ["path", "revision"],
        )
        leaks = sorted(
            (row.path, row.revision)
            for row in findings_df.collect()
            for _ in row.secrets
        )
        return leaks, sum(len(entry.rules) for entry in cache.entries().collect())

    expected_leaks = [("a", 1), ("a", 3), ("b", 2)]
    assert (
        scan(history, BASE_RULES)
        == scan(history, BASE_RULES)
        == (expected_leaks, 2 * 3)
    )
    history.append(("c", 4, "secret: abcdefgh"))
    assert scan(history, BASE_RULES) == ([*expected_leaks, ("c", 4)], 3 * 3)
    monkeypatch.setattr(secret_ledger, "MAX_BROADCAST_BLOBS", 0)
    assert scan(history, (replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:])) == (
        [("c", 4)],
        3 * 3 + 3,
    )


def test_detects_known_formats_and_redacts_only_secret_values(session, tmp_path):
    payload = "QwErTyUiOpAsDfGhJkLzXcVbNm0918273645"
    pem_suffix = "TEST PRIVATE KEY-----"
    cases = {
        f"é gh{'p'}_{payload} é": ("service_token", "é [SECRET] é"),
        "see https://ann:opensesame@host.example/x": (
            "url_password",
            "see https://ann:[SECRET]@host.example/x",
        ),
        f"ftp://{'u' * 500}:{'p' * 5_000}@host": (
            "url_password",
            f"ftp://{'u' * 500}:[SECRET]@host",
        ),
        f"eyJ{payload * 100}.eyJ{payload}.{payload}": ("jwt", "[SECRET]"),
        f"{'eyJ-' * 200_000} eyJ{payload}.eyJ{payload}.{payload}": (
            "jwt",
            f"{'eyJ-' * 200_000} [SECRET]",
        ),
        f"Bearer {payload}": ("bearer", "Bearer [SECRET]"),
        f"eyJ{payload}.eyJ{payload}.{payload}!": ("jwt", "[SECRET]!"),
        f"-----BEGIN {pem_suffix}\n{payload}\nQQ==\n-----END {pem_suffix}.": (
            "private_key",
            "[SECRET].",
        ),
        f"token = '{'0f' * 15}'": ("assign,hex", "token = '[SECRET]'"),
        f"Bearer {'la' * 20}": ("", f"Bearer {'la' * 20}"),
        None: ("", None),
    }
    rows = collect_sorted_by_id(
        redact_secrets(
            SecretScanCache(session, str(tmp_path)).scan(
                make_documents_df(session, cases)
            )
        )
    )
    assert [
        (",".join(finding["kind"] for finding in row["secrets"]), row["text"])
        for row in rows
    ] == list(cases.values())
