"""All credentials in these tests are fake."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pytest

from stargauge.execution import create_local_df
from stargauge.llm import queries, secret_ledger
from stargauge.llm.secret_ledger import BASE_RULES, BlobLedger
from tests.llm import made_up

HEX_DIGITS = "0123456789abcdef"
EDGE_CASE_TEXTS = [
    f'🙂é PassWord\' : "{HEX_DIGITS}" and apikey={HEX_DIGITS[:11]} and API_KEY={HEX_DIGITS[:12]}',
    "token=password: madeupmadeupmadeup",
    f"ſecret=madeupmadeupmadeup toKen=madeupmadeupmadeup token\t={HEX_DIGITS[:15]}",
    f"AKIA{'X' * 13} AKIA{'X' * 14} AKIAAKIA{'7' * 20}",
    f"{made_up.prose(0, 20_000)} {HEX_DIGITS * 3}",
]


def reference_spans(text: str) -> list[str]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_findings_match_reference_scan(spark, corpus, tmp_path):
    rows = corpus + made_up.make_rows(EDGE_CASE_TEXTS * 2, 20_000)
    expected = Counter()
    for row in rows:
        spans = reference_spans(row["text"] or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        joined_spans = ",".join(spans)
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(joined_spans.encode()).hexdigest(),
            joined_spans,
        ] += 1
    data_dir = made_up.write_documents(spark, tmp_path, rows)
    assert Counter(queries.secret_findings(spark, data_dir).collect()) == expected


def test_only_new_blobs_and_changed_rules_are_scanned(spark, tmp_path):
    def scan(history, rules):
        rows = [dict(zip(("path", "commit", "text"), version)) for version in history]
        versions_df = create_local_df(
            spark, rows, "path string, commit int, text string"
        )
        ledger = BlobLedger(spark, str(tmp_path), rules)
        results = ledger.scan(versions_df, ["path", "commit"]).collect()
        return (
            sorted(row[:2] for row in results if row.findings),
            ledger.scanned_pairs(),
        )

    history = [("a", 1, HEX_DIGITS), ("a", 2, "removed"), ("copy", 2, HEX_DIGITS)]
    assert scan(history, BASE_RULES) == ([("a", 1), ("copy", 2)], 2 * 3)
    history += [("moved", 3, HEX_DIGITS), ("b", 3, HEX_DIGITS * 2)]
    assert scan(history, BASE_RULES) == (
        [("a", 1), ("b", 3), ("copy", 2), ("moved", 3)],
        3 * 3,
    )
    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32))
    assert scan(history, stricter_rules) == ([("b", 3)], 3 * 4)
    assert scan(history[:1], BASE_RULES) == ([("a", 1)], 3 * 4)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_each_blob_rule_pair_is_scanned_exactly_once(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    scan_counts = Counter()
    original_scan = secret_ledger._scanned

    def scan_spy(pending_df, rules):
        scan_counts.update(
            (row.text, version) for row in pending_df.collect() for version in row.rules
        )
        return original_scan(pending_df, rules)

    monkeypatch.setattr(secret_ledger, "_scanned", scan_spy)
    monkeypatch.setattr("stargauge.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    texts = [
        None,
        "",
        HEX_DIGITS,
        HEX_DIGITS,
        HEX_DIGITS,
        *(f"text {n}" for n in range(40)),
    ]
    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32))
    expected = set()
    for n_texts, rules in [
        (12, BASE_RULES),
        (13, BASE_RULES),
        (15, stricter_rules),
        (45, stricter_rules),
    ]:
        docs_df = made_up.make_documents_df(spark, made_up.make_rows(texts[:n_texts]))
        BlobLedger(spark, str(tmp_path), rules).scan(docs_df)
        expected |= {
            (text or "", rule.version) for text in texts[:n_texts] for rule in rules
        }
        assert scan_counts == Counter(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_redaction_masks_overlaps_and_known_formats(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("stargauge.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    cases = {
        f"é token={HEX_DIGITS}XYZ, {HEX_DIGITS}!": "é #, #!",
        "a -----BEGIN PRIVATE KEY-----\nmade+up\n-----END PRIVATE KEY----- b": "a # b",
        f"eyJmadeupxx.eyJmadeupxx.madeupxx ghp_{'x' * 36} Bearer {'y' * 20}": "# # #",
        "see db://user:madeup@host": "see db#host",
        "clean": "clean",
        None: None,
    }
    docs_df = made_up.make_documents_df(spark, made_up.make_rows(cases) * 2)
    redacted_df = BlobLedger(spark, str(tmp_path)).redact(
        docs_df, mask="#", length_col="n_chars"
    )
    expected_df = made_up.make_documents_df(
        spark, made_up.make_rows(cases.values()) * 2
    )
    assert redacted_df.dtypes == docs_df.dtypes and Counter(
        redacted_df.collect()
    ) == Counter(expected_df.collect())


def test_empty_input_adds_no_ledger_entries(spark, no_docs, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    assert ledger.scan(no_docs).collect() == [] and ledger.scanned_pairs() == 0
