"""Tests for secret detection against Python's `re`, and for incremental scans using the ledger."""

import random
import re
from dataclasses import replace

from linkflow.llm.secret_scan import BASE_RULES, RULES, Rule, SecretLedger
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, get_executed_plan, generate_prose, create_df

# All credentials in this file are fake test values and grant no access.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP" * 3
TEXTS = [
    f'é😀 Api_Key" : "{HEX}" and {ACCESS}, {HEX}{ACCESS}',
    f"{HEX[:15]} {ACCESS[:17]} password=elevenchars {ACCESS[:18]}",
    "token=secret: thisisnotfoundagain",
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY----- ftp://me:madeup@h",
    f"{generate_prose(random.Random(1), 10_000)} {HEX}",
    f"{HEX} " * 2_000,
    "nothing to see",
    "",
    None,
]
ROWS = [(0, TEXTS[0]), *enumerate(TEXTS), (None, TEXTS[1])]
VERSION_SCHEMA = "path string, commit int, text string"


def brute_force(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple]:
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_scans_full_text_of_every_row(spark, tmp_path):
    scanned = SecretLedger(spark, str(tmp_path)).scan(
        documents(spark, ROWS), ["doc_id"]
    )
    assert not re.search("Python|Arrow", get_executed_plan(scanned))
    assert collect_sorted_rows(scanned) == [
        (doc_id, brute_force(text)) for doc_id, text in ROWS
    ]
    assert brute_force(TEXTS[0])[:2] == [("assign", 3, 31), ("hex", 15, 31)]
    assert [len(brute_force(text)) for text in TEXTS[1:4]] == [1, 0, 2]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan_and_verify(rules: tuple[Rule, ...], versions: list[tuple]) -> list[int]:
        ledger = SecretLedger(spark, str(tmp_path), rules)
        actual = collect_sorted_rows(
            ledger.scan(create_df(spark, versions, VERSION_SCHEMA), ["path", "commit"])
        )
        assert actual == [
            (*version[:2], brute_force(version[2], rules)) for version in versions
        ]
        return sorted(len(entry.rule_versions) for entry in ledger.entries().collect())

    history = [
        ("a.cfg", 1, TEXTS[0]),
        ("a.cfg", 2, "removed"),
        ("copy.cfg", 2, TEXTS[0]),
    ]
    assert (
        scan_and_verify(BASE_RULES, history)
        == scan_and_verify(BASE_RULES, history)
        == [3, 3]
    )
    updated_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9]{10}"))
    assert scan_and_verify(updated_rules, [*history, ("new.cfg", 3, HEX)]) == [
        1,
        1,
        3,
        3,
        3,
    ]


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs = documents(spark, [(1, HEX)])
    ledger.update(docs, ["doc_id"])
    ledger.entries().write.mode("append").parquet(ledger.folder)
    assert collect_sorted_rows(ledger.scan(docs, ["doc_id"])) == [(1, [("hex", 0, 16)])]


def test_redaction_masks_only_matched_spans(spark, tmp_path):
    def mask_secrets(text: str | None) -> str | None:
        secret_offsets = {
            offset
            for _, start, end in brute_force(text)
            for offset in range(start, end)
        }
        marked_text = "".join(
            "\0" if n in secret_offsets else char for n, char in enumerate(text or "")
        )
        return text and re.sub("\0+", "***", marked_text)

    docs = documents(spark, ROWS)
    redacted = SecretLedger(spark, str(tmp_path)).redact(docs, ["doc_id"], "***")
    assert collect_sorted_rows(redacted) == [
        (row[0], mask_secrets(row[1]), *row[2:]) for row in collect_sorted_rows(docs)
    ]
    assert mask_secrets(TEXTS[0]) == 'é😀 ***" and ***, ***'


def test_detects_and_redacts_url_credentials_of_any_length(spark, tmp_path):
    # These logins are fake test values. The last text has no "@", so it contains no credentials.
    logins = [
        f"://me:{'z' * 200}@",
        f"://{'u' * 65}:madeup@",
        f"://{'u' * 10**5}:{'z' * 10**5}@",
    ]
    texts = [*(f"https{login}host" for login in logins), logins[2][:-1] * 5]
    ledger = SecretLedger(spark, str(tmp_path))
    docs = documents(spark, enumerate(texts))
    spans = [[("url_password", 5, 5 + len(login))] for login in logins]
    assert collect_sorted_rows(ledger.scan(docs, ["doc_id"])) == list(
        enumerate([*spans, []])
    )
    redacted_rows = collect_sorted_rows(
        ledger.redact(docs, ["doc_id"], "***"), "doc_id", "text"
    )
    assert redacted_rows == list(enumerate([*["https***host"] * 3, texts[3]]))


def test_empty_table_has_no_findings(spark, tmp_path):
    assert (
        SecretLedger(spark, f"{tmp_path}/new")
        .scan(documents(spark, []), ["doc_id"])
        .isEmpty()
    )
