"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from quotemill.llm.queries import secret_ledger_scan
from quotemill.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from tests.llm.support import make_documents_df, edge_case_documents
from tests.support.results import sort_rows, collect_sorted_rows, read_table_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789ab" * 2

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)

# Base rule kind -> (regex, capture group holding the secret, minimum secret length).
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_digest(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_query_matches_reference_patterns(spark, small_dir, tmp_path):
    fragments = [
        "token",
        "API_Key",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        "'",
        " ",
        "😀",
        "abcde",
    ]
    fragments += [
        "f",
        "\n",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY,
        HEX_KEY[:-1],
        "secret=",
    ]
    rows = [
        (n, "".join(random.Random(n).choices(fragments, k=12))) for n in range(100, 600)
    ]
    rows += [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    rows += edge_case_documents()
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = secret_ledger_scan(spark, str(tmp_path)).drop("spans")
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *reference_digest(text)) for doc_id, text in rows
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    text = f"😀 token = '{HEX_KEY}' password=short"
    make_documents_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_sorted_rows(secret_ledger_scan(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rules, *revisions):
        ledger = SecretLedger(spark, f"{tmp_path}/ledger", rules)
        revisions_df = spark.createDataFrame(
            revisions, "path STRING, revision INT, text STRING"
        )
        findings_df = ledger.scan(revisions_df)
        n_pairs = sum(len(entry.rules) for entry in ledger.entries().collect())
        return (
            collect_sorted_rows(
                findings_df.select("row.path", "row.revision", "findings.kind")
            ),
            n_pairs,
        )

    initial_rows = [
        ("a", 1, f"token={HEX_KEY}"),
        ("b", 1, f"token={HEX_KEY}"),
        ("a", 2, "removed"),
    ]
    expected = [("a", 1, ["assign", "hex"]), ("a", 2, []), ("b", 1, ["assign", "hex"])]
    assert (
        scan(BASE_RULES, *initial_rows)
        == scan(BASE_RULES, *initial_rows)
        == (expected, 2 * 3)
    )

    stricter_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{32,}"))
    expected = [
        ("a", 1, ["assign"]),
        ("a", 2, []),
        ("b", 1, ["assign"]),
        ("c", 3, ["access"]),
    ]
    assert scan(stricter_rules, *initial_rows, ("c", 3, ACCESS_KEY)) == (
        expected,
        2 * 3 + 2 + 3,
    )


@pytest.mark.usefixtures("as_if_large")
def test_redaction_changes_only_secrets(spark, tmp_path):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    redactions = {
        HEX_KEY: "*",
        f"😀 token = '{HEX_KEY}xyz', {ACCESS_KEY}{HEX_KEY}.": "😀 token = '*', *.",
        f"key:\n{key_block}\nend": "key:\n*\nend",
        "see https://ann:made-up@example.org/": "see https://ann:*@example.org/",
        "Bearer eyJtYWRlIHVw.eyJtYWRlIHVw.bWFkZSB1cA": "Bearer *",
    }

    def make_df(texts):
        docs = make_documents_df(
            spark, edge_case_documents() + [(5, text) for text in texts] * 2
        )
        return docs.selectExpr(
            "*", "bigint(length(text)) AS n_chars", "map(1, 2) AS covered"
        )

    redacted_df = SecretLedger(spark, f"{tmp_path}/ledger").redact(
        make_df(redactions), "*"
    )
    assert redacted_df.dtypes == make_df(redactions).dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_df(redactions.values())
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_sorted_rows(
            SecretLedger(spark, f"{tmp_path}/ledger").redact(
                make_documents_df(spark, [])
            )
        )
        == []
    )


def test_redaction_matches_per_character_reference(spark, tmp_path):
    rng = random.Random(3)
    rules = [Rule("run", "a+b"), Rule("inner", "ab+c?"), Rule("wide", "c[^c]{0,300}c")]
    lengths = [0, 1, 255, 256, 257, 512, *range(2, 2000, 37)]
    texts = [
        "".join(rng.choices("abc\né😀", [30, 30, 1, 20, 20, 20], k=n)) for n in lengths
    ]

    def reference_redact(text):
        masked_positions = {
            i for rule in rules for span in rule.spans(text) for i in range(*span)
        }
        return re.sub(
            "#+",
            "#",
            "".join("#" if i in masked_positions else c for i, c in enumerate(text)),
        )

    ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
    redacted_df = ledger.redact(
        make_documents_df(spark, list(enumerate(texts))), "#"
    ).select("doc_id", "text")
    assert collect_sorted_rows(redacted_df) == sort_rows(
        enumerate(map(reference_redact, texts))
    )


def test_redacts_every_key_in_large_document(spark, tmp_path):
    # Fake keys, comparable in number to the checksums in a large lock file.
    text = "".join(f"é {n:040x}\n" for n in range(100_000))
    redacted_df = SecretLedger(spark, str(tmp_path / "ledger")).redact(
        make_documents_df(spark, [(1, text)])
    )
    assert redacted_df.first().text == "é <SECRET>\n" * 100_000


def test_malformed_utf8_does_not_shift_redaction_offsets(spark, tmp_path):
    # A fake key preceded by deliberately invalid UTF-8 bytes.
    raw_df = spark.createDataFrame(
        [(b"\xf0 \xe2 " + b"0f" * 16 + b" stays",)], "text BINARY"
    )
    docs = raw_df.selectExpr("CAST(text AS STRING) AS text")
    redacted_df = SecretLedger(spark, str(tmp_path / "ledger")).redact(docs)
    assert redacted_df.first().text == "\ufffd \ufffd <SECRET> stays"
