"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, unhex

from airlens.llm.queries import secret_spans
from airlens.llm.secret_scan import scan_secrets
from tests.compare import to_records, values
from tests.llm import brute_force
from tests.llm.samples import documents, get_physical_plan, with_clashing_columns

HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Rm2xK9vT4bN8zL1cW5yH3d"


def collect_spans_by_doc_id(scan):
    return {
        row["doc_id"]: [
            (s["kind"], s["start"], s["end"], s["verdict"]) for s in row["secrets"]
        ]
        for row in to_records(scan.annotated())
    }


def test_base_spans_match_regex_reference():
    rng = random.Random(4)
    parts = ["token", "PassWord", "api_key", "apiKey", "toKen", " = ", *"=:\"' \n"]
    parts += [
        "😀",
        "é",
        "short",
        "abc",
        "AKIA",
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:23],
        HEX_TOKEN[:24],
        "==",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "token=token: abcdefgh",
        None,
        "",
        f"{'é ' * 500_000}{HEX_TOKEN} {'a' * 300_000}",
    ]
    scan = scan_secrets(documents(enumerate(texts)))
    spans_by_doc_id = collect_spans_by_doc_id(scan)
    for doc_id, text in enumerate(texts):
        base_spans = [
            span[:3] for span in spans_by_doc_id[doc_id] if span[0] != "opaque"
        ]
        assert base_spans == brute_force.find_secret_spans(text)
    assert not any(
        operator in get_physical_plan(scan.redacted())
        for operator in ("Python", "Arrow")
    )


def test_counts_and_checksum_handle_all_unicode_and_duplicate_rows(spark, tmp_path):
    characters = "".join(chr(n) for n in range(0x110000) if not 0xD800 <= n <= 0xDFFF)
    secrets = f"Token='{HEX_TOKEN}' api_key : {FAKE_AWS_ACCESS_KEY}"
    texts = [
        f"{characters[n : n + 4096]}{secrets}" * 2
        for n in range(0, len(characters), 4096)
    ]
    rows = [*enumerate([*texts, "", None]), (0, texts[0]), (1, secrets), (-1, texts[0])]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_counts_and_checksum(text):
        spans = brute_force.find_secret_spans(text, whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return (*counts, sha256(serialized_spans.encode()).hexdigest())

    columns = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    actual = values(secret_spans(spark, str(tmp_path)), *columns)
    assert sorted(actual) == sorted(
        (doc_id, *compute_counts_and_checksum(text)) for doc_id, text in rows
    )


def test_serialized_assignment_span_covers_keyword_and_value(spark, tmp_path):
    text = f"é Token = '{HEX_TOKEN}' secret=short {FAKE_AWS_ACCESS_KEY}"
    documents([(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:2:43,hex:11:43,access:58:78"
    actual = values(secret_spans(spark, str(tmp_path)), "spans", "base_sha256")
    assert actual == [(expected_spans, sha256(expected_spans.encode()).hexdigest())]


def test_repository_and_owner_counts_determine_verdict_and_opaque_token_reporting():
    multi_owner_rows = [
        (n, f"{FAKE_AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN[::-1]}", f"owner{n % 4}")
        for n in range(300)
    ]
    single_owner_rows = [
        (n, f"{HEX_TOKEN} {HIGH_ENTROPY_TOKEN}", "acme") for n in range(300, 320)
    ]
    rare_rows = [
        (400, "secret=fork3d", "a"),
        (401, "secret=fork3d", None),
        (402, "token=changeme", "a"),
    ]
    clean_rows = [
        (500, "AbstractSingletonProxyFactoryBean2 docs/Tutorials/Version10/Index", "a")
    ]
    scan = scan_secrets(
        documents(
            multi_owner_rows
            + single_owner_rows
            + single_owner_rows
            + rare_rows
            + clean_rows
        )
    )
    spans_by_doc_id = collect_spans_by_doc_id(scan)
    assert spans_by_doc_id[0] == [("access", 0, 20, "example")]
    assert spans_by_doc_id[300] == [("hex", 0, 32, "live"), ("opaque", 33, 57, "live")]
    assert spans_by_doc_id[401] == [("assign", 7, 13, "shared")]
    assert spans_by_doc_id[402] == [("assign", 6, 14, "placeholder")]
    assert spans_by_doc_id[500] == []
    counts = values(
        scan.findings.filter("id in (0, 300)"), "n_repositories", "n_owners"
    )
    assert counts == [(20, 1), (20, 1), (300, 4)]


def test_redaction_preserves_rows_and_surrounding_text():
    texts = [
        f'😀 token = "{HEX_TOKEN}" and {FAKE_AWS_ACCESS_KEY}',
        f"secret=x{HEX_TOKEN}-{HIGH_ENTROPY_TOKEN}!",
        "clean",
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        (None, FAKE_AWS_ACCESS_KEY),
        (2, FAKE_AWS_ACCESS_KEY),
        (2, FAKE_AWS_ACCESS_KEY),
    ]
    docs = with_clashing_columns(documents(rows))
    redacted = scan_secrets(docs).redacted()
    assert redacted.columns == docs.columns and set(values(redacted, "cuts")) == {
        "kept"
    }
    assert values(redacted, "doc_id", "text") == [
        (0, '😀 token = "[LIVE]" and [LIVE]'),
        (1, "secret=[LIVE]!"),
        (2, "[LIVE]"),
        (2, "[LIVE]"),
        (2, "clean"),
        (3, ""),
        (4, None),
        (None, "[LIVE]"),
    ]


def test_redaction_can_skip_example_credentials():
    example_rows = [(n, FAKE_AWS_ACCESS_KEY, f"owner{n}") for n in range(5)]
    scan = scan_secrets(
        documents(
            [
                *example_rows,
                (5, f"{FAKE_AWS_ACCESS_KEY} {HEX_TOKEN} {FAKE_AWS_ACCESS_KEY}", "acme"),
            ]
        )
    )
    assert values(scan.redacted(keep=["example"]), "doc_id", "text") == [
        *(row[:2] for row in example_rows),
        (5, f"{FAKE_AWS_ACCESS_KEY} [LIVE] {FAKE_AWS_ACCESS_KEY}"),
    ]


def test_long_checksum_list_is_fully_redacted():
    lines = [f"paquete-ñ{n} {{}}" for n in range(60_000)]
    listing = "\n".join(line.format(f"{n + 1:040x}") for n, line in enumerate(lines))
    (redacted,) = values(scan_secrets(documents([(1, listing)])).redacted(), "text")
    assert redacted.split("\n") == [line.format("[LIVE]") for line in lines]


def test_invalid_utf8_does_not_shift_redaction_offsets():
    # Deliberately invalid UTF-8: lead bytes without their continuation bytes.
    raw = [b"\xf0 \xe2 " + FAKE_AWS_ACCESS_KEY.encode() + b" end", b"\xf0 clean"]
    docs = documents(enumerate(map(bytes.hex, raw)))
    redacted = scan_secrets(
        docs.withColumn("text", unhex("text").cast("string"))
    ).redacted()
    assert values(
        redacted.withColumn("text", col("text").cast("binary")), "doc_id", "text"
    ) == [
        (0, "\ufffd \ufffd [LIVE] end".encode()),
        (1, raw[1]),
    ]


def test_empty_input_returns_empty_result():
    assert scan_secrets(documents([])).annotated().isEmpty()
