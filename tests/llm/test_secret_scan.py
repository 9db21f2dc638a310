"""Tests for secret detection and redaction. All credentials are synthetic and grant no access."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutlake.llm import jobs
from scoutlake.llm.secret_scan import PATTERNS, find_secrets, redact_secrets, scan_text
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "API_key",
    "toKen",
    "AKIA",
    "MADEUP123",
    "0123abcd",
    *"=:\"' \n+(){}$<>,é😀x",
]


def find_reference_spans(text):
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[0])


def find_secret_values(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in scan_text(text, 0.5)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_known_patterns_are_always_reported(text):
    assert [
        secret[:3] for secret in scan_text(text, 0.5) if secret.kind in PATTERNS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "layout",
    [
        'DB_PWD = "{}"',
        "It's prose, isn't it? const signingKey: string = '{}';",
        'config["auth"] := `{}`',
        '{{"user": "x", "passphrase": "{}"}}',
        "db:\n  credentials: {}\n",
        "'pass' => r'''{}'''",
        "run --access-key={} now",
        "<Password>{}</Password>",
        '<add key="MailPassword" value="{}"/>',
        "- name: MASTER_KEY\n  value: {}",
        "define('AUTH_SALT', '{}');",
        'login(user).setPassword("{}")',
        'connect(host="h", pwd="{}")',
        "login --verbose --password {} --user x",
        "run --env DB_PWD={} image",
        "FROM base\nENV DB_PWD {}\n",
        '#define WIFI_PASS "{}"',
        "Authorization: Bearer {}\n",
        'fetch --header "Authorization: Basic {}"',
        'target = "Server=db.example;Uid=x;Pwd={};"',
        'url = "postgres://user:{}@db.example/shop"',
        "private_key: |-\n  {}\nuser: x",
        "script: |\n  cd app\n  export DB_PWD={}\n",
        "source = '''\nsettings = `{{\"pwd\": \"{}\"}}`\n'''",
    ],
)
def test_detects_hardcoded_secrets_across_syntaxes(layout):
    assert find_secret_values(layout.format("m4de!up#77")) == [
        ("literal", "m4de!up#77")
    ]


@pytest.mark.parametrize(
    "code",
    [
        'a = "m4de"\nb = a\nc = "!up#77"\npwd = b + c',
        "a=m4de\nc='!up#77'\nexport PWD_OF_DB=\"${a}${c}\"",
        'def log_in():\n    pwd = f"{a}{c}"\na = "m4de"; c = "!up#77"',
        "$a = 'm4de'; $c = '!up#77'; $pwd = $a . $c;",
        'a = "overwritten 1"\na = "m4de"\na += "!up#77"\npwd = a',
        'a = "m4de"; c = "!up#77"; note = "a: replaced"; pwd = a + c',
        'a = "m4de"; c = "!up#77"; url = f"https://user:{a}{c}@host.example"',
    ],
)
def test_detects_secrets_through_constant_propagation(code):
    assert find_secret_values(code) == [
        ("propagated", "m4de"),
        ("propagated", "!up#77"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        'title = "m4de!up#77"',
        'password_file = "/etc/m4de/up"',
        'monkey = "m4de!up#77"',
        'pwd = os.environ["DB_PWD"]',
        'pwd = read_pwd("prompt 1")',
        'pwd = "${DB_PWD}"',
        'pwd = "<your password 1>"',
        'pwd = "xxxxxxxx"',
        'pwd == "m4de!up#77"',
        'key = "customer_name"',
        'password_error = "Please try again"',
        "The secret: patience. " + generate_text(1),
        "It was a secret--password protected, they said.",
        'prompt = "Enter your password: "',
        "https://user:password@host.example and http://host.example:8080/@name1",
        "postgres://user:${DB_PWD}@db.example",
        "login --password-file /etc/m4de --password --retries 12345678",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert find_secret_values(text) == []


def test_yaml_block_scalar_is_reported_as_one_literal():
    lines = "bWFkZSB1cCAx\r\n    bWFkZSB1cA=="
    assert find_secret_values(
        f"tls:\r\n  private_key: |\r\n    {lines}\r\n  port: 443"
    ) == [("literal", lines)]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a=",
        'a="',
        "a='''x\n",
        "a = a + a\n",
        "pwd += 'x1'\n",
        "<a",
        "f('",
        " ",
        "a:",
    ]
    + ["--a ", "-", "ENV ", "://a:", " a: |\n", "a=\"b='c=`", 'a=\\"'],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_text("x = " + unit * (100_000 // len(unit)), 0.5)
    assert time.process_time() - start_time < 3


def test_edge_case_rows_are_scanned_and_redacted(spark):
    text_with_secrets, long_text = (
        'é😀 token = "0123456789abcdef" pwd="m4de!up#77"',
        generate_text(1, 100_000),
    )
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                None,
                "",
                text_with_secrets,
                text_with_secrets,
                f"{long_text} AKIAMADEUPFORTEST00",
            ],
        ),
        "secrets",
    )
    expected_spans = [(3, 28, "assign"), (12, 28, "hex"), (35, 45, "literal")]
    actual = [
        [span[:3] for span in spans]
        for spans in collect_by_doc_id(find_secrets(docs_df), "secrets")
    ]
    assert actual == [
        [],
        [],
        expected_spans,
        expected_spans,
        [(len(long_text) + 1, len(long_text) + 20, "access")],
    ]

    redacted_text = 'é😀 token = "[SECRET]" pwd="[SECRET]"'
    assert collect_by_doc_id(redact_secrets(docs_df), "text") == [
        None,
        "",
        redacted_text,
        redacted_text,
        f"{long_text} [SECRET]",
    ]
    assert find_secret_values(redacted_text) == []
    assert (
        redact_secrets(docs_df).columns
        == find_secrets(docs_df).columns
        == docs_df.columns
    )
    assert find_secrets(redact_secrets(docs_df.limit(0))).collect() == []


def test_sample_corpus_matches_reference_spans(spark, sample_dir):
    def build_expected_row(row):
        spans = find_reference_spans(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
        return (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = sorted(
        map(build_expected_row, jobs.read_corpus(spark, sample_dir).collect())
    )
    assert sorted(jobs.scan_secrets(spark, sample_dir).collect()) == expected
