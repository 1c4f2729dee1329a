import random
import re

from tests.building import get_query_plan
from tests.llm.corpora import documents, sort_rows
from vicinage.llm.credentials import find_credentials, redact_credentials

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY12345678"
FAKE_OPAQUE_TOKEN = "MadeUp0" + "xY7z" * 8
FAKE_HEX_SECRET = "0123456789abcdef" * 2

_ASSIGNMENT_PATTERN = "(?ai)(?:password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_STRONG_PATTERNS = [
    ("assign", _ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def expected_strong_findings(
    text: str | None, group: int = 1
) -> list[tuple[str, int, int]]:
    findings = sorted(
        (match.start(group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, pattern, min_length) in enumerate(_STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in findings]


def test_strong_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        " : ",
        '"',
        "abc",
        "😀é",
        "\n\n",
        " ",
    ]
    fragments += [
        "to\u212aen",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
    ]
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "token=token:abcdefg"),
        (-4, f"é token={FAKE_HEX_SECRET} " * 5000),
    ]
    rows += [
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_HEX_SECRET),
        (7, FAKE_ACCESS_KEY),
        (7, FAKE_ACCESS_KEY),
    ]
    actual = [
        (
            row.doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.strong
            ],
        )
        for row in find_credentials(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_strong_findings(text)) for doc_id, text in rows
    )


def test_weak_findings_require_nearby_complementary_finding(spark):
    cases = {
        FAKE_OPAQUE_TOKEN: [],
        "user=ada at https://db.example.test": [],
        "pwd=abc pwd=def": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [("access", True), ("opaque", True)],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_TOKEN}": [
            ("access", True),
            ("opaque", True),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_TOKEN}": [("access", False)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}": [("access", False)],
        "password=abc\nlogin: ada": [("assign", True), ("account", True)],
        f"host=db.example.test {FAKE_HEX_SECRET}": [("endpoint", True), ("hex", True)],
    }
    result = (
        find_credentials(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(finding.kind, finding.linked) for finding in row.findings] for row in result
    ] == [*cases.values()]


def test_redaction_masks_each_merged_span_once_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{FAKE_HEX_SECRET}" and {FAKE_ACCESS_KEY}'),
        (2, None),
        (3, "clean"),
        (None, FAKE_HEX_SECRET),
    ] * 2
    docs = documents(spark, rows)
    redacted_df = redact_credentials(docs, mask="#")
    expected = [(1, 'é token = "#" and #'), (2, None), (3, "clean"), (None, "#")] * 2
    assert sort_rows(redacted_df.collect()) == sort_rows(
        documents(spark, expected).collect()
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(redacted_df))


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).collect() == []
