import hashlib
import random
import re

from pyspark.sql import functions as F

from courtcast.llm import queries
from courtcast.llm.pii import find_personal_data, mask_personal_data
from tests.llm import made_up

# All addresses, numbers, keys and passwords in this file are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+_ ()a0😀é\n",
    *(
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ),
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        sum(divmod(digit << index % 2, 10)) for index, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_pii_spans(spark, texts):
    spans_df = find_personal_data(
        made_up.create_documents_df(spark, list(enumerate(texts)))
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_core_pii_types_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1"]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_PATTERNS
        ] == find_reference_spans(text)


def test_validates_checksums_and_adjusts_score_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "123456780 is the routing number": [("routing", 0.6)],
        "123456789 is the routing number": [],
        "server 10.0.0.1": [("ip", 1.0)],
        "at 10.0.0.1": [("ip", 0.7)],
        "version 10.0.0.1": [("ip", 0.5)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_secret_detection_requires_keyword_and_random_looking_value(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n{key}==\n-----END RSA PRIVATE KEY-----"
    cases = {
        f'so token = "{key}" then': 'so token = "<SECRET>" then',
        f"API_KEY={key}+/==, next": "API_KEY=<SECRET>, next",
        f'{{"clientSecret": "{key}"}}': '{"clientSecret": "<SECRET>"}',
        f"Bearer {key}.{key}. Next": "Bearer <SECRET>. Next",
        f"release token: {key}": "release token: <SECRET>",
        "db_password = 'two words'": "db_password = '<PASSWORD>'",
        f"see\n{pem_block}\nabove": "see\n<PRIVATE_KEY>\nabove",
    }
    non_secrets = [
        f"commit = {key}",
        f"the token {key}",
        "key: internationalisation",
        "token = x1",
    ]
    non_secrets += [
        "token=" + "x1" * 20,
        'password = "${PASSWORD}"',
        "key: https://example.org/a1/b2",
    ]
    cases |= dict(zip(non_secrets, non_secrets))
    masked_df = mask_personal_data(
        made_up.create_documents_df(spark, list(enumerate(cases)))
    )
    assert dict(zip(cases, (row.text for row in sorted(masked_df.collect())))) == cases


def test_masks_all_token_assignments_in_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    has_secret = F.col("text").rlike('token = "[^<]')
    assert (
        docs.filter(has_secret).count()
        > 0
        == mask_personal_data(docs).filter(has_secret).count()
    )


def test_handles_long_inputs_and_many_matches(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 100_000 + "c",
    ]
    long_texts += ["key=" + "abc.123" * 50_000, ":" * 100_000, "pwd='" + "a" * 300_000]
    actual = collect_pii_spans(spark, [*long_texts, "x@y.z é " * 20_000])
    assert list(map(len, actual)) == [0, 0, 0, 1, 1, 0, 0, 20_000]
    assert actual[-1][-1][:3] == ("email", 159_992, 159_997)


def test_masking_replaces_only_pii_spans(spark):
    pii_text = "\ufeff😀 a@b.co\ufeff or 1.2.3.4@x.org, +1 555 010 0199"
    rows = made_up.make_edge_case_documents()
    docs = made_up.create_documents_df(spark, [(7, pii_text), *rows])
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    expected = [(7, "\ufeff😀 <EMAIL>\ufeff or <EMAIL>, <PHONE>"), *rows]
    assert made_up.sort_rows(
        masked_df.select("doc_id", "text").collect()
    ) == made_up.sort_rows(expected)
    assert mask_personal_data(made_up.create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_patterns_without_python_udfs(spark, sample_dir):
    texts = dict(made_up.read_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = queries.personal_data(spark, sample_dir)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            [span[0] for span in spans].count(k) for k in REFERENCE_PATTERNS
        )
        assert not spans or set(serialized_spans.split(",")) <= set(
            row.spans.split(",")
        )
        assert row.n_spans == row.spans.count(":") // 2 == row.scores.count(".")
    assert any("secret" in row.spans for row in rows)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
