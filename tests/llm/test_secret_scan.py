"""Tests for secret detection patterns and the randomness model. All credentials are fake."""

import hashlib
import random
import re
import string
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from registrail.llm.corpus import read_table
from registrail.llm.queries import secret_spans
from registrail.llm.secret_scan import find_secrets, generate_labelled_samples, train
from registrail.schemas import BOOLEAN, TEXT, columns
from tests.llm.corpora import make_documents, generate_text, make_documents_df
from tests.support import to_multiset, create_df, read_table_rows

HEX = "9f86d081884c7d659a2feaa0c55ad015"
KEY = "zQ3vB8nK1xW5tY7uLp2RgH6s"
EXPECTED_SPANS = {
    f'😀 Token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43), ("random", 11, 43)],
    "API_KEY':'hunter.22' passwd=seven77": [("assign", 0, 19)],
    "secret=short token:\tlong-enough toKen=long-enough": [],
    "secret=token=abc": [("assign", 0, 16)],
    "AKIA0000000000A AKIA0000000000AA": [("access", 16, 32)],
    f"{'a' * 31} {'a' * 32}": [("hex", 32, 64)],
    f"Bearer {KEY}== and {HEX.upper()}": [("random", 7, 33), ("random", 38, 70)],
    f"{'word ' * 200_000}{KEY}": [("random", 1_000_000, 1_000_024)],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train(generate_labelled_samples(read_table(spark, sample_dir, "documents")))


def test_detects_expected_spans(spark, model):
    rows = (
        find_secrets(make_documents_df(spark, make_documents(EXPECTED_SPANS)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        EXPECTED_SPANS.values()
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_strings(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 48))) for _ in range(500)]
    assert np.mean(model.bits(keys) >= 12) > 0.97


def test_low_false_positive_rate_on_unseen_identifiers_and_numbers(model):
    names = {name for obj in (DataFrame, SparkSession, np, pytest) for name in dir(obj)}
    long_names = [name for name in names if len(name) >= 16]
    assert len(long_names) > 40 and np.mean(model.bits(long_names) >= 12) < 0.03
    compound_words = [generate_text(seed, 5).replace(" ", "") for seed in range(50)]
    assert (
        model.bits([*compound_words, "4111111111111111", "2024-03-01-120000"]) < 12
    ).all()


def test_sample_corpus_matches_regex_reference(spark, sample_dir):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        base_spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in [
                *patterns,
                ("hex", "[0-9a-f]+", 0, 32),
            ]
            for match in re.finditer(pattern, row["text"])
            if len(match[group]) >= min_length
        ]
        base_spans_str = ",".join(
            "%s:%d:%d" % span for span in sorted(base_spans, key=itemgetter(1))
        )
        counts = {
            f"n_{kind}": base_spans_str.count(kind)
            for kind in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(base_spans_str.encode()).hexdigest()
        # The only random strings in this corpus are its hexadecimal keys.
        random_spans = [
            ("random", *match.span())
            for match in re.finditer("(?i)[0-9a-f]{32,}", row["text"])
        ]
        all_spans_str = ",".join(
            "%s:%d:%d" % span
            for span in sorted(base_spans + random_spans, key=itemgetter(1))
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": all_spans_str,
            }
        )
    assert any(row["spans"] for row in expected)
    assert to_multiset(
        secret_spans(spark, sample_dir), list(expected[0])
    ) == to_multiset(expected)


def test_handles_edge_case_documents(odd_docs):
    result_df = find_secrets(odd_docs, train(generate_labelled_samples(odd_docs)))
    assert to_multiset(result_df, ["doc_id"]) == to_multiset(odd_docs, ["doc_id"])
    assert {row.doc_id for row in result_df.collect() if row.spans} <= {18, 19}


def test_handles_empty_input_and_null_samples(spark, no_docs):
    assert find_secrets(no_docs, train(generate_labelled_samples(no_docs))).isEmpty()
    samples = [
        {"text": None, "is_random": True},
        {"text": KEY},
        {"text": "", "is_random": False},
    ]
    assert train(create_df(spark, samples, columns(text=TEXT, is_random=BOOLEAN))).bits(
        [KEY]
    ) == [0]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f"é passwd = 'AKIA{'0' * 12}' apikey:short {'a' * 32}", None]
    make_documents_df(spark, make_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = secret_spans(spark, str(tmp_path))
    assert to_multiset(result_df, ["n_assign", "n_access", "n_hex", "base_sha256"]) == {
        (1, 1, 1, hashlib.sha256(b"assign:2:28,access:12:28,hex:43:75").hexdigest()): 1,
        (0, 0, 0, hashlib.sha256(b"").hexdigest()): 1,
    }
