"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from registrail.schemas import BIGINT, TEXT, columns
from tests.support import create_df

DOCUMENTS = columns(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"row key content range position run place repeat fingerprint first leader kept".split(),
    *"domain epoch uses n_tokens draw start length ids group selected spans score word".split(),
    *["held_out", "symbols", "_slice", "a.b c"],
]


def generate_text(
    seed: int, num_words: int, syllables: str = "an er th in on re ti ed"
) -> str:
    """Generate random words of one to three syllables. Shorter words repeat most often."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **overrides: str
) -> list[dict]:
    metadata = {"lang": "en", "source": "src0", **overrides}
    return [
        {
            "doc_id": doc_id,
            "text": text,
            **metadata,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    long_text = generate_text(1, 70_000)
    base_text = generate_text(2, 400)
    rows = make_documents(
        [
            *[None, "", " ", " \t\n\x0b\x0c\r", "one", "One", " one", "one two three"],
            *[
                "a b c d e",
                "a  b\tc\r\nd\x0be",
                "a\xa0b c d e",
                "a\x1cb c d e",
                "a b c d e ",
            ],
            *["É é İ ß K 😀 é ́ 中文", "nul\x00byte \x01 x\x01 <|endoftext|> it's"],
            *[long_text, long_text, long_text + " more", "x" * 20_000, "x" * 20_001],
            *[
                base_text,
                base_text.upper(),
                base_text.replace(" ", "\n"),
                base_text + " end",
            ],
            *[generate_text(seed, 5 * seed) for seed in range(3, 30)],
        ]
    )
    return [
        *rows,
        *[rows[4], rows[4], rows[30]],
        {**rows[31], "text": generate_text(40, 50)},
        {**rows[32], "doc_id": None},
        {**rows[33], "doc_id": None, "text": generate_text(41, 50)},
        {**rows[34], "doc_id": -(2**63), "lang": None},
        {**rows[35], "doc_id": 2**63 - 1, "source": None},
        dict.fromkeys(DOCUMENTS.names),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
