"""Queries that run each operator with its production settings on a full table in a data directory.

Constants ending in ``_SQL`` are reference implementations in DuckDB SQL, which tests compare with
the Spark results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from registrail.llm import (
    exact_dedup,
    hmm,
    importance,
    mixing,
    neighbours,
    packing,
    secret_scan,
    simhash,
    url_filter,
)
from registrail.llm.corpus import read_table
from registrail.llm.mixing import WILDCARD, Mixture
from registrail.llm.tokens import tokenizer_file
from registrail.llm.url_filter import ALLOW, BLOCK, Rule

MIXTURE = Mixture(
    domains={
        **dict.fromkeys(["src10", "src11", "src12", "src13"], "books"),
        **dict.fromkeys(["src14", "src15", "src16", "src17"], "science"),
        **dict.fromkeys(["src18", "src19"], "news"),
    },
    other_domain="web",
    weights={
        ("web",): 40,
        ("books",): 25,
        ("science",): 15,
        ("news",): 20,
        (WILDCARD, "en"): 10,
        (WILDCARD, "de"): 4,
        (WILDCARD, "fr"): 3,
        (WILDCARD, "es"): 3,
        ("science", "en"): 30,
    },
    corpus_share=0.8,
    max_epochs=2,
)
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Target recall is 0.9, plus a margin because it is estimated from a sample.
MIN_RECALL = 0.93
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in the training mixture, with its leaf, epoch and tokens."""
    sampled = mixing.select_epochs(read_table(spark, data_dir, "documents"), MIXTURE)
    return sampled.select("row.doc_id", *sampled.drop("row").columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.generate_labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in fields])
        )
        return array_join(texts, ",")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(secret_scan.RANDOM)).cast("long").alias("n_random"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences; return the pieces with token ids and a checksum."""
    pieces = packing.pack(
        docs, tokenizer_file(VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search(
        index, vectors.filter("vec_id % 100 = 0"), min_recall=MIN_RECALL
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on 90% of the documents."""
    fold = crc32(coalesce(col("doc_id").cast("string"), lit(""))) % 10
    return hmm.score_documents(
        read_table(spark, data_dir, "documents"), held_out=fold == 0
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, links: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(pages, URL_RULES, BLOCKED_HOST_WORDS, links)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against those labelled good, and a selection flag."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = importance.score_quality(docs, labels)
    return scored.select("key.doc_id", *scored.drop("key").columns)
