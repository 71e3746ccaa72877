"""Tests that token IDs round-trip through packing and bin assignments match naive first fit."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registrail.llm import tokens
from registrail.llm.packing import assemble_sequences, first_fit, pack
from registrail.llm.queries import VOCABULARY, packed_pieces
from registrail.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpora import (
    make_documents,
    generate_text,
    collect_rows,
    make_documents_df,
)
from tests.support import to_multiset, get_physical_plan, read_table_rows

TEXT_FRAGMENTS = [*" \t\n\x0b\x1c\x85\xa0\x01'.7aΣİ😀́", "'s", "The", "<|endoftext|>"]
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@cache
def vocabulary(name=VOCABULARY):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def get_token_ids(text, name=VOCABULARY):
    return vocabulary(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_texts(texts, name=VOCABULARY):
    ids, offsets = vocabulary(name)[1].encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def build_expected_chunks(rows, max_length):
    for row in rows:
        ids = [*get_token_ids(row["text"]), 2]
        for start in range(0, len(ids), max_length):
            id_bytes = np.array(ids[start : start + max_length], "<u4").tobytes()
            metadata = {
                "start": start,
                "length": len(id_bytes) // 4,
                "doc_tokens": len(ids),
            }
            yield {
                "doc_id": row["doc_id"],
                **metadata,
                "ids": id_bytes,
                "ids_crc32": zlib.crc32(id_bytes),
            }


def get_verified_sequence_lengths(chunks):
    """Verify that each sequence's chunks are contiguous and return the sequence lengths."""
    lengths = Counter()
    for chunk in sorted(chunks, key=itemgetter("offset")):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return lengths


@deterministic_settings
@given(st.lists(st.integers(1, 20), max_size=40))
def test_tournament_tree_matches_naive_first_fit(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert first_fit(sizes, 20) == expected


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encode_texts(texts, name) == [get_token_ids(text, name) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    for text in (generate_text(seed, 600) for seed in range(4)):
        assert encode_texts([text]) == [get_token_ids(text)]


def test_sample_corpus_packs_with_low_padding(spark, sample_dir):
    chunks = collect_rows(packed_pieces(spark, sample_dir))
    cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert to_multiset(chunks, cols) == to_multiset(
        build_expected_chunks(read_table_rows(sample_dir, "documents"), 4096), cols
    )
    lengths = get_verified_sequence_lengths(chunks)
    assert max(lengths.values()) <= 4096 and lengths.total() > 0.99 * 4096 * len(
        lengths
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, odd_rows):
    packed_df = pack(
        odd_docs, tokenizer_file(VOCABULARY), 2, length=512, group_bytes=100_000
    )
    chunks = collect_rows(packed_df)
    cols = ["doc_id", "start", "length", "doc_tokens", "ids"]
    assert to_multiset(chunks, cols) == to_multiset(
        build_expected_chunks(odd_rows, 512), cols
    )
    lengths = get_verified_sequence_lengths(chunks)
    bytes_by_sequence = defaultdict(bytes)
    for chunk in sorted(chunks, key=itemgetter("offset")):
        bytes_by_sequence[chunk["sequence_id"]] += chunk["ids"]
    for sequence in assemble_sequences(packed_df, pad_id=9, length=512).collect():
        assert sequence.n_tokens == lengths[sequence.sequence_id] <= 512
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 512 - sequence.n_tokens
        assert (
            sequence.ids
            == bytes_by_sequence.pop(sequence.sequence_id) + b"\x09\0\0\0" * padding
        )
    assert not bytes_by_sequence


def test_duplicate_rows_do_not_skew_packing_groups(spark):
    docs_df = make_documents_df(spark, make_documents([generate_text(0, 20)]) * 2000)
    packed_df = pack(docs_df, tokenizer_file(VOCABULARY), 2, group_bytes=30_000)
    group_sizes = Counter(
        chunk["sequence_id"] >> 32 for chunk in collect_rows(packed_df)
    )
    assert group_sizes.total() == 2000 and max(group_sizes.values()) < 300


def test_handles_empty_input(no_docs):
    assert assemble_sequences(pack(no_docs, tokenizer_file(VOCABULARY), 2)).isEmpty()


def test_bin_assignment_does_not_send_token_ids_to_python(spark):
    packed_df = pack(
        make_documents_df(spark, make_documents([generate_text(0, 20)])),
        tokenizer_file(VOCABULARY),
        2,
    )
    plan_lines = get_physical_plan(packed_df).splitlines()
    (assignment_node,) = [
        line for line in plan_lines if "Arrow" in line and "MapInArrow" not in line
    ]
    assert "length" in assignment_node and "ids" not in assignment_node
