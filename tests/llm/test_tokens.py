from __future__ import annotations

import os
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import tokens
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return tokens.read_vocabulary(spark, path)


@pytest.fixture
def agrees_with_library(spark, path, vocabulary):
    def check(rows):
        encodings = Tokenizer.from_file(path).encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
        expected = [
            (row[0], len((row[1] or "").encode()), len(encoding))
            for row, encoding in zip(rows, encodings)
        ]
        counts_df = tokens.count_tokens(
            with_conflicting_columns(make_documents(spark, rows)), vocabulary
        )
        assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)

    return check


def test_edge_case_rows(agrees_with_library):
    agrees_with_library(
        [
            *edge_case_documents(),
            (1, "ab" * 50_000),
            (2, " " * 20_000),
            (3, "\n" * 999 + "x"),
        ]
    )


def test_empty_table(agrees_with_library):
    agrees_with_library([])


def test_whitespace_contractions_and_special_tokens(agrees_with_library, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 50)
    spaces = [chr(cp) for cp in range(0x3001) if chr(cp).isspace()] + [
        chr(0x180E),
        chr(0x200B),
        chr(0xFEFF),
    ]
    parts = [*spaces, *[" "] * 20, "<|endoftext|>", "<|endof"]
    parts += 4 * ["the", "'", "s", "'LL", "12", "é", "ж", "×", "!?", "😀", "\0"]
    rng = random.Random(0)
    agrees_with_library(
        [(doc_id, "".join(rng.choices(parts, k=12))) for doc_id in range(3000)]
    )


def test_characters_across_unicode_range(agrees_with_library):
    chars = [
        chr(cp) for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    ]
    agrees_with_library(
        [
            (doc_id, " ".join(f"a{char}1 {char}" for char in chars[doc_id::50]))
            for doc_id in range(50)
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=30),
    st.permutations(["a a", "a b", "b c", "ab c", "aa a", "a bc", "aa aa", "c aa"]),
)
def test_heap_based_bpe_matches_naive_implementation(piece, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    symbols = list(piece)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    custom_vocab = tokens.Vocabulary.of_merges(
        tuple(merge.encode().split()) for merge in merges
    )
    assert tokens.merged_length(
        piece.encode(), custom_vocab.ranks, custom_vocab.results
    ) == len(symbols)


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_vocabulary(
            spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
