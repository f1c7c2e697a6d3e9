"""Test the automaton's token counts against greedy prefix matching and a reference WordPiece tokenizer."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.queries import document_tokens
from tallyhouse.llm.token_counts import LongestMatchAutomaton
from tallyhouse.llm.vocabularies import WordPieces, read_word_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def count_greedy_tokens(word: bytes, pieces: WordPieces) -> int:
    count, candidates = 0, pieces.initial
    while word:
        size = next(
            (size for size in range(len(word), -1, -1) if word[:size] in candidates),
            None,
        )
        if size is None:
            return 0
        word, count, candidates = word[size:], count + 1, pieces.continuing
    return count


def byte_strings(min_size: int, max_size: int):
    return st.text("abc", min_size=min_size, max_size=max_size).map(str.encode)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.frozensets(byte_strings(0, 5), max_size=8),
    st.frozensets(byte_strings(1, 4), max_size=14),
    st.lists(byte_strings(1, 12)),
)
def test_counts_equal_greedy_matching(initial, continuing, words):
    pieces = WordPieces(initial, continuing)
    assert list(map(LongestMatchAutomaton(pieces).count, words)) == [
        count_greedy_tokens(word, pieces) for word in words
    ]


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"])
def test_public_vocabularies_cover_every_word(name):
    pieces = read_word_pieces(get_vocabulary_path(name))
    words = (
        f"the 日本語 😀 don't {generate_text(random.Random(12), 500)}".encode().split()
    )
    counts = list(map(LongestMatchAutomaton(pieces).count, words))
    assert (
        counts == [count_greedy_tokens(word, pieces) for word in words]
        and counts[0] == 1
        and all(counts)
    )


def test_vocabulary_formats_match_and_unsupported_vocabulary_raises():
    assert read_word_pieces(
        get_vocabulary_path("byte_bpe_50k.json")
    ) == read_word_pieces(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    with pytest.raises(ValueError, match="marks neither"):
        read_word_pieces(get_vocabulary_path("word_bpe_49k.json"))


def test_document_tokens_match_reference_tokenizer(spark, tmp_path):
    tokens = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é", "##a"]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens), encoding="utf-8")
    reference = Tokenizer(
        models.WordPiece(
            {token: index for index, token in enumerate(tokens)}, unk_token="[UNK]"
        )
    )
    reference.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rows = [
        (1, " abcdz\tabcd\n\néaé ##bc\x0bx "),
        (None, "abcdx"),
        (2, "a a"),
        (2, "a a"),
        (3, ""),
        (4, None),
        (5, "\n"),
    ]
    tokenized = [
        (doc_id, len((text or "").split()), reference.encode(text or "").tokens)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, word_count, len(pieces), pieces.count("[UNK]"))
        for doc_id, word_count, pieces in tokenized
    ]

    def count_tokens(rows):
        return document_tokens(
            spark,
            {"documents": make_documents_df(spark, rows)},
            vocabulary=str(tmp_path / "vocab.txt"),
        )

    assert_same_rows(
        count_tokens([*rows, (6, "a" * 500_000)]), [*expected, (6, 1, 500_000, 0)]
    )
    assert count_tokens([]).collect() == []
