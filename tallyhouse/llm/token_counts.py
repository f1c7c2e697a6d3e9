"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Uses the automaton from Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization", EMNLP 2021, but stores
the number of popped tokens at each node instead of the tokens themselves.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    as_bytes,
    byte_lengths,
    sizes_to_offsets,
    chunk_by_size,
)
from tallyhouse.llm.vocabularies import WordPieces

_WORD_START, _CONTINUATION, _NOWHERE = 0, 1, -1
_CHUNK_BYTES = 8 << 20
# The automaton is sent to every executor. The largest public vocabularies need about a fifth of this limit.
_MAX_NODES = 3_000_000
_COUNT_FIELDS = ("n_words", "n_tokens", "n_unknown")


class LongestMatchAutomaton:
    """A vocabulary trie with two roots, one for word-initial pieces and one for continuation pieces.

    When the next byte has no edge, the automaton pops the greedy matches that are already determined: ``pops`` holds
    their count, and ``failure`` links to the node for the remaining suffix. Matching never backtracks.
    """

    def __init__(self, pieces: WordPieces):
        self.edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[], []]
        terminal_nodes = set()
        for root, tokens in (
            (_WORD_START, pieces.initial),
            (_CONTINUATION, pieces.continuing),
        ):
            for token in tokens:
                node = root
                for byte in token:
                    child = self.edges.setdefault(node << 8 | byte, len(children))
                    if child == len(children):
                        children[node].append((byte, child))
                        children.append([])
                    node = child
                terminal_nodes.add(node)
        if len(children) > _MAX_NODES:
            raise ValueError(f"The vocabulary needs more than {_MAX_NODES} trie nodes.")

        self.failure = [_NOWHERE] * len(children)
        self.pops = [0] * len(children)
        for node in terminal_nodes - {_CONTINUATION}:
            self.failure[node], self.pops[node] = _CONTINUATION, 1
        # Failure links point into the continuation trie, so compute its links first.
        for root in (_CONTINUATION, _WORD_START):
            queue = deque([root])
            while queue:
                parent = queue.popleft()
                for byte, child in children[parent]:
                    queue.append(child)
                    if child not in terminal_nodes:
                        self.failure[child], num_popped = self._step(
                            self.failure[parent], byte
                        )
                        self.pops[child] = self.pops[parent] + num_popped

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """Consume one byte and return the next node and the number of tokens popped along failure links."""
        num_popped = 0
        while node != _NOWHERE and node << 8 | byte not in self.edges:
            node, num_popped = self.failure[node], num_popped + self.pops[node]
        return self.edges.get(node << 8 | byte, _NOWHERE), num_popped

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a non-empty word, or 0 if greedy matching cannot tokenize it."""
        get_child = self.edges.get
        failure = self.failure
        pops = self.pops
        node, num_tokens = _WORD_START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                if node == _NOWHERE:
                    return 0
                node, num_tokens = failure[node], num_tokens + pops[node]
            node = child
        while node not in (_CONTINUATION, _NOWHERE):
            node, num_tokens = failure[node], num_tokens + pops[node]
        return num_tokens if node == _CONTINUATION else 0


def token_counts(text: Column | str, pieces: WordPieces) -> Column:
    """Return a struct column of ``n_words``, ``n_tokens`` and ``n_unknown``, counted over each full text.

    Words are split on ASCII whitespace, so lowercase the column or pad its punctuation with spaces first if the
    vocabulary expects that. Each word is tokenized by greedy longest match, with no limit on word length. A word
    that cannot be tokenized is unknown and counts as one token. For a merge-based (BPE) vocabulary, the result is
    an estimate of the original tokenizer's count.

    Null or empty text has zero counts. Rows are processed independently, without a shuffle.
    """
    automaton = LongestMatchAutomaton(pieces)

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_FIELDS))
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(_COUNT_FIELDS), len(texts)), np.int64)
        for chunk in chunk_by_size(byte_lengths(texts), _CHUNK_BYTES):
            counts[:, chunk] = _count_chunk_tokens(texts[chunk], automaton)
        return pa.StructArray.from_arrays(list(counts), _COUNT_FIELDS)

    return count_tokens(text)


def _count_chunk_tokens(
    texts: pa.Array, automaton: LongestMatchAutomaton
) -> list[np.ndarray]:
    """Run the automaton once per distinct word, then sum the counts for each text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    is_word = byte_lengths(words.dictionary) > 0
    num_tokens = np.fromiter(
        map(automaton.count, as_bytes(words.dictionary).to_pylist()),
        np.int64,
        len(is_word),
    )
    counts_by_word = (
        is_word,
        is_word * np.maximum(num_tokens, 1),
        is_word & (num_tokens == 0),
    )
    codes = words.indices.to_numpy()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    return [
        np.diff(sizes_to_offsets(counts[codes])[offsets]) for counts in counts_by_word
    ]
