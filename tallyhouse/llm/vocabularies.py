"""Load the vocabulary files of public tokenizers as word pieces."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

# Byte-level vocabularies map these bytes to the same code point; the others map to U+0100, U+0101, ... in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class WordPieces:
    """The word-initial and continuation pieces of a vocabulary, as byte strings."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def read_word_pieces(path: str | os.PathLike) -> WordPieces:
    """Read word pieces from a ``vocab.txt``, ``tokenizer.json``, ``.tiktoken`` or SentencePiece ``.model`` file.

    If a vocabulary marks word starts with a leading space instead of using a continuation prefix, tokens with that
    space become the initial pieces. A standalone space token becomes an empty initial piece.
    """
    path = Path(path)
    if path.suffix == ".txt":
        return _split_by_continuation_prefix(
            path.read_text(encoding="utf-8").split("\n"), "##"
        )
    if path.suffix == ".tiktoken":
        return _split_by_leading_space(
            base64.b64decode(line.split()[0]) for line in path.read_bytes().splitlines()
        )
    if path.suffix == ".model":
        return _split_by_leading_space(_read_sentencepiece_tokens(path))

    tokenizer = json.loads(path.read_text(encoding="utf-8"))
    model = tokenizer["model"]
    special_tokens = {token["content"] for token in tokenizer.get("added_tokens", [])}
    tokens = [token for token in model["vocab"] if token not in special_tokens]
    if model.get("continuing_subword_prefix"):
        return _split_by_continuation_prefix(tokens, model["continuing_subword_prefix"])
    if model.get("end_of_word_suffix") or "ByteLevel" not in json.dumps(
        tokenizer.get("pre_tokenizer")
    ):
        raise ValueError(
            f"{path.name} marks neither the starts of words nor their continuations."
        )
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code_point): byte
        for code_point, byte in enumerate(non_printable_bytes, 256)
    }
    return _split_by_leading_space(
        bytes(map(char_to_byte.__getitem__, token)) for token in tokens
    )


def _split_by_continuation_prefix(tokens: list[str], prefix: str) -> WordPieces:
    return WordPieces(
        frozenset(token.encode() for token in tokens if token),
        frozenset(
            token[len(prefix) :].encode()
            for token in tokens
            if token.startswith(prefix) and token != prefix
        ),
    )


def _split_by_leading_space(tokens: Iterable[bytes]) -> WordPieces:
    unique_tokens = set(tokens) - {b""}
    initial_tokens = {token for token in unique_tokens if token.startswith(b" ")}
    return WordPieces(
        frozenset(token[1:] for token in initial_tokens),
        frozenset(unique_tokens - initial_tokens),
    )


def _read_sentencepiece_tokens(path: Path) -> Iterable[bytes]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for token_id in range(model.vocab_size()):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            yield bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(token_id) or model.is_unknown(token_id)):
            yield piece.replace("▁", " ").encode()
