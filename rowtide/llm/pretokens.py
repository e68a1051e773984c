"""Pre-tokenization: split text at boundaries that no token in a tokenizer's vocabulary can cross."""

import os
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowtide.llm.arrays import sizes_to_offsets

# The UTF-8 continuation byte range, and the highest Unicode whitespace code point.
_UTF8_CONTINUATION_BYTES = slice(0x80, 0xC0)
_MAX_WHITESPACE_CODE_POINT = 0x3000
# Sample text used to check that a tokenizer's token count equals the sum of its counts per pre-token.
_PROBE_TEXT = " It's  two spaces,\ta tab;\n\n  a new line: 1,024 naïve 漢字\U00013000\U00013001 in the end. "

PieceCounter = Callable[[list[str]], list[int]]


class Vocabulary(NamedTuple):
    """The parts of a tokenizer needed to count tokens.

    ``prepare`` normalises text as the tokenizer does. The result can be split between bytes a and b if ``cuts[a, b]``.
    ``load`` returns a function that maps pre-tokens to their token counts.
    """

    prepare: Callable[[str], str]
    cuts: np.ndarray
    load: Callable[[], PieceCounter]

    def split(self, texts: Sequence[str]) -> pa.LargeListArray:
        """Split each text into pre-tokens."""
        encoded = [self.prepare(text).encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), pretokens
        )


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a SentencePiece ``.model`` or a tokenizers ``.json`` from ``directory``, by default ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if token counts are not additive over pre-tokens, e.g. when normalisation crosses them.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    loaders = {
        ".model": _load_sentencepiece_vocabulary,
        ".json": _load_tokenizers_vocabulary,
    }
    if path.suffix not in loaders:
        raise ValueError(f"{filename} is neither a .model nor a .json tokenizer.")
    vocabulary, expected_count = loaders[path.suffix](path.read_bytes())
    if (
        sum(vocabulary.load()(vocabulary.split([_PROBE_TEXT])[0].as_py()))
        != expected_count
    ):
        raise ValueError(f"The counts of {filename} do not add up over pre-tokens.")
    return vocabulary


def _load_sentencepiece_vocabulary(model: bytes) -> tuple[Vocabulary, int]:
    """Return a vocabulary that splits between characters that no piece joins, and the probe text's token count."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    special_checks = (tokenizer.is_unknown, tokenizer.is_control, tokenizer.is_byte)
    regular_ids = (
        piece_id
        for piece_id in range(len(tokenizer))
        if not any(check(piece_id) for check in special_checks)
    )
    pieces = (
        tokenizer.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in regular_ids
    )
    byte_pairs = {pair for piece in pieces for pair in pairwise(piece)}
    if any(ord("\n") in pair for pair in byte_pairs):
        raise ValueError("The model has pieces that cross lines.")
    can_split = np.ones((256, 256), bool)
    can_split[:, _UTF8_CONTINUATION_BYTES] = False
    for pair in byte_pairs:
        can_split[pair] = False

    def prepare(text: str) -> str:
        # SentencePiece treats its word boundary marker (U+2581) as a space, and prepends one to any non-empty text.
        return text and " " + text.replace("▁", " ")

    def load() -> PieceCounter:
        encode = SentencePieceProcessor(model_proto=model).encode
        # Newlines never merge with other characters, so prepend one to absorb the model's dummy prefix.
        prefix_len = len(encode("\n"))
        return lambda pretokens: [
            len(ids) - prefix_len
            for ids in encode(
                ["\n" + pretoken for pretoken in pretokens], num_threads=1
            )
        ]

    return Vocabulary(prepare, can_split, load), len(tokenizer.encode(_PROBE_TEXT))


def _load_tokenizers_vocabulary(definition: bytes) -> tuple[Vocabulary, int]:
    """Return a vocabulary that splits before spaces not preceded by whitespace, and the probe text's token count."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, ord(" ")] = True
    can_split[
        [
            chr(code_point).encode()[-1]
            for code_point in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code_point).isspace()
        ]
    ] = False

    def load() -> PieceCounter:
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pretokens: [
            len(tokenizer.encode(pretoken, add_special_tokens=False))
            for pretoken in pretokens
        ]

    return Vocabulary(str, can_split, load), load()([_PROBE_TEXT])[0]
