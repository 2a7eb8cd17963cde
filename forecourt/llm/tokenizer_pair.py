"""Alignment of two tokenizers over the same bytes: a byte-level BPE (A) and a SentencePiece model (B).

An alignment group ends wherever an A token and a B token end at the same byte offset. An aligned text is a sequence
of packed tokens ordered by group, with A's tokens before B's in each group. A packed token is `id << ID_SHIFT` with
two flag bits: `OF_B` for B tokens, and `CLOSES` for each side's last token in the group.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.support.arrays import (
    from_blobs,
    lengths_to_offsets,
    to_blobs,
    to_lists,
)
from forecourt.llm.support.words import SPACE, chunks

CLOSES, OF_B, ID_SHIFT = 1, 2, 2

_PIECE_SPACE = "▁"
_MAX_CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 16 << 10
# In UTF-8, every whitespace character starts with a control character, a space or one of these four lead bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class TokenizerPair:
    """Aligns the output of two tokenizers. `twins` maps each A id to the B id with identical bytes, or -1 if none."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(a_definition)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True

        a_vocab = self._entries_of_a()
        b_vocab = self._entries_of_b()
        self._a_bytes = pa.array(a_vocab, pa.binary())
        self._b_bytes = pa.array(b_vocab, pa.binary())
        # Byte-fallback tokens precede regular pieces for the same byte, so the regular piece takes precedence.
        b_ids = {token: token_id for token_id, token in enumerate(b_vocab)}
        self.twins = np.array([b_ids.get(token, -1) for token in a_vocab])
        self._by_word = _splits_before_spaces(a_definition) and not any(
            b" " in token.lstrip(b" ") for token in b_vocab
        )

        ids = pa.array(np.arange(max(len(a_vocab), len(b_vocab))).repeat(4)).cast(
            pa.string()
        )
        self._spellings = pc.binary_join_element_wise(
            ids, pa.array([",", "|", ",", ";"] * (len(ids) // 4)), ""
        )
        self._words = self._marks = pa.array([], pa.binary())

    def align(self, texts: pa.Array) -> pa.ListArray:
        """Return each text as a list of dictionary-encoded words, whose values are the words' packed tokens.

        The list is empty if the text is null or empty, or if either side does not decode to the space-prefixed text.
        """
        words, offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        packed_tokens = self._look_up(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        invalid_positions = np.flatnonzero(
            (np.asarray(pc.binary_length(packed_tokens)) == 0)[indices]
        )
        is_valid = np.diff(np.searchsorted(invalid_positions, offsets)) == 0
        word_counts = np.diff(offsets)
        valid_words = pa.DictionaryArray.from_arrays(
            indices[np.repeat(is_valid, word_counts)], packed_tokens
        )
        return to_lists(valid_words, lengths_to_offsets(word_counts * is_valid))

    def spell(self, aligned: pa.ListArray) -> pa.Array:
        """Format each aligned text as `a1,a2|b1;a3|b2,b3`."""
        packed_tokens, offsets = from_blobs(aligned.values.dictionary, np.int32)
        words = pc.binary_join(
            to_lists(self._spellings.take(packed_tokens), offsets), ""
        )
        return pc.binary_join(
            to_lists(
                pc.ascii_rtrim(words, ";").take(aligned.values.indices), aligned.offsets
            ),
            ";",
        )

    def _entries_of_a(self) -> list[bytes]:
        """Decode A's vocabulary to bytes. Byte-level BPE keeps visible Latin-1 as is and maps other bytes to U+0100 up."""
        remapped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        return [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def _entries_of_b(self) -> list[bytes]:
        pieces = enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in pieces
        ]

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Prefix each text with a space and split before each isolated space, if both tokenizers have a boundary there."""
        data, offsets = from_blobs(
            pc.binary_join_element_wise(
                b"", texts.cast(pa.binary()).fill_null(b""), b" "
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == SPACE)
            is_boundary[
                spaces[
                    (data[spaces - 1] != SPACE)
                    & ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
                ]
            ] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_blobs(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return packed tokens for distinct words, tokenizing cache misses and caching them until the cache is full."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[word_indices[cache_hits]] = False
        new_words = words.filter(is_new)
        new_tokens = [
            self._tokenize(chunk) for chunk in chunks(new_words, _BYTES_PER_CALL)
        ]
        order = np.argsort(
            np.concatenate([word_indices[cache_hits], np.flatnonzero(is_new)])
        )
        packed_tokens = pa.concat_arrays(
            [self._marks.take(cache_hits), *new_tokens]
        ).take(order)
        if self._words.nbytes + self._marks.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._marks = pa.concat_arrays([self._marks, *new_tokens])
        return packed_tokens

    def _tokenize(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode space-prefixed words as packed tokens. A word that fails to round-trip on either side gets none."""
        texts = words.cast(pa.string()).to_pylist()
        list_type = pa.list_(pa.int32())
        a_ids = pa.array(
            [
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            list_type,
        )
        b_ids = pa.array(
            self._b.encode([text[1:] for text in texts], num_threads=1), list_type
        )
        sides = [(a_ids, self._a_bytes), (b_ids, self._b_bytes)]
        decoded = [
            pc.binary_join(to_lists(vocab.take(ids.values), ids.offsets), b"")
            for ids, vocab in sides
        ]
        is_lossless = pc.and_(*[pc.equal(side, words) for side in decoded])

        tokens = [ids.filter(is_lossless).flatten() for ids, _ in sides]
        ends = [
            np.cumsum(pc.binary_length(vocab.take(ids)))
            for ids, (_, vocab) in zip(tokens, sides)
        ]
        group_ends = np.intersect1d(*ends, assume_unique=True)
        packed_tokens = []
        sort_keys = []
        for side, (ids, token_ends) in enumerate(zip(tokens, ends)):
            group_ids = np.searchsorted(group_ends, token_ends)
            packed_tokens.append(
                ids.to_numpy() << ID_SHIFT
                | side * OF_B
                | (group_ends[group_ids] == token_ends) * CLOSES
            )
            sort_keys.append(2 * group_ids + side)
        sizes = (np.diff(a_ids.offsets) + np.diff(b_ids.offsets)) * np.asarray(
            is_lossless
        )
        interleaved = np.concatenate(packed_tokens)[
            np.argsort(np.concatenate(sort_keys), kind="stable")
        ]
        return to_blobs(interleaved.astype(np.int32), lengths_to_offsets(sizes))


def _splits_before_spaces(definition: str) -> bool:
    """Check that a tokenizer uses the standard ByteLevel regex, with no normalizer and only special added tokens."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    conditions = [
        not config["normalizer"],
        pre_tokenizer.get("type") == "ByteLevel",
        pre_tokenizer.get("use_regex", True),
    ]
    return all(
        chain(conditions, (token["special"] for token in config["added_tokens"]))
    )
