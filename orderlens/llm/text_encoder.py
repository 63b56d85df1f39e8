"""Batch tokenisation with the `tokenizers` library, encoding each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlens.llm.batches import portions, value_lengths, sanitize_utf8
from orderlens.llm.ragged import Ragged

WORD_BATCH_SIZE = 256
MAX_CACHE_BYTES = 24 << 20
# Punctuation to split from a preceding letter. Excludes symbols used in contractions and tags.
PUNCTUATION = '!"#$%&()*+,./:;=?@'
ID_LIST_TYPE = pa.list_(pa.uint32())


def _encode_by_distinct_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split on ASCII whitespace, encode the distinct words and reassemble each text's token ids."""
    splits = [
        pc.ascii_split_whitespace(texts[rows])
        for rows in portions(value_lengths(texts))
    ]
    words = pa.chunked_array([split.flatten() for split in splits]).dictionary_encode()
    encoded_words = encode_words(words.chunk(0).dictionary)
    parts = []
    for split, chunk in zip(splits, words.chunks, strict=True):
        ids = encoded_words.take(chunk.indices)
        parts.append(
            pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)
        )
    return pa.concat_arrays(parts)


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode` without special tokens, truncation or padding.

    Words are encoded individually if a probe confirms that the tokenizer ignores whitespace and
    splits letters from trailing punctuation. Otherwise, it falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        self.ends_word[word_end_ids] = True
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], ID_LIST_TYPE)

        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                " It's\tone,  two.\n3 ",
                *(f"a{symbol}b" for symbol in PUNCTUATION),
                *added_tokens,
            ]
        )
        self.is_word_wise = self._word_wise(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return token ids for one or more non-null texts, replacing invalid UTF-8 with U+FFFD."""
        texts = sanitize_utf8(texts)
        return Ragged.of_lists(
            self._word_wise(texts) if self.is_word_wise else self._whole(texts)
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (self._ids(text.as_py()) for text in texts), ID_LIST_TYPE, size=len(texts)
        )

    def _word_wise(self, texts: pa.Array) -> pa.Array:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(
                words, rf"(\p{{L}})([{PUNCTUATION}])", r"\1 \2"
            )
            return _encode_by_distinct_words(separated, self._remembered)

        return _encode_by_distinct_words(texts, split_punctuation_and_encode)

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Look up words in the cache, encode the misses and cache them if the size limit allows."""
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self.known_words, words)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses).cast(pa.string())
        ids = pa.concat_arrays([self.known_ids, self._words(new_words)])
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        parts = [self._whole(words.filter(~is_alpha))]
        for batch_start in range(0, len(alpha_words), WORD_BATCH_SIZE):
            parts.append(
                self._in_one_call(alpha_words.slice(batch_start, WORD_BATCH_SIZE))
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _in_one_call(self, words: pa.Array) -> pa.Array:
        """Encode the words in one tokenizer call and split the result on end-of-word tokens.

        This needs exactly one such token per word. If the counts differ, encode each separately.
        """
        ids = np.array(self._ids(" ".join(words.to_pylist())), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._whole(words)
        return Ragged(ids, np.append(0, ends)).to_lists()
