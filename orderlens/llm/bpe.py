"""Byte-level BPE encoding and decoding, with merge rounds vectorized across words.

The distinct words in a chunk of texts are stored in one flat symbol array. Each round merges all
occurrences of each word's lowest-ranked pair; ranks come from a binary search over the sorted
pair keys. Fully merged words are removed, and only pairs adjacent to a merge are looked up again.
These are plain column functions, so they need no shuffle and ignore all other columns.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.batches import make_column_udf
from orderlens.llm.ragged import Ragged, changes, run_start_indices

# Pre-tokenization pattern that byte-level vocabularies use to split text into words.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BEYOND_LATIN = regex.compile(r"[^\x00-\u02ff]")
NO_MERGE = np.iinfo(np.int32).max


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode mapping: visible Latin-1 unchanged, other bytes from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _pretokenize(text: str) -> list[str]:
    """Split text into words.

    Falls back to `tokenizers` for text with unassigned code points, because Unicode versions
    classify recently added characters differently.
    """
    if BEYOND_LATIN.search(text) and "Cn" in map(unicodedata.category, set(text)):
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]
    return WORD.findall(text)


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary. Memory use scales with its file, not the data."""

    byte_ids: np.ndarray
    adjacent_bytes: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: Ragged
    added_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a `tokenizers` JSON file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        characters = _byte_characters()
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        order = np.argsort(keys)

        to_byte = {ord(character): byte for byte, character in enumerate(characters)}
        bytes_by_id = {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        for token in ids.keys() - added_ids.keys():
            bytes_by_id[ids[token]] = token.translate(to_byte).encode("latin-1")
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        token_bytes = Ragged.of_bytes(pa.array(token_bytes, pa.binary()))
        adjacent = np.zeros((256, 256), bool)
        pair_ends = np.flatnonzero(~changes(token_bytes.rows))
        adjacent[token_bytes.values[pair_ends - 1], token_bytes.values[pair_ends]] = (
            True
        )
        return cls(
            byte_ids=np.array([ids[character] for character in characters], np.int32),
            adjacent_bytes=adjacent,
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            spellings=token_bytes,
            added_ids=added_ids,
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        word_lists = self._split(texts.fill_null("").to_pylist())
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return ids.joined(word_lists.offsets.to_numpy()).to_lists()

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        unknown_id = len(self.spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        texts = (
            self.spellings.take(lookup_ids.astype(np.int64))
            .joined(ids.offsets)
            .to_binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _split(self, texts: list[str]) -> pa.Array:
        """Split each text into words, treating every added token as a separate word."""
        added_re = regex.compile(r"(\L<tokens>)", tokens=list(self.added_ids))

        def split_words(text: str) -> list[str]:
            if not any(token in text for token in self.added_ids):
                return _pretokenize(text)
            parts = (
                [p] if p in self.added_ids else _pretokenize(p)
                for p in added_re.split(text)
            )
            return list(chain.from_iterable(parts))

        return pa.array([split_words(text) for text in texts], pa.list_(pa.string()))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words by applying BPE merges, starting from one symbol per byte or added token.

        Words are first split between bytes that are never adjacent in any token, since no merge
        can cross that boundary. This reduces the number of passes over very long words.
        """
        raw = Ragged.of_bytes(words)
        symbols = self.byte_ids[raw.values]
        keep_mask = np.ones(len(raw.values), bool)
        is_added = pc.is_in(words, pa.array(list(self.added_ids), pa.string()))
        for row in np.flatnonzero(is_added):
            symbols[raw.offsets[row]] = self.added_ids[words[row].as_py()]
            keep_mask[raw.offsets[row] + 1 : raw.offsets[row + 1]] = False
        is_boundary = ~self.adjacent_bytes[np.roll(raw.values, 1), raw.values]
        is_boundary[raw.offsets[:-1]] = True
        unmerged = raw.with_values(symbols).where(keep_mask)
        lengths = np.diff(
            np.flatnonzero(is_boundary[keep_mask]), append=len(unmerged.values)
        )
        merged = self._merge(unmerged.values, lengths)
        return unmerged.with_values(merged).where(merged >= 0)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of `positions`."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges within words of the given lengths.

        Returns an array with each token's ID at its start position and -1 elsewhere.
        """
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, positions)
        result = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            ranks[ends - 1] = NO_MERGE
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != NO_MERGE
            result[positions[~is_active]] = symbols[~is_active]

            merges = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merges] = self.merged_ids[ranks[merges]]
            ranks[merges] = ranks[merges - 1] = -1
            is_active[merges + 1] = False
            lengths = np.add.reduceat(is_active, starts, dtype=np.int64)
            lengths = lengths[lengths > 0]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, stale)
        return result


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (as in `aaaa`)."""
    index = np.arange(len(positions))
    return positions[(index - run_start_indices(changes(positions - index))) % 2 == 0]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token IDs, without truncation. Null and empty texts give an empty list.

    An added token that appears literally in the text maps to its own ID. No extra ID is appended.
    """
    return make_column_udf(lambda: vocabulary.encode_batch, "array<int>")(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each list of token IDs to text, including added tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return make_column_udf(lambda: vocabulary.decode_batch, "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and then decode each text in one UDF, returning a struct of `ids` and `decoded`."""

    def kernel(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode_batch(ids)], ["ids", "decoded"]
        )

    return make_column_udf(lambda: kernel, "struct<ids: array<int>, decoded: string>")(
        text
    )
