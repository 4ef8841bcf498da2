"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library.

Two bytes can only be merged if they are adjacent in some vocabulary token. Texts are split between
all other byte pairs, and at the boundaries of the tokenizer's split pattern. The fragments are
independent and mostly duplicates, so each slice of texts encodes every distinct fragment once and
concatenates the results.
"""

import json
import os
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from veilhouse.llm.arrays import lengths_to_offsets
from veilhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    apply_kernel,
    to_list_array,
    lookup_indices,
)
from veilhouse.llm.pretokens import PatternSplitter

# Longer fragments are rare, so they are merged individually using a heap.
_MAX_TABLED_BYTES = 48
_NO_MERGE = np.iinfo(np.uint32).max
# In a tokenizer file, these bytes map to themselves; the rest map to code points from 256 upwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class ByteBpe:
    """A byte-level BPE tokenizer, as defined by the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: dict):
        _validate_tokenizer_definition(definition)
        vocab = definition["model"]["vocab"]
        added_tokens = definition["added_tokens"]
        non_printable = sorted(set(range(256)).difference(_PRINTABLE))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
        }
        token_to_id = {token: i for i, token in tokens.items()}
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int64
        )

        byte_pairs = {
            pair for token in tokens.values() for pair in zip(token, token[1:])
        }
        self._never_joined = np.ones(256 * 256, bool)
        self._never_joined[[256 * first + second for first, second in byte_pairs]] = (
            False
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        ]
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)

        special_tokens = {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._special_ids = np.array([*special_tokens], np.int64)
        self._specials = pa.array([*special_tokens.values()], pa.binary())
        longest_first = sorted(special_tokens.values(), key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        tokens |= special_tokens
        # The last entry is an empty sentinel used to decode all unknown ids.
        self._spellings = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 2)])
        self._splitter = PatternSplitter()

    @classmethod
    def from_file(
        cls, name: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> "ByteBpe":
        """Load a tokenizer from the submitting host. ``directory`` defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``token_ids`` column encoding each row's full text. Null text gives an empty array.

        No tokens are added, padded or truncated. Special tokens found in the text map to their ids.
        """
        return df.withColumn("token_ids", self.ids_of(col(text_column)))

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column with the text of each row's ids, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return df.withColumn("decoded", self.text_of(col(ids_column)))

    def ids_of(self, text: Column) -> Column:
        return apply_kernel(make_valid_utf8(text), self.encode_texts, "array<int>")

    def text_of(self, ids: Column) -> Column:
        return apply_kernel(ids, self.decode_ids, "string")

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        bounds = np.flatnonzero(self.cuts(data, offsets))
        fragments = to_binary_array(data, bounds).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[bounds.searchsorted(offsets)]
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        clamped_ids = np.minimum(flat_ids.astype(np.uint64), len(self._spellings) - 1)
        data, bounds = flatten_bytes(self._spellings.take(clamped_ids))
        byte_strings = to_binary_array(data, bounds[offsets - offsets[0]]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a fragment, with a trailing True for the end."""
        spans = []
        if self._special_pattern.search(data):
            for start, stop in zip(offsets, offsets[1:]):
                spans += [
                    m.span() for m in self._special_pattern.finditer(data, start, stop)
                ]
        is_boundary = self._splitter.cuts(
            data, np.append(offsets, np.array(spans, np.int64))
        )
        is_boundary[1:-1] |= self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, stop in spans:
            is_boundary[start + 1 : stop] = False
        return is_boundary

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(fragments)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        special_idx = lookup_indices(fragments, self._specials)
        # Each entry is (fragment indices, matrix with one row of token ids per fragment).
        encoded = [
            (
                np.flatnonzero(special_idx >= 0),
                self._special_ids[special_idx[special_idx >= 0], None],
            )
        ]
        lengths[special_idx >= 0] = 0
        for i in np.flatnonzero(lengths > _MAX_TABLED_BYTES):
            encoded.append(
                (
                    [i],
                    np.array([self._merge_long(symbols[offsets[i] : offsets[i + 1]])]),
                )
            )
        encoded += self._merge_short(symbols, offsets, lengths)

        for indices, rows in encoded:
            lengths[indices] = rows.shape[1]
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for indices, rows in encoded:
            ids[offsets[indices, None] + np.arange(rows.shape[1])] = rows
        return to_list_array(ids, offsets)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list:
        """Merge fragments in batches of equal length, longest first.

        Applying a fragment's lowest-rank merge moves it into the next shorter batch.
        """
        encoded, indices = [], np.empty(0, np.int64)
        ids = np.empty((0, _MAX_TABLED_BYTES), np.int64)
        ranks = np.empty((0, _MAX_TABLED_BYTES - 1), np.uint32)
        for length in range(_MAX_TABLED_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_ids = symbols[offsets[new_indices, None] + np.arange(length)]
            indices, ids = np.append(indices, new_indices), np.vstack([ids, new_ids])
            if length == 1:
                break
            ranks = np.vstack([ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])])
            best = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best)), best] != _NO_MERGE
            encoded.append((indices[~can_merge], ids[~can_merge]))
            indices, ids, ranks, best = (
                array[can_merge] for array in (indices, ids, ranks, best)
            )

            rows = np.arange(len(best))
            keep_mask = np.arange(length) != best[:, None]
            ids[rows, best + 1] = self._merged[ranks[rows, best]]
            ids = ids[keep_mask].reshape(len(rows), length - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), length - 2)
            for pair_pos in (best - 1, best):
                valid_rows = rows[(pair_pos >= 0) & (pair_pos < length - 2)]
                ranks[valid_rows, pair_pos[valid_rows]] = self._ranks(
                    ids[valid_rows, pair_pos[valid_rows]],
                    ids[valid_rows, pair_pos[valid_rows] + 1],
                )
        return [*encoded, (indices, ids)]

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one fragment in O(n log n), lowest rank first, with ties broken left to right."""
        ids, end = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), 2**32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = int(self._merged[rank]), -1, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]], ranks[pos] = (
                next_pos[right],
                pos,
                _NO_MERGE,
            )
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heappush(heap, ranks[left] << 32 | left)
        return [token_id for token_id in ids if token_id >= 0]


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without normaliser or affixes, is supported"
        )
