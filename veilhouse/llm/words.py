"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from veilhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from veilhouse.llm.batches import to_binary_array, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words, lowercasing ASCII letters only. Null texts have no words."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    # uint8 subtraction wraps around, so this excludes bytes 9-13 and 32 (ASCII whitespace).
    in_word = (data - np.uint8(9) > 4) & (data != 32)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[bounds[:-1]])
    encoded = to_binary_array(data, bounds).take(word_indices).dictionary_encode()
    word_offsets = word_indices.searchsorted(bounds.searchsorted(offsets))
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), word_offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``width``-word shingles, with offsets.

    A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
    """
    vocab, codes, word_offsets = split_words(texts)

    # Zero-pad each text so that shingles do not cross text boundaries.
    n_words = np.diff(word_offsets)
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(vocab)[codes]
    hashes = padded[: starts[-1]]
    for shift in range(1, width):
        hashes = mix64(hashes) + padded[shift : starts[-1] + shift]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hashes[concat_ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    unique_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[unique_indices], unique_indices.searchsorted(offsets)
