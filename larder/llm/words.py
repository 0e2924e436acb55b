"""Utilities for splitting text into words on ASCII whitespace and hashing word sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)

_WORD = r"[^\x20\x09-\x0D]++"
_BLANKS = r"[\x20\x09-\x0D]*+"

# Polynomial hashes modulo 2**64 collide on certain sequences of about a thousand elements, regardless of the base.
MAX_WINDOW_LENGTH = 256

# Bytes of text a task processes at a time, unless a single text is larger. Working arrays use about 20x this much.
SLICE_BYTES = 2 * 2**20

# Odd multipliers from the SplitMix64 generator.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slices(
    batches: Batches, target_bytes: int = SLICE_BYTES, bytes_per_row: int = 0
) -> Batches:
    """Split batches into slices of about `target_bytes` of `text`, counting `bytes_per_row` of overhead per row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + bytes_per_row
        )[:-1]
        boundaries = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1))
        for start, stop in pairwise([*boundaries, batch.num_rows]):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace. A null text has no words."""
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        flattened = split_texts.flatten()
        is_word = pc.binary_length(flattened).to_numpy() > 0
        encoded = flattened.filter(is_word).dictionary_encode()
        word_counts = sum_runs(is_word, split_texts.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, windows_per_text: np.ndarray) -> np.ndarray:
        """Return the flattened indices of each text's first `windows_per_text` words."""
        return concat_ranges(lengths_to_offsets(self.per_text)[:-1], windows_per_text)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, variant: int = 0
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each window of values. `variant` (0 to 2) selects the base.

    The rolling hash is vectorized: a window's hash is the difference of two prefix
    hashes, divided by the power of the base at its start.
    """
    base = _HASH_BASES[variant]
    prefix_hashes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)),
        out=prefix_hashes[1:],
    )
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    return (prefix_hashes[starts + lengths] - prefix_hashes[starts]) * inverse_powers[
        starts
    ]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_HASH_BASES[1])
    values = (values ^ (values >> 27)) * np.uint64(_HASH_BASES[2])
    return values ^ (values >> 31)


def extract_word_ranges(text: Column | str, starts: Column, stops: Column) -> Column:
    """Extract word ranges [start, stop), keeping the text's leading whitespace and each word's trailing whitespace."""

    def join_ranges(words: Column) -> Column:
        ranges = F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return F.array_join(F.flatten(ranges), "")

    # Wrap the words in a single-element array so the regex is evaluated once rather than once per range.
    extracted = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(_WORD + _BLANKS), 0)), join_ranges
    )[0]
    return F.concat(F.regexp_extract(text, rf"\A{_BLANKS}", 0), extracted)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""

    def count(texts: pa.Array) -> pa.Array:
        text_bytes, lengths = from_binary_array(texts.fill_null(""), np.uint8)
        in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
        prev_in_word = np.roll(in_word, 1)
        prev_in_word[lengths_to_offsets(lengths)[:-1][lengths > 0]] = False
        return pa.array(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(in_word > prev_in_word), lengths_to_offsets(lengths)
                )
            )
        )

    return F.arrow_udf(count, "long")(text)
