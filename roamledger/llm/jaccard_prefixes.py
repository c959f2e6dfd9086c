"""Per-document profiles for the Jaccard join: shingles, adaptive prefixes and pruning bounds."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roamledger.llm.words import SPLIT_ON_WHITESPACE, lengths_to_offsets, split_words

PARITY_WORDS = 4
PROFILE_COLUMNS = (
    "n_shingles long, n_unique long, prefix_length long, centrality double, "
    "prefix array<long>, parity array<long>, digest binary, text string"
)

# Options for the number of prefix shingles that a document must share with its least similar matches.
_MATCH_LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16])

# Approximate per-shingle cost of verifying a pair, relative to reading one posting list entry.
_VERIFY_COST = 0.5


def shingle_set(text: str, n: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``n``-word shingles, with A-Z lowercased. Shorter texts yield one, wordless texts none."""
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(n, len(words))))))


def _hash_shingle_sets(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, plus the text index and hash index of each distinct (text, shingle) pair."""
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    text_indices = words.owners()
    is_complete = (
        words.places() >= np.minimum(np.diff(words.bounds), n)[text_indices] - 1
    )
    hashes, codes = np.unique(
        words.ngram_hashes(n)[-1][is_complete], return_inverse=True
    )
    packed_keys = np.sort(text_indices[is_complete] << 32 | codes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return hashes, packed_keys >> 32, packed_keys & 0xFFFFFFFF


def document_frequencies(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes in ascending order and the number of texts containing each."""
    hashes, _, codes = _hash_shingle_sets(texts, n)
    return hashes, np.bincount(codes, minlength=len(hashes))


def adaptive_prefix_lengths(
    sizes: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's lowest-cost prefix length, given its shingles' document frequencies in ascending order.

    The minimal prefix shares at least one shingle with the prefix of any similar set, and each extra shingle adds
    one to that overlap. A prefix with ``m`` hits in other documents costs ``m`` to look up and leaves at most
    ``m / level`` candidates to verify. A set whose minimal prefix has no hits cannot match and gets length 0.
    """
    starts = lengths_to_offsets(sizes)[:-1, None]
    size = sizes[:, None]
    max_unmatched = (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(max_unmatched + _MATCH_LEVELS, size)
    cumulative_hits = lengths_to_offsets(frequencies - 1)
    hits = cumulative_hits[starts + prefix_lengths] - cumulative_hits[starts]
    costs = hits * (
        1 + _VERIFY_COST * size / np.maximum(prefix_lengths - max_unmatched, 1)
    )
    return np.where(
        hits[:, 0] > 0, prefix_lengths[np.arange(len(sizes)), costs.argmin(axis=1)], 0
    )


def profiles(texts: pa.Array, counts: np.ndarray, n: int, threshold: Fraction) -> list:
    """Compute ``PROFILE_COLUMNS`` from the corpus-wide ``counts`` of the texts' ``document_frequencies`` hashes.

    Shingles are ordered by frequency, then hash. ``n_unique`` counts those found in no other document; these are
    excluded from ``prefix`` and ``parity``. Each parity bit is set if its hash bucket holds an odd number of the
    set's shingles. ``centrality`` increases with the frequency of the prefix shingles. The set's ``digest`` and
    the ``text`` are null for texts that cannot have a match.
    """
    hashes, text_indices, codes = _hash_shingle_sets(texts, n)
    frequency_order = np.argsort(counts, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    codes = frequency_order[np.sort(text_indices << 32 | ranks[codes]) & 0xFFFFFFFF]
    shingles = hashes[codes].view(np.int64)
    frequencies = np.maximum(counts[codes], 1)

    sizes = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(sizes)
    prefix_lengths = adaptive_prefix_lengths(sizes, frequencies, threshold)
    n_unique = np.bincount(text_indices[frequencies == 1], minlength=len(texts))
    is_shared = (frequencies > 1) & (prefix_lengths > 0)[text_indices]
    in_prefix = is_shared & (
        np.arange(len(text_indices)) < (offsets[:-1] + prefix_lengths)[text_indices]
    )
    centrality = np.bincount(
        text_indices[in_prefix], np.log(frequencies[in_prefix]), len(texts)
    ) / np.maximum(prefix_lengths, 1)
    prefix = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices[in_prefix], minlength=len(texts))),
        shingles[in_prefix],
    )

    parity_bits = np.zeros(len(texts) * PARITY_WORDS, np.int64)
    word_indices, bit_indices = np.divmod(shingles[is_shared] % (64 * PARITY_WORDS), 64)
    np.bitwise_xor.at(
        parity_bits,
        text_indices[is_shared] * PARITY_WORDS + word_indices,
        1 << bit_indices,
    )
    parity = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * PARITY_WORDS, parity_bits
    )

    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if prefix_length else None
        for start, end, prefix_length in zip(offsets, offsets[1:], prefix_lengths)
    ]
    return [
        sizes,
        n_unique,
        prefix_lengths,
        centrality,
        prefix,
        parity,
        digests,
        pc.if_else(prefix_lengths > 0, texts, None),
    ]
