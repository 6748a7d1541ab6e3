"""Corpus-wide shingle document frequencies, used to sort each shingle set rarest first.

Sets are partitioned into groups and shingles into hash ranges; both grow in number with the corpus, so each stays
small. A group sends each range a request with its distinct shingles and their pre-aggregated counts, so a shingle
common to all sets is sent once per group. The range sums the counts and responds with one byte per shingle, in
request order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REQUEST_SCHEMA = "group int, range long, keys binary, counts binary"
RESPONSE_SCHEMA = "group int, range long, grades binary"

# Hash bits after the range prefix that form a shingle's key. With about a million keys per range, one in a few thousand
# collides and shares its count. No similar pairs are lost, since any ordering works as long as all sets use it.
_KEY_BITS = 32
# Buckets distinguish all counts up to 8, and larger counts (up to four trillion) that differ by an eighth.
_FREQUENCY_BUCKETS_PER_DOUBLING = 6


def _pack_runs(values: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``end_offsets`` and pack each slice into one binary element."""
    byte_offsets = (np.append(0, end_offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_runs(runs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_numpy()), dtype)


def build_frequency_requests(
    group: int, shingle_sets: Sequence[np.ndarray], range_bits: int
) -> pa.Table:
    """Build a group's ``REQUEST_SCHEMA`` rows, one for each of the ``2 ** range_bits`` hash ranges it uses."""
    unique_hashes, counts = np.unique(
        np.concatenate(shingle_sets).view(np.uint64), return_counts=True
    )
    keys = unique_hashes >> (64 - range_bits - _KEY_BITS)
    ranges, sizes = np.unique(keys >> _KEY_BITS, return_counts=True)
    return pa.table(
        {
            "group": np.full(len(ranges), group, np.int32),
            "range": ranges.view(np.int64),
            "keys": _pack_runs(keys.astype(np.uint32), sizes.cumsum()),
            "counts": _pack_runs(
                counts.clip(max=np.iinfo(np.uint16).max).astype(np.uint16),
                sizes.cumsum(),
            ),
        }
    )


def answer(questions: pa.Table) -> pa.Table:
    """Aggregate all requests for one hash range into ``RESPONSE_SCHEMA`` rows of log-scale frequency buckets."""
    shingle_indices = (
        pa.array(_unpack_runs(questions["keys"], np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    frequencies = np.bincount(
        shingle_indices, _unpack_runs(questions["counts"], np.uint16)
    )
    buckets = np.rint(_FREQUENCY_BUCKETS_PER_DOUBLING * np.log2(frequencies)).astype(
        np.uint8
    )
    end_offsets = pc.binary_length(questions["keys"]).to_numpy().cumsum() // (
        _KEY_BITS // 8
    )
    return questions.select(["group", "range"]).append_column(
        "grades", _pack_runs(buckets[shingle_indices], end_offsets)
    )


def sort_by_rarity(
    shingle_sets: Sequence[np.ndarray], responses: pa.Table
) -> Iterator[np.ndarray]:
    """Yield each of a group's hash-sorted sets reordered by frequency bucket, breaking ties by hash."""
    _, shingle_indices = np.unique(
        np.concatenate(shingle_sets).view(np.uint64), return_inverse=True
    )
    buckets = _unpack_runs(responses.sort_by("range")["grades"], np.uint8)[
        shingle_indices
    ]
    for shingles, end in zip(
        shingle_sets, np.cumsum([len(shingles) for shingles in shingle_sets])
    ):
        yield shingles[np.argsort(buckets[end - len(shingles) : end], kind="stable")]
