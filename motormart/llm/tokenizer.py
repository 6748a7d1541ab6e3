"""SentencePiece BPE encoding and decoding, with a dynamic programming encoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair on its own yields the same two pieces. Each prefix of a text therefore has exactly one last piece that is
compatible with the last piece of the preceding text. An Aho-Corasick automaton finds the pieces that end at each
position, a table stores the compatible one, and backtracking recovers the ids. The sentencepiece package is only used
to load and validate the model file.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motormart.llm.batches import map_column
from motormart.llm.expressions import null_to_empty, with_fields

SPACE = "▁"
ID_BYTES = 4
_WORD = re.compile(" +[^ ]*")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_CACHED_WORDS = 600_000
_MAX_CACHE_BYTES = 32 << 20
_CACHED_PAIRS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_PROBE_TEXT = (
    " Unbelievably  Ａﬁne tokenization,\t1234 \U0001f9ff internationalisations "
)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


class _WordCache(dict):
    """A cache of short words' encodings, bounded by entry count and by size, since one entry can exceed a kilobyte."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        super().__init__()
        self._encode_word = encode_word
        self._n_bytes = 0

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_word(word.replace(" ", SPACE))
        if len(self) >= _CACHED_WORDS or self._n_bytes >= _MAX_CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self) // 4):
                self._n_bytes -= sum(map(getsizeof, self.popitem()))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
            self._n_bytes += getsizeof(word) + getsizeof(ids)
        return ids


class PieceModel:
    """A BPE model with byte fallback that normalises only spaces. Other model types are rejected.

    Ids are packed as little-endian unsigned 32-bit integers, matching the token file format used for training.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self._begin = struct.pack("<i", model.bos_id())
        self._end = struct.pack("<i", model.eos_id())
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        self._word_starts = set()
        surfaces = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = struct.pack("<I", piece_id)
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                self._scores[piece], self._ids[piece] = model.get_score(
                    piece_id
                ), struct.pack("<I", piece_id)
                if piece.startswith(SPACE):
                    self._word_starts.add(piece_id)
        self._surfaces = np.array(surfaces, object)
        self._is_control = np.array([not surface for surface in surfaces])
        self._history = lru_cache(2 * len(model))(self._merge_history)
        self._follows = {piece: {} for piece in self._scores if len(piece) > 1}
        self._pairs_tested = 0
        self._words = _WordCache(self._encode_word)
        if (
            len(self._byte_ids) < 256
            or any(SPACE in piece.lstrip(SPACE) for piece in self._scores)
            or np.frombuffer(self.encode(_PROBE_TEXT), "<u4")[1:-1].tolist()
            != model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "expected a BPE model with byte fallback, no normalisation and no piece across words"
            )

    def __reduce__(self):
        """Pickle only the model bytes. A worker's caches live with the broadcast and are freed when it changes jobs."""
        return PieceModel, (self._serialized,)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Open a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. Executors need no copy."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
            "rb",
        ) as file:
            return cls(file.read())

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids, wrapped in the BOS and EOS ids."""
        words = _WORD.findall(" " + text.replace(SPACE, " ")) if text else ()
        return self._begin + b"".join(map(self._words.__getitem__, words)) + self._end

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode ids, replacing each invalid UTF-8 byte with U+FFFD. Return None if any id is out of vocabulary."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        surfaces = self._surfaces[ids].tolist()
        first_id = next(
            (piece_id for piece_id, surface in zip(ids, surfaces) if surface), None
        )
        # Control ids produce no text, but bytes on either side of one must not combine into a character.
        boundaries = [0, *np.flatnonzero(self._is_control[ids]).tolist(), len(ids)]
        text = "".join(
            _decode_utf8(b"".join(surfaces[start:end]))
            for start, end in pairwise(boundaries)
        )
        return text[first_id in self._word_starts :]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, pair_cache in self._follows.items():
            automaton.add_word(piece, (piece, len(piece), pair_cache))
        automaton.make_automaton()
        return automaton

    def _encode_word(self, word: str) -> bytes:
        # A prefix's last piece defaults to its last character when no longer piece is compatible.
        # The sentinel at index -1 represents the empty prefix.
        last_piece, resolved_end = [*word, ""], -1
        for end, (piece, length, pair_cache) in self._automaton.iter(word):
            if end != resolved_end:
                prev_piece = last_piece[end - length]
                if (
                    pair_cache[prev_piece]
                    if prev_piece in pair_cache
                    else self._test_pair(prev_piece, piece)
                ):
                    last_piece[end], resolved_end = piece, end
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last_piece[end]
            ids.append(
                self._ids.get(piece)
                or b"".join(map(self._byte_ids.get, piece.encode()))
            )
            end -= len(piece)
        return b"".join(ids[::-1])

    def _test_pair(self, left: str, right: str) -> bool:
        """Check whether two pieces are compatible and store the result in a bounded cache."""
        self._pairs_tested += 1
        if self._pairs_tested % _CACHED_PAIRS == 0:
            for pair_cache in self._follows.values():
                pair_cache.clear()
        compatible = self._follows[right][left] = self._stay_apart(left, right)
        return compatible

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per merge step, or [] if BPE cannot form the piece."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return [] if scores else history
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority. Leftmost wins ties."""
        if not left or not self._history(right):
            return bool(self._history(right))
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, last, left_score), (first, _, right_score) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, last, left_score = next(left_history)
            else:
                first, _, right_score = next(right_history)


def _to_id_array(encoded: list[bytes], packed: bool) -> pa.Array:
    if packed:
        return pa.array(encoded, pa.binary())
    return pa.array(
        [np.frombuffer(ids, "<i4") for ids in encoded], pa.list_(pa.int32())
    )


def _id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def encode(docs: DataFrame, model: PieceModel, packed: bool = False) -> DataFrame:
    """Add or replace ``ids``: the token ids of the full ``text``, as an array or, if ``packed``, as bytes.

    Null or empty text yields only the BOS and EOS ids. Preserves all rows, including duplicates, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _to_id_array(
            [broadcast_model.value.encode(text) for text in texts.to_pylist()], packed
        )

    return docs.withColumn(
        "ids", map_column(null_to_empty("text"), encode_batch, _id_type(packed))
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from ``ids``, in either format that ``encode`` produces.

    The result is null if ``ids`` is null or truncated, or contains a null or out-of-vocabulary id.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_row(ids: pa.Scalar) -> str | None:
        if not ids.is_valid:
            return None
        if isinstance(ids, pa.ListScalar):
            return broadcast_model.value.decode(ids.values.fill_null(-1).to_numpy())
        packed = ids.as_buffer()
        return (
            None
            if len(packed) % ID_BYTES
            else broadcast_model.value.decode(np.frombuffer(packed, "<u4"))
        )

    decoded = map_column(
        F.col("ids"), lambda ids: pa.array(map(decode_row, ids), pa.string()), "string"
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, model: PieceModel, packed: bool = False) -> DataFrame:
    """Compute ``decode(encode(...))`` with one Python worker per task instead of two."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = [broadcast_model.value.encode(text) for text in texts.to_pylist()]
        decoded = pa.array(
            [
                broadcast_model.value.decode(np.frombuffer(ids, "<u4"))
                for ids in encoded
            ],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [_to_id_array(encoded, packed), decoded], ["ids", "decoded"]
        )

    result = map_column(
        null_to_empty("text"),
        round_trip_batch,
        f"ids {_id_type(packed)}, decoded string",
    )
    return with_fields(docs, result, "ids", "decoded")
