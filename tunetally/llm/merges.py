"""Byte pair encoding (BPE) of pre-tokens. The lowest-ranked pair is merged first, with ties going to the leftmost."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MAX_VOCAB_SIZE = 2**21

# Pieces up to this many bytes use a vectorized merge. It is quadratic in piece length, so longer pieces use a heap.
_SHORT_PIECE_BYTES = 48


class BpeMerger:
    """Applies BPE merges using a byte-level vocabulary and a lookup table of mergeable token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = np.array(list(ranks.values()))
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        pairs = {
            ranks[left] * MAX_VOCAB_SIZE + ranks[right]: ranks[left + right]
            for left, right in splits
            if left in ranks and right in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        # Unknown pairs get index -1, which selects a trailing sentinel rank that no token has.
        self._merged = np.array([*pairs.values(), MAX_VOCAB_SIZE])

    def encode(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each piece's token count. Duplicate pieces are merged only once."""
        dict_encoded = pieces.dictionary_encode()
        starts, counts, ids = self._merge(dict_encoded.dictionary)
        starts, counts = (
            column[dict_encoded.indices.to_numpy()] for column in (starts, counts)
        )
        return (
            ids[
                np.arange(counts.sum())
                + np.repeat(starts + counts - counts.cumsum(), counts)
            ],
            counts,
        )

    def _merge(
        self, pieces: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's offset and token count, and the flat array in which token IDs overwrite the byte IDs."""
        counts = np.array(pc.binary_length(pieces))
        starts = counts.cumsum() - counts
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, counts.sum())
        ]
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_idx >= 0]], counts[vocab_idx >= 0] = (
            self._token_ids[vocab_idx[vocab_idx >= 0]],
            1,
        )
        long_pieces = np.flatnonzero(counts > _SHORT_PIECE_BYTES)
        self._merge_short(starts, counts, ids)
        for piece in long_pieces:
            merged = self._merge_long(pieces[piece].as_py())
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return starts, counts, ids

    def _merge_short(
        self, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge short pieces in place. Each step merges one pair in each longest piece, moving it to the next batch."""
        active_pieces, rows = np.empty((2, 0), np.int64)
        for length in range(_SHORT_PIECE_BYTES, 0, -1):
            new_pieces = np.flatnonzero(counts == length)
            columns = np.arange(length)
            active_pieces = np.append(active_pieces, new_pieces)
            rows = np.append(rows, ids[starts[new_pieces, None] + columns]).reshape(
                -1, length
            )
            ranks = self._pair_ranks(rows)
            min_ranks = ranks.min(axis=1, initial=MAX_VOCAB_SIZE)
            is_done = min_ranks == MAX_VOCAB_SIZE
            (
                ids[starts[active_pieces[is_done], None] + columns],
                counts[active_pieces[is_done]],
            ) = (rows[is_done], length)
            active_pieces = active_pieces[~is_done]
            rows = rows[~is_done]
            if len(rows):
                merge_positions = ranks[~is_done].argmin(axis=1)
                rows[np.arange(len(rows)), merge_positions] = min_ranks[~is_done]
                rows = rows[columns != merge_positions[:, None] + 1]

    def _pair_ranks(self, rows: np.ndarray) -> np.ndarray:
        pair_keys = rows[:, :-1] * MAX_VOCAB_SIZE + rows[:, 1:]
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_long(self, data: bytes) -> list[int]:
        ranks = self._ranks
        end_by_start = dict(enumerate(range(1, len(data) + 1)))
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = [
            (ranks[data[i : i + 2]], i, i + 1, i + 2)
            for i in range(len(data) - 1)
            if data[i : i + 2] in ranks
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if end_by_start.get(start) != middle or end_by_start.get(middle) != end:
                continue
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            if start > 0 and (merged := data[start_by_end[start] : end]) in ranks:
                heappush(heap, (ranks[merged], start_by_end[start], start, end))
            if end < len(data) and (merged := data[start : end_by_start[end]]) in ranks:
                heappush(heap, (ranks[merged], start, end, end_by_start[end]))
        return [ranks[data[start:end]] for start, end in end_by_start.items()]
