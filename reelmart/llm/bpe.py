"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Each task pre-tokenizes about a megabyte of text at a time, merges only the distinct pieces that
are not yet cached, and looks up the rest. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reelmart.llm.batches import (
    to_binary_array,
    matrix_to_binary_array,
    get_bytes_and_offsets,
    map_values,
    get_offsets,
)
from reelmart.llm.columns import sanitize_text
from reelmart.llm.pieces import PreTokenizer

# Pieces up to this many bytes use vectorised merging and are cached. A full cache is about 60 MB.
SHORT_PIECE = 64
CACHED_PIECES = 400_000

_NO_RANK = 2**31 - 1
_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local ``.tiktoken`` file (one base64 token and rank per line)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _PairMerger:
    """Applies vectorised BPE merges to a batch of short pieces.

    In each piece, the adjacent pair with the lowest rank is merged, leftmost first, until no ranked
    pair remains. Pieces with the same token count are processed as one matrix. After each merge,
    unfinished pieces are added to the group with one fewer token.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int32)

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _join(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Merge each row's token at ``positions`` with the next, returning new ids and ranks.

        ``ranks[row, i]`` is the rank of merging tokens ``i`` and ``i + 1``.
        """
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        ids[rows, positions] = ranks[rows, positions]
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        ids, ranks = (x[keep_mask].reshape(-1, width) for x in (ids, ranks))
        for left in (positions - 1, positions):
            ranks[rows, left] = self._rank(
                ids[rows, left], ids[rows, (left + 1) % width]
            )
        return [ids, ranks]

    def merge(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield piece indices and their token id matrix, grouped by final token count."""
        data, offsets = get_bytes_and_offsets(pieces)
        lengths, pending = np.diff(offsets), []
        for width in range(lengths.max(initial=0), 0, -1):
            indices = np.flatnonzero(lengths == width)
            ids = self._byte_ids[data[offsets[indices, None] + np.arange(width)]]
            incoming = [indices, ids, self._rank(ids, np.roll(ids, -1, axis=1))]
            indices, ids, ranks = map(np.concatenate, zip(incoming, *pending))
            ranks[:, -1] = _NO_RANK
            best = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best)), best] != _NO_RANK
            yield indices[~can_merge], ids[~can_merge]
            pending = []
            if can_merge.any():
                merged = self._join(ids[can_merge], ranks[can_merge], best[can_merge])
                pending.append([indices[can_merge], *merged])


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the BPE token ids of a long piece, using a heap to avoid quadratic time."""
    size = len(piece)
    ends = array("i", range(1, size + 2))
    prev_starts = array("i", range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and (end := ends[ends[start]]) <= size
            and piece[start:end] in ranks
        ):
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]


class Tokenizer:
    """Encodes and decodes Arrow arrays. A token's id is its rank; there are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each single byte"
            )
        self._ranks = dict(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        self._lengths = np.diff(get_offsets(self._tokens))
        self._cutter = PreTokenizer()
        self._merger = _PairMerger(ranks)
        self._cache: dict[bytes, bytes] = {}

    def _packed_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token ids as packed int32 bytes, using the cache where possible."""
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        if not 0 < len(self._cache) < len(self._ranks) + CACHED_PIECES:
            # In-vocabulary pieces skip merging, even if merging would produce different tokens.
            self._cache = {
                x: array("i", [rank]).tobytes() for x, rank in self._ranks.items()
            }
        packed = np.fromiter(
            map(self._cache.get, piece_bytes), object, len(piece_bytes)
        )
        is_miss = ~packed.astype(bool)
        is_short = np.diff(get_offsets(pieces)) <= SHORT_PIECE
        short_misses = np.flatnonzero(is_miss & is_short)
        for indices, ids in self._merger.merge(pieces.take(short_misses)):
            packed[short_misses[indices]] = matrix_to_binary_array(
                ids.view(np.uint8)
            ).to_numpy(zero_copy_only=False)
        self._cache.update(zip(piece_bytes[short_misses], packed[short_misses]))
        for i in np.flatnonzero(is_miss & ~is_short):
            packed[i] = array(
                "i", _merge_long_piece(piece_bytes[i], self._ranks)
            ).tobytes()
        return packed

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the byte offset at which each token starts."""
        data, text_offsets, piece_offsets = self._cutter.cut(texts)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        packed = pa.array(self._packed_ids(pieces.dictionary), pa.large_binary())
        id_bytes, id_offsets = get_bytes_and_offsets(packed.take(pieces.indices))
        ids = id_bytes.view(np.int32)
        bounds = (
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize
        )
        lengths = self._lengths.take(ids)
        starts = (
            np.cumsum(lengths) - lengths - np.repeat(text_offsets[:-1], np.diff(bounds))
        )
        return (
            pa.ListArray.from_arrays(bounds, ids),
            pa.ListArray.from_arrays(bounds, starts.astype(np.int32)),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        data, token_offsets = get_bytes_and_offsets(self._tokens.take(valid_ids))
        bounds = get_offsets(token_ids)
        return to_binary_array(data, token_offsets[bounds - bounds[0]])


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and ``token_offsets``.

    Offsets are in UTF-8 bytes. Null and empty texts produce no tokens, and long texts and words
    are never truncated. The output has one row per input row, including duplicates and null ids.
    Empty input produces empty output.
    """
    return map_values(
        docs, ["doc_id"], sanitize_text(), tokenizer.encode, _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes (empty for null).

    The result is binary because a slice of tokens can end inside a multi-byte character.
    """
    ids = coalesce(col("token_ids").cast("array<long>"), F.array())
    return map_values(
        encoded, ["doc_id"], ids, lambda x: [tokenizer.decode(x)], "decoded binary"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning the columns of :func:`encode` and :func:`decode`."""

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.encode(texts)
        return [ids, offsets, tokenizer.decode(ids)]

    return map_values(
        docs,
        ["doc_id"],
        sanitize_text(),
        encode_decode,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )
