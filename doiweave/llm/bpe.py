"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Encoding has two stages. A vectorized minimal perfect hash lookup resolves the pre-tokens that are already in the
vocabulary. The rest are merged using a heap over a linked list of their bytes in ``O(n log n)``, so a one-megabyte
pre-token costs about as much as a megabyte of ordinary words. No shuffle is required.

Special tokens are not supported and are encoded as ordinary text. Null or empty text encodes to an empty list, and a
null or empty list decodes to empty bytes. Rows are processed independently, so duplicates are preserved. Other columns
pass through, and output columns overwrite input columns of the same name. Empty input produces empty output.
"""

import base64
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from doiweave.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    hash_values,
    list_offsets,
    iter_batch_slices,
    segment_sums,
    iter_text_slices,
)
from doiweave.llm.frames import broadcast_per_worker, with_struct_fields
from doiweave.llm.perfect_hash import PerfectHash
from doiweave.llm.pieces import (
    BATCH_BYTES,
    SPLIT_PATTERN,
    TOKEN_IDS_TYPE,
    PieceEncoder,
    concat_list_runs,
)

_IDS_PER_BATCH = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file and return its tokens in rank order."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(by_rank) != set(range(len(by_rank))) or not {
        bytes([byte]) for byte in range(256)
    } <= {*by_rank.values()}:
        raise ValueError(
            f"{path} must rank its tokens from 0 without gaps, all 256 single bytes among them."
        )
    return [by_rank[rank] for rank in range(len(by_rank))]


def build_expanded_split_pattern() -> str:
    """Return the split pattern with its character classes expanded to explicit code point ranges.

    The ranges come from Arrow's Unicode tables, which match those of the tokenizer libraries. Other regex engines
    classify a different set of characters as letters and would split some texts differently.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le")))
    is_space = np.asarray(pc.utf8_is_space(characters)) & ~np.isin(
        code_points, range(0x1C, 0x20)
    )
    letters, numbers, spaces = (
        "".join(
            rf"\U{code_points[start]:08x}-\U{code_points[end - 1]:08x}"
            for start, end in boundaries.reshape(-1, 2)
        )
        for mask in (
            pc.utf8_is_alpha(characters),
            pc.utf8_is_numeric(characters),
            is_space,
        )
        for boundaries in [
            np.flatnonzero(np.diff(np.asarray(mask), prepend=False, append=False))
        ]
    )
    char_classes = {
        r"[^\s\p{L}\p{N}]": f"^{spaces}{letters}{numbers}",
        r"\S": f"^{spaces}",
    }
    char_classes |= {r"\p{L}": letters, r"\p{N}": numbers, r"\s": spaces}
    return re.sub(
        "|".join(map(re.escape, char_classes)),
        lambda match: f"[{char_classes[match[0]]}]",
        SPLIT_PATTERN,
    )


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge adjacent parts, lowest rank first and leftmost on ties, until no pair is in the vocabulary.

    Each part is identified by its start offset. A heap entry is stale if its range no longer spans exactly two parts.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        mid = next_start[start]
        if mid >= end or next_start[mid] != end:
            continue
        next_start[start], next_start[mid], prev_start[end] = end, size + 1, start
        left_start = prev_start[start]
        right_end = next_start[end]
        if start and (rank := get_rank(piece[left_start:end])) is not None:
            heappush(heap, (rank, left_start, end))
        if end < size and (rank := get_rank(piece[start:right_end])) is not None:
            heappush(heap, (rank, start, right_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class Vocabulary:
    """Lookup tables that each Python worker uses to encode and decode batches."""

    def __init__(self, tokens: list[bytes], seeds: np.ndarray, pattern: str):
        self._tokens = pa.array(tokens, pa.large_binary())
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._index = PerfectHash(seeds)
        self._rank_in_slot = np.argsort(
            self._index.slots(hash_values(self._tokens))
        ).astype(np.int32)
        self._split = re.compile(pattern).findall
        self.encode = PieceEncoder(self._encode_pieces).encode

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        matches = [
            self._split(piece.decode(errors="replace")) for piece in np.asarray(pieces)
        ]
        pre_tokens = pa.array(matches, pa.list_(pa.large_binary()))
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        return concat_list_runs(
            self._encode_pre_tokens(dict_encoded.dictionary).take(dict_encoded.indices),
            list_offsets(pre_tokens),
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        ranks = self._rank_in_slot[self._index.slots(hash_values(pre_tokens))]
        misses = np.flatnonzero(
            np.asarray(pc.not_equal(self._tokens.take(ranks), pre_tokens))
        )
        merged_ids = [
            merge_bytes(piece, self._ranks)
            for piece in np.asarray(pre_tokens.take(misses))
        ]
        lookup_ids = pa.FixedSizeListArray.from_arrays(ranks, 1).cast(TOKEN_IDS_TYPE)
        indices = np.arange(len(ranks))
        indices[misses] = len(ranks) + np.arange(len(misses))
        return pa.concat_arrays(
            [lookup_ids, pa.array(merged_ids, TOKEN_IDS_TYPE)]
        ).take(indices)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        values = ids.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(ids)
        is_unknown = (values < 0) | (values >= len(self._tokens))
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.where(is_unknown, 0, values))
        )
        return pc.if_else(
            segment_sums(is_unknown, offsets) > 0,
            None,
            unflatten_bytes(data, token_offsets[offsets]),
        )


class BytePairCodec:
    """BPE encoder and decoder for DataFrame columns. The rank file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        tokens = read_ranks(ranks_path)
        seeds = PerfectHash.of(hash_values(pa.array(tokens))).seeds
        self._vocabulary = broadcast_per_worker(
            spark,
            (tokens, seeds, build_expanded_split_pattern()),
            lambda args: Vocabulary(*args),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        get_vocabulary = self._vocabulary

        @arrow_udf("ARRAY<INT>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_text_slices(texts, BATCH_BYTES):
                    yield get_vocabulary().encode(texts[row_slice])

        return docs.withColumn("token_ids", bpe_encode("text"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, which is null if any id is null or unknown."""
        get_vocabulary = self._vocabulary

        @arrow_udf("BINARY")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for row_slice in iter_batch_slices(
                    np.diff(list_offsets(ids)), _IDS_PER_BATCH
                ):
                    yield get_vocabulary().decode(ids[row_slice])

        return encoded.withColumn("decoded", bpe_decode("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and :meth:`decode` in one UDF, avoiding a transfer to the JVM and back in between."""
        get_vocabulary = self._vocabulary

        @arrow_udf("token_ids ARRAY<INT>, decoded BINARY")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_text_slices(texts, BATCH_BYTES):
                    ids = get_vocabulary().encode(texts[row_slice])
                    yield pa.StructArray.from_arrays(
                        [ids, get_vocabulary().decode(ids)], ["token_ids", "decoded"]
                    )

        return with_struct_fields(docs, bpe_round_trip("text"), "token_ids", "decoded")
