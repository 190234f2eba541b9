"""Byte-level BPE encoding and decoding from a ranks file, using a hierarchical-bitmap priority queue.

The tokens of all distinct pre-tokens in a chunk form one linked list. Mergeable adjacent pairs are bucketed by
rank, find-first-set locates the lowest bucket, and its pairs are merged as a batch. A merge updates only its
neighbours, so a one-megabyte pre-token costs no more than a megabyte of short ones.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shoptrail.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    slice_by_size,
    slice_by_text_bytes,
)
from shoptrail.llm.corpus import valid_utf8_text

# The pre-tokenization pattern for the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 16 << 20
# Batch size, in bytes or tokens, for operations that allocate large temporary arrays.
STEP = 1 << 19
NO_TOKEN = 2**31 - 1


class RankPriorityQueue:
    """Bucket queue of positions keyed by rank. A tree of 64-bit words tracks the non-empty buckets and words."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = -(-n_ranks // 64)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, rank: int, positions: np.ndarray) -> None:
        self._buckets.setdefault(rank, []).append(positions)
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted, deduplicated positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
        positions = np.sort(np.concatenate(self._buckets.pop(rank)))
        return rank, positions[mark_run_starts(positions)]


class Vocabulary:
    """BPE tokens indexed by rank, which is both the token id and the merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, NO_TOKEN)]).T.copy()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or `NO_TOKEN` if the pair cannot be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_TOKEN)

    def encode(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        """Return each text's token ids. Matches of ``pattern``, which must have no groups, are encoded separately."""
        chunks = (texts[rows] for rows in slice_by_text_bytes(texts, CHUNK_BYTES))
        batches = [
            batch for chunk in chunks for batch in self._encode_chunk(chunk, pattern)
        ]
        return pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        slices = slice_by_size(ids.value_lengths().fill_null(0).to_numpy(), STEP)
        return pa.chunked_array(
            [self._decode_part(ids[rows]) for rows in slices], pa.binary()
        ).combine_chunks()

    def _encode_chunk(self, texts: pa.Array, pattern: str) -> Iterator[pa.ListArray]:
        """Yield token ids for each batch of texts, encoding each distinct pre-token once across all batches."""
        pre_tokenize = regex.compile(pattern).findall
        batches = []
        match_offsets = []
        for rows in slice_by_text_bytes(texts, STEP):
            matches = pa.array(
                map(pre_tokenize, texts[rows].to_pylist()), pa.list_(pa.binary())
            )
            batches.append(matches.values.dictionary_encode())
            match_offsets.append(matches.offsets.to_numpy())
        batches = pa.chunked_array(batches).unify_dictionaries().chunks
        encoded = self._encode_pre_tokens(batches[0].dictionary)
        for batch, offsets in zip(batches, match_offsets):
            ids = encoded.take(batch.indices)
            yield to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _decode_part(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        token_bytes = to_list_array(
            self.tokens.take(pc.if_else(in_range, flat_ids, None)), offsets
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Map in-vocabulary pre-tokens directly to ids and merge the rest from bytes, delimited by `NO_TOKEN`."""
        data, offsets = to_bytes_and_offsets(pre_tokens)
        tokens = self.byte_ids[data]
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(NO_TOKEN).to_numpy()
        in_vocab = vocab_ids != NO_TOKEN
        sizes = np.diff(offsets)
        keep_mask = np.repeat(~in_vocab, sizes)
        keep_mask[offsets[:-1][in_vocab]], tokens[offsets[:-1][in_vocab]] = (
            True,
            vocab_ids[in_vocab],
        )
        delimited = np.insert(
            tokens[keep_mask],
            lengths_to_offsets(np.where(in_vocab, 1, sizes)),
            NO_TOKEN,
        )
        merged = _TokenLinkedList(delimited, self).merge_all()
        delimiters = np.flatnonzero(merged == NO_TOKEN)
        return to_list_array(
            np.delete(merged, delimiters), delimiters - np.arange(len(delimiters))
        )


class _TokenLinkedList:
    """A doubly linked list of tokens. ``rank`` holds the merge rank of each token and its successor, if mergeable."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        positions = np.arange(len(tokens), dtype=np.int32)
        self.tokens = tokens
        self.previous = positions - 1
        self.next = positions + 1
        self.present = np.ones(len(tokens), bool)
        self.rank = np.full(len(tokens), NO_TOKEN, np.int32)
        self.vocabulary = vocabulary
        self.queue = RankPriorityQueue(len(vocabulary.tokens))
        for start in range(0, len(tokens) - 1, STEP):
            self._enqueue(positions[:-1][start : start + STEP])

    def merge_all(self) -> np.ndarray:
        while self.queue:
            rank, candidates = self.queue.pop()
            # An entry is stale if either of its tokens was merged after it was enqueued.
            candidates = candidates[self.rank[candidates] == rank]
            if len(candidates):
                self._merge(self._due(candidates, rank), rank)
        return self.tokens[self.present]

    def _due(self, candidates: np.ndarray, rank: int) -> np.ndarray:
        """Select the pairs that a sequential left-to-right pass would merge, and requeue any deferred pairs."""
        # In a run such as "aaaa", skip every second pair because the previous merge consumes its left token.
        index = np.arange(len(candidates))
        run_start = index.copy()
        run_start[1:][self.next[candidates[:-1]] == candidates[1:]] = 0
        selected = candidates[(index - np.maximum.accumulate(run_start)) % 2 == 0]
        # If a merge creates a lower-rank pair, that pair takes priority over the remaining pairs of this rank.
        prev_tokens = self.tokens[self.previous[selected]]
        successors = self.next[self.next[selected]]
        prev_tokens[1:][successors[:-1] == selected[1:]] = rank
        new_ranks = np.minimum(
            self.vocabulary.merged(prev_tokens, rank),
            self.vocabulary.merged(rank, self.tokens[successors]),
        )
        if new_ranks.min() < rank:
            selected = selected[: np.argmax(new_ranks < rank) + 1]
            self.queue.push(rank, candidates[candidates > selected[-1]])
        return selected

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.present[right_positions], self.rank[right_positions] = False, NO_TOKEN
        self.tokens[positions], self.next[positions], self.previous[successors] = (
            rank,
            successors,
            positions,
        )
        self._enqueue(np.concatenate([self.previous[positions], positions]))

    def _enqueue(self, positions: np.ndarray) -> None:
        self.rank[positions] = ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != NO_TOKEN])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self.queue.push(rank, positions[start:end])


class BytePairCodec:
    """Spark column functions for BPE encoding and decoding. The ranks file is only needed on the driver."""

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN):
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._vocabulary = Vocabulary.read(ranks_file)
        self._pattern = pattern

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Encode each row's full ``text`` into ``token_ids``, replacing any existing column of that name.

        Null or empty text produces an empty list, and special tokens are treated as ordinary text. Rows are encoded
        independently, so null ids, duplicate rows and empty input need no special handling.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.encode(texts, pattern)

        return documents.withColumn(
            "token_ids", arrow_udf(encode, "array<int>")(valid_utf8_text())
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` as `encode_documents` does, plus their ``decoded`` bytes, to validate a vocabulary.

        Applying `decode` to the encoded column instead would make Spark encode each text twice.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern
        names = ["token_ids", "decoded"]

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.encode(texts, pattern)
            return pa.StructArray.from_arrays([ids, vocabulary.decode(ids)], names)

        result = arrow_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
            valid_utf8_text()
        )
        return documents.withColumns({name: result[name] for name in names})

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        vocabulary = self._vocabulary

        def decode(ids: pa.Array) -> pa.Array:
            return vocabulary.decode(ids)

        return arrow_udf(decode, "binary")(token_ids)
