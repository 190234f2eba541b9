"""Batch text encoding with the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    slice_by_text_bytes,
    to_binary_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CHUNK_BYTES = 16 << 20
BYTES_PER_CALL = 1 << 18
PIECES_PER_RUN = 256
MAX_CACHE_BYTES = 32 << 20
TRAILING_PUNCTUATION = b".,;:!?"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to the one set in `TOKENIZER_DIR_ENV_VAR`."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer definition and return a function that gets the encoder inside a task.

    Only the driver needs the file. Python workers reuse broadcast values across tasks, so the encoder is cached there.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Batch encoder that matches ``encode(text, add_special_tokens=False)``, several times faster for byte-level BPE.

    Byte-level BPE never merges across certain boundaries, such as before a word's leading space. Texts are split
    at these boundaries, and each distinct piece is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_pieces = _is_plain_byte_level(config)
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        if self._by_pieces:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
            self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
            # Mask of bytes that cannot start a Unicode whitespace character or an added token.
            self._solid = np.arange(256) > ord(" ")
            self._solid[
                [0xC2, 0xE1, 0xE2, 0xE3, *(token[0] for token in added_tokens.values())]
            ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if not self._by_pieces:
            return self._encode_each(texts)
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at text boundaries, at spaces before words, and between a letter and punctuation."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & _bytes_isin(
            data[1:], np.flatnonzero(self._solid).tolist()
        )
        is_split[1:-1] |= _bytes_isin(
            data[:-1], string.ascii_letters.encode()
        ) & _bytes_isin(data[1:], TRAILING_PUNCTUATION)
        # Do not split at a text's trailing space based on the first byte of the next text.
        last_indices = offsets[offsets > 0] - 1
        is_split[last_indices[data[last_indices] == ord(" ")]] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _recall_or_encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode distinct pieces, caching the earliest (typically most common) and their ids up to `MAX_CACHE_BYTES`."""
        cached, ids = self._known
        indices = pc.index_in(pieces, cached).fill_null(-1).to_numpy()
        is_miss = indices < 0
        misses = pieces.filter(is_miss)
        indices = np.where(is_miss, len(cached) + np.cumsum(is_miss) - 1, indices)
        cached = pa.concat_arrays([cached, misses])
        ids = pa.concat_arrays([ids, self._encode_pieces(misses)])
        if cached.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known = cached, ids
        return ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, concatenating space-prefixed words into runs and splitting the ids by token byte length."""
        data, offsets = to_bytes_and_offsets(pieces)
        starts = offsets[:-1]
        can_concat = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & self._solid[data.take(starts + 1, mode="clip")]
        )
        can_concat[::PIECES_PER_RUN] = False
        ids = self._encode_each(
            to_binary_array(data, np.r_[starts[~can_concat], len(data)])
        ).values
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.array(encoding.ids, np.int32)
            for rows in slice_by_text_bytes(texts, BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].cast(pa.string()).to_pylist(), add_special_tokens=False
            )
        ]
        return to_list_array(
            np.concatenate([np.empty(0, np.int32), *ids]),
            lengths_to_offsets(list(map(len, ids))),
        )


def _bytes_isin(data: np.ndarray, values: bytes | list[int]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer is lossless byte-level BPE that splits only on the standard pre-tokenizer pattern."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            byte in b" " + TRAILING_PUNCTUATION
            for token in added_tokens
            for byte in token["content"].encode()
        )
    )
