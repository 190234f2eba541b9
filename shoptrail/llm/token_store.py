"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

``shards/`` contains one Zstandard-compressed Parquet file per shard, whose single row holds the bit planes, the
alphabet and the document ids and lengths. Each task writes one partition of consecutive shards, and ``parts/``
records each partition's range in the global token sequence. It is written last, so it marks the store as complete.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from shoptrail.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    iter_text_chunks,
    to_binary_array,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    document_key,
    valid_utf8_text,
)
from shoptrail.llm.tokens import CHUNK_BYTES, broadcast_encoder
from shoptrail.llm.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "alphabet binary, planes array<binary>"
)
_PARTITION_SCHEMA = "part int, part_start long, part_end long"


@dataclass(frozen=True)
class Shard:
    """A group of complete documents whose tokens begin at corpus position ``start``."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Shard":
        planes = [
            BitPlane(packed, row["n_tokens"].as_py())
            for packed in row["planes"].as_py()
        ]
        matrix = WaveletMatrix(np.frombuffer(row["alphabet"].as_py(), "<u4"), planes)
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values,
            lengths_to_offsets(row["lengths"].values.to_numpy()),
            matrix,
        )

    def own(self, start: int, end: int) -> tuple[int, int]:
        """Clip a range of corpus positions to this shard and return it as shard-local positions."""
        local_start, local_end = (
            min(max(pos - self.start, 0), int(self.offsets[-1])) for pos in (start, end)
        )
        return local_start, local_end


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Positions are zero-based across the corpus, and ranges are end-exclusive."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def decode_documents(shard: Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(
                    shard.matrix.decode().view(np.uint8), 4 * shard.offsets
                ),
            }

        return self._from_shards(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in a range."""

        def read_tokens(shard: Shard) -> dict:
            positions = np.arange(*shard.own(start, end))
            return {
                "position": shard.start + positions,
                "token_id": shard.matrix.access(positions).astype(np.int64),
            }

        return self._from_shards(
            read_tokens, "position long, token_id long", start, end
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = NULL_ID_SENTINEL
    ) -> DataFrame:
        """Return the ``count`` of each ``token_id`` in a range, or no rows if the range contains no tokens."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard) -> dict:
            counts = [
                shard.matrix.count(token_id, *shard.own(start, end))
                for token_id in unique_ids
            ]
            return {"token_id": unique_ids, "count": np.array(counts, np.int64)}

        shard_counts = self._from_shards(
            count_tokens, "token_id long, count long", start, end
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(
        self, token_id: int, start: int = 0, end: int = NULL_ID_SENTINEL
    ) -> DataFrame:
        """Return each ``position`` of a token in a range, with its ``doc_id`` and ``offset`` in that document."""

        def find_occurrences(shard: Shard) -> dict:
            positions = shard.matrix.occurrences(token_id, *shard.own(start, end))
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            offsets = positions - shard.offsets[doc_indices]
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._from_shards(
            find_occurrences, "position long, doc_id long, offset long", start, end
        )

    def _from_shards(
        self,
        map_fn: Callable[[Shard], dict],
        schema: str,
        start: int = 0,
        end: int = NULL_ID_SENTINEL,
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(map_fn(Shard.read(row)))
                for batch in batches
                for row in batch.to_struct_array()
            )

        partitions = self.spark.read.schema(_PARTITION_SCHEMA).parquet(
            f"{self.path}/parts"
        )
        partitions = partitions.filter(
            (col("part_start") < end) & (col("part_end") > start)
        )
        # Literal bounds enable predicate pushdown, so the scan skips files from other partitions.
        partition_filter = col("part").between(
            *partitions.agg(F.min("part"), F.max("part")).first()
        )
        shards = (
            self.spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{self.path}/shards")
            .filter(partition_filter)
        )
        # Safe to broadcast: there is one row per write task, regardless of the token count.
        with_start = shards.join(broadcast(partitions), "part").withColumn(
            "start", col("part_start") + col("offset")
        )
        overlapping = with_start.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return overlapping.mapInArrow(map_shards, schema)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text using ``tokenizer_path``, append ``end_id``, and write the tokens in ``doc_id`` order.

    Shards are limited to about ``shard_tokens`` tokens. Documents are never split, so a longer one exceeds the limit.
    A null or empty text is stored as just ``end_id``. Null ids sort last, rows with the same id are ordered by text
    hash, and duplicate rows are preserved. Other input columns are ignored. Empty input produces an empty store.
    ``path`` must not already contain a store.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            encoded = get_encoder().encode(chunk["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            for rows in slice_by_size(lengths + 1, shard_tokens):
                ids = np.insert(
                    encoded[rows].flatten().to_numpy(), np.cumsum(lengths[rows]), end_id
                )
                yield _build_shard_row(
                    chunk[rows], offset, lengths[rows] + 1, WaveletMatrix.of(ids)
                )
                offset += len(ids)

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text"), *document_key()
    )
    ordered = texts.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(DOCUMENT_KEY)
    shards = ordered.select(
        "doc_id", "text", spark_partition_id().alias("part")
    ).mapInArrow(build_shards, _SHARD_SCHEMA)
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(f"{path}/shards")

    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    partitions = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.withColumn(
        "part_end", F.sum("size").over(Window.orderBy("part"))
    )
    partitions.selectExpr(
        "part", "part_end - size AS part_start", "part_end"
    ).write.parquet(f"{path}/parts")
    return TokenStore(spark, path)


def _build_shard_row(
    documents: pa.RecordBatch, offset: int, lengths: np.ndarray, matrix: WaveletMatrix
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "part": documents["part"][:1],
            "offset": [offset],
            "n_tokens": [int(lengths.sum())],
            "doc_ids": to_list_array(documents["doc_id"], list_offsets),
            "lengths": to_list_array(lengths, list_offsets),
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": [[plane.packed for plane in matrix.planes]],
        }
    )
