"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from shoptrail.llm.byte_bpe import BytePairCodec
from shoptrail.llm.corpus import text_bytes, text_or_empty, words
from shoptrail.llm.grid_order_join import cluster_embeddings
from shoptrail.llm.histogram_sort import shard_documents
from shoptrail.llm.length_buckets import pack_documents
from shoptrail.llm.license_scan import scan_licenses, train_license_model
from shoptrail.llm.quality_rules import (
    QUALITY_COLUMNS,
    evaluate_quality,
    learn_quality_rules,
)
from shoptrail.llm.simhash import cluster_by_simhash
from shoptrail.llm.sparse_suffixes import remove_repeated_passages
from shoptrail.llm.token_store import write_token_store
from shoptrail.llm.tokens import resolve_tokenizer_path
from shoptrail.llm.window_doubling import remove_repeated_windows
from shoptrail.workspace import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sequence a bucket, batch and slot, minimising padding in batches of 65,536 tokens."""
    return pack_documents(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated_df = remove_repeated_windows(
        read_table(spark, data_dir).select("doc_id", "text"), window=20
    )
    kept_sha256 = sha2(array_join(words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256, "longest_repeat"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, using a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def wavelet_token_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, length and checksum.

    If ``output`` is omitted, the shards are written as an intermediate table in the shared scratch directory.
    """
    path = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        read_table(spark, data_dir), path, resolve_tokenizer_path(TOKENIZER), end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_decision_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's metrics and filtering decision."""
    documents = read_table(spark, data_dir)
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, rules).select("doc_id", *QUALITY_COLUMNS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return codec.round_trip(read_table(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, using four-word shingles and a maximum Hamming distance of 4."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    documents = read_table(spark, data_dir)
    scanned_df = scan_licenses(documents, train_license_model(documents))
    return scanned_df.select("doc_id", "has_license", "licenses", "findings")


def histogram_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards.

    Shards are balanced by byte size, so adding a shard has no fixed per-row effect and ``grown_shard`` is null.
    """
    return shard_documents(
        read_table(spark, data_dir).select("doc_id", "text"), n_shards=40
    ).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur earlier in the corpus."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), min_words=50
    )
