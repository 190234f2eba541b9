"""Build training batches from raw documents: quality filtering, document and passage deduplication, and packing.

Every stage takes the Spark session, the previous stage's output and the data directory. All but the last
preserve their input columns. See the individual operators for how nulls, duplicate rows and empty tables are
handled.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import short_lived_shuffles
from shoptrail.llm.length_buckets import pack_documents
from shoptrail.llm.quality_rules import learn_quality_rules, remove_low_quality
from shoptrail.llm.queries import TOKENIZER, read_table
from shoptrail.llm.simhash import remove_near_duplicates
from shoptrail.llm.sparse_suffixes import deduplicate_passages
from shoptrail.llm.tokens import resolve_tokenizer_path
from shoptrail.workspace import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the quality rules learned from the labels table."""
    return remove_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component of SimHash fingerprints within Hamming distance 4."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, and drop documents left empty."""
    return deduplicate_passages(docs, min_words=50)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a length bucket, batch and slot."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with short_lived_shuffles(spark), Scratch(spark, "pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "batches")
