"""Streaming sources: a Kafka topic, a Parquet landing directory, and a stored log table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftleft
from pyspark.sql.types import StructType

from shoptrail.files import StorageDirectory
from shoptrail.sources import schemas
from shoptrail.sources.shop import Shop

PARTITION_BITS = 16
BYTES_PER_BATCH = 128 * 2**30
# By default, Spark ignores files whose modification time is over a week older than the newest file it has seen.
ANY_FILE_AGE = "36500d"


def read_kafka_stream(
    spark: SparkSession, brokers: str, topic: str, max_per_batch: int | None = None
) -> DataFrame:
    """Stream a Kafka topic as ad log messages, starting at the latest offsets unless resuming from a checkpoint.

    Requires Spark's Kafka connector, ``org.apache.spark:spark-sql-kafka-0-10``.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    if max_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_per_batch)
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ad log schema, packing the offset and partition into the message ID."""
    return records.select(
        shiftleft("offset", PARTITION_BITS)
        .bitwiseOR(col("partition"))
        .alias("message_id"),
        col("timestamp").alias("arrival_time"),
        col("value").cast("string").alias("log_line"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. ``options`` are passed to Spark's file source."""
    return (
        spark.readStream.options(maxFileAge=ANY_FILE_AGE, **options)
        .schema(schema)
        .parquet(path)
    )


def read_table_stream(shop: Shop, table: str) -> DataFrame:
    """Stream a stored log table in place, to backfill a live table from historical data.

    Each micro-batch reads whole files, up to the smaller of half the table size and `BYTES_PER_BATCH`.
    """
    table_dir = StorageDirectory(shop.spark, shop.path(table))
    batch_bytes = max(1, min(table_dir.size() // 2, BYTES_PER_BATCH))
    # Spark streams only from directories and globs. This glob matches either a directory or a single file.
    path_glob = f"{table_dir.path[:-1]}[{table_dir.path[-1]}]"
    return read_parquet_stream(
        shop.spark, path_glob, schemas.SCHEMAS[table], maxBytesPerTrigger=batch_bytes
    )


def deliveries(
    messages: DataFrame, path: str, num_deliveries: int
) -> Iterator[DataFrame]:
    """Split messages into deliveries and yield one cumulative stream per delivery, so a job can stop between them.

    Messages are assigned by ID modulo ``num_deliveries``, so the deliveries overlap in time. They are written to
    ``path`` only once.
    """
    spark = messages.sparkSession
    landing_dir = StorageDirectory(spark, path)
    if not landing_dir.has("_DEALT"):
        assigned = messages.withColumn(
            "delivery", pmod("message_id", lit(num_deliveries))
        )
        assigned.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", "delivery"
        )
        for marker in (
            *(f"delivery={index}/_DEALT" for index in range(num_deliveries)),
            "_DEALT",
        ):
            landing_dir.touch(marker)
    for last_index in range(num_deliveries):
        delivery_ids = ",".join(map(str, range(last_index + 1)))
        yield read_parquet_stream(
            spark, landing_dir / f"delivery={{{delivery_ids}}}", messages.schema
        )
