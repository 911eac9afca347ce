"""Key salting for skewed joins that adaptive query execution (AQE) cannot split."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
_BUCKETS_PER_PARTITION = 8
# Salted keys can hash to the same partition, so each salt covers only a fraction of an average partition.
_SALTS_PER_SHARE = 4


def needs_salt(df: DataFrame, lookup_df: DataFrame) -> bool:
    """Return whether the join would shuffle without skew handling. False for streams, which cannot be counted up front."""
    return (
        not df.isStreaming
        and not _can_split_skewed_partitions(df.sparkSession)
        and not fits_broadcast(lookup_df)
    )


def salt_join_inputs(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` join key to both inputs to avoid skewed partitions without changing the join result.

    Rows are counted per hash bucket. Buckets larger than an average partition are split across salts, and their
    lookup rows are replicated for each salt. There are always fewer such buckets than partitions, which bounds the
    broadcast size. Salts are derived from the input partition ID, so they are stable across task retries.
    """
    num_partitions = _get_sql_conf(df.sparkSession).numShufflePartitions()
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    counts_df = df.groupBy(bucket.alias("_bucket")).count()
    skew_ratio = (
        F.col("count") * num_partitions / counts_df.agg(F.sum("count")).scalar()
    )
    num_salts = F.ceil(skew_ratio * _SALTS_PER_SHARE).cast("int")
    hot_buckets_df = F.broadcast(
        counts_df.select("_bucket", num_salts.alias("_ways")).filter(
            F.col("_ways") > _SALTS_PER_SHARE
        )
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed_df = (
            input_df.withColumn("_bucket", bucket)
            .join(hot_buckets_df, "_bucket", "left")
            .fillna(1, "_ways")
        )
        return bucketed_df.selectExpr(*input_df.columns, f"{salt_expr} AS {SALT}")

    return with_salt(df, "spark_partition_id() % _ways"), with_salt(
        lookup_df, "explode(sequence(0, _ways - 1))"
    )


def _can_split_skewed_partitions(spark: SparkSession) -> bool:
    sql_conf = _get_sql_conf(spark)
    if (
        not sql_conf.adaptiveExecutionEnabled()
        or spark.conf.get("spark.sql.adaptive.skewJoin.enabled") != "true"
    ):
        return False
    # Above this partition count, map tasks report average block sizes unless configured to track skewed blocks.
    compression_threshold = int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1.0")) > 0
    )
    return (
        tracks_skewed_blocks or sql_conf.numShufflePartitions() <= compression_threshold
    )


def fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the SQLConf used by the planner. PySpark has no public API for it or for plan size estimates."""
    return spark._jsparkSession.sessionState().conf()
