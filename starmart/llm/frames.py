"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import quoted
from starmart.session import configured, new_intermediate_path

_WRITE_OPTIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so that it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. The write runs with
    skew join optimization and small Arrow batches. Shuffle files are cleaned up as soon as the
    write finishes, and the table itself when the application ends.
    """
    spark = df.sparkSession
    path = new_intermediate_path(spark)
    with configured(spark, _WRITE_OPTIONS):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table if it has fewer non-empty partitions than there are cores.

    Use this before work whose per-row cost far exceeds that of a shuffle. Each row group is read by
    one task, so a table with few row groups would leave cores idle, and a failed task would lose
    most of the work. The check reads no columns.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if non_empty_partitions >= num_cores else df.repartition(num_cores)


def count_chunks(total: float, chunk_size: float) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed for ``total``, with a minimum of one."""
    return max(1, math.ceil(total / chunk_size))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, replacing input columns with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame that will be joined to document text.

    It grows with the corpus, so it is never broadcast. A hash join avoids sorting the text side.
    """
    return df.hint("shuffle_hash")


def with_lookup(
    df: DataFrame, id_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its ``id``, adding the match as one struct column to avoid name collisions."""
    struct_df = hint_shuffle_hash(
        lookup_df.select(F.col("id").alias(id_col), F.struct("*").alias(output_col))
    )
    return df.join(struct_df, id_col, "left").select(
        *map(quoted, df.columns), output_col
    )


def apply_preserving_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    visible: Collection[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply ``transform`` and return only the input columns. It can modify only those listed in ``visible``."""
    aliases = [name if name in visible else temp_column_name() for name in df.columns]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return one row per id, keeping the row with the greatest ``value_col``.

    Rows with a null id are dropped. The id column is checked for duplicates first, which avoids
    shuffling the text when the ids are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if (
        df.select(F.col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    row = F.struct(*map(quoted, df.columns))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(row, F.struct(value_col, row.cast("string"))).alias("row"))
        .select("row.*")
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def downsample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample slightly more than ``sample_size`` rows by ``id`` hash, or keep all rows of a smaller input."""
    return df.filter(
        deterministic_uniform("id") < (1.1 * sample_size + 100) / max(df.count(), 1)
    )


def collect_sample(df: DataFrame, value: Column, sample_size: int) -> pa.Array:
    """Collect ``value`` for up to ``sample_size`` rows with the lowest ``id`` hashes, in hash order."""
    hashed_df = df.select(
        deterministic_uniform("id").alias("draw"), value.alias("value")
    )
    return (
        hashed_df.orderBy("draw", "value")
        .limit(sample_size)
        .toArrow()["value"]
        .combine_chunks()
    )
