"""What the text operators share: reading tables, row keys and stored intermediate tables."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmarts.session import scratch_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, which may lie in any store Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash(text: Column) -> Column:
    """A 64-bit hash of a text; a null text and an empty one differ."""
    return F.xxhash64(text, text.isNull())


def with_fields(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the fields that ``added`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def returning_memory(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over the batches of a task, which gives the memory of finished batches back at its end.

    Spark keeps idle Python workers for later tasks, and Arrow keeps what a worker once needed.
    """
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run
