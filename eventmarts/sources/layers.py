"""Stored layers: per-run partitioned Parquet tables and CSV exports.

Tables live at ``<root>/<table>/run_id=<id>/event_date=<date>/``. Replacing
runs writes their rows with Spark's dynamic partition overwrite and then
overwrites, with an empty result, any date a run no longer has, so nothing
stale is left and other runs are untouched. Rows are dealt to the writing
tasks by partition, and a partition with much data is split over several
tasks and files. The library never deletes paths
itself; every removal is Spark's overwrite. Tables are read back with their
declared schema, which keeps run ids as text and lets a table with no rows
read as empty.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.session import checkpoint_root, scratch_folder


def table_root(root: str, table: str) -> str:
    return os.path.join(root, table)


PARTITIONS = ["run_id", "event_date"]


# Characters Spark escapes in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    out = []
    for ch in value:
        if ch in _ESCAPED or ord(ch) < 0x20:
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


def partition_path(path: str, names, values) -> str:
    parts = []
    for n, v in zip(names, values):
        text = "__HIVE_DEFAULT_PARTITION__" if v is None else escape_partition_value(str(v))
        parts.append(f"{n}={text}")
    return os.path.join(path, *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read only the columns they use.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its declared schema; empty when it does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        [f.name for f in schema.fields]
    )


def replace_runs(df: DataFrame, path: str, schema: T.StructType, run_ids, partitions=None) -> None:
    """Replace the stored rows of ``run_ids`` (a small list) by ``df``'s rows."""
    parts = list(partitions or PARTITIONS)
    spark = df.sparkSession
    stored = read_stored(spark, path, schema).where(F.col("run_id").isin(list(run_ids)))
    old_parts = materialize(stored.select(*parts).distinct())
    # The new rows are written once to the checkpoint folder: their partitions
    # decide which old dates are stale, and the write reads them back.
    content = materialize(df.select([f.name for f in schema.fields]))
    (
        content.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    stale = old_parts.join(content.select(*parts).distinct(), parts, "left_anti")
    data_fields = [f for f in schema.fields if f.name not in parts]
    empty = spark.createDataFrame([], T.StructType(data_fields))
    for row in stale.collect():
        empty.write.mode("overwrite").parquet(partition_path(path, parts, [row[c] for c in parts]))
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*parts).parquet(path)


def write_layer(df: DataFrame, root: str, table: str, run_ids=None, schema: T.StructType = None, partitions=None) -> None:
    """Write ``df`` partitioned by run and date, or by ``partitions``, under ``<root>/<table>``.

    With ``run_ids`` None the whole table is replaced in one write. Otherwise
    only the named runs are replaced (a run may now have no rows), in one
    dynamic write, and other runs stay as they are.
    """
    schema, partitions = schema or df.schema, list(partitions or PARTITIONS)
    if run_ids is None:
        (
            df.select([f.name for f in schema.fields])
            .hint("rebalance", *partitions)
            .write.mode("overwrite")
            .partitionBy(*partitions)
            .parquet(table_root(root, table))
        )
        return
    replace_runs(df, table_root(root, table), schema, list(run_ids), partitions)


def read_layer(spark: SparkSession, root: str, table: str, schema: T.StructType, run_ids=None) -> DataFrame:
    """Read a stored layer with its declared schema (partition columns included)."""
    df = read_stored(spark, table_root(root, table), schema)
    if run_ids is not None:
        df = df.where(F.col("run_id").isin(list(run_ids)))
    return df


def csv_ready(df: DataFrame) -> DataFrame:
    """Money columns (doubles) as two-decimal numbers, never in exponent form."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("decimal(38,2)").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Comma-separated CSV with a header, rows in the DataFrame's order.

    ``single_file`` funnels all rows through one task; use it only for
    report-sized exports.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def stage_csv(df: DataFrame, name: str) -> str:
    """``df`` as one CSV file with a header in a new folder of the shared scratch space; returns its path.

    All rows go through one task, so this is for report-sized exports.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, name)
    export_csv(df, folder, single_file=True)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "part-*.csv")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.globStatus(path)[0].getPath().toString()


def publish_files(spark: SparkSession, staged: dict, folder: str) -> None:
    """Put staged files (target name to path) into ``folder``, each replacing its earlier version whole.

    The files are copied into the folder first, under hidden names, and only
    then renamed, so that nothing that can fail for long happens in between.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(folder)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target)
    suffix = os.path.basename(scratch_folder(spark, "export"))
    hidden = {name: hadoop.Path(target, f".{name}.{suffix}") for name in staged}
    for name, path in staged.items():
        source = hadoop.Path(path)
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, fs, hidden[name], False, conf)
    files = hadoop.FileContext.getFileContext(fs.getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for name, path in hidden.items():
        files.rename(path, hadoop.Path(target, name), overwrite)
