"""Reading and storing tables.

A table is a folder of Parquet files. Jobs take the folder that holds the
input tables (``<tables_dir>/<name>.parquet``) and write what they publish to
paths the caller names, so every layer can live on shared storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table. Filters and projections reach the Parquet reader."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def materialize_table(df: DataFrame, path: str, mode: str = "overwrite",
                      partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return a scan of what was written.

    Reading back cuts the lineage, so later steps start from stored files and a
    lost executor only recomputes from here.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_tables(plans: dict[str, tuple[DataFrame, str]],
                       max_parallel: int = 4) -> dict[str, DataFrame]:
    """Store several independent tables at once; returns a scan of each by name.

    Each table is its own Spark job, submitted from its own thread, so small
    writes share the cluster's task slots instead of queueing one behind the
    other. The tables must not depend on each other's stored output.
    """
    if len(plans) <= 1:
        return {name: materialize_table(df, path) for name, (df, path) in plans.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(plans))) as pool:
        futures = {name: pool.submit(materialize_table, df, path)
                   for name, (df, path) in plans.items()}
        return {name: f.result() for name, f in futures.items()}


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a light model as a temporary view that stores nothing."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table."""
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only those partitions of a stored table that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_tables(spark: SparkSession, root: str,
                  schemas: dict[str, T.StructType]) -> DataFrame:
    """Create each typed table under ``root`` if absent; existing data is left alone.

    Returns one row per table: its name, path, whether it was created now and
    its current row count.
    """
    rows = []
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        created = False
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            created = True
        count = spark.read.schema(schema).parquet(path).count()
        rows.append((name, path, created, count))
    out_schema = "table_name string, path string, created boolean, row_count bigint"
    return spark.createDataFrame(rows, out_schema)


def clustered_write(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                    max_records_per_file: int = 5_000_000) -> DataFrame:
    """Store ``df`` partitioned by ``partition_col`` and sorted by ``sort_cols`` within it.

    Rows are range-partitioned on (partition, sort columns) so each write task
    holds a contiguous slice: files of one month do not overlap on the sort
    column, a filter on the month prunes folders and a filter on the sort
    column skips row groups by their statistics. Range partitioning samples
    the keys, and a hash of the row breaks ties, so even rows of one month and
    one sort key are spread over several tasks.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid_out = (df.repartitionByRange(int(n), partition_col, *sort_cols, F.xxhash64(*df.columns))
                  .sortWithinPartitions(partition_col, *sort_cols))
    (laid_out.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path))
    return df.sparkSession.read.parquet(path)


def clustering_report(df: DataFrame, column: str) -> DataFrame:
    """How far a stored table's files overlap on ``column``.

    Per file: row count, NULL count, least and greatest value, and
    ``overlapping_files``: how many other files' value ranges intersect its
    range. Well-clustered data has few overlaps, so a filter on the column
    skips most files.

    The table's rows are reduced to one summary row per file by a
    distributed aggregate. Overlaps are then counted without pairing files:
    of the N files with values, a file overlaps all others except those
    starting after its end or ending before its start, and both counts come
    from a running count over the sorted file bounds. That sweep runs over
    file summaries (one row per file), never over table rows.
    """
    files = (df.select(F.col("_metadata.file_path").alias("file_path"), F.col(column).alias("v"))
               .groupBy("file_path")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_if(F.col("v").isNull()).alias("null_count"),
                    F.min("v").alias("min_value"), F.max("v").alias("max_value")))
    ranged = files.where(F.col("min_value").isNotNull())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)

    def running(order_cols):
        return Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)

    # starts strictly after each file's end: sweep downwards, queries before starts on ties
    after = (ranged.select(F.col("min_value").alias("x"), F.lit(1).alias("kind"),
                           F.lit(None).cast("string").alias("file_path"))
             .unionByName(ranged.select(F.col("max_value").alias("x"), F.lit(0).alias("kind"),
                                        "file_path"))
             .withColumn("n", F.sum("kind").over(running([F.col("x").desc(), F.col("kind")])))
             .where(F.col("kind") == 0).select("file_path", F.col("n").alias("starting_after")))
    # ends strictly before each file's start: sweep upwards, queries before ends on ties
    before = (ranged.select(F.col("max_value").alias("x"), F.lit(1).alias("kind"),
                            F.lit(None).cast("string").alias("file_path"))
              .unionByName(ranged.select(F.col("min_value").alias("x"), F.lit(0).alias("kind"),
                                         "file_path"))
              .withColumn("n", F.sum("kind").over(running([F.col("x").asc(), F.col("kind")])))
              .where(F.col("kind") == 0).select("file_path", F.col("n").alias("ending_before")))
    overlaps = (ranged.withColumn("files_with_values", F.count(F.lit(1)).over(everything))
                      .join(after, "file_path").join(before, "file_path")
                      .select("file_path", (F.col("files_with_values") - 1 - F.col("starting_after")
                                            - F.col("ending_before")).alias("overlapping_files")))
    return (files.join(overlaps, "file_path", "left")
                 .select("file_path", F.lit(column).alias("column_name"), "row_count",
                         F.col("null_count").cast("long"),
                         F.col("min_value").cast("string").alias("min_value"),
                         F.col("max_value").cast("string").alias("max_value"),
                         F.coalesce("overlapping_files", F.lit(0)).cast("long")
                         .alias("overlapping_files")))
