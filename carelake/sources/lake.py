"""Lake storage: bronze, silver and gold tables as Parquet under one root.

Silver and gold tables are *versioned*: every write goes to a new ``v=<n>`` folder and a reader
takes the newest folder whose ``_SUCCESS`` marker the Spark job committed last. A half-written
version is therefore never read, a table is never overwritten while a plan reads it, and no
table-format merge is needed. Bronze is partitioned by ``ingest_date``; loading a date again
replaces only that date's partition.

File-system calls go through Hadoop's FileSystem API, so the same code works on local disks,
HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lake tables are written once and read often; this packs them tighter than Spark's default.
CODEC = "zstd"


# Files that a date-partitioned write may leave for each task and date before rows are moved.
SPREAD = 4


def cluster_by_date(df: DataFrame, date_col: str = "ingest_date") -> DataFrame:
    """Rows ready for a date-partitioned write, moved between tasks only if that saves many files.

    Every task writes one file into every date folder it touches. Rows that lie more or less in date
    order make about as many files as there are tasks and dates, and are written as they come. Others
    would make up to tasks x dates small files. The rebalance hint hash-clusters those by date, and
    adaptive execution then splits a date holding a large share of the rows into several tasks and
    merges small ones. Telling the two apart reads the date column alone.
    """
    touched = df.select(F.spark_partition_id().alias("task"), F.col(date_col).alias("day")).distinct()
    n = touched.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("task").alias("tasks"),
                    F.count_distinct("day").alias("days")).first()
    return df if n.files <= SPREAD * (n.tasks + n.days) else df.hint("rebalance", date_col)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting an earlier one)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


class Lake:
    """Paths and table versions of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- versioned silver and gold tables -------------------------------------------------
    def versions(self, layer: str, name: str) -> list[tuple[int, str]]:
        """``(number, folder)`` of every version folder, committed or not, oldest first.

        A folder is ``v=<n>`` or ``v=<n>.<tag>``; the tag records what the version contains
        (for patient history, the last batch date applied)."""
        out = []
        for n in list_names(self.spark, self.path(layer, name)):
            num = n[2:].split(".", 1)[0]
            if n.startswith("v=") and num.isdigit():
                out.append((int(num), n))
        return sorted(out)

    def committed(self, layer: str, name: str) -> list[str]:
        base = self.path(layer, name)
        return [f for _, f in self.versions(layer, name)
                if exists(self.spark, f"{base}/{f}/_SUCCESS")]

    def replace_table(self, df: DataFrame, layer: str, name: str, tag: str | None = None,
                      options: dict[str, str] | None = None) -> int:
        """Write ``df`` as the next version of ``layer/name`` (data and schema replaced) and
        return the number of rows written, read from the committed files' footers. ``options`` go to
        the Parquet writer.

        Readers switch to it only once Spark has committed it; a folder left half-written by a
        failed run is skipped by readers and by later writes.
        """
        known = self.versions(layer, name)
        nxt = (known[-1][0] + 1) if known else 1
        folder = f"v={nxt}" + (f".{tag}" if tag else "")
        target = f"{self.path(layer, name)}/{folder}"
        df.write.mode("errorifexists").options(**(options or {})).parquet(target, compression=CODEC)
        return self.spark.read.parquet(target).count()

    def current_path(self, layer: str, name: str) -> str | None:
        done = self.committed(layer, name)
        return f"{self.path(layer, name)}/{done[-1]}" if done else None

    def current_tag(self, layer: str, name: str) -> str | None:
        done = self.committed(layer, name)
        if not done or "." not in done[-1]:
            return None
        return done[-1].split(".", 1)[1]

    def read_table(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def has_table(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def append_table(self, df: DataFrame, layer: str, name: str) -> str:
        """Append rows to an append-only table (the summary log); returns its path."""
        path = self.path(layer, name)
        df.write.mode("append").parquet(path)
        return path

    # -- bronze -----------------------------------------------------------------------------
    def append_bronze(self, df: DataFrame, table: str, clustered: bool = False) -> None:
        """Load landed rows into bronze, replacing the partitions of the dates present.

        ``clustered`` rows come from files of one date each and are written as they come.
        """
        ((df if clustered else cluster_by_date(df)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_date")
         .parquet(self.path("bronze", table), compression=CODEC))

    def load_bronze(self, df: DataFrame, table: str, dates: list) -> None:
        """Load the rows of ``dates``; a date without rows loses the partition it had before.

        That partition gets one file without rows, as a write replaces only partitions it has rows for.
        """
        self.append_bronze(df, table)
        if not self.has_bronze(table):
            return
        held = {r[0] for r in df.select("ingest_date").distinct().collect()}
        for day in dates:
            path = f"{self.path('bronze', table)}/ingest_date={day}"
            if day not in held and exists(self.spark, path):
                df.drop("ingest_date").limit(0).write.mode("overwrite").parquet(path)

    def read_bronze(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path("bronze", table))

    def has_bronze(self, table: str) -> bool:
        return exists(self.spark, self.path("bronze", table))

    # -- run journal --------------------------------------------------------------------------
    def mark_done(self, step: str, items: list[str] | None = None) -> None:
        """Record a finished step; ``items`` lists what it covered (for example batch dates)."""
        write_text(self.spark, f"{self.root}/_journal/{step}.done", "\n".join(items or [step]))

    def is_done(self, step: str) -> bool:
        return exists(self.spark, f"{self.root}/_journal/{step}.done")

    def done_items(self, prefix: str) -> set[str]:
        """Every item recorded by finished steps whose name starts with ``prefix``."""
        journal = f"{self.root}/_journal"
        names = [n for n in list_names(self.spark, journal)
                 if n.startswith(prefix) and n.endswith(".done")]
        if not names:
            return set()
        paths = [f"{journal}/{n}" for n in names]
        return {r.value for r in self.spark.read.text(paths).collect() if r.value}
