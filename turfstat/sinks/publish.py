"""Publishing tables: snapshots with an atomic switch, made of parts that runs share.

A publication root holds one folder per run (``runs/<run_id>/<table>``)
and a folder ``CURRENT`` whose newest file names the run readers should use.  A
run writes what it has to say into its own fresh folder, then its manifest, and
only then that file.  Readers therefore see either the previous complete
publication or the new one, never a mix; a run stopped midway leaves an
unreferenced folder and no manifest.

A table may be kept in parts, one for each league season.  The manifest then
lists the folder of every part and the table's schema, so a run writes only
parts that changed and refers to earlier runs for the rest.  Parts written
before a column was added have null there.

File operations go through Hadoop's FileSystem API, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "CURRENT"
MANIFEST = "_MANIFEST.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a new name; readers see all of it or nothing."""
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex[:8] + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` (rows and schema) and return its row count.

    The rows are counted while they are written (an observed metric), so
    the count costs no second pass or job.
    """
    from pyspark.sql import Observation

    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["n"])


#: Columns that tell which part of a table a row belongs to.
PART_KEYS = ("league", "season")


def part_id():
    """The number of a row's part, as in the names of the folders."""
    return F.xxhash64(*PART_KEYS)


def write_parts(df: DataFrame, path: str) -> dict[str, str]:
    """Write rows into a folder for each part, and return these folders by the number of the part.

    Rows of one part meet in few files; Spark splits large parts at run time.
    """
    df.withColumn("part", part_id()).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
    fs, folder = _fs(df.sparkSession, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return {n.removeprefix("part="): f"{path}/{n}" for n in names if n.startswith("part=")}


def read_parts(spark: SparkSession, entry: dict, only: set[str] | None = None) -> DataFrame:
    """Rows of a table given by its ``schema`` and ``parts``, or of ``only`` some parts."""
    schema = StructType.fromJson(entry["schema"])
    paths = [path for part, path in sorted(entry["parts"].items()) if only is None or part in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def count_parts(spark: SparkSession, tables: dict[str, dict[str, str]]) -> dict[str, dict[str, list]]:
    """``[league, season, rows]`` by table and part, counted from the written files in one job."""
    keys = StructType.fromDDL("league string, season int").jsonValue()
    counts = None
    for name, parts in tables.items():
        rows = read_parts(spark, {"schema": keys, "parts": parts}).groupBy(*PART_KEYS).count()
        rows = rows.select(F.lit(name).alias("table"), part_id().cast("string").alias("part"), *PART_KEYS, "count")
        counts = rows if counts is None else counts.unionByName(rows)
    found: dict[str, dict[str, list]] = {name: {} for name in tables}
    for table, part, league, season, n in counts.collect() if counts else []:
        found[table][part] = [league, season, n]
    return found


class Publication:
    """A publication root: runs, manifests and the CURRENT pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.run_path(run_id)}/{table}"

    def current_run(self) -> str | None:
        """The newest published run: each one adds a file, and none is ever replaced."""
        fs, folder = _fs(self.spark, f"{self.root}/{POINTER}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((n for n in names if not n.endswith((".tmp", ".crc"))), default=None)

    def manifest(self, run_id: str | None = None) -> dict | None:
        run_id = run_id or self.current_run()
        if run_id is None:
            return None
        text = read_text(self.spark, f"{self.run_path(run_id)}/{MANIFEST}")
        return json.loads(text) if text else None

    def read(self, table: str) -> DataFrame:
        """A published table of the current run."""
        m = self.manifest()
        if m is None or table not in m["tables"]:
            raise KeyError(f"table {table!r} is not published under {self.root}")
        entry = m["tables"][table]
        if "parts" in entry:
            return read_parts(self.spark, entry)
        return self.spark.read.parquet(entry["path"])

    def publish(self, run_id: str, tables: dict[str, int | dict], extra: dict | None = None) -> None:
        """Write the run's manifest, then the file that makes it current.

        A table is given by the number of its rows, which are all in the run's
        folder, or by an entry with its ``n_rows``, ``schema`` and ``parts``.
        """
        manifest = {
            "run_id": run_id,
            "published_at": datetime.now(timezone.utc).isoformat(),
            "tables": {t: n if isinstance(n, dict) else {"path": self.table_path(run_id, t), "n_rows": n} for t, n in tables.items()},
            **(extra or {}),
        }
        write_text(self.spark, f"{self.run_path(run_id)}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
        write_text(self.spark, f"{self.root}/{POINTER}/{run_id}", run_id)


def manifest_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(t, int(n)) for t, n in counts.items()]
    return spark.createDataFrame(rows, "table string, n_rows bigint")


def export_to_database(
    datasets: dict[str, DataFrame], url: str, properties: dict[str, str], num_partitions: int = 8, batch_size: int = 10_000
) -> dict[str, int]:
    """Replace each database table with its dataset over JDBC.

    Tables are written with ``mode("overwrite")`` (rows and columns
    replaced), by ``num_partitions`` parallel connections in batches of
    ``batch_size`` rows.  Returns the rows written per table.
    """
    counts = {}
    for name, df in datasets.items():
        n = df.count()
        (
            df.repartition(num_partitions)
            .write.mode("overwrite")
            .option("batchsize", str(batch_size))
            .option("numPartitions", str(num_partitions))
            .option("truncate", "false")
            .jdbc(url, name, properties=properties)
        )
        counts[name] = n
    return counts
