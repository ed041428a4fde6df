"""Tables kept in parts that are renewed one by one and published together.

A part, such as one month of a fact, is a folder that is written once and never
changed. A release is a small file listing the current parts of all tables.
Readers use the latest release, so a load that stops half-way changes nothing,
and several tables change at once. Unchanged parts carry over without a copy.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.session import new_run_id

RELEASE_SCHEMA = "release bigint, name string, part string, path string, row_count bigint"


class Part(NamedTuple):
    path: str
    row_count: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds anything at ``path``."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


class PartedTables:
    """The tables below ``root`` as of the latest release; new ones are published from here."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.release, self.parts = 0, {}
        if path_exists(spark, f"{self.root}/releases"):
            listed = spark.read.schema(RELEASE_SCHEMA).json(f"{self.root}/releases")
            latest = listed.agg(F.max("release")).first()[0]
            self.release = latest or 0
            for r in listed.where(F.col("release") == latest).collect():
                table = self.parts.setdefault(r["name"], {})
                if r["part"] is not None:
                    table[r["part"]] = Part(r["path"], r["row_count"])

    def read(self, table: str, schema: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts; only their folders are listed and read."""
        held = self.parts.get(table, {})
        return self.open([held[p] for p in (held if parts is None else parts) if p in held], schema)

    def open(self, parts: Iterable[Part], schema: str | T.StructType) -> DataFrame:
        """Rows of written parts, published or not."""
        paths = [p.path for p in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` written to a new folder and read from there, for work that uses them more than once."""
        folder = f"{self.root}/{name}/run={new_run_id()}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def write(self, table: str, rows: DataFrame, part: str = "part") -> dict[str, Part]:
        """Write ``rows`` to a new folder, cut by the column ``part``; nothing is published yet."""
        folder = f"{self.root}/{table}/run={new_run_id()}"
        # balanced by part, so each has few files while a large one is written by many tasks
        rows.hint("rebalance", part).write.partitionBy(part).parquet(folder)
        # with the schema given, a folder without rows can be read as well
        counts = self.spark.read.schema(rows.schema).parquet(folder).groupBy(part).count().collect()
        return {str(r[0]): Part(f"{folder}/{part}={r[0]}", r["count"]) for r in counts}

    def publish(self, changes: Mapping[str, Mapping[str, Part | None]]) -> None:
        """Make new parts current, by table and part; None removes a part.

        Fails if another load has published since these tables were opened,
        so no change is lost. Nothing is changed then, and the load can be repeated.
        """
        parts = {name: dict(held) for name, held in self.parts.items()}
        for name, renewed in changes.items():
            parts[name] = {p: f for p, f in {**parts.get(name, {}), **renewed}.items() if f is not None}
        number = self.release + 1
        lines = [json.dumps({"release": number, "name": name, "part": part, **found._asdict()})
                 for name, held in parts.items() for part, found in held.items()]
        lines += [json.dumps({"release": number, "name": name}) for name, held in parts.items() if not held]
        self._commit(f"{self.root}/releases/{number:09d}.json", "\n".join(lines))
        self.release, self.parts = number, parts

    def _commit(self, path: str, text: str) -> None:
        """Create a file whole, unless it exists: written beside it, then renamed."""
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop
        target = hadoop.fs.Path(path)
        written = hadoop.fs.Path(f"{path.rpartition('/')[0]}/_{new_run_id()}")
        stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(written)
        stream.write(text.encode())
        stream.close()
        files = hadoop.fs.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration())
        files.rename(written, target, context._gateway.new_array(hadoop.fs.Options.Rename, 0))
