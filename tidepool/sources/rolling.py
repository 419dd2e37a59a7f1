"""Text files that roll by row count and at each commit, as a Spark data source.

Every task writes its own files under a hidden name and gives each its final one when it is
finished, so readers never meet a part of a file and the driver moves nothing.
Final names follow from the write's number, the task and the file's place in it: a task
or batch that runs again puts the same files in place of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.options = options

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.options["path"])
        limit, made, task = int(self.options["max_rows"]), 0, TaskContext.get()
        out, held = None, 0

        def close() -> None:
            out.close()
            store.move(hidden, f"{folder}/{name}")

        for batch in iterator:
            lines = batch.column(0).to_pylist()
            while lines:
                if out is None:
                    name = f"{self.options['prefix']}{self.options['number']}-{task.partitionId():05d}-{made:05d}{self.options['suffix']}"
                    hidden = f"{folder}/.{name}.{task.taskAttemptId()}"
                    out, held, made = store.open_output_stream(hidden), 0, made + 1
                part, lines = lines[:limit - held], lines[limit - held:]
                out.write("".join(f"{line or ''}\n" for line in part).encode())
                held += len(part)
                if held == limit:
                    close()
                    out = None
        if out is not None:
            close()
        return WriterCommitMessage()


class RollingText(DataSource):
    """``format("rolling_text")`` with options path, max_rows, prefix, suffix and number."""

    @classmethod
    def name(cls) -> str:
        return "rolling_text"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(dict(self.options))


def write_rolling_text(lines: DataFrame, path: str, number: int, max_rows: int = 100_000, prefix: str = "part-", suffix: str = ".txt") -> None:
    """Add the lines of one commit (a single text column) to the folder ``path``, which must exist.

    ``number`` tells the folder's commits apart.  No file holds more than ``max_rows`` lines.
    """
    lines.sparkSession.dataSource.register(RollingText)
    uri = path if "://" in path else "file://" + path.removeprefix("file:")
    (lines.write.format("rolling_text").mode("append").option("path", uri).option("max_rows", max_rows).option("prefix", prefix)
     .option("suffix", suffix).option("number", f"{number:06d}").save())
