"""A streaming sink that shows each micro-batch as a whole or not at all.

Tasks write Parquet files that nobody reads yet. When all of them are done, one small file lists them under the number
of the batch, and from then on :func:`read_archive` finds them. Files of a failed batch are never listed. A batch that
is repeated after a restart finds its list and adds nothing. So one archive belongs to one checkpoint.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberflow.session import ship_package


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    local = re.sub("^file:/+", "/", path)
    return (fs.FileSystem.from_uri(path)) if "://" in local else (fs.LocalFileSystem(), local)


@dataclass
class WrittenFile(WriterCommitMessage):
    """The name of the file that a task has written, or None if it had no rows."""

    name: str | None


class ArchiveWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        storage, root = _storage(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if writer is None:
                    storage.create_dir(f"{root}/data", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/data/{name}", batch.schema, filesystem=storage)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return WrittenFile(name if writer else None)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        storage, root = _storage(self.path)
        batch = f"{root}/batches/{batchId}"
        if storage.get_file_info(batch).type != fs.FileType.NotFound:
            self.abort(messages, batchId)
            return
        storage.create_dir(f"{root}/batches", recursive=True)
        storage.create_dir(f"{root}/unfinished", recursive=True)
        listing = f"{root}/unfinished/{uuid.uuid4().hex}"
        with storage.open_output_stream(listing) as out:
            out.write("".join(f"{m.name}\n" for m in messages if m and m.name).encode())
        storage.move(listing, batch)

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Remove the files that the tasks of this attempt have written."""
        storage, root = _storage(self.path)
        for message in messages:
            if message and message.name:
                storage.delete_file(f"{root}/data/{message.name}")


class Archive(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archive"

    def streamWriter(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def archive_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every row of a stream to the archive at ``path``."""
    ship_package(rows.sparkSession)
    rows.sparkSession.dataSource.register(Archive)
    writer = rows.writeStream.format("archive").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of finished batches."""
    storage, root = _storage(path)
    if storage.get_file_info(f"{root}/batches").type == fs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    files = [f"{path}/data/{r.value}" for r in spark.read.text(f"{path}/batches").where("value != ''").toLocalIterator()]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
