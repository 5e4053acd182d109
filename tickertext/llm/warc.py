"""WARC archives as a Spark data source.

``register_warc(spark)`` makes the format ``warc`` known. Writing puts one archive per task into a
folder and lists the finished ones, so files of failed attempts are never read. Reading plans one
partition per archive, reads each record's headers first, tests pushed-down conditions on them, and
steps over the payloads of records that fail, without decompressing them.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from tickertext.session import scratch_path

# Columns and the headers that hold them; the payload comes last.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
FINISHED = "finished-"
SMALLEST_SHARED_PAYLOAD = 1000


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


def _record(values: dict) -> bytes:
    """One record; a response holds its payload as compressed HTTP content, a revisit holds none."""
    body = b""
    if values["record_type"] != "revisit":
        content = gzip.compress(values["payload"] or b"", 3, mtime=0)
        body = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + content
    lines = ["WARC/1.1", f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", "Content-Type: application/http"]
    for column, header in HEADERS.items():
        if values[column] is not None:
            lines.append(f"{header}: {' '.join(str(values[column]).splitlines())}")
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def _headers(file) -> dict[str, str] | None:
    """Headers of the next record by lower-case name, or None at the end of the archive."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode()] = value.strip().decode()
    return found


def _payload(body: bytes, headers: dict[str, str]) -> bytes:
    """The content of an HTTP message, decompressed; other records are their own payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return body
    head, _, content = body.partition(b"\r\n\r\n")
    lines = [line.lower().replace(b" ", b"") for line in head.splitlines()]
    return gzip.decompress(content) if b"content-encoding:gzip" in lines else content


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Finished(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.payloads = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list) -> Iterator:
        """Keep equality conditions on header columns for the archives; return the others to Spark."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In)) and len(condition.attribute) == 1 else None
            if name in HEADERS and name != "payload_bytes":
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield condition

    def partitions(self) -> list[Archive]:
        system, folder = _file_system(self.folder)
        names = [x.path for x in system.get_file_info(fs.FileSelector(folder)) if x.is_file]
        lists = [x for x in names if x.rpartition("/")[2].startswith(FINISHED)]
        if lists:
            names = [f"{folder.rstrip('/')}/{name}" for x in lists for name in json.loads(system.open_input_stream(x).read())]
        return [Archive(name) for name in sorted(names) if name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if partition is None or not partition.path:
            return
        system, _ = _file_system(self.folder)
        with system.open_input_file(partition.path) as raw:
            file = io.BufferedReader(gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw, 1 << 16)
            while (found := _headers(file)) is not None:
                values = {column: found.get(header.lower()) for column, header in HEADERS.items()}
                size = int(found.get("content-length", 0))
                if any(values[name] not in wanted for name, wanted in self.wanted.items()):
                    file.seek(size, 1)
                    continue
                payload = None
                if self.payloads and size:
                    payload = _payload(file.read(size), found)
                else:
                    file.seek(size, 1)
                length = values.pop("payload_bytes")
                yield (*values.values(), int(length) if length else None, payload)


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.folder = options["path"]

    def write(self, iterator: Iterator) -> Finished:
        system, folder = _file_system(self.folder)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{folder.rstrip('/')}/{name}") as file:
            for row in iterator:
                file.write(_record(row.asDict()))
        return Finished(name)

    def commit(self, messages: list) -> None:
        system, folder = _file_system(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder.rstrip('/')}/{FINISHED}{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([message.path for message in messages if message]).encode())


class WarcDataSource(DataSource):
    """Options: ``path``, a folder of archives, and ``payload`` (``false`` leaves payloads null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session, with conditions pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url",
                    content_column: str = "html") -> DataFrame:
    """Turn pages into archive records, each large payload stored once.

    Of pages with equal content of at least 1000 bytes, the one with the largest id is the response and
    the others are revisits that refer to it. Null content is an empty payload; a null id or address
    is left out of the record. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col(content_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("string").alias("record_id"), F.col(id_column).alias("id"),
                        F.col(uri_column).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    kept = (rows.where(F.col("payload_bytes") >= SMALLEST_SHARED_PAYLOAD).groupBy("payload_digest")
            .agg(F.max("id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(kept, "payload_digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("response"), F.lit(False))
    return rows.select("record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
                       F.when(revisit, F.col("response").cast("string")).alias("refers_to"), "payload_digest", "payload_bytes",
                       F.when(~revisit, F.col("payload")).alias("payload"))


def archived(pages: DataFrame, **columns) -> DataFrame:
    """Write pages to archives in the shared folder and return the records read back from them."""
    spark = pages.sparkSession
    register_warc(spark)
    path = scratch_path(spark, "archives")
    archive_records(pages, **columns).write.format("warc").mode("append").save(path)
    return spark.read.format("warc").load(path)
