"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member, and its offset, length, URL and digest are added to a Parquet
index at write time. Readers select index rows with any filter or join before opening the archives.
The selected byte ranges are sorted, and nearby ranges are coalesced into a single read.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake.llm import arrays
from fleetwake.llm.workspace import (
    BATCH_BYTES,
    Batches,
    map_batches,
    create_output_dir,
    store,
    open_task_input,
    task_output,
    write_table,
)
from fleetwake.session import get_shuffle_partitions
from fleetwake.sources.files import Location

INDEX_FOLDER = "index"
INDEX_SCHEMA = (
    "page_id long, url string, payload_digest string, record_type string, refers_to long,"
    " file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, payload_digest string, record_type string, refers_to long,"
    " payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed in a URI. The rest is percent-encoded so that a URL cannot break a header.
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
# Limits for a coalesced read: the largest gap between ranges, and the total size.
MAX_GAP_BYTES, MAX_READ_BYTES = 64 << 10, 8 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by ID and URL becomes
    a `response`, and the others become `revisit` records that refer to it. Null IDs sort last.
    Exact duplicates of the first row are also written as responses. Null `html` becomes an empty
    payload, and the header for a null ID or URL is omitted.
    """
    folder = create_output_dir(pages.sparkSession, path)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_digest"),
    )
    page_key = struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    originals = store(
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = records.join(originals, "payload_digest", "left").withColumn(
        "original", when(col("original") != page_key, col("original"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        str(folder),
        date,
        compression_level,
        _ddl_to_arrow_schema(INDEX_SCHEMA),
    )
    write_table(
        map_batches(records, write_partition, INDEX_SCHEMA), folder / INDEX_FOLDER
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the archives in `path`: one row per record, with its file and byte range."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        str(Location.at(spark, path) / INDEX_FOLDER)
    )


def read_warc(index_rows: DataFrame, path: str) -> DataFrame:
    """Read the records for selected `read_index` rows, parsing `RECORD_SCHEMA` from the archives.

    A revisit resolves to the payload of its response, even if that response is not selected. URLs
    are returned percent-encoded. A payload that does not match its digest raises an error.
    """
    spark = index_rows.sparkSession
    folder = str(Location.at(spark, path))
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)
    range_columns = ["file", "offset", "length"]

    def fetch_records(ranges: DataFrame, *extra_partition_keys: str) -> DataFrame:
        offset_bucket = floor(col("offset") / MAX_READ_BYTES)
        partitioned = ranges.repartition(
            get_shuffle_partitions(spark), "file", offset_bucket, *extra_partition_keys
        )
        read_partition = partial(_read_records, folder, schema)
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            RECORD_SCHEMA,
        )

    is_revisit = col("record_type") == "revisit"
    payload_ranges = (
        read_index(spark, path)
        .where(~is_revisit)
        .groupBy("payload_digest")
        .agg(F.min(struct(*range_columns)).alias("place"))
        .select("payload_digest", "place.*")
    )
    revisits = fetch_records(index_rows.where(is_revisit).select(range_columns)).drop(
        "payload"
    )
    # Also partition revisits by page to avoid skew, as one response may have any number of them.
    return fetch_records(
        index_rows.where(~is_revisit).select(range_columns)
    ).unionByName(
        fetch_records(revisits.join(payload_ranges, "payload_digest"), "page_id", "url")
    )


def coalesce_ranges(ranges: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's byte ranges, sorted by `offset`, so that each group takes a single read."""
    group, n_bytes = [], 0
    for byte_range in ranges:
        gap = (
            max(0, byte_range["offset"] - group[-1]["offset"] - group[-1]["length"])
            if group
            else 0
        )
        if group and (
            gap > MAX_GAP_BYTES or n_bytes + gap + byte_range["length"] > MAX_READ_BYTES
        ):
            yield group
            group, n_bytes, gap = [], 0, 0
        group.append(byte_range)
        n_bytes += gap + byte_range["length"]
    if group:
        yield group


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `original` is set."""
    original = page["original"]
    digest = page["payload_digest"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record into the fields of `RECORD_SCHEMA`."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in lines}
    payload = body[: int(headers["content-length"])].partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha256:"))
    if (
        headers["warc-type"] == "response"
        and hashlib.sha256(payload).digest() != digest
    ):
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} is damaged."
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest.hex(),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _encode_uri(url: str | None) -> str | None:
    return url and quote(url, URI_PUNCTUATION)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = repr((page["page_id"], page["url"], digest, date))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _write_archive(
    folder: str, date: str, level: int, schema: pa.Schema, batches: Batches
) -> Batches:
    """Write a partition to an archive and yield its index rows.

    Row order may differ between task attempts, so each attempt uses a unique filename. Spark
    commits the index rows of only one attempt, and only indexed files are ever read.
    """
    if (first_batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    filename = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
    with task_output(f"{folder}/{filename}", task.taskAttemptId()) as archive:
        for batch in chain([first_batch], batches):
            pages = batch.to_pylist()
            for page in pages:
                member = gzip.compress(format_record(page, date), level, mtime=0)
                page["record_type"] = "revisit" if page["original"] else "response"
                page["refers_to"] = page["original"] and page["original"]["page_id"]
                page.update(
                    file=filename, offset=archive.tell(), length=archive.write(member)
                )
            yield pa.RecordBatch.from_pylist(pages, schema)


def _read_records(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    """Read the record at each byte range. Input columns override parsed fields of the same name."""
    records, n_bytes = [], 0
    for byte_range, member in _read_gzip_members(folder, arrays.iter_records(batches)):
        record = zlib.decompress(member, wbits=zlib.MAX_WBITS | 16)
        records.append(parse_record(record) | byte_range)
        n_bytes += len(record)
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _read_gzip_members(
    folder: str, ranges: Iterable[dict]
) -> Iterator[tuple[dict, memoryview]]:
    for filename, file_ranges in groupby(ranges, itemgetter("file")):
        with open_task_input(f"{folder}/{filename}") as archive:
            for group in coalesce_ranges(file_ranges):
                start, end = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                data = memoryview(archive.read_at(end - start, start))
                for byte_range in group:
                    yield byte_range, data[byte_range["offset"] - start :][
                        : byte_range["length"]
                    ]
