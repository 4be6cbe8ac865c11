"""Read and write WACZ packages: ZIP files containing WARC members, stored without recompression, and their indexes.

Packages are never extracted. ``read_index`` locates a package's members through its ZIP central directory and parses
its CDXJ indexes into a DataFrame of byte ranges. Filter it as needed; ``read_records`` fetches only those ranges.

Executors access files through PyArrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import zip_directory
from tillbook.llm.columns import empty_if_null
from tillbook.llm.lookups import salted_lookup_join
from tillbook.llm.warc_records import (
    WarcRecord,
    decode_record,
    encode_record,
    payload_digest,
    target_uri,
)
from tillbook.operators.joins import repartition_for_fanout
from tillbook.session import materialize
from tillbook.sources.files import qualify_path

_PACKAGES_SCHEMA = "path string, records long"
_INDEX_SCHEMA = "package string, member string, position long, length long, url string, captured string, mime string"
_RECORDS_SCHEMA = """package string, position long, record_type string, record_id string, page_id long, url string,
    refers_to long, payload_bytes long, payload_digest string, payload binary, error string"""

_ARCHIVE_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PAGES_MEMBER = "pages/pages.jsonl"
_IS_ARCHIVE = re.compile(r"\.warc(\.gz)?$")
_IS_INDEX = re.compile(r"\.cdxj?(\.gz)?$")
_INDEX_BATCH_ROWS = 10_000
# Nearby records are coalesced into one request of up to this size, spanning gaps that cost less than a new request.
_REQUEST_BYTES, _GAP_BYTES = 4 << 20, 32 << 10


def write_packages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Eagerly write one record per row to new packages in ``output_dir`` and return their ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records that refer to it. Rows that tie for that id, such as duplicate rows, are all
    responses; null ids sort lowest. Null HTML is written as an empty payload, and a null id or URL round-trips as null.
    ``fetched_at`` must be in UTC.

    Each task attempt writes to unique file names, and only successful attempts appear in the result. Read the packages
    listed there, since a lost executor may have left orphaned files in the directory. ``package_records`` caps the
    records per package, which bounds the index that a task sorts in memory.
    """
    payload = empty_if_null(html_column).cast("binary").alias("payload")
    rows = pages.select(
        col(id_column).cast("long").alias("id"), col(url_column).alias("url"), payload
    )
    payload_hash = unhex(sha2("payload", 256))
    duplicates = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(count("*").alias("key_rows"), F.max(struct("id", "url")).alias("original"))
        .filter(col("key_rows") > 1)
    )
    records = salted_lookup_join(rows, payload_hash, duplicates, struct("id", "url"))
    records = records.withColumn(
        "original", when(~col("original.id").eqNullSafe(col("id")), col("original"))
    )
    output_dir, schema = qualify_path(pages.sparkSession, output_dir), _arrow_schema(
        _PACKAGES_SCHEMA
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            yield _to_record_batch(
                [
                    (
                        path,
                        _write_package(
                            path,
                            chain([first_page], page_iter),
                            package_records,
                            fetched_at,
                        ),
                    )
                ],
                schema,
            )

    return materialize(records.mapInArrow(write_partition, _PACKAGES_SCHEMA))


def list_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``path`` of every package under ``input_dir`` without reading file contents."""
    return spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its byte range, for the packages in the ``path`` column.

    Null paths are skipped and duplicate paths are read once. The job fails if a package has a corrupt central
    directory, ZIP-compressed archives or no index, since its records could not be accounted for.
    """
    schema = _arrow_schema(_INDEX_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _read_index_entries(path)
        )
        return (
            _to_record_batch(chunk, schema)
            for chunk in batched(entries, _INDEX_BATCH_ROWS)
        )

    return (
        repartition_for_fanout(packages.select("path").dropna(), "path")
        .distinct()
        .mapInArrow(read_partition, _INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each ``read_index`` row. A corrupt record yields only its location and an ``error``.

    Reads are partitioned into splits of a few megabytes, so many tasks can read one large package in parallel. For a
    response, the size and digest are computed from the bytes read; for a revisit, they describe the referenced payload.
    """
    schema = _arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            byte_range
            for batch in batches
            for byte_range in zip(*batch.to_pydict().values())
        )
        return (
            _to_record_batch(_fetch_records(request), schema)
            for request in _coalesce_ranges(ranges)
        )

    splits = index.select(
        "package",
        "position",
        "length",
        expr(f"position div {_REQUEST_BYTES}").alias("stretch"),
    )
    sorted_ranges = repartition_for_fanout(
        splits, "package", "stretch"
    ).sortWithinPartitions("package", "position")
    return sorted_ranges.drop("stretch").mapInArrow(read_partition, _RECORDS_SCHEMA)


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response in ``records`` with the same digest, if one exists."""
    revisits = records.filter(col("record_type") == "revisit")
    revisit_counts = revisits.groupBy(col("payload_digest").alias("key")).agg(
        count("*").alias("key_rows")
    )
    stored_payloads = records.dropna(subset="payload").select(
        col("payload_digest").alias("key"), "payload"
    )
    payload_lookup = stored_payloads.dropDuplicates(["key"]).join(revisit_counts, "key")
    resolved = salted_lookup_join(
        revisits, col("payload_digest"), payload_lookup, struct("package", "position")
    )
    return records.filter(~col("record_type").eqNullSafe("revisit")).unionByName(
        resolved
    )


def _write_package(
    path: str, pages: Iterator[dict], max_records: int, fetched_at: datetime
) -> int:
    """Write up to ``max_records`` pages from the iterator to one package and return the number written."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def encode_pages() -> Iterator[bytes]:
        offset = 0
        for _, page in zip(range(max_records), pages):
            url = target_uri(page["url"])
            digest = payload_digest(page["payload"])
            record = encode_record(
                page["id"],
                page["url"],
                page["payload"],
                digest,
                page["original"],
                fetched_at,
            )
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
            }
            entry |= {
                "digest": f"sha1:{digest}",
                "offset": offset,
                "length": len(record),
            }
            entry |= {"filename": posixpath.basename(_ARCHIVE_MEMBER)}
            index_lines.append(
                f"{_surt_key(url)} {fetched_at:%Y%m%d%H%M%S} ".encode()
                + _json_line(entry)
            )
            page_entries.append({"url": url, "ts": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"})
            offset += len(record)
            yield record

    stream = file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_REQUEST_BYTES
    )
    with stream, zipfile.ZipFile(stream, "w") as package:
        resources = [
            _write_member(package, _ARCHIVE_MEMBER, zipfile.ZIP_STORED, encode_pages()),
            _write_member(
                package, _INDEX_MEMBER, zipfile.ZIP_DEFLATED, sorted(index_lines)
            ),
            _write_member(
                package,
                _PAGES_MEMBER,
                zipfile.ZIP_DEFLATED,
                map(_json_line, page_entries),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _write_member(
    package: zipfile.ZipFile, name: str, compression: int, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member of any size and return its entry for the package manifest."""
    member = zipfile.ZipInfo(name)
    checksum = hashlib.sha256()
    member.compress_type = compression
    with package.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            checksum.update(chunk)
    sha256 = f"sha256:{checksum.hexdigest()}"
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": sha256,
        "bytes": member.file_size,
    }


def _json_line(fields: dict) -> bytes:
    return json.dumps(fields).encode() + b"\n"


def _surt_key(url: str) -> str:
    """The address with its host reversed (``org,example)/page``), by which replay tools search an index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _read_index_entries(path: str) -> Iterator[tuple]:
    with _open(path) as file:
        members = zip_directory.read_central_directory(file)
        archives = {
            posixpath.basename(member.name): member
            for member in members
            if _IS_ARCHIVE.search(member.name)
        }
        indexes = [member for member in members if _IS_INDEX.search(member.name)]
        if any(archive.method != zip_directory.STORED for archive in archives.values()):
            raise ValueError(
                f"{path} compresses an archive as a whole, so its records cannot be read by range"
            )
        if archives and not indexes:
            raise ValueError(f"{path} has no CDXJ index")
        data_offsets = {
            name: zip_directory.get_data_offset(file, archive)
            for name, archive in archives.items()
        }
        for member in indexes:
            stream = zip_directory.open_member(file, member)
            for line in gzip.open(stream) if member.name.endswith(".gz") else stream:
                if not line.strip() or line.startswith(b"!meta "):
                    continue
                _, timestamp, fields = line.decode().split(" ", 2)
                entry = json.loads(fields)
                name, offset, length = (
                    posixpath.basename(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if name not in archives or offset + length > archives[name].size:
                    raise ValueError(
                        f"The index of {path} points outside its archives: {entry}"
                    )
                yield path, name, data_offsets[name] + offset, length, entry.get(
                    "url"
                ), timestamp, entry.get("mime")


def _coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]],
) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted ``package, position, length`` ranges so that each group can be fetched with a single read."""
    group, group_end = [], 0
    for package, position, length in ranges:
        if group and (
            package != group[0][0]
            or position > group_end + _GAP_BYTES
            or position > group[0][1] + _REQUEST_BYTES
        ):
            yield group
            group = []
        group.append((package, position, length))
        group_end = position + length
    if group:
        yield group


def _fetch_records(ranges: list[tuple[str, int, int]]) -> Iterator[tuple]:
    package, start, _ = ranges[0]
    with _open(package) as file:
        data = file.read_at(
            max(position + length for _, position, length in ranges) - start, start
        )
    for _, position, length in ranges:
        try:
            yield package, position, *decode_record(
                data[position - start : position - start + length]
            ), None
        except ValueError as error:
            yield package, position, *WarcRecord(), str(error)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )
