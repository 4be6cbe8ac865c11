"""Tests for WACZ (ZIP-packaged web archive) round trips and reading third-party packages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparing import rows
from tests.llm.corpora import generate_text, read_rows, with_conflicting_columns
from tillbook.llm import queries, zip_directory
from tillbook.llm.warc_packages import (
    list_packages,
    read_index,
    read_records,
    resolve_revisit_payloads,
    write_packages,
)
from tillbook.session import create_literal_df

FETCHED_AT = datetime(2026, 1, 2, 3, 4, 5)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages(spark, page_rows):
    return with_conflicting_columns(
        create_literal_df(spark, page_rows, "page_id long, url string, html string")
    )


def write_third_party_package(
    path: Path, payloads: list[bytes], archive_compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a synthetic package with plain WARC records, a gzipped index, and a comment mimicking a ZIP EOCD record."""
    record_template = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    )
    records = [record_template % (len(payload), payload) for payload in payloads]
    index = "!meta 0 {}\n"
    for i, record in enumerate(records):
        location = {
            "offset": str(sum(map(len, records[:i]))),
            "length": str(len(record)),
            "filename": "é.warc",
        }
        entry = json.dumps({"url": f"http://example.org/{i}", **location})
        index += f"org,example)/{i} 20200101000000 {entry}\n"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index.encode()), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/é.warc", b"".join(records), archive_compression)
        package.comment = b"PK\5\6" + b"\1" * 30


def test_sample_pages_round_trip(spark, medium_dir):
    expected = [
        (i, len(html.encode()), digest(html))
        for i, html in read_rows(medium_dir, "pages", "page_id", "html")
    ]
    actual = rows(
        queries.archived_pages(spark, medium_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == sorted(expected)


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, as_if_large, tmp_path
):
    edge_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text(1, 300_000)
    page_rows = [
        (1, "http://a/", edge_html),
        (3, "http://b/ x\r\n", edge_html),
        (None, "", edge_html),
        (4, None, None),
    ]
    page_rows += [
        (-5, "u", ""),
        (6, "v", long_html),
        (7, "w", "twice"),
        (7, "w", "twice"),
    ]
    page_rows += [(page_id, "h", "hot") for page_id in range(100, 400)]
    packages = write_packages(
        pages(spark, page_rows), str(tmp_path), FETCHED_AT, package_records=40
    )
    records = read_records(read_index(packages.union(packages)))
    actual = rows(
        records,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert actual[:8] == [
        (None, "", "revisit", 3, 17, digest(edge_html)),
        (-5, "u", "revisit", 4, 0, digest("")),
        (1, "http://a/", "revisit", 3, 17, digest(edge_html)),
        (3, "http://b/%20x%0D%0A", "response", None, 17, digest(edge_html)),
        (4, None, "response", None, 0, digest("")),
        (6, "v", "response", None, len(long_html), digest(long_html)),
        *[(7, "w", "response", None, 5, digest("twice"))] * 2,
    ]
    assert [row[2:4] for row in actual[8:]] == [("revisit", 399)] * 299 + [
        ("response", None)
    ]
    resolved = rows(resolve_revisit_payloads(records), "page_id", "payload")
    assert dict(resolved) == {
        page_id: (html or "").encode() for page_id, _, html in page_rows
    }

    for path, count in packages.collect():
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None and count <= 40
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == count
            )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")]
    )
    records = read_records(
        read_index(
            write_packages(pages_df, tmp_path.as_uri(), FETCHED_AT, min_revisit_bytes=3)
        )
    )
    assert rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    assert read_records(
        read_index(write_packages(pages_df.limit(0), str(tmp_path), FETCHED_AT))
    ).isEmpty()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_matches_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(path := tmp_path / "other.wacz", [b"one", b"two"])
    assert (b"PK\6\6" in path.read_bytes()) == zip64
    with pa.OSFile(str(path)) as file:
        members = zip_directory.read_central_directory(file)
        actual = {
            member.name: zip_directory.open_member(file, member).read()
            for member in members
        }
    # zipfile mistakes the archive comment for the EOCD record, so give it a copy without the comment.
    (no_comment_path := tmp_path / "plain.zip").write_bytes(
        path.read_bytes()[:-36] + b"\0\0"
    )
    with zipfile.ZipFile(no_comment_path) as package:
        assert actual == {name: package.read(name) for name in package.namelist()}


def test_reads_only_requested_ranges_and_reports_corrupt_records(spark, tmp_path):
    write_third_party_package(
        path := tmp_path / "with space.wacz", [b"one", b"two", b"three"]
    )
    # The first record is corrupted on purpose.
    path.write_bytes(path.read_bytes().replace(b"WARC/1.0", b"JUNK/1.0", 1))
    index = read_index(list_packages(spark, str(tmp_path)))
    assert rows(
        read_records(index.filter(col("url").endswith("/2"))), "payload", "error"
    ) == [(b"three", None)]
    actual = rows(read_records(index), "payload", "error")
    assert actual == [
        (None, "Not a whole WARC record"),
        (b"three", None),
        (b"two", None),
    ]


def test_rejects_unreadable_packages(spark, tmp_path):
    write_third_party_package(
        path := tmp_path / "squeezed.wacz", [b"one"], zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="cannot be read by range"):
        read_index(list_packages(spark, str(tmp_path))).collect()
    for size in (0, 5, 100):
        with pytest.raises(ValueError, match="No ZIP directory"):
            zip_directory.read_central_directory(
                pa.BufferReader(path.read_bytes()[:size])
            )
