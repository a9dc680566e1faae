"""All archives in these tests, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from loadproof.llm.__main__ import main
from loadproof.llm.archive_records import (
    ArchiveError,
    read_arc,
    read_warc,
    encode_warc_record,
)
from loadproof.llm.web_archives import convert_arc_files, list_archives, read_warc_files
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# A payload that mimics record separators and ARC/WARC headers.
HEADER_LIKE_PAYLOAD = b"\n\nhttp://b.example/ 192.0.2.2 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(version, url, date, content, content_type="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file(version, *captures):
    description = f"{version} 0 Test\nURL ...\n".encode()
    version_block = make_arc_record(
        version, "filedesc://old.arc", "19960923142103", description, "text/plain"
    )
    return version_block + b"".join(
        make_arc_record(version, *capture) for capture in captures
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_splits_records_by_declared_length(version):
    url = "http://a.example/two words"
    content_type = "text/html; charset=x"
    content = make_arc_file(
        version,
        (url, "199611041421", HEADER_LIKE_PAYLOAD, content_type),
        ("dns:a", "20000229235959", b""),
    )
    version_block, first, second = read_arc(io.BytesIO(content))
    assert version_block.describes_file and content[second.offset :].startswith(
        b"dns:a "
    )
    assert first[1:] == (
        url,
        "192.0.2.1",
        "1996-11-04T14:21:00Z",
        content_type,
        HEADER_LIKE_PAYLOAD,
    )
    assert (second.date, second.content) == ("2000-02-29T23:59:59Z", b"")


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (
            make_arc_record(1, "http://a.example/", "19961104142103", b""),
            "no version block",
        ),
        (make_arc_file(3), "no version block"),
        (
            make_arc_file(2)
            + make_arc_record(1, "http://a.example/", "19961104142103", b""),
            "no version 2 header",
        ),
        (make_arc_file(1, ("http://a.example/", "19961304142103", b"")), "not a date"),
        (
            make_arc_file(1, ("http://a.example/", "19961104142103", b"cut short"))[
                :-4
            ],
            "3 bytes short",
        ),
        (
            make_arc_file(1)
            + b"http://a.example/ 192.0.2.1 19961104142103 text/html -1\n",
            "not a length",
        ),
    ],
)
def test_malformed_arc_raises_descriptive_error(content, problem):
    with pytest.raises(ArchiveError, match=problem):
        list(read_arc(io.BytesIO(content)))


def test_read_warc_rejects_tampered_record():
    record_bytes = gzip.decompress(
        encode_warc_record({"WARC-Type": "resource"}, b"original")
    )
    assert record_bytes.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    assert record_bytes.endswith(b": 8\r\n\r\noriginal\r\n\r\n")
    with pytest.raises(ArchiveError, match="does not match"):
        list(read_warc(io.BytesIO(record_bytes.replace(b"original", b"0riginal"))))


def test_conversion_deduplicates_payloads_and_links_revisits_to_earliest_capture(
    spark, tmp_path, output
):
    payloads = {
        "late": HEADER_LIKE_PAYLOAD,
        "early": HEADER_LIKE_PAYLOAD,
        "twin": HEADER_LIKE_PAYLOAD,
        "none": b"",
        "nil": b"",
        "long": HEADER_LIKE_PAYLOAD * 100_000,
    }
    years = {"late": 2001, "early": 1998, "twin": 1998}
    dates = {name: f"{years.get(name, 2000)}0102030405" for name in payloads}
    late_capture, *other_captures = [
        (f"http://{name}/", dates[name], HTTP_HEAD + payload)
        for name, payload in payloads.items()
    ]
    folder = tmp_path / "old crawls"
    (folder / "b").mkdir(parents=True)
    (folder / "same.arc").write_bytes(
        make_arc_file(
            1, late_capture, ("dns:late", "20010102030405", b"192.0.2.1", "text/dns")
        )
        + b"junk"
    )
    (folder / "b" / "same.arc.gz").write_bytes(
        gzip.compress(make_arc_file(2, *other_captures[:2]))
        + gzip.compress(make_arc_file(1, *other_captures[2:]))
    )
    files_df = list_archives(spark, str(folder))
    files_df = with_conflicting_columns(
        files_df.union(files_df).union(make_df(spark, "path string", [[None]]))
    )

    converted_df = convert_arc_files(files_df, output, min_revisit_bytes=1)
    summary_df = converted_df.select(
        "warcinfo", "response", "resource", "revisit", "problem"
    )
    assert_rows_equal(
        summary_df, [(1, 0, 1, 1, "'junk' is not a length"), (2, 4, 0, 1, None)]
    )
    records = (
        read_warc_files(converted_df).selectExpr("*", "year(date) AS year").collect()
    )
    assert len({row.record_id for row in records}) == len(records) == 10
    by_url = {row.url: row for row in records}
    for name, payload in payloads.items():
        row, is_duplicate = by_url[f"http://{name}/"], name in ("late", "twin")
        assert (
            row.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (row.record_type, row.payload) == (
            ("revisit", b"") if is_duplicate else ("response", payload)
        )
        assert row.refers_to == (
            by_url["http://early/"].record_id if is_duplicate else None
        )
        assert (row.http_head, row.year) == (HTTP_HEAD.decode(), years.get(name, 2000))
    assert (by_url["dns:late"].record_type, by_url["dns:late"].payload) == (
        "resource",
        b"192.0.2.1",
    )

    first_run_files = {path: path.read_bytes() for path in Path(output).iterdir()}
    convert_arc_files(files_df.repartition(3), output, min_revisit_bytes=1)
    assert {
        path: path.read_bytes() for path in Path(output).iterdir()
    } == first_run_files


@pytest.mark.parametrize(
    ("tail", "status", "problem"),
    [(b"", 0, None), (b"junk", 1, "'junk' is not a length")],
)
def test_cli_converts_folder_and_fails_on_malformed_file(
    spark, tmp_path, output, tail, status, problem
):
    captures = [
        (f"http://{host}.example/", "20010102030405", HTTP_HEAD + b"same")
        for host in "ab"
    ]
    crawl_folder = tmp_path / "crawl"
    warc_folder = str(tmp_path / "converted")
    crawl_folder.mkdir()
    (crawl_folder / "old.arc").write_bytes(make_arc_file(1, *captures) + tail)

    assert (
        main(
            [
                "convert_archives",
                "--input",
                str(crawl_folder),
                "--archives",
                warc_folder,
                "--output",
                output,
            ]
        )
        == status
    )
    assert_rows_equal(
        spark.read.parquet(output).select("response", "revisit", "problem"),
        [(1, 1, problem)],
    )
    records_df = read_warc_files(list_archives(spark, warc_folder, "*.warc.gz"))
    assert_rows_equal(
        records_df.select("record_type"), [("warcinfo",), ("response",), ("revisit",)]
    )


def test_empty_input_produces_no_records(spark, output):
    assert_rows_equal(
        read_warc_files(convert_arc_files(make_df(spark, "path string", []), output)),
        [],
    )
