"""Tests for converting ARC to WARC and reading it back. Archives and corruption are synthetic."""

import gzip
import io
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse import cli
from tallyhouse.llm import queries, warc
from tallyhouse.llm.arc import CorruptSpan, read_arc
from tallyhouse.llm.archive_files import open_archive
from tallyhouse.llm.archives import convert_archives, read_records
from tests.support import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x.example/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\xff"
)


def make_record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = " 200 - http://moved.example/a b 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n"
    return header.encode("latin-1") + block + b"\n"


def make_file_header(version):
    return make_record(
        version, "filedesc://old.arc", b"%d 0 Made Up\nURL ...\n" % version
    )


def read(content):
    with open_archive("", content) as stream:
        return list(read_arc(stream))


def make_paths_df(spark, *files):
    df = spark.createDataFrame([(file and str(file),) for file in files], "path string")
    return df.withColumns({"revisits": lit(1), "offset": lit(2)})


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_and_respects_declared_lengths(version):
    captures = [
        ("http://a.example/", RECORD_LIKE_PAYLOAD),
        (
            "http://a.example/caf\xe9 au lait",
            b"",
            "200001020304",
            "text/html; charset=x",
        ),
    ]
    content = make_file_header(version) + b"".join(
        make_record(version, *capture) for capture in captures
    )
    _, first, second, next_file_header = read(content + make_file_header(3 - version))
    assert (first.version, first.ip, first.block) == (
        version,
        "192.0.2.1",
        RECORD_LIKE_PAYLOAD,
    )
    assert content[first.offset :].startswith(b"http://a.example/ ")
    assert (second.url, second.block) == ("http://a.example/caf%E9 au lait", b"")
    assert (second.date, second.content_type) == (
        datetime(2000, 1, 2, 3, 4),
        captures[1][3],
    )
    assert next_file_header.version == 3 - version


def test_reports_corruption_and_continues_reading():
    valid_record = make_record(1, "http://a.example/", b"x")
    bad_date_record = make_record(1, "u", b"y", "19961304142103")
    entries = read(
        make_file_header(1)
        + b"junk\nmore junk\n"
        + valid_record
        + bad_date_record
        + valid_record
        + valid_record[:-2]
    )
    assert [isinstance(entry, CorruptSpan) for entry in entries] == [
        False,
        True,
        False,
        True,
        False,
        True,
    ]
    *_, last = read(
        gzip.compress(make_file_header(1)) + gzip.compress(valid_record)[:-9]
    )
    assert "compression" in last.problem


def test_rejects_modified_warc_block():
    record_bytes = warc.format_record(
        {"WARC-Type": "resource", "Note": "a\r\n b"}, b"payload"
    )
    ((fields, block),) = warc.read_warc(io.BytesIO(record_bytes))
    assert (fields["note"], block) == ("a b", b"payload")
    with pytest.raises(ValueError, match="cut or altered"):
        list(warc.read_warc(io.BytesIO(record_bytes.replace(b"payload", b"playoad"))))


def test_round_trip_with_revisits_across_archives(session, tmp_path):
    duplicate_payload = b"h" * 1000
    small_payload = b"s" * 999
    large_payload = bytes(range(256)) * 40_000
    payloads = [
        small_payload,
        small_payload,
        b"",
        RECORD_LIKE_PAYLOAD,
        large_payload,
        *[duplicate_payload] * 40,
    ]
    files = [
        tmp_path / "plain one.arc",
        tmp_path / "_zipped.arc.gz",
        tmp_path / "empty.arc",
    ]
    captures = [
        make_record(
            1 + i % 2,
            f"http://a.example/{i}",
            HTTP_HEADER + payload,
            f"{2050 - i}0102030405",
        )
        for i, payload in enumerate(payloads)
    ]
    ftp_record = make_record(
        1, "ftp://a.example/a b", duplicate_payload, kind="no-type"
    )
    files[0].write_bytes(
        b"".join([make_file_header(1), *captures[0::2], ftp_record, b"junk\n"])
    )
    files[1].write_bytes(
        b"".join(map(gzip.compress, [make_file_header(2), *captures[1::2]]))
    )
    files[2].write_bytes(b"")

    manifest = convert_archives(
        make_paths_df(session, *files, files[0], None), str(tmp_path / "out")
    )
    counts = manifest.select("records", "revisits", "damaged")
    assert_rows(counts, [(25, 19, 1), (23, 20, 0), (0, 0, 0)])
    records = read_records(manifest).collect()
    records_by_url = {row.url: row for row in records}
    assert len({row.record_id for row in records}) == 48
    assert [row.record_type for row in records].count("warcinfo") == 2
    assert records_by_url["ftp://a.example/a%20b"].record_type == "resource"
    for i, payload in enumerate(payloads):
        row, earliest_id = (
            records_by_url[f"http://a.example/{i}"],
            records_by_url["http://a.example/44"].record_id,
        )
        expected = (
            ("revisit", earliest_id, b"")
            if 5 <= i < 44
            else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert (row.date, row.http_headers) == (
            f"{2050 - i}-01-02T03:04:05Z",
            HTTP_HEADER.decode(),
        )
        assert row.payload_digest == sha1(payload).hexdigest()


def test_conversion_from_binary_file_source_is_idempotent(session, tmp_path):
    captures = [
        make_record(1, f"http://a.example/{i}", HTTP_HEADER + b"p" * 1000)
        for i in (1, 3, 3, 2)
    ]
    (tmp_path / "old.arc").write_bytes(make_file_header(1) + b"".join(captures))
    archives = session.read.load(str(tmp_path / "old.arc"), "binaryFile")
    outputs = []
    for _ in range(2):
        manifest = convert_archives(
            archives, str(tmp_path / "out"), preference=col("url")
        )
        outputs.append(
            {file: file.read_bytes() for file in Path(tmp_path, "out").iterdir()}
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 1
    responses = read_records(manifest).filter("record_type = 'response'")
    assert_rows(responses.select("url"), [("http://a.example/3",)])


def test_small_path_list_is_read_by_multiple_tasks(session, tmp_path):
    files = [tmp_path / f"{i}.arc" for i in range(16)]
    for file in files:
        file.write_bytes(make_file_header(1))
    manifest = convert_archives(make_paths_df(session, *files), str(tmp_path / "out"))
    assert len(manifest.inputFiles()) > 1
    assert read_records(manifest).select(spark_partition_id()).distinct().count() > 1


def test_cli_converts_directory(spark, tmp_path):
    (tmp_path / "old 100%.arc").write_bytes(
        make_file_header(2) + make_record(2, "http://a.example/", HTTP_HEADER)
    )
    (tmp_path / "notes.txt").write_text("no archive")
    dir_args = ["--input-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    cli.main(["convert_legacy_archives", *dir_args], modules=[queries])
    records = read_records(make_paths_df(spark, *(tmp_path / "out").iterdir()))
    assert_rows(records.select("record_type"), [("warcinfo",), ("response",)])


def test_handles_empty_input(session, tmp_path):
    assert read_records(
        convert_archives(make_paths_df(session), str(tmp_path))
    ).isEmpty()
