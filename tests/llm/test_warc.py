import base64
import datetime as dt
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from gustlake.llm.warc.captures import assemble_captures, resolve_revisits
from gustlake.llm.warc.reader import find_archives, read_records, list_manifest_archives
from gustlake.llm.warc.writer import write_archives
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(kind, name, *concurrent_ids, block=b""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        *([f"WARC-Record-ID:\r\n <{name}>"] if name else []),
    ]
    lines += [f"WARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_pages_round_trip_as_complete_captures(spark, tmp_path):
    output_dir = str(tmp_path / "an archive [é]")
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "é" * 2_000_000,
        *["<p>busy</p>"] * 300,
    ]
    rows = [(n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)]
    rows += [
        (None, "https://example.org/a b\r\nWARC-Type: é", "one"),
        (-1, None, "no url"),
    ]
    write_archives(
        with_conflicting_columns(pages(spark, rows + rows[-5:]), "capture", "payload"),
        output_dir,
        file_bytes=30_000,
    )

    archives_df = list_manifest_archives(spark, output_dir)
    captures = resolve_revisits(assemble_captures(read_records(archives_df))).collect()

    def get_page_id(capture):
        return capture.metadata[0].fields.get("page-id")

    captures_by_page = {get_page_id(capture): capture for capture in captures}
    original_ids = {
        html or "": str(page_id) for page_id, _, html in rows if page_id is not None
    }
    assert archives_df.count() > 5 and len(captures) == len(rows)
    for page_id, _, html in rows:
        capture, payload = (
            captures_by_page[None if page_id is None else str(page_id)],
            (html or "").encode(),
        )
        original = capture.original or capture
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (
            get_page_id(original) == original_ids[html or ""]
            and original.response.payload == payload
        )
        assert capture.response.record_type == (
            "response" if original is capture else "revisit"
        )
        assert capture.response.declared_digest == f"sha1:{digest}"
        assert original.response.payload_digest == digest
        assert [request.concurrent_to for request in capture.requests] == [
            [capture.capture_id]
        ]
    assert (
        captures_by_page["3"].requests[0].http_head
        == "GET /3 HTTP/1.1\r\nHost: example.org"
    )
    assert (
        captures_by_page[None].target_uri
        == "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )
    assert captures_by_page["-1"].target_uri == "about:blank"


def test_small_payloads_are_not_deduplicated_and_records_are_gzip_members(
    spark, tmp_path
):
    rows = [
        (1, "u:1", "abc"),
        (2, "u:2", "abc"),
        (3, "u:3", "abcd"),
        (4, "u:4", "abcd"),
    ]
    capture_time = dt.datetime(2025, 1, 2, 12, tzinfo=dt.UTC)
    manifest = write_archives(
        pages(spark, rows), str(tmp_path), capture_time, min_revisit_bytes=4
    ).collect()
    (tmp_path / "lost.warc.gz").write_bytes(b"left by a lost executor")

    records_df = read_records(
        list_manifest_archives(spark, str(tmp_path)), payloads=False
    )
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "target_uri", "date", "payload"
    )
    assert_rows_equal(revisits_df, [("u:3", "2025-01-02T12:00:00Z", None)])
    remaining = b"".join((tmp_path / entry.name).read_bytes() for entry in manifest)
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == records_df.count() == 3 * len(rows) + len(manifest)


def test_concurrent_to_links_resolve_bidirectionally_and_across_files(spark, tmp_path):
    plain_records = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("metadata", "m1", "q1"),
    ]
    plain_records += [
        record("response", "r2"),
        record("metadata", "m3", "r3", "r2"),
        record("request", "lone", "gone"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("request", "q2", "r2"),
        record("metadata", "m2", "r2"),
    ]
    gzip_records += [
        record("revisit", "r3"),
        record("response", "r2"),
        record("request", "q2", "r2"),
    ]
    gzip_records += [
        record("resource", None, block=b"a"),
        record("resource", None, block=b"b"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))

    captures_df = assemble_captures(
        with_conflicting_columns(
            read_records(find_archives(spark, str(tmp_path))), "capture_id"
        )
    )

    explicit_id_df = captures_df.filter("capture_id NOT LIKE 'urn:sha1:%'")
    assert captures_df.count() == 6
    assert_rows_equal(
        explicit_id_df.selectExpr(
            "response.record_id a", "requests.record_id b", "metadata.record_id c"
        ),
        [
            ("r1", ["q1"], ["m1"]),
            ("r2", ["q2"], ["m2", "m3"]),
            ("r3", [], []),
            (None, ["lone"], []),
        ],
    )


@pytest.mark.parametrize(
    "content",
    [record("response", "r", block=b"x" * 50)[:-20], b"plain text"],
    ids=["cut", "text"],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="while reading .*damaged.warc"):
        read_records(find_archives(spark, str(tmp_path))).collect()
