import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from coldframe.llm import warc
from coldframe.llm.corpus import stored
from tests.llm.samples import by_id, unruly

# Synthetic pages. One body contains text resembling a WARC record, and one URL attempts header injection.
BODY = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00</p>" * 5
PAGES = [
    (0, "http://a.example/é b", BODY),
    (1, "http://b.example/\r\nWARC-Type: forged", BODY),
    (2, None, BODY),
    (3, "http://c.example/", None),
    (4, "", ""),
    *((page_id, "http://d.example/", "x" * 99) for page_id in (5, 6)),
    *((page_id, "http://d.example/", "é" * 50) for page_id in (7, 8)),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = unruly(
        stored(
            spark.createDataFrame(PAGES[::-1], "page_id long, url string, html string")
        )
    )
    warc.write_archives(
        warc.deduplicate(pages_df),
        str(archive_dir),
        datetime(2025, 1, 2, 3, tzinfo=timezone.utc),
    )
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archives, no_broadcasts):
    rows = by_id(warc.resolve_revisits(warc.read_archives(spark, str(archives))))
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert [(row.payload, row.payload_bytes) for row in rows] == [
        (payload, len(payload)) for payload in payloads
    ]
    assert [row.payload_digest for row in rows] == [
        hashlib.sha256(payload).hexdigest() for payload in payloads
    ]
    assert {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    } == {1: 0, 2: 0, 8: 7}
    assert [row.url for row in rows[:3]] == [
        "http://a.example/%C3%A9%20b",
        "http://b.example/%0D%0AWARC-Type:%20forged",
        "urn:page:2",
    ]


def test_archives_are_standard_gzip_with_deduplicated_payloads(archives):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archives.glob("*.warc.gz")
    )
    assert content.count(BODY.encode()) == 1
    assert content.count(b"WARC-Date: 2025-01-02T03:00:00Z\r\n") == len(PAGES)
    record_ids, referenced_ids = (
        set(re.findall(rb"WARC-%b: (<urn:uuid:.{36}>)" % name, content))
        for name in (b"Record-ID", b"Refers-To")
    )
    assert (
        len(record_ids) == len(PAGES)
        and len(referenced_ids) == 2
        and referenced_ids < record_ids
    )


def test_file_size_limit_splits_archives_without_truncating_oversized_page(
    spark, tmp_path
):
    html_expr = "repeat(string(id), if(id = 1, 17000000, 600000)) AS html"
    pages_df = spark.range(4, numPartitions=1).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", html_expr
    )
    warc.write_archives(
        warc.deduplicate(pages_df), str(tmp_path / "out"), file_megabytes=1
    )
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == 4
    records_df = warc.read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "payload_bytes"
    )
    assert [row.payload_bytes for row in by_id(records_df)] == [
        600_000,
        17_000_000,
        600_000,
        600_000,
    ]


def test_reads_external_archive_and_rejects_truncated_copy(spark, tmp_path):
    # Read a synthetic archive with a folded header and a revisit whose original is missing, then a truncated copy.
    records = [
        ("warcinfo", "", "about"),
        ("response", "sha1:A", "body"),
        ("revisit", "sha1:A", ""),
        ("revisit", "sha1:B", ""),
    ]
    content = "".join(
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\nNote: a\r\n b\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        for record_id, (record_type, digest, block) in enumerate(records)
    )
    (tmp_path / "whole.warc").write_bytes(content.encode())
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert dict(resolved_df.select("record_id", "payload").collect()) == {
        "<1>": b"body",
        "<2>": b"body",
        "<3>": None,
    }

    (tmp_path / "cut.warc").write_bytes(content[: content.index("body") + 2].encode())
    with pytest.raises(PythonException, match="damaged archive .*cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()
