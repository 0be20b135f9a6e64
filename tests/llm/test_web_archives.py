"""ZIP packages of WARC records: exact round trips and byte ranges."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest

from quarry.llm import web_archives as wa
from quarry.llm.storage import new_folder


def test_members_are_found_by_the_central_directory():
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as package:
        package.comment = b"a comment"
        with package.open("a/wide", "w", force_zip64=True) as member:
            member.write(b"12345")
        package.writestr("b", b"678")
        package.writestr("packed", b"9" * 100, zipfile.ZIP_DEFLATED)
    reader = wa.ZipRangeReader(stream, len(stream.getvalue()))
    assert reader.read(*reader.place("a/wide")) == b"12345" and reader.read(*reader.place("b")) == b"678"
    assert "packed" not in reader.members
    with pytest.raises(ValueError):
        wa.ZipRangeReader(io.BytesIO(b"no zip file"), 11)


def test_zip64_fields_replace_overflowing_ones():
    import struct
    extra = struct.pack("<2H2s", 9, 2, b"xx") + struct.pack("<2H2Q", 1, 16, 2**33, 2**34)
    assert wa.ZipRangeReader._wide(extra, [0xFFFFFFFF, 7, 0xFFFFFFFF]) == [2**33, 7, 2**34]


def test_pages_round_trip(spark):
    long = "<p>é\r\n\r\n\U0001f642</p>" * 30
    html = [None, "", "tiny", "tiny", long, long, long, "x" * 200_000, "WARC/1.1\r\n\r\n" * 20]
    rows = [(20 - i, "http://a/\r\nb c" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    rows += [(None, None, "no id", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in wa.read_archives(wa.write_archives(pages, new_folder(spark, "w"))).collect()}
    assert len(got) == len(rows)
    for key, _, text, _ in rows:
        raw, row = (text or "").encode(), got[key]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert row.refers_to == (14 if key in (15, 16) else None)
        assert row.record_type == ("revisit" if key in (15, 16) else "response")
    none = wa.write_archives(pages.limit(0), new_folder(spark, "w"))
    assert wa.read_archives(none).count() == 0
