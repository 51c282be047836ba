import glob
import hashlib
import io
import struct

import pytest
import zstandard

from sensorkit.llm import archives
from sensorkit.llm.archives import read_archives, read_index, read_record, write_archives
from sensorkit.llm.storage import new_folder

LONG = "<p>ünï</p>\r\n\r\n" * 200
PAGES = [
    (1, "http://a.example/x y", "<html>"), (2, None, None), (3, "http://b.example/ü", ""), (4, "u\r\nWARC-Type: x", "short"), (5, "u", "short"),
    (6, "u", LONG), (7, "u", LONG), (-8, "u", LONG), (9, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "y" * 1000), (12, "u", "y" * 1000), (None, "u", LONG),
    (13, "u", "z" * 3_000_000), *((i, f"u{i}", f"page {i} " * (i % 50)) for i in range(20, 300)),
]


def expected(page_id, html):
    data = (html or "").encode()
    same = [i for i, _, h in PAGES if i is not None and h == html] if len(data) >= 1000 and page_id is not None else []
    refers = max(same) if same and max(same) != page_id else None
    return page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if refers is None else "revisit", refers, data if refers is None else None


@pytest.mark.parametrize("bundle_bytes", [16 << 20, 5000])
def test_pages_come_back(spark, monkeypatch, bundle_bytes):
    monkeypatch.setattr(archives, "BUNDLE_BYTES", bundle_bytes)
    monkeypatch.setattr(archives, "FRAME_BYTES", 4000)
    df = spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, payload int, digest string")
    path = new_folder(spark, "archives")
    write_archives(df, path)
    rows = read_archives(spark, path).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in rows]
    assert sorted(got, key=repr) == sorted((expected(i, h) for i, _, h in PAGES), key=repr)
    files = glob.glob(f"{path.removeprefix('file:')}/part-*")
    assert len(files) == len({r.file for r in rows})
    for name in files:
        with open(name, "rb") as file:
            for page_id in [*read_index(file)][:20]:
                assert read_record(file, page_id)[3:] == next((r.payload and bytes(r.payload) if r.payload is not None else None, *r[4:7]) for r in rows if r.page_id == page_id)
            file.seek(0)
            stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
            assert stream.startswith(b"WARC/1.1\r\n")
            file.seek(-4, 2)
            assert struct.unpack("<I", file.read())[0] == archives.SEEKABLE


def test_an_id_with_two_payloads_keeps_both(spark):
    one, two = "a" * 2000, "b" * 2000
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame([(1, "u", one), (1, "u", two), (5, "u", one)], "page_id long, url string, html string"), path)
    rows = read_archives(spark, path).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in rows) == [(1, 0, two), (1, 5, ""), (5, 0, one)]


def test_empty_table(spark):
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
