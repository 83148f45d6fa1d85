from __future__ import annotations

import gzip
import hashlib

import pytest

from millrace.llm.warc import read_archives, with_revisits, write_archives


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_records_come_back_whole(spark, scratch):
    page = "<p>é\r\n\r\n" + "x" * 2000
    rows = [(1, "http://a/b c\r\nX: y", page, "clash"), (2, None, None, None), (3, "u", page, ""),
            (4, "u", "short", ""), (5, "u", "short", ""), (6, "u", "", "")]
    manifest = write_archives(with_revisits(_pages(spark, rows)), scratch)
    found = {r["record_id"]: r for r in read_archives(manifest).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    for number, _, html, _ in rows:
        data, row = (html or "").encode(), found[number]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 3) if number == 1 else ("response", None))
        assert row["payload"] is None if number == 1 else bytes(row["payload"]) == data


def test_damage_is_reported(spark, scratch):
    manifest = write_archives(with_revisits(_pages(spark, [(1, "u", "some text", "")])), scratch)
    path = manifest.first()["path"].removeprefix("file://")
    with gzip.open(path) as file:
        data = file.read()
    with gzip.open(path, "wb") as file:
        file.write(data.replace(b"some text", b"same text"))
    with pytest.raises(Exception, match="damaged block"):
        read_archives(manifest).collect()


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(with_revisits(_pages(spark, [])), scratch)).count() == 0
