"""ARC files of both versions through WARC and back.  The archives are made up."""

from __future__ import annotations

import gzip
import zlib

from pyspark.sql import functions as F

from tabletext.llm import archives


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    block = f"{version} 0 made-up\nfield names\n".encode()
    middle = b"" if version == 1 else b"200 - - 0 made-up.arc "
    out = b"filedesc://made-up.arc 0.0.0.0 20240102030405 text/plain " + middle + b"%d\n" % len(block) + block + b"\n"
    for url, content in records:
        out += url.encode() + b" 192.0.2.7 20240102030405 text/html " + middle + b"%d\n" % len(content) + content + b"\n"
    return out


PAGE = b"HTTP/1.1 200 OK\r\nX-Rank: %d\r\n\r\n"


def test_conversion_keeps_contents_and_marks_repeats(spark, tmp_path):
    tricky = b"http://a 1.2.3.4 20240102030405 text/html 3\nWARC/1.1\r\n\r\n\xff\xfe\x00"
    one = [("http://x.example/a b", PAGE % 1 + b"same"), ("http://x.example/2", PAGE % 2 + tricky), ("dns:x.example", b"192.0.2.7")]
    two = [("http://y.example/", PAGE % 3 + b"same"), ("http://y.example/e", PAGE % 4), ("http://y.example/f", PAGE % 5)]
    source = tmp_path / "arc"
    source.mkdir()
    (source / "one.arc").write_bytes(arc(1, one))
    (source / "two.arc.gz").write_bytes(gzip.compress(arc(2, two)) + gzip.compress(arc(1, [("http://z.example/", PAGE % 6 + b"same")])))
    rank = F.regexp_extract(F.col("http_headers").cast("string"), r"X-Rank: (\d+)", 1).try_cast("int")
    archives.convert_arc(spark, str(source), str(tmp_path / "warc"), rank)
    rows = archives.read_warc(spark, str(tmp_path / "warc")).withColumn("rank", rank).collect()
    by_rank = {r["rank"]: r for r in rows}
    assert len(rows) == 7
    assert {k: r.type for k, r in by_rank.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "revisit", 5: "response", 6: "response", None: "resource"}
    assert by_rank[1].refers_to == by_rank[3].refers_to == by_rank[6].record_id and by_rank[4].refers_to == by_rank[5].record_id
    assert bytes(by_rank[2].payload) == tricky and bytes(by_rank[None].payload) == b"192.0.2.7" and bytes(by_rank[6].payload) == b"same"
    assert by_rank[2].payload_digest == archives.sha1_digest(tricky) and by_rank[1].payload_digest == archives.sha1_digest(b"same")
    assert by_rank[1].url == "http://x.example/a b" and by_rank[1].date == "2024-01-02T03:04:05Z"


def test_small_payloads_can_be_left_alone(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(2, [("http://x.example/", PAGE % i + b"ab") for i in range(3)]))
    records = archives.read_arc(spark, str(tmp_path / "a.arc"))
    assert archives.with_revisits(records, F.col("url"), least_bytes=3).where("type = 'revisit'").count() == 0
    assert archives.with_revisits(records, F.col("url"), least_bytes=2).where("type = 'revisit'").count() == 2


def test_damaged_archives_give_what_they_hold():
    whole = arc(1, [("http://x.example/", b"12345"), ("http://x.example/2", b"67890")])
    assert [r["payload"] for r in archives.arc_records(b"stray line\n" + whole[:-4])] == [b"12345", b"67"]
    assert list(archives.arc_records(b"")) == []
    assert archives._arc_date("2019") == "2019-01-01T00:00:00Z" and archives._arc_date("never") == "1970-01-01T00:00:00Z"


def test_every_record_is_a_gzip_member(spark, tmp_path):
    pages = [PAGE % i + b"page %d" % i for i in range(5)] + [b"HTTP/1.1 200 OK\r\n\r\n" + b"long" * (5 << 20)]
    (tmp_path / "a.arc").write_bytes(arc(1, [("http://x.example/", page) for page in pages]))
    archives.write_warc(archives.read_arc(spark, str(tmp_path / "a.arc")), str(tmp_path / "warc"))
    members = []
    for part in (tmp_path / "warc").glob("part-*"):
        rest = part.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    records = [m for m in members if m]
    assert len(records) == 6 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in records)
    assert sorted(len(r["payload"]) for m in records for r in archives.warc_records(m)) == [6] * 5 + [20 << 20]
