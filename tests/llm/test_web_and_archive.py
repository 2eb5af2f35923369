"""URL verdicts and the content-addressed archive."""

from __future__ import annotations

import base64
import hashlib
import uuid
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from quarry.llm.archive import read_archive, write_archive
from quarry.llm.url_filter import judge_urls
from quarry.session import scratch_path

RULES = {"org/": "allow", "a.org/x/": "block", "www.a.org/x/": "allow"}


@pytest.fixture
def pages(spark):
    # Addresses and pages made up for the test.
    rows = [
        (1, "http://a.org/x/1?q=/", "one"),
        (2, "https://www.A.org/x/2#top", "one"),
        (3, "https://notorg/", "one"),
        (4, "http://b.a.org/x/", ""),
        (5, "http://a.org", None),
        (6, None, "zwölf\n"),
        (7, "no address", "zwölf\n"),
        (8, "ftp://bad.net?u=http://a.org/x/", "x" * 300_000),
        (9, "http://good.net/Path/UP", "one\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n"),
    ]
    return spark.createDataFrame([(*r, "clash", 0) for r in rows], "page_id long, url string, html string, host string, header long")


def test_rules_hosts_and_reputation(spark, pages):
    outcomes = spark.createDataFrame([("bad.net", 0)] * 80 + [("good.net", 1)] * 80 + [(None, 1), ("good.net", None)], "host string, good int")
    rows = {r.page_id: r for r in judge_urls(pages, outcomes, RULES).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in (1, 2, 4)] == [("a.org/x/", "block"), ("www.a.org/x/", "allow"), ("a.org/x/", "block")]
    assert all(rows[i].rule is None for i in (3, 5, 6, 7, 8, 9))
    assert (rows[8].verdict, rows[9].verdict, rows[6].verdict) == ("block", "allow", "allow")
    for page_id, url in ((r.page_id, r.url) for r in pages.collect()):
        split = urlsplit(url or "")
        want = (split.netloc.lower(), split.path) if "://" in (url or "") else ("", "")
        assert (rows[page_id].host, rows[page_id].path) == want
    assert judge_urls(pages.limit(0), outcomes, RULES).count() == 0
    assert judge_urls(pages, outcomes.limit(0), RULES).where("verdict = 'block'").count() == 2


def test_archive_gives_every_page_back(spark, pages):
    path = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(pages, path)
    rows = {int(r.page_id): r for r in read_archive(spark, path).collect()}
    first = {}
    for p in pages.orderBy("page_id").collect():
        payload = (p.html or "").encode()
        response = first.setdefault(payload, p.page_id)
        r = rows.pop(p.page_id)
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if response == p.page_id else ("revisit", str(response)))
        assert r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n")
    assert not rows
    assert spark.read.parquet(f"{path}/payloads").count() == len(first)


def test_small_payloads_are_never_revisited(spark, pages):
    path = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(pages, path, min_bytes=5)
    revisits = [r.page_id for r in read_archive(spark, path).where("record_type = 'revisit'").collect()]
    assert revisits == ["7"]


def test_repeated_rows_and_missing_ids_are_kept(spark, pages):
    path = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    odd = pages.union(pages).union(pages.withColumn("page_id", F.lit(None).cast("long")))
    write_archive(odd, path)
    assert read_archive(spark, path).count() == odd.count()
    write_archive(pages.limit(0), f"{path}-empty")
    assert read_archive(spark, f"{path}-empty").count() == 0


def test_damaged_payloads_are_noticed(spark, pages):
    path = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(pages, path)
    damaged = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.concat("payload", F.lit("!").cast("binary")))
    damaged.write.parquet(f"{path}-damaged/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{path}-damaged/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{path}-damaged").collect()
