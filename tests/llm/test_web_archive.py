"""Web archives: exact round trips of pages whose payloads look like records themselves."""

import hashlib
import random

from pyspark.sql import functions as F

from tallyline.llm.web_archive import header_value, page_payloads, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, record string"


def made_up_pages():
    """Made-up payloads: records inside payloads, line ends at the edges, copies and odd rows."""
    rng = random.Random(8)
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\n{body}\r\n\r\n"
    texts = []
    for i in range(120):
        body = "".join(rng.choices("aé€ \r\n<>", k=rng.randint(0, 900)))
        record = inner.format(n=rng.choice([len(body.encode()), 3, 10**6, 10**30]), body=body)
        texts += rng.choices([body, record, "\n" + record, f"x\r\n{record}{record}", f"{body}\r\n\r\n\r\n"], k=1)
    texts += ["y" * 99, "y" * 99, "y" * 100, "y" * 100, "é" * 50, "é" * 50, "", "", None, "z" * 100_000]
    texts += rng.choices(texts, k=60)
    ids = rng.sample(range(1000), len(texts))
    return [(i, rng.choice([f"http://a.example/{i}", "http://b.example/\r\n\r\nWARC/1.0\r\n", None]), t, "own") for i, t in zip(ids, texts)]


def expected(rows):
    out = []
    for i, _, text, _ in rows:
        data = (text or "").encode()
        first = min(j for j, _, t, _ in rows if (t or "") == (text or ""))
        revisit = len(data) >= 100 and first != i
        out.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


def test_round_trip_in_small_splits(spark, tmp_path):
    rows = made_up_pages()
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "9001"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = read_archive(spark, path)
            assert sorted(map(tuple, page_payloads(records).collect())) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    payloads = {r.id: r.payload for r in records.select(header_value(F.col("header"), "Page-ID").cast("int").alias("id"), "payload").collect()}
    assert all(payloads[i] in ((text or "").encode(), b"") for i, _, text, _ in rows)


def test_repeated_missing_and_no_rows(spark, tmp_path):
    long = "p" * 200
    rows = [(5, "u", long, ""), (5, "u", long, ""), (None, "u", long, ""), (7, None, long, ""), (None, None, None, "")]
    write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    found = page_payloads(read_archive(spark, str(tmp_path / "a"))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found) == [
        (0, "response", 0, 0), (0, "revisit", 5, 200), (5, "response", 0, 200), (5, "response", 0, 200), (7, "revisit", 5, 200),
    ]
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert page_payloads(read_archive(spark, str(tmp_path / "b"))).count() == 0


def test_a_wrong_length_ends_the_file(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: resource\r\nPage-ID: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    text = record.format(1, 3, "one") + record.format(2, 5, "two") + record.format(3, 5, "three")
    (tmp_path / "x.warc").write_bytes(text.encode())
    (tmp_path / "y.warc").write_bytes(("noise\n" + text).encode())
    (tmp_path / "z.warc").write_bytes(record.format(4, 4, "four").encode() + record.format(5, 50, "cut off").encode())
    found = read_archive(spark, str(tmp_path)).select("payload").collect()
    assert sorted(bytes(r.payload) for r in found) == [b"four", b"one", b"two\r\n"]
