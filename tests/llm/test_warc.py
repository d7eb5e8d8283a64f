"""Archives: exact round trips, one stored copy of each payload, and index-first reads."""

import base64
import hashlib

from retailyard.llm.warc import _ranges, archived_pages, read_records, write_archives

SCHEMA = "page_id long, url string, html string, archive string"


def test_round_trip_with_odd_rows(spark):
    rows = [(1, "http://a/ ü\r\nx", "<p>one</p>\r\n\r\n", "x"), (2, None, None, None), (3, "http://b", "", "y"),
            (7, "http://c", "same ñ", None), (5, "http://d", "same ñ", None), (6, "http://e", "same ñ", None),
            (8, "http://f", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 50_000, None),
            (None, "http://g", "same ñ", None), (None, "http://h", "alone", None)]
    index = write_archives(spark.createDataFrame(rows, SCHEMA))
    got = {(r.page_id, r.payload_digest): r for r in read_records(index).collect()}
    assert len(got) == len(rows)
    first = {"": 3, "same ñ": 7}
    for page, _, html, _ in rows:
        data = (html or "").encode()
        r = got[page, base64.b32encode(hashlib.sha1(data).digest()).decode()]
        stands = first.get(html or "", page)
        assert r.payload_bytes == len(data)
        assert (r.record_type, r.refers_to) == (("response", None) if stands == page else ("revisit", stands))
        assert r.payload == (data if stands == page else None)


def test_selected_records_only(spark):
    index = write_archives(spark.createDataFrame([(i, f"u{i}", f"text {i}", "") for i in range(50)], SCHEMA))
    assert {r.page_id: bytes(r.payload) for r in read_records(index.where("url in ('u3', 'u40')")).collect()} == {
        3: b"text 3", 40: b"text 40"}
    assert read_records(index.where("false")).count() == 0


def test_small_payloads_can_stay_responses(spark):
    df = spark.createDataFrame([(1, "a", "xx", ""), (2, "b", "xx", ""), (3, "a", "xxxx", ""), (4, "b", "xxxx", "")], SCHEMA)
    got = {r.page_id: r.refers_to for r in read_records(write_archives(df, revisit_from=3)).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}


def test_near_places_join_into_one_read():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 10**6, 10), ("b", 0, 9 * 2**20), ("b", 9 * 2**20, 1)]
    assert [(r[0], r[1], r[2], len(r[3])) for r in _ranges(places)] == [
        ("a", 0, 20, 2), ("a", 10**6, 10**6 + 10, 1), ("b", 0, 9 * 2**20, 1), ("b", 9 * 2**20, 9 * 2**20 + 1, 1)]


def test_whole_table(spark, small):
    got = archived_pages(spark, small)
    assert got.select("page_id").distinct().count() == spark.read.parquet(f"{small}/pages.parquet").count()
