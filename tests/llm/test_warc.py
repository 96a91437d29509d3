import base64
import hashlib

from tidegraph.llm.warc import derive_records, record_text

PAGE = "<html><head><title>A &amp; B</title></head><body><p>Hi<br>there</p><!-- no --><a href='/x?a&amp;b'>link</a></body></html>"


def test_records_refer_to_their_response(spark):
    rows = [("<urn:1>", "http://a.test/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + PAGE),
            ("<urn:1>", "http://a.test/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + PAGE),
            (None, None, None, None), ("<urn:3>", "u", "d", "no headers")]
    responses = spark.createDataFrame([(*r, "x") for r in rows], "record_id string, target_uri string, warc_date string, message string, block string")
    made = derive_records(responses).collect()
    assert len(made) == 8
    first = {r["record_type"]: r for r in made if r["refers_to"] == "<urn:1>"}
    payload = "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    assert {r["payload_digest"] for r in first.values()} == {payload}
    assert first["conversion"]["block"] == "A & B\nHi there\nlink"
    assert first["metadata"]["block"] == ("http-status: HTTP/1.1 200 OK\r\nhttp-header-server: s\r\ntitle: A & B\r\noutlink: /x?a&b\r\n")
    assert first["conversion"]["headers"]["WARC-Refers-To"] == "<urn:1>"
    assert [r["block"] for r in made if r["refers_to"] == "<urn:3>" and r["record_type"] == "conversion"] == ["no headers"]
    text = record_text(derive_records(responses.where("record_id = '<urn:3>'"))).collect()[0]["record"]
    assert text.startswith("WARC/1.1\r\nWARC-Type: metadata\r\n") and text.endswith("\r\n\r\n")
    assert derive_records(responses.limit(0)).count() == 0
