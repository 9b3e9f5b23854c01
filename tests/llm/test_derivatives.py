"""Tests for WAT and WET derivation. All records are synthetic; some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import json
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import warc
from quayside.llm.derivatives import derive_records, write_derivatives
from quayside.llm.html_text import parse_html
from tests.helpers import bag, make_df, get_query_plan
from tests.llm.samples import add_conflicting_columns

HTML = (
    '<!DOCTYPE html><head><title>Caf&eacute;\n news</title><meta name=robots content="a > b">'
    '<script src="s.js">var t="</p>";</script></head><!-- <p>hidden --><H1>Grüße</H1>'
    "<p>One <b>bold</b>ly, 1 < 2 &amp; <a href='/x?a=1&amp;b=2'>link</a><br>two<td>a<td>b"
)
EXPECTED_TEXT = "Grüße\nOne boldly, 1 < 2 & link\ntwo a b"


def make_warc_response(
    name: str, body: bytes, *http_headers: str, **warc_headers: str | None
) -> bytes:
    header_lines = [
        "HTTP/1.1 200 OK",
        *(http_headers or ["Content-Type: text/html"]),
        "",
        "",
    ]
    block = "\r\n".join(header_lines).encode() + body
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Block-Digest": warc.digest(block),
    }
    overrides = {
        header.replace("_", "-"): value for header, value in warc_headers.items()
    }
    return warc.format_record((defaults | overrides).items(), block)


def make_records(records_by_name: dict[str, bytes | None]):
    return make_df("name string, record binary", list(records_by_name.items()))


def extract_content_block(record: bytes) -> bytes:
    return warc.Message.parse(record).body.removesuffix(b"\r\n\r\n")


def test_derived_records_reference_response_and_preserve_headers():
    http_headers = [
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Long: 1\r\n 2",
    ]
    source = make_warc_response(
        "a", HTML.encode(), *http_headers, WARC_Payload_Digest="sha1:AS-GIVEN"
    )
    derived_df = derive_records(make_records({"a": source}))
    assert "Exchange" not in get_query_plan(derived_df)
    metadata, conversion = derived_df.collect()

    for row in (metadata, conversion):
        headers = warc.Message.parse(row.record).by_name()
        block = extract_content_block(row.record)
        assert headers["warc-type"] == row.record_type
        assert headers["warc-record-id"] == row.record_id
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:a>"
        assert headers["warc-target-uri"] == row.target_uri == "http://example.org/a"
        assert headers["warc-date"] == "2020-02-03T04:05:06Z"
        assert headers["warc-block-digest"] == row.block_digest == warc.digest(block)
        assert int(headers["content-length"]) == row.content_length == len(block)
        assert (row.source_digest, row.title, row.problem) == (
            "sha1:AS-GIVEN",
            "Café news",
            None,
        )
    assert extract_content_block(conversion.record).decode() == EXPECTED_TEXT
    concurrent_id = warc.Message.parse(metadata.record).by_name()["warc-concurrent-to"]
    assert concurrent_id == conversion.record_id

    envelope = json.loads(extract_content_block(metadata.record))["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(warc.Message.parse(source).fields)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Long": "1 2",
    }
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café news",
            "Metas": [{"name": "robots", "content": "a > b"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "s.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2"},
        ],
    }


def test_handles_edge_case_records():
    compressed = gzip.compress(b"<p>packed")
    long_text = "\n".join(["word"] * 600_000)
    chunks = b"4\r\n%b\r\n%x;ext\r\n%b\r\n0\r\n\r\n" % (
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    chunked_headers = ("Transfer-Encoding: chunked", "Content-Encoding: gzip")
    cases = {
        "chunked": (make_warc_response("", chunks, *chunked_headers), None, "packed"),
        "latin": (make_warc_response("", b"<meta charset=latin-1>\xe9"), None, "é"),
        "no charset": (
            make_warc_response("", b"\xff", "Content-Type: text/html; charset=no"),
            None,
            "�",
        ),
        "plain": (
            make_warc_response("", b" a <b>\r\n\r\nc", "Content-Type: text/plain"),
            None,
            "a <b>\nc",
        ),
        "empty": (make_warc_response("", b""), None, ""),
        "long": (
            make_warc_response("", long_text.replace("\n", "<p>").encode()),
            None,
            long_text,
        ),
        "bare": (
            make_warc_response("", b"x", WARC_Record_ID=None, WARC_Target_URI=None),
            None,
            "x",
        ),
        "image": (
            make_warc_response("", b"\x89PNG", "Content-Type: image/png"),
            None,
            None,
        ),
        "cut": (make_warc_response("", b"<p>one two")[:-8], "truncated", "one"),
        "changed": (
            make_warc_response("", b"one").replace(b"one", b"two"),
            "digest_mismatch",
            "two",
        ),
        "broken": (
            make_warc_response("", compressed[:-9], "Content-Encoding: gzip"),
            "undecodable",
            None,
        ),
    }
    non_responses = {
        "request": make_warc_response("", b"", WARC_Type="request"),
        "null": None,
        "noise": b"\x00<p>",
    }
    source_df = make_records(
        {name: case[0] for name, case in cases.items()} | non_responses
    )
    rows = derive_records(source_df, keep=["name"]).collect()

    expected = [("null", None, "malformed"), ("noise", None, "malformed")]
    for name, (_, error, text) in cases.items():
        record_types = ["metadata"] if text is None else ["metadata", "conversion"]
        expected += [(name, record_type, error) for record_type in record_types]
    assert bag((row.name, row.record_type, row.problem) for row in rows) == bag(
        expected
    )
    texts = {
        row.name: extract_content_block(row.record).decode()
        for row in rows
        if row.record_type == "conversion"
    }
    assert texts == {
        name: case[2] for name, case in cases.items() if case[2] is not None
    }
    assert all(row.refers_to for row in rows if row.record)


def test_handles_duplicates_conflicting_columns_and_empty_input():
    source_df = add_conflicting_columns(
        make_records({"a": make_warc_response("a", b"x")}), "title"
    )
    derived_df = derive_records(
        source_df.union(source_df), keep=["carried", "title", "record"]
    )
    assert set(bag(derived_df).values()) == {2}
    assert bag(derived_df.select("carried", "title")) == bag([("mine", None)] * 4)
    assert derive_records(make_records({})).collect() == []


def test_warc_derivatives_round_trip_through_files(spark, tmp_path):
    embedded_warc_body = (
        b"<p>A record begins:\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    )
    sources = [
        make_warc_response("a", HTML.encode()),
        make_warc_response("b", embedded_warc_body),
        make_warc_response("c", b"last"),
    ]
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "0.warc").write_bytes(b"noise\n" + sources[0])
    (crawl_dir / "1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources[1:])) + b"\x1f\x8b\x08"
    )
    source_df = warc.read_records(spark, str(crawl_dir))
    ordered_records = [
        row.record for row in source_df.orderBy("file", "record_no").collect()
    ]
    assert ordered_records == [b"noise\n", *sources, b""]

    errors_df = write_derivatives(source_df, str(tmp_path / "out"), keep=["record_no"])
    assert bag(errors_df.select("record_no", "problem")) == bag(
        [(0, "malformed"), (2, "malformed")]
    )
    derived_df = derive_records(source_df)
    for folder, record_type in (("wat", "metadata"), ("wet", "conversion")):
        written_df = warc.read_records(spark, str(tmp_path / "out" / folder)).select(
            "record"
        )
        assert bag(written_df) == bag(
            derived_df.filter(derived_df.record_type == record_type).select("record")
        )
        assert written_df.count() == 3


def test_digest_check_supports_hex_and_base32():
    assert not warc.is_digest_mismatch(
        f"sha256:{hashlib.sha256(b'x').hexdigest()}", b"x"
    )
    assert not warc.is_digest_mismatch("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", b"")
    assert not warc.is_digest_mismatch("unknown:ABC", b"x")
    assert warc.is_digest_mismatch(warc.digest(b"x"), b"y")


def test_format_record_prevents_header_injection():
    record = warc.format_record([("WARC-Target-URI", "a\r\nWARC-Type: other")], b"")
    assert set(warc.Message.parse(record).by_name()) == {
        "warc-target-uri",
        "content-length",
    }


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<script>", '<a b="', "<a =", "&#1", "9"]
)
def test_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_html("&#" + piece * 200_000)
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from([*"<>=\"' /a&;", "<title>", "<a href", "<meta ", "-->", "<!--"])
    )
)
def test_parse_html_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = parse_html("".join(fragments)).text
    assert text == text.strip() and "\n\n" not in text
