"""Derive metadata (WAT) and plain-text (WET) records from web crawl responses."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm import warc
from quayside.llm.arrays import iter_chunk_slices
from quayside.llm.columns import unpack_carried
from quayside.llm.html_text import ParsedPage, parse_html, normalize_whitespace
from quayside.llm.http_payload import decode_payload, dechunk_body
from quayside.llm.scratch import store

_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "http_status": pa.int32(),
        "title": pa.string(),
        "n_links": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record for each WARC response in ``records``.

    The metadata block is JSON with the source's WARC and HTTP headers, its digests, and the page's
    title, meta elements and links. The conversion block is the page's plain text. Both reference
    the response in ``WARC-Refers-To`` and copy its URI and date, and the metadata references the
    conversion in ``WARC-Concurrent-To``. Ids are derived deterministically from the source, so
    reruns and task retries write identical bytes.

    The ``record`` column holds complete records in both input and output. The output also has the
    passthrough columns listed in ``keep`` and a column for each main field; ``source_digest`` is
    the response's payload digest. Each row is converted independently, in full, without a shuffle.

    - A response that is neither HTML nor plain text produces metadata only. An empty page produces
      an empty conversion. Requests and other record types are skipped.
    - ``problem`` flags a response as ``truncated``, ``digest_mismatch`` or ``undecodable``.
      Undecodable responses produce no conversion.
    - Null or unparseable input produces one row with problem ``malformed`` and a null record.
    - A response without an id is referenced by one derived from its bytes. Duplicate responses
      produce duplicate records. Output columns replace passthrough columns of the same name.
    """
    # A struct cannot be empty, so add a placeholder field that the output column later replaces.
    passthrough = struct(
        *(name for name in keep if name.lower() != "record"), lit(0).alias("record")
    )
    record = coalesce(col("record").cast("binary"), lit(b""))
    df = records.select(passthrough.alias("carried"), record.alias("record"))
    derived_df = df.mapInArrow(
        _derive_batches, from_arrow_schema(_DERIVED_SCHEMA).add(df.schema[0])
    )
    return unpack_carried(
        derived_df, **{name: col(name) for name in _DERIVED_SCHEMA.names}
    )


def write_derivatives(
    records: DataFrame, output_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write the derived records as gzipped WARC files to ``output_dir/wat`` and ``output_dir/wet``.

    Returns the :func:`derive_records` rows flagged with a problem, without the ``record`` column.
    """
    derived_df = store(derive_records(records, keep))
    for subdir, record_type in (("wat", "metadata"), ("wet", "conversion")):
        filtered_df = derived_df.where(col("record_type") == record_type)
        warc.write_text_records(filtered_df, f"{output_dir}/{subdir}")
    return derived_df.where(col("problem").isNotNull()).drop("record")


@dataclass
class _Response:
    """A parsed WARC response record."""

    record: warc.Message
    record_id: str
    uri: str | None
    date: str | None
    block_digest: str
    payload_digest: str = ""
    http_fields: list[tuple[str, str]] = field(default_factory=list)
    status: int | None = None
    page: ParsedPage | None = None
    problem: str | None = None


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["record"]):
            chunk = batch[chunk_slice]
            derived = [_derive_rows(record) for record in chunk["record"].to_pylist()]
            source_indices = [i for i, rows in enumerate(derived) for _ in rows]
            result = pa.RecordBatch.from_pylist(
                [row for rows in derived for row in rows], _DERIVED_SCHEMA
            )
            passthrough = chunk["carried"].take(pa.array(source_indices, pa.int64()))
            yield result.append_column("carried", passthrough)


def _derive_rows(data: bytes) -> list[dict]:
    record = warc.Message.parse(data)
    fields = record.by_name()
    length = warc.content_length(fields)
    if not record.first_line.startswith("WARC/") or length is None:
        return [{"problem": "malformed"}]
    if fields.get("warc-type", "").lower() != "response":
        return []

    response = _parse_response(data, record, fields, length)
    rows, conversion_id = [], None
    if response.page:
        text = response.page.text.encode(errors="replace")
        rows.append(
            _build_derived_row(
                response, "conversion", "text/plain; charset=utf-8", text
            )
        )
        conversion_id = rows[0]["record_id"]
    metadata = json.dumps(_build_wat_metadata(response), separators=(",", ":")).encode()
    return [
        _build_derived_row(
            response, "metadata", "application/json", metadata, conversion_id
        ),
        *rows,
    ]


def _parse_response(
    data: bytes, record: warc.Message, fields: dict[str, str], length: int
) -> _Response:
    block = payload = record.body[:length]
    response = _Response(
        record,
        record_id=fields.get("warc-record-id") or _make_record_id(warc.digest(data)),
        uri=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        block_digest=fields.get("warc-block-digest") or warc.digest(block),
    )
    headers = fields
    if status := _STATUS_LINE.match(block):
        http = warc.Message.parse(block)
        response.status, response.http_fields, headers = (
            int(status[1]),
            http.fields,
            http.by_name(),
        )
        payload = dechunk_body(http.body, headers)
    response.payload_digest = fields.get("warc-payload-digest") or warc.digest(payload)

    if len(block) < length or "warc-truncated" in fields:
        response.problem = "truncated"
    elif "warc-block-digest" in fields:
        response.problem = _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields:
        response.problem = _check_digest(fields["warc-payload-digest"], payload)

    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    if media_type == "text/plain" or media_type in _HTML_TYPES:
        text = decode_payload(payload, headers)
        if text is None:
            response.problem = response.problem or "undecodable"
        else:
            response.page = (
                parse_html(text)
                if media_type in _HTML_TYPES
                else ParsedPage(normalize_whitespace(text))
            )
    return response


def _check_digest(labelled_digest: str, data: bytes) -> str | None:
    return "digest_mismatch" if warc.is_digest_mismatch(labelled_digest, data) else None


def _build_wat_metadata(response: _Response) -> dict:
    """Build the JSON envelope that WAT readers expect."""
    http = {
        "Response-Message": {"Status": response.status},
        "Headers": _fields_to_dict(response.http_fields),
        "Entity-Digest": response.payload_digest,
    }
    if page := response.page:
        head = {"Title": page.title, "Metas": page.metas}
        http["HTML-Metadata"] = {"Head": head, "Links": page.links}
    payload = {"Block-Digest": response.block_digest, "HTTP-Response-Metadata": http}
    return {
        "Envelope": {
            "Format": response.record.first_line,
            "WARC-Header-Metadata": _fields_to_dict(response.record.fields),
            "Payload-Metadata": payload,
        }
    }


def _fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Group header fields by name. Repeated headers, such as cookies, become lists."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _build_derived_row(
    response: _Response,
    record_type: str,
    media_type: str,
    block: bytes,
    concurrent_to: str | None = None,
) -> dict:
    block_digest = warc.digest(block)
    record_id = _make_record_id(f"{record_type} {response.record_id} {block_digest}")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": response.date or _UNKNOWN_DATE,
        "WARC-Target-URI": response.uri,
        "WARC-Refers-To": response.record_id,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": media_type,
    }
    page = response.page or ParsedPage()
    return {
        "record_type": record_type,
        "record_id": record_id,
        "refers_to": response.record_id,
        "target_uri": response.uri,
        "source_digest": response.payload_digest,
        "block_digest": block_digest,
        "content_length": len(block),
        "http_status": response.status,
        "title": page.title and page.title.encode(errors="replace"),
        "n_links": len(page.links),
        "problem": response.problem,
        "record": warc.format_record(fields.items(), block),
    }


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
