"""Gunzip log objects into physical lines on the executors.

An object is a gzip stream (possibly several members) of UTF-8 text.  Its
lines are split on ``\\n`` only, so a carriage return stays part of its line,
and a final newline ends the last line without adding an empty one.  Objects
that are not gzip, are truncated, or hold invalid UTF-8 are reported with an
error instead of failing the job.  Gzip cannot be split, so each object is
decompressed by one task, as any gzip reader must; objects are processed one
at a time and never combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows of the gunzipped text: one per line, or one error row per object.
LINES_SCHEMA = "source_file string, line_no bigint, line string, error string"

_ARROW_SCHEMA = pa.schema(
    [("source_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("error", pa.string())]
)
_ROWS_PER_BATCH = 8192


def gunzip_members(data: bytes) -> bytes:
    """Decompress every gzip member of ``data``; raise ``ValueError`` if invalid."""
    out = []
    rest = data
    while rest:
        d = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        try:
            out.append(d.decompress(rest))
            out.append(d.flush())
        except zlib.error as exc:
            raise ValueError(f"not a valid gzip stream: {exc}") from None
        if not d.eof:
            raise ValueError("truncated gzip stream")
        rest = d.unused_data
    return b"".join(out)


def object_text_lines(data: bytes) -> list[str]:
    """Lines of one gzip object's UTF-8 text; raise ``ValueError`` if unreadable."""
    raw = gunzip_members(data)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise ValueError(f"invalid UTF-8 at byte {exc.start}") from None
    if not text:
        return []
    lines = text.split("\n")
    if text.endswith("\n"):
        lines.pop()
    return lines


def _gunzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buf = {"source_file": [], "line_no": [], "line": [], "error": []}

    def flush():
        batch = pa.RecordBatch.from_pydict(buf, schema=_ARROW_SCHEMA)
        for v in buf.values():
            v.clear()
        return batch

    for batch in batches:
        names = batch.column("source_file").to_pylist()
        contents = batch.column("content").to_pylist()
        for name, content in zip(names, contents):
            try:
                lines = object_text_lines(content or b"")
            except ValueError as exc:
                buf["source_file"].append(name)
                buf["line_no"].append(None)
                buf["line"].append(None)
                buf["error"].append(str(exc))
                continue
            for i, line in enumerate(lines):
                buf["source_file"].append(name)
                buf["line_no"].append(i)
                buf["line"].append(line)
                buf["error"].append(None)
                if len(buf["line"]) >= _ROWS_PER_BATCH:
                    yield flush()
        if buf["source_file"]:
            yield flush()
    if buf["source_file"]:
        yield flush()


def gunzip_objects(objects: DataFrame) -> DataFrame:
    """Lines of gzip objects given as ``(source_file, content)`` rows.

    Returns ``source_file, line_no, line, error``: one row per physical line of
    each readable object, and one row with null ``line_no`` and a message in
    ``error`` for each unreadable object.  Empty objects give no rows.
    """
    return objects.select("source_file", "content").mapInArrow(_gunzip_batches, LINES_SCHEMA)


def unfinished_objects(objects: DataFrame) -> DataFrame:
    """``source_file`` of each readable gzip object whose last line has no newline."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, content in zip(batch.column("source_file").to_pylist(), batch.column("content")):
                try:
                    text = gunzip_members(content.as_py() or b"")
                except ValueError:
                    continue
                if text and not text.endswith(b"\n"):
                    found.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["source_file"])

    return objects.select("source_file", "content").mapInArrow(run, "source_file string")
