"""Spreadsheet (XLSX) files written by the executors.

``write_workbooks`` writes one workbook per (key value, piece) of a frame whose
pieces were numbered with ``operators.ordering.assign_pieces``: the frame is
hash-partitioned on (key, piece), each task streams its sorted rows through
``mapInArrow`` and writes every piece it holds as ``<folder>/<key>=<value>/
<prefix>-<n>.xlsx`` (the value percent-encoded as in Hive partition folders),
then returns one manifest row per file.  A piece never exceeds
the sheet's row limit, so no task holds more than one sheet's rows per file, and
a hot key is written by many tasks at once.

The workbook is the minimal Office Open XML package (content types, package and
workbook relations, one worksheet) with the header row first; strings are inline
strings, numbers are numeric cells, NULL is an empty cell, and dates and times are
ISO text.  Characters XML cannot carry are written in the format's ``_xHHHH_``
escape.  A retried task writes the same file names again, each file is first
written under a temporary name and then moved into place, so a lost executor
never leaves a half-written workbook behind.

``folder`` must be on storage every executor can write to (a shared file system
path, or a URI Arrow's file systems understand, such as ``s3://`` or ``hdfs://``).
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from urllib.parse import quote
import zipfile
from collections.abc import Sequence
from decimal import Decimal
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame

from depotflow.sinks import filesystem_of
from pyspark.sql.types import LongType, StringType, StructField, StructType

SHEET_ROWS = 1_048_576  # rows on one worksheet, header included

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_PACKAGE_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>'
    "</workbook>"
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_TAIL = "</sheetData></worksheet>"

MANIFEST = StructType(
    [
        StructField("key", StringType()),
        StructField("piece", LongType()),
        StructField("file_name", StringType()),
        StructField("row_count", LongType()),
    ]
)

# characters XML 1.0 cannot hold, and literal text that looks like an escape
_UNSAFE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")


def _escape_text(value: str) -> str:
    return escape(_UNSAFE.sub(lambda m: f"_x{ord(m.group()):04X}_", value))


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape_text(value: str) -> str:
    """Inverse of the ``_xHHHH_`` escape used for cell text."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), value)


def column_letters(n: int) -> str:
    """Spreadsheet column name of the 0-based column ``n`` (A, B, ..., Z, AA, ...)."""
    name = ""
    n += 1
    while n:
        n, rem = divmod(n - 1, 26)
        name = chr(65 + rem) + name
    return name


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    elif isinstance(value, bytes):
        value = value.hex()
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_escape_text(str(value))}</t></is></c>'


def _row(number: int, letters: Sequence[str], values: Sequence) -> str:
    return f'<row r="{number}">' + "".join(_cell(f"{c}{number}", v) for c, v in zip(letters, values)) + "</row>"


class _Workbook:
    """One workbook being written: the sheet is streamed into the zip package."""

    def __init__(self, filesystem, path: str, header: Sequence[str]):
        self.fs = filesystem
        self.path = path
        self.tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        self.stream = filesystem.open_output_stream(self.tmp)
        self.zip = zipfile.ZipFile(self.stream, "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _PACKAGE_RELS)
        self.zip.writestr("xl/workbook.xml", _WORKBOOK)
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.letters = [column_letters(i) for i in range(len(header))]
        self.sheet.write(_SHEET_HEAD.encode())
        self.sheet.write(_row(1, self.letters, header).encode())
        self.rows = 0

    def add(self, rows: Sequence[Sequence]) -> None:
        if self.rows + len(rows) + 1 > SHEET_ROWS:
            raise ValueError(f"{self.path}: a worksheet holds at most {SHEET_ROWS} rows")
        start = self.rows + 2
        text = "".join(_row(start + i, self.letters, r) for i, r in enumerate(rows))
        self.sheet.write(text.encode())
        self.rows += len(rows)

    def close(self) -> None:
        self.sheet.write(_SHEET_TAIL.encode())
        self.sheet.close()
        self.zip.close()
        self.stream.close()
        self.fs.move(self.tmp, self.path)


_KEY = "__sheet_key"
_PIECE = "__sheet_piece"


NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _make_writer(folder: str, key: str, columns: Sequence[str], prefix: str):
    def write(batches):
        import pyarrow as pa

        filesystem, base = filesystem_of(folder)
        current = None
        done: list[tuple] = []

        def finish():
            if current is not None:
                book, value, number = current
                book.close()
                done.append((value, number, book.path, book.rows))

        for batch in batches:
            keys = batch.column(_KEY).to_pylist()
            pieces = batch.column(_PIECE).to_pylist()
            values = list(zip(*[batch.column(2 + i).to_pylist() for i in range(len(columns))]))
            start = 0
            while start < len(keys):
                end = start
                while end < len(keys) and keys[end] == keys[start] and pieces[end] == pieces[start]:
                    end += 1
                if current is None or (current[1], current[2]) != (keys[start], pieces[start]):
                    finish()
                    name = NULL_FOLDER if keys[start] is None else quote(keys[start], safe="")
                    directory = f"{base}/{key}={name}"
                    filesystem.create_dir(directory, recursive=True)
                    path = f"{directory}/{prefix}-{pieces[start]:05d}.xlsx"
                    current = (_Workbook(filesystem, path, columns), keys[start], pieces[start])
                current[0].add(values[start:end])
                start = end
        finish()
        if done:
            value, number, path, count = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value, pa.string()), pa.array(number, pa.int64()),
                 pa.array(path, pa.string()), pa.array(count, pa.int64())],
                schema=pa.schema([("key", pa.string()), ("piece", pa.int64()),
                                  ("file_name", pa.string()), ("row_count", pa.int64())]),
            )

    return write


def write_workbooks(
    df: DataFrame,
    folder: str,
    key: str,
    piece: str,
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "piece",
) -> DataFrame:
    """Write one XLSX workbook of ``columns`` (with a header row) per distinct
    (``key``, ``piece``) of ``df``, rows in ``order``; return the manifest
    (key, piece, file_name, row_count), checkpointed so the files are written
    exactly once however often the manifest is read.

    ``folder`` should be new for each run: files of an earlier run with more
    pieces are not removed."""
    from pyspark.sql import functions as F

    from depotflow import sinks

    laid_out = df.repartition(key, piece).sortWithinPartitions(key, piece, *order).select(
        F.col(key).cast("string").alias(_KEY), F.col(piece).cast("long").alias(_PIECE), *columns
    )
    manifest = laid_out.mapInArrow(_make_writer(folder, key, list(columns), prefix), MANIFEST)
    return sinks.materialise(manifest)
