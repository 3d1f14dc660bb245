"""Daily count and reconciliation workbooks (.xlsx) read by Spark.

Spark has no spreadsheet source, so the files are listed and loaded with the
``binaryFile`` source and decoded on the executors by ``mapInPandas``: one
workbook (or a share of a large one) per row, first sheet only, header in row one.  Cells keep their text
as written (numbers as their shortest decimal form), so the ledger applies the
same cell rules to workbooks as to any other raw line table.

The decoder handles what spreadsheet programs write: shared and inline
strings, numbers, booleans, cached formula results and sparse rows (empty
cells are simply absent from the XML).
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.sax.saxutils import escape, unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.schema import HEADER_TO_COLUMN, RECON_HEADERS, WAREHOUSE_KEYWORDS
from countwise.session import parallelism

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

#: Canonical raw-line columns produced from a count workbook.
LINE_COLUMNS = ["warehouse", "sku", "description", "product_type", "buying_category",
                "qty", "unit_price", "amount"]

DECODED_SCHEMA = ("path string, file_name string, uploaded_at timestamp, row_no bigint, "
                  "headers array<string>, warehouse_header string, "
                  + ", ".join(f"{c} string" for c in LINE_COLUMNS))
DECODED_SCHEMA_COLUMNS = [f.split(" ")[0] for f in DECODED_SCHEMA.split(", ")]


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    """Numbers as a spreadsheet program shows them: whole values without
    '.0', others in their shortest decimal form."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


_M = "{" + _NS["m"] + "}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = _M + "row", _M + "c", _M + "v", _M + "is", _M + "t"
_DIGITS = "0123456789"


#: Start of a row, and the tags around all of them, whatever their prefix.
_ROW_START = re.compile(rb"<(?:\w+:)?row[\s/>]")
_SHEET_START = re.compile(rb"<(?:(\w+):)?worksheet[^>]*>")
_ROWS_END = re.compile(rb"</(?:\w+:)?sheetData\s*>")

#: Bytes of a sheet that are parsed at once.
SLICE_BYTES = 4 << 20


def _first_sheet(data: bytes) -> tuple[bytes, list[str]]:
    """The XML of the workbook's first sheet and the strings that its cells share."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS)
                      if r.get("Id") == first.get(_REL_ID))
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(_TEXT)) for si in sst]
        return z.read(posixpath.normpath(sheet_path)), shared


def _rows_end(sheet: bytes) -> re.Match | None:
    """The tag after the last row; looked for from the end, as sheets are long."""
    return _ROWS_END.search(sheet, max(0, sheet.rfind(b"</", 0, sheet.rfind(b"sheetData") + 1)))


def _next_row(sheet: bytes, at: int, end: int) -> int:
    """Where the next row starts at or after ``at``."""
    found = _ROW_START.search(sheet, at, end)
    return found.start() if found else end


def sheet_slices(sheet: bytes, part: int = 0, parts: int = 1) -> Iterator[tuple[bytes, bytes, bytes]]:
    """The rows of one of ``parts`` shares of a sheet, about SLICE_BYTES at a time,
    each between the tags that make it a sheet of its own. Every row is in exactly
    one share."""
    root = _SHEET_START.search(sheet)
    ends = _rows_end(sheet)
    if root is None or ends is None:  # no rows, or an encoding that can't be cut by bytes
        if part == 0:
            yield b"", sheet, b""
        return
    end = ends.start()
    start = _next_row(sheet, 0, end)
    at = _next_row(sheet, start + (end - start) * part // parts, end)
    stop = _next_row(sheet, start + (end - start) * (part + 1) // parts, end)
    close = b"</" + (root[1] + b":" if root[1] else b"") + b"worksheet>"
    while at < stop:
        to = _next_row(sheet, min(at + SLICE_BYTES, stop), stop)
        yield root[0], sheet[at:to], close
        at = to


def _header_row(sheet: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """The first row alone."""
    at = _next_row(sheet, 0, len(sheet))
    ends = _rows_end(sheet)
    stop = ends.start() if ends else len(sheet)
    return sheet_slices(sheet[:_next_row(sheet, at + 1, stop)] + b"</sheetData>" if ends else sheet)


def first_sheet_rows(data: bytes) -> dict[int, dict[int, str]]:
    """Cells of the workbook's first sheet as {row number: {column: text}}."""
    sheet, shared = _first_sheet(data)
    rows: dict[int, dict[int, str]] = {}
    for part in sheet_slices(sheet):
        rows.update(_cells(part, shared))
    return rows


#: Tags of rows and cells as spreadsheet programs usually write them, and what
#: only an XML parser reads rightly.
_USUAL = re.compile(r'<row r="([0-9]+)"[^<>]*>|</row>|<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?'
                    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>)')
_CONTROLS = bytes(set(range(32)) - set(b"\t\n"))
_UNUSUAL = (b"]]>", "￾".encode(), "￿".encode())
_USUAL_SHEET = b'xmlns="' + _NS["m"].encode() + b'"'


def _cells(part: tuple[bytes, bytes, bytes], shared: list[str]) -> dict[int, dict[int, str]]:
    """Cells of a slice as {row number: {column: text}}."""
    usual = _usual_cells(part[1], shared) if _USUAL_SHEET in part[0] else None
    return _parsed_cells(ET.fromstring(b"".join(part)), shared) if usual is None else usual


def _usual_cells(xml: bytes, shared: list[str]) -> dict[int, dict[int, str]] | None:
    """What ``_parsed_cells`` finds, in a third of the time; None if the rows hold
    anything but the usual tags."""
    if (xml.count(b"&") > sum(map(xml.count, (b"&amp;", b"&lt;", b"&gt;"))) or any(x in xml for x in _UNUSUAL)
            or len(xml.translate(None, _CONTROLS)) < len(xml)):
        return None
    try:
        tags = _USUAL.split(xml.decode())
    except UnicodeDecodeError:
        return None
    if any(tags[::6]):
        return None
    rows: dict[int, dict[int, str]] = {}
    columns: dict[str, int] = {}
    cells: dict[int, str] = {}
    for number, letters, kind, value, inline in zip(tags[1::6], tags[2::6], tags[3::6], tags[4::6], tags[5::6]):
        if letters is None:
            if number is not None:
                cells = rows.setdefault(int(number), {})
            continue
        found = inline if kind == "inlineStr" else value or None
        if found is None:
            continue
        if "&" in found:
            found = unescape(found)
        if kind == "s":
            found = shared[int(found)]
        elif kind == "b":
            found = "TRUE" if found == "1" else "FALSE"
        elif kind not in ("inlineStr", "str", "e"):
            found = _number_text(found)
        col = columns.get(letters)
        if col is None:
            col = columns[letters] = _column_index(letters)
        cells[col] = found
    return {number: cells for number, cells in rows.items() if cells}


def _parsed_cells(sheet: ET.Element, shared: list[str]) -> dict[int, dict[int, str]]:
    rows: dict[int, dict[int, str]] = {}
    columns: dict[str, int] = {}
    for row in sheet.iter(_ROW):
        cells: dict[int, str] = {}
        row_number = row.get("r")
        for cell in row:
            if cell.tag != _CELL:
                continue
            ref = cell.get("r", "")
            letters = ref.rstrip(_DIGITS)
            if row_number is None:
                row_number = ref[len(letters):]
            col = columns.get(letters)
            if col is None:
                col = columns[letters] = _column_index(letters)
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                node = cell.find(_INLINE)
                text = "".join(t.text or "" for t in node.iter(_TEXT)) if node is not None else None
            else:
                value = cell.find(_VALUE)
                raw = None if value is None else value.text
                if raw is None:
                    text = None
                elif kind == "s":
                    text = shared[int(raw)]
                elif kind == "b":
                    text = "TRUE" if raw == "1" else "FALSE"
                elif kind in ("str", "e"):
                    text = raw
                else:
                    text = _number_text(raw)
            if text is not None:
                cells[col] = text
        if cells and row_number:
            rows.setdefault(int(row_number), {}).update(cells)
    return rows


def find_warehouse_header(headers: list[str], keywords: list[str] = WAREHOUSE_KEYWORDS) -> int | None:
    """Index of the first stripped header containing a warehouse keyword."""
    for i, h in enumerate(headers):
        low = (h or "").strip().lower()
        if any(k in low for k in keywords):
            return i
    return None


def decode_workbook(data: bytes, header_map: dict[str, str] = HEADER_TO_COLUMN, keywords: list[str] = WAREHOUSE_KEYWORDS,
                    part: int = 0, parts: int = 1) -> tuple[list[str], str | None, Iterator[tuple]]:
    """Headers as written, the warehouse header and one tuple of raw cells
    (row_no, *LINE_COLUMNS) per sheet row below the header, for one of ``parts``
    shares of the rows."""
    sheet, shared = _first_sheet(data)
    header_cells: dict[int, str] = {}
    for row in _header_row(sheet):
        header_cells.update(_cells(row, shared).get(1, {}))
    width = max(header_cells) + 1 if header_cells else 0
    headers = [header_cells.get(i, "") for i in range(width)]
    stripped = [h.strip() for h in headers]
    index = {header_map[h]: i for i, h in reversed(list(enumerate(stripped))) if h in header_map}
    wh = find_warehouse_header(headers, keywords)
    if wh is not None:
        index["warehouse"] = wh
    places = [index.get(c) for c in LINE_COLUMNS]
    lines = ((row_no, *[cells.get(i) for i in places]) for rows in sheet_slices(sheet, part, parts)
             for row_no, cells in sorted(_cells(rows, shared).items()) if row_no > 1)
    return headers, (stripped[wh] if wh is not None else None), lines


#: Compressed bytes of a workbook above which several tasks share its rows.
PART_BYTES = 4 << 20

#: Lines handed to Spark at once.
_BATCH_LINES = 20_000


def in_parts(workbooks: DataFrame, tasks: int, *key: str) -> DataFrame:
    """``workbooks`` (with ``content``) spread over ``tasks`` tasks by ``key``: one
    row per share of a workbook, with the columns ``part`` and ``parts``."""
    parts = F.greatest(F.ceil(F.length("content") / PART_BYTES), F.lit(1)).cast("int")
    shares = workbooks.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return shares.repartition(tasks, *key, "part")


def _batches(lines: Iterator[tuple]) -> Iterator[list[tuple]]:
    return iter(lambda: list(itertools.islice(lines, _BATCH_LINES)), [])


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, mtime, content, part, parts in zip(
                *(batch[c] for c in ("path", "modificationTime", "content", "part", "parts"))):
            headers, wh_header, lines = decode_workbook(bytes(content), part=part, parts=parts)
            name = posixpath.basename(path)
            if part == 0:  # one header row per file keeps files without lines visible
                yield pd.DataFrame([(path, name, mtime, 1, headers, wh_header, *[None] * len(LINE_COLUMNS))],
                                   columns=DECODED_SCHEMA_COLUMNS)
            for found in _batches(lines):
                yield pd.DataFrame([(path, name, mtime, row_no, None, None, *cells) for row_no, *cells in found],
                                   columns=DECODED_SCHEMA_COLUMNS)


def decode_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                     tasks: int | None = None) -> DataFrame:
    """All workbooks of ``folder`` decoded on the executors: one row per
    sheet line plus one header row (row_no 1) per file.

    The file scan packs many small workbooks into one read split, which
    would leave decoding (the expensive part) to a few tasks; the compressed
    files are therefore spread over ``tasks`` partitions by path first. Several
    tasks share the rows of a large workbook.
    """
    binary = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true").load(folder)
              .select("path", "modificationTime", "content"))
    return in_parts(binary, tasks or parallelism(spark), "path").mapInPandas(_decode_partition, DECODED_SCHEMA)


UPLOADED_SCHEMA = ("file_id bigint, row_no bigint, has_warehouse boolean, "
                   + ", ".join(f"{c} string" for c in LINE_COLUMNS))


def _decode_uploaded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.split(" ")[0] for f in UPLOADED_SCHEMA.split(", ")]
    for batch in batches:
        for file_id, content, part, parts in zip(*(batch[c] for c in ("file_id", "content", "part", "parts"))):
            _, wh_header, lines = decode_workbook(bytes(content), part=part, parts=parts)
            has_warehouse = wh_header is not None
            if part == 0:
                yield pd.DataFrame([(file_id, 1, has_warehouse, *[None] * len(LINE_COLUMNS))], columns=columns)
            for found in _batches(lines):
                yield pd.DataFrame([(file_id, row_no, has_warehouse, *(c or None for c in cells)) for row_no, *cells in found],
                                   columns=columns)


def decode_uploaded(workbooks: DataFrame) -> DataFrame:
    """Workbooks held in a table (file_id, content) as raw lines: file_id, row_no,
    has_warehouse (whether the workbook has a warehouse column) and LINE_COLUMNS.
    Empty cells are null. Every workbook also has a row_no 1 without cells."""
    tasks = 4 * parallelism(workbooks.sparkSession)
    return in_parts(workbooks.select("file_id", "content"), tasks, "file_id").mapInPandas(_decode_uploaded, UPLOADED_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                   min_files: int = 1) -> tuple[DataFrame, DataFrame]:
    """Count workbooks of ``folder`` as the ``count_files`` and
    ``count_lines`` tables.  Lines carry their ``file_name`` too, so naming
    them needs no join with the files, which would decode every workbook twice.

    ``file_id`` is a 64-bit hash of the file path, so it is stable across
    runs.  Fails when fewer than ``min_files`` workbooks are found (the
    listing is counted without reading file contents).
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path").count())
    if found < min_files:
        raise ValueError(f"{folder}: found {found} workbook(s), at least {min_files} needed")
    tasks = max(1, min(found, 4 * parallelism(spark)))
    decoded = decode_workbooks(spark, folder, glob, tasks).withColumn("file_id", F.xxhash64("path"))
    files = (decoded.where(F.col("row_no") == 1)
             .select("file_id", "file_name", "warehouse_header", "headers", "uploaded_at"))
    lines = (decoded.where(F.col("row_no") > 1)
             .select("file_id", "file_name", "row_no", *LINE_COLUMNS, F.current_timestamp().alias("loaded_at")))
    return files, lines


#: Scheme and host of a path, which Spark adds to plain ones.
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _without_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path)


def _decode_recon(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            headers, _, lines = decode_workbook(bytes(content))
            missing = [h for h in RECON_HEADERS if h not in {written.strip() for written in headers}]
            if missing:
                raise ValueError(f"{path}: missing {', '.join(missing)}")
            for found in _batches(lines):
                yield (pd.DataFrame(found, columns=["row_no", *LINE_COLUMNS])
                       .assign(path=path)[["path", "row_no", "sku", "description", "qty", "amount"]])


def read_recon_workbooks(spark: SparkSession, base: str, others: list[str],
                         run_id: int) -> tuple[DataFrame, DataFrame]:
    """The workbooks of one reconciliation as the ``recon_files`` and
    ``recon_lines`` tables.

    ``base`` is the workbook to settle and ``others``, in upload order, are
    those it is settled against; all are absolute paths or URIs.  Fails when
    there are no others, when a workbook is given twice and, once lines are
    read, when one lacks a reconciliation header.
    """
    order = {_without_scheme(path): i for i, path in enumerate([base, *others])}
    if not others or len(order) <= len(others):
        raise ValueError("a reconciliation needs a base workbook and at least one other, each given once")
    # Brackets and the like in a file name are no pattern.
    names = [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in [base, *others]]
    found = spark.read.format("binaryFile").load(names)
    places = F.create_map(*[F.lit(x) for entry in order.items() for x in entry])
    place = places[F.regexp_replace("path", _SCHEME, "")]
    files = found.select(F.xxhash64("path").alias("file_id"), F.lit(run_id).cast("bigint").alias("run_id"),
                         F.when(place == 0, "base").otherwise("other").alias("role"), place.alias("upload_order"),
                         F.element_at(F.split("path", "/"), -1).alias("file_name"),
                         F.col("modificationTime").alias("uploaded_at"))
    lines = (found.select("path", "content").repartition(min(len(order), 4 * parallelism(spark)), "path")
             .mapInPandas(_decode_recon, "path string, row_no bigint, sku string, description string, "
                                         "qty string, amount string"))
    return files, lines.select(F.xxhash64("path").alias("file_id"), "row_no", "sku", "description", "qty", "amount")


def encode_workbook(headers: list[str], rows: list[list], inline_strings: bool = False,
                    extra_sheet: bool = False, row_numbers: list[int] | None = None) -> bytes:
    """A .xlsx workbook whose first sheet holds ``headers`` in row one and
    ``rows`` below (None = empty cell, numbers as numeric cells, everything
    else as text).  ``row_numbers`` places rows at given sheet rows (gaps are
    allowed); ``extra_sheet`` adds a second sheet that readers must ignore."""
    strings: dict[str, int] = {}
    written: dict[str, str] = {}  # by text: its cell after the reference

    def col_name(i: int) -> str:
        name = ""
        i += 1
        while i:
            i, rem = divmod(i - 1, 26)
            name = chr(65 + rem) + name
        return name

    def cell(ref: str, value) -> str:
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return f'<c r="{ref}"><v>{value}</v></c>'
        text = str(value)
        rest = written.get(text)
        if rest is None:
            rest = written[text] = (f't="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>' if inline_strings
                                    else f't="s"><v>{strings.setdefault(text, len(strings))}</v></c>')
        return f'<c r="{ref}" {rest}'

    def sheet_xml(all_rows: list[list], numbers: list[int] | None = None) -> str:
        numbers = numbers or list(range(1, len(all_rows) + 1))
        width = max((len(r) for r in all_rows), default=0)
        letters = [col_name(c) for c in range(width)]
        body = []
        for r, values in zip(numbers, all_rows):
            cells = "".join(cell(f"{letters[c]}{r}", v) for c, v in enumerate(values) if v is not None)
            body.append(f'<row r="{r}">{cells}</row>')
        return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(body)}</sheetData></worksheet>')

    main = sheet_xml([headers, *rows], [1, *row_numbers] if row_numbers is not None else None)
    sheets = [("Sheet1", main)] + ([("Notes", sheet_xml([["ignored"], [1]]))] if extra_sheet else [])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(sheets)))
        if strings:
            overrides += ('<Override PartName="/xl/sharedStrings.xml" ContentType="application/'
                          'vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>')
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f'{overrides}</Types>')
        z.writestr("_rels/.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="{_NS["rel"]}"><Relationship Id="rId1" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        sheet_entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                                for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>{sheet_entries}</sheets></workbook>')
        rel_entries = "".join(
            f'<Relationship Id="rId{i + 1}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="{_NS["rel"]}">{rel_entries}</Relationships>')
        for i, (_, xml) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        if strings:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml",
                       '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       f'<sst xmlns="{_NS["m"]}" count="{len(strings)}" uniqueCount="{len(strings)}">{items}</sst>')
    return buf.getvalue()
