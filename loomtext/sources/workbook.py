"""Spreadsheet workbooks (.xlsx) written and read as Spark jobs.

Writing: each partition, on its executor, writes one or more workbooks with
a header row, starting a new file whenever a sheet reaches the row limit.
Reading: ``binaryFile`` lists every workbook of a folder; each file is
parsed in ``mapInPandas`` into string cells, and Spark casts them to the
declared schema. A workbook is a zip of XML parts (ECMA-376); cells are
written as inline strings or numbers, a null cell is omitted.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_DATA_ROWS = 1_048_575  # rows below the header row in one sheet

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _col_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


# Characters that XML can't hold are written as _xHHHH_, and so is the start of text that looks like that.
_UNWRITABLE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_WRITTEN = re.compile("_x([0-9A-Fa-f]{4})_")


def _text(value: str) -> str:
    value = _UNWRITABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", value)
    return escape(value).replace("\r", "&#13;").replace("\t", "&#9;")


def _plain(value: str) -> str:
    return _WRITTEN.sub(lambda m: chr(int(m[1], 16)), value)


def _cell(ref: str, value, numeric: bool) -> str:
    if value is None or (isinstance(value, float) and value != value and not numeric):
        return ""
    if numeric:
        if isinstance(value, float):
            if value != value:
                return ""
            return f'<c r="{ref}"><v>{repr(float(value))}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


def workbook_bytes(columns: list[str], rows, numeric: list[bool]) -> bytes:
    letters = [_col_letters(i) for i in range(len(columns))]
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    parts.append('<row r="1">' + "".join(_cell(f"{letters[i]}1", c, False) for i, c in enumerate(columns)) + "</row>")
    for r, row in enumerate(rows, start=2):
        parts.append(f'<row r="{r}">' + "".join(
            _cell(f"{letters[i]}{r}", v, numeric[i]) for i, v in enumerate(row)) + "</row>")
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        zf.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()


def _open_output(path: str):
    import pyarrow.fs as pafs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_workbooks(df: DataFrame, folder: str, mode: str = "overwrite", sheet_rows: int = SHEET_DATA_ROWS) -> list[str]:
    """Write ``df`` as ``.xlsx`` files into ``folder``: one or more per partition."""
    import pyarrow.fs as pafs
    fs, inner = _open_output(folder)
    exists = fs.get_file_info(inner).type != pafs.FileType.NotFound
    if exists and mode in ("error", "errorifexists"):
        raise FileExistsError(folder)
    if exists and mode == "ignore":
        return []
    if mode == "overwrite":
        # Spark's own save mode replaces the folder, as for every other format.
        spark = df.sparkSession
        spark.createDataFrame([], "marker string").write.mode("overwrite").text(folder)
    fs.create_dir(inner, recursive=True)
    columns = df.columns
    numeric = [isinstance(f.dataType, _NUMERIC) for f in df.schema.fields]
    run = uuid.uuid4().hex[:8]

    def write_partition(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        out_fs, out_dir = _open_output(folder)
        pending: list = []
        index = 0
        written = []

        def flush(rows, idx):
            name = f"{out_dir.rstrip('/')}/part-{part:05d}-{idx:03d}-{run}.xlsx"
            data = workbook_bytes(columns, rows, numeric)
            with out_fs.open_output_stream(name) as fh:
                fh.write(data)
            written.append((name, len(rows)))

        for batch in batches:
            pending.extend(zip(*[c.to_pylist() for c in batch.columns], strict=True))
            while len(pending) >= sheet_rows:
                flush(pending[:sheet_rows], index)
                pending = pending[sheet_rows:]
                index += 1
        if pending:
            flush(pending, index)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in written], pa.string()),
                                          pa.array([k for _, k in written], pa.int64())], ["path", "rows"])

    done = df.mapInArrow(write_partition, "path string, rows long").collect()
    return [r["path"] for r in done]


_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_workbook(data: bytes) -> list[list]:
    """Rows of the first sheet as lists of strings (None for a missing cell)."""
    import xml.etree.ElementTree as ET
    ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.iter(f"{ns}si"):
                shared.append(_plain("".join(t.text or "" for t in si.iter(f"{ns}t"))))
        sheet_name = next((n for n in zf.namelist() if n.startswith("xl/worksheets/sheet")), None)
        if sheet_name is None:
            return []
        rows: list[list] = []
        for _event, elem in ET.iterparse(io.BytesIO(zf.read(sheet_name))):
            if elem.tag != f"{ns}row":
                continue
            cells: dict[int, str | None] = {}
            for c in elem.findall(f"{ns}c"):
                m = _REF.match(c.get("r", ""))
                idx = _col_index(m.group(1)) if m else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    is_ = c.find(f"{ns}is")
                    val = _plain("".join(t.text or "" for t in is_.iter(f"{ns}t"))) if is_ is not None else ""
                elif kind == "s":
                    v = c.find(f"{ns}v")
                    val = shared[int(v.text)] if v is not None and v.text is not None else None
                else:
                    v = c.find(f"{ns}v")
                    val = v.text if v is not None else None
                    if kind == "b" and val is not None:
                        val = "true" if val == "1" else "false"
                cells[idx] = val
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
            elem.clear()
        return rows


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read every ``.xlsx`` file in ``folder`` (header row as names) with declared types."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    names = schema.fieldNames()
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                rows = parse_workbook(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                missing = [n for n in names if n not in pos]
                if missing:
                    raise ValueError(f"workbook lacks columns {missing}")
                out = [[r[pos[n]] if pos[n] < len(r) else None for n in names] for r in rows[1:]]
                yield pd.DataFrame(out, columns=names, dtype=object)

    cells = files.mapInPandas(parse, text_schema)
    return cells.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
