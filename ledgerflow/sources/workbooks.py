"""Statement workbooks (.xlsx) decoded in parallel on the executors.

Spark has no Excel source, so workbooks are read as whole files and decoded inside ``mapInArrow`` with the standard
library's ``zipfile`` and ``xml.etree``: the first sheet, its first row as
the header, every other row as text cells.  A workbook cannot be split, so
the unit of parallelism is the file; one task decodes many files.

An *arrival* is one version of a workbook: ``file_id, path, arrived_at, content``.
A later workbook under an old path is an arrival of its own.

The decoder emits one *header record* per workbook (``row_no`` NULL, with
the sheet name, the header cells and any decoding error) and one record
per data row with the twelve known cells as text, in the same shape as the
decoded-cells table the ingestion job reads.  Header records become the
inbox listing without any shuffle.

Workbooks travel to Python in Arrow batches capped by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so a
task's memory is bounded by that cap plus one decoded workbook.

Cell text follows the workbook: shared and inline strings as written,
numbers as their stored decimal text (dates are serial day numbers; in the
1904 date system the two date columns are shifted to the 1900 system),
booleans as TRUE / FALSE, empty cells NULL.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.profile import DEFAULT_PROFILE, StatementProfile
from ledgerflow.schemas import CELL_COLUMNS
from ledgerflow.session import utc_stamp
from ledgerflow.sources.tables import broadcast_if_few, materialise

DECODED = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
)

DATE_COLUMNS = ("transactions_date", "booking_date")
# Days between the 1904 and the 1900 date systems' day zero.
DAYS_1904_SHIFT = 1462


def _decoder(header_map: dict[str, str], date_columns: tuple[str, ...], shift_1904: int):
    """Build the per-batch decoding function.  It is self-contained (all
    imports inside) so executors need only the standard library and
    pyarrow."""
    cells = list(CELL_COLUMNS)

    def decode(batches):
        import decimal
        import io
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pyarrow as pa

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        ref_re = re.compile(r"([A-Z]+)(\d+)")

        def col_index(ref):
            m = ref_re.match(ref or "")
            if not m:
                return None
            n = 0
            for ch in m.group(1):
                n = n * 26 + ord(ch) - 64
            return n - 1

        def text_of(node):
            # Text of a shared or inline string: all <t> runs, phonetic hints excluded.
            runs = [t for el in node if el.tag in (main + "t", main + "r") for t in ([el] if el.tag == main + "t" else el.findall(main + "t"))]
            return "".join(t.text or "" for t in runs)

        def number_text(v):
            if "e" in v or "E" in v:
                return format(decimal.Decimal(v), "f")
            return v

        def read_book(content):
            zf = zipfile.ZipFile(io.BytesIO(content))
            book = ET.fromstring(zf.read("xl/workbook.xml"))
            pr = book.find(main + "workbookPr")
            date1904 = pr is not None and pr.get("date1904") in ("1", "true")
            sheet = book.find(f"{main}sheets/{main}sheet")
            name, rid = sheet.get("name"), sheet.get(rel_ns + "id")
            rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in rels.iter(pkg_rel + "Relationship") if r.get("Id") == rid)
            target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            shared = []
            if "xl/sharedStrings.xml" in zf.namelist():
                shared = [text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(main + "si")]
            rows = []
            for row in ET.fromstring(zf.read(target)).iter(main + "row"):
                values, numbers = {}, set()
                for pos, c in enumerate(row.iter(main + "c")):
                    idx = col_index(c.get("r"))
                    idx = pos if idx is None else idx
                    t = c.get("t", "n")
                    v = c.find(main + "v")
                    if t == "inlineStr":
                        node = c.find(main + "is")
                        val = text_of(node) if node is not None else None
                    elif v is None or v.text is None:
                        val = None
                    elif t == "s":
                        val = shared[int(v.text)]
                    elif t == "b":
                        val = "TRUE" if v.text == "1" else "FALSE"
                    elif t == "n":
                        val = number_text(v.text)
                        numbers.add(idx)
                    else:
                        val = v.text
                    if val is not None:
                        values[idx] = val
                rows.append((int(row.get("r")) if row.get("r") else len(rows) + 1, values, numbers))
            return name, date1904, rows

        def records(content):
            """Row number, sheet name, headers, error and cells: first the header record."""
            try:
                sheet, date1904, rows = read_book(content)
            except Exception as exc:  # a corrupt workbook is reported, not fatal
                yield None, None, [], f"{type(exc).__name__}: {exc}", {}
                return
            head = rows[0][1] if rows else {}
            column_of = {}
            for i in sorted(head):
                known = header_map.get(head[i])
                if known is not None and known not in column_of.values():
                    column_of[i] = known
            yield None, sheet, [head[i] for i in sorted(head)], None, {}
            for row_no, values, numbers in rows[1:]:
                if not values:
                    continue
                mapped = {column_of[i]: val for i, val in values.items() if i in column_of}
                if date1904:
                    for i in numbers & column_of.keys():
                        if column_of[i] in date_columns:
                            mapped[column_of[i]] = str(decimal.Decimal(values[i]) + shift_1904)
                yield row_no, sheet, None, None, mapped

        for batch in batches:
            for n in range(batch.num_rows):  # one workbook's records at a time
                file_id, path, arrived_at = (batch.column(c).slice(n, 1) for c in ("file_id", "path", "arrived_at"))
                content = batch.column("content")[n].as_py() or b""
                row_no, sheet, headers, error, mapped = zip(*records(content))
                same = pa.array([0] * len(row_no))
                yield pa.RecordBatch.from_arrays(
                    [
                        file_id.take(same),
                        path.take(same),
                        arrived_at.take(same),
                        pa.array([len(content)] * len(row_no), pa.int64()),
                        pa.array(row_no, pa.int32()),
                        pa.array(sheet, pa.string()),
                        pa.array(headers, pa.list_(pa.string())),
                        pa.array(error, pa.string()),
                        *(pa.array([values.get(c) for values in mapped], pa.string()) for c in cells),
                    ],
                    ["file_id", "path", "arrived_at", "byte_size", "row_no", "sheet_name", "headers", "error", *cells],
                )

    return decode


def folder_arrivals(spark: SparkSession, inbox: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks that lie under ``inbox`` (recursively) as arrivals.  The id
    comes from path and modification time, so a replaced file gets a new one."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(inbox)
    )
    return files.select(
        F.xxhash64("path", F.unix_micros("modificationTime")).alias("file_id"),
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("arrived_at"),
        "content",
    )


def decode_workbooks(arrivals: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Header records and data rows of all arrivals (see the module notes)."""
    decoder = _decoder(dict(profile.headers), DATE_COLUMNS, DAYS_1904_SHIFT)
    return arrivals.select("file_id", "path", "arrived_at", "content").mapInArrow(decoder, DECODED)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """The decoded data rows, each with its workbook's id and path."""
    return decoded.where("row_no IS NOT NULL").select("file_id", "path", "row_no", *CELL_COLUMNS)


def workbook_listing(decoded: DataFrame) -> DataFrame:
    """One row per workbook: sheet name and headers or, when it can't be read, why."""
    return decoded.where("row_no IS NULL").select(
        "file_id", "path", "arrived_at", "byte_size", "sheet_name", "headers", "error"
    )


def workbook_tables(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inbox listing and the decoded cells as ingestion reads them.  The
    records are written once to the shared working folder first, so each
    workbook is decoded once although both tables, and any count of them,
    read it."""
    kept = materialise(decoded, "decoded-workbooks")
    return workbook_listing(kept).drop("error"), workbook_cells(kept).drop("path")


# An archived workbook: the arrival and the name it is kept under.
ARCHIVE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("archived_as", T.StringType()),
    ]
)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All archived workbooks; none before the first are archived."""
    spark.createDataFrame([], ARCHIVE).write.mode("ignore").parquet(f"{archive_dir}/load_batch=empty")
    return spark.read.schema(ARCHIVE).option("recursiveFileLookup", "true").parquet(archive_dir)


def archive_new(spark: SparkSession, arrivals: DataFrame, archive_dir: str, instant: dt.datetime) -> None:
    """Copy every arrival that the archive lacks into it, under the name
    ``<stem>_<UTC stamp><suffix>``.  The inbox is left as it is: what the archive
    holds is never taken again, and the archive keeps the bytes of a workbook
    that a later one replaced.

    Only ids and times are read to find the new arrivals; the contents are
    then read from the time of the oldest new one on."""
    known = read_archive(spark, archive_dir).select("file_id")
    new = materialise(arrivals.select("file_id", "arrived_at").join(known, "file_id", "left_anti"), "new-arrivals")
    oldest = new.agg(F.min("arrived_at").cast("string")).first()[0]
    if oldest is None:
        return
    name = F.element_at(F.split("path", "/"), -1)
    archived_as = F.regexp_replace(name, r"^(.+?)(\.[^.]*)?$", f"$1_{utc_stamp(instant)}$2")
    taken = arrivals.where(F.col("arrived_at") >= F.lit(oldest).cast("timestamp")).join(broadcast_if_few(new.select("file_id")), "file_id", "left_semi")
    taken.select("file_id", "path", "arrived_at", "content", archived_as.alias("archived_as")).write.parquet(
        f"{archive_dir}/load_batch={utc_stamp(instant)}-{uuid.uuid4().hex[:8]}"
    )
