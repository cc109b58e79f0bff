"""Builders for small test inputs. All URLs, records and archives are synthetic."""

import hashlib
import io
import json
import uuid
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labourlake.sources.lake import Lake
from labourlake.sources.small import to_ddl
from labourlake.variables import PERSON_VARIABLES

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Wide enough for values that overflow their type.
FIELD_WIDTHS = {
    "year": 4,
    "quarter": 1,
    "place": 6,
    **dict.fromkeys(PERSON_VARIABLES, 2),
}
FIELD_WIDTHS |= {"weight": 18, "age": 11, "income_usual": 20, "income_actual": 8}


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def field_order(year: int) -> list[str]:
    """Return the field names in layout order. Layouts through 2023 are reversed and omit `temporary_job`."""
    return (
        [name for name in reversed(FIELD_WIDTHS) if name != "temporary_job"]
        if year <= 2023
        else list(FIELD_WIDTHS)
    )


def make_layout_rows(years=(2023, 2024, 2025)) -> list[dict]:
    rows = []
    for year in years:
        for quarter in (1, 2, 3, 4):
            start = 1
            for name in field_order(year):
                span = {"start_pos": start, "width": FIELD_WIDTHS[name]}
                rows.append(
                    {
                        "year": year,
                        "quarter": quarter,
                        "variable": name,
                        "source_code": name.upper(),
                        **span,
                    }
                )
                start += FIELD_WIDTHS[name]
    return rows


def make_record(period: tuple[int, int], **values) -> bytes:
    """Build a full fixed-width record in the period's layout, leaving unspecified fields blank."""
    values = {"year": period[0], "quarter": period[1], **values}
    fields = [
        "" if values.get(name) is None else str(values[name])
        for name in field_order(period[0])
    ]
    return "".join(
        text.rjust(FIELD_WIDTHS[name])
        for text, name in zip(fields, field_order(period[0]))
    ).encode("latin-1")


def make_worker_record(
    period: tuple[int, int], age: int, job_category: int = 1, **values
) -> bytes:
    return make_record(
        period,
        **{
            "employment": 1,
            "job_category": job_category,
            "age": age,
            "weight": 100,
            **values,
        },
    )


def join_lines(lines: list[bytes]) -> bytes:
    return b"".join(line + b"\n" for line in lines)


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def archive_name(file: tuple[int, int, int], revision: str = "") -> str:
    return f"MICRO_0{file[2]}{file[1]}{revision}.zip"


def folder_url(feed_id: int, folder) -> str:
    return f"https://publisher.example/{feed_id}/{folder}/"


def make_archive_row(
    file: tuple[int, int, int],
    content: bytes | None,
    revision: str = "",
    hours: float = 0,
) -> dict:
    name = archive_name(file, revision)
    url = folder_url(*file[:2]) + name
    return {
        "url": url,
        "feed_id": file[0],
        "file_name": name,
        "fetched_at": at(hours),
        "content": content,
    }


def make_release(
    file: tuple[int, int, int], text: bytes, revision: str = "", hours: float = 0
) -> dict:
    return make_archive_row(file, make_zip({"data.txt": text}), revision, hours)


def page(feed_id: int, folder, *file_names: str, extra: str = "") -> dict:
    html = extra + "".join(f'<a href="{name}">{name}</a>\n' for name in file_names)
    return {
        "url": folder_url(feed_id, folder),
        "feed_id": feed_id,
        "folder": str(folder),
        "html": html,
    }


def with_file_key(file: tuple[int, int, int], **values) -> dict:
    return {"feed_id": file[0], "year": file[1], "quarter": file[2], **values}


def bronze_rows(
    file: tuple[int, int, int], lines: list[bytes], first_line: int = 1
) -> list[dict]:
    lineage = {"source_file": archive_name(file), "loaded_at": at(sum(file) % 7)}
    return [
        with_file_key(file, line_no=line_no, raw=raw, **lineage)
        for line_no, raw in enumerate(lines, first_line)
    ]


def manifest(file: tuple[int, int, int], text: bytes, **overrides) -> dict:
    defaults = {
        "source_url": folder_url(*file[:2]) + archive_name(file),
        "source_file": archive_name(file),
        "linhas": len(io.BytesIO(text).readlines()),
        "sha256": hashlib.sha256(text).hexdigest(),
        "load_timestamp": "2025-03-01T10:00:00.25-03:00",
    }
    return with_file_key(file, body=json.dumps(defaults | overrides, indent=2))


def make_respondent(respondent_id: int, **overrides) -> dict:
    """Build a respondent row, defaulting to a formal worker with weight 1 and no other answers."""
    defaults = {
        "source_file": "MICRO_012021.zip",
        "loaded_at": START_TIME,
        "employment": 1,
        "job_category": 1,
        "weight": 1,
    }
    return {
        "respondent_id": respondent_id,
        **with_file_key((1, 2021, 1)),
        **defaults,
        **overrides,
    }


def write_lake(spark, root, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in the lake at `root`."""
    lake = Lake(spark, root)
    for name, rows in tables.items():
        table = getattr(lake, name)
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(table.schema)))
        Path(table.path).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            Path(table.path, f"{uuid.uuid4().hex}.parquet"),
        )
    return lake.root


@contextmanager
def setting(spark, name: str, value):
    """Set a Spark session config within a `with` block and unset it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
