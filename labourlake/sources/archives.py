"""Read zip archives that each contain one fixed-width text file.

Spark has no zip reader and a deflate stream is not splittable, so archives are distributed across
tasks and each is decompressed once, in chunks, by the task that scans it. A text file is never fully
loaded into memory or decoded, and only its bounded-size blocks are shuffled.
"""

import hashlib
import io
import lzma
import struct
import time
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, pmod, xxhash64

from labourlake.sources import blocks, spreading

PIECE_BYTES = 4 << 20
# Number of consecutive blocks of a file that go to the same task.
BLOCKS_PER_PART = spreading.BUCKET_BYTES // PIECE_BYTES

_INSPECTION_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "line_count": pa.int64(),
        "text_bytes": pa.int64(),
        "sha256": pa.string(),
        "seconds": pa.float64(),
    }
)
_BLOCKS_SCHEMA = pa.schema(
    {"part": pa.int32(), "first_line": pa.int64(), "block": pa.binary()}
)
_LINES_SCHEMA = pa.schema({"line_no": pa.int64(), "raw": pa.binary()})

# Exceptions the standard library raises for truncated, corrupt, encrypted and unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class BadArchiveError(Exception):
    """Raised when an archive's text cannot be extracted. The message is 'no_text', 'many_texts' or 'unreadable'."""


def _open_archive(content: bytes | None, location: str | None) -> BinaryIO:
    if content is not None or location is None:
        return io.BytesIO(content or b"")
    file_system, path = FileSystem.from_uri(location)
    return file_system.open_input_file(path)


def _read_text_chunks(content: bytes | None, location: str | None) -> Iterator[bytes]:
    """Yield the archive's only text member in chunks. Its CRC is verified when the last chunk is read."""
    try:
        with _open_archive(content, location) as file, zipfile.ZipFile(file) as archive:
            text_members = [
                member
                for member in archive.infolist()
                if member.filename[-4:].lower() == ".txt"
            ]
            if len(text_members) != 1:
                raise BadArchiveError("many_texts" if text_members else "no_text")
            with archive.open(text_members[0]) as text_file:
                while chunk := text_file.read(PIECE_BYTES):
                    yield chunk
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise BadArchiveError("unreadable") from error


def _read_and_inspect_chunks(
    content: bytes | None, location: str | None, inspection: list
) -> Iterator[bytes]:
    """Yield chunks until EOF or an archive error, then append the _INSPECTION_SCHEMA values to `inspection`."""
    start_time = time.perf_counter()
    checksum = hashlib.sha256()
    text_bytes = 0
    newline_count = 0
    has_partial_line = False
    try:
        for chunk in _read_text_chunks(content, location):
            checksum.update(chunk)
            text_bytes += len(chunk)
            newline_count += chunk.count(b"\n")
            has_partial_line = not chunk.endswith(b"\n")
            yield chunk
    except BadArchiveError as error:
        inspection += [str(error), None, None, None, None]
    else:
        inspection += [
            None,
            newline_count + has_partial_line,
            text_bytes,
            checksum.hexdigest(),
            time.perf_counter() - start_time,
        ]


def _inspect_archive(
    content: bytes | None, location: str | None = None
) -> Iterator[list]:
    inspection = []
    for _ in _read_and_inspect_chunks(content, location, inspection):
        continue
    yield [[value] for value in inspection]


def align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Realign `chunks` to line boundaries, dropping the trailing newline of each output chunk."""
    buffer = []
    for chunk in chunks:
        complete_lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield b"".join([*buffer, complete_lines])
            buffer = []
        buffer.append(remainder)
    if any(buffer):
        yield b"".join(buffer)


def _extract_and_inspect_archive(
    content: bytes | None, location: str | None = None
) -> Iterator[list]:
    first_line, inspection = 1, []
    for index, text in enumerate(
        align_chunks_to_lines(_read_and_inspect_chunks(content, location, inspection))
    ):
        yield [
            [index // BLOCKS_PER_PART],
            [first_line],
            [blocks.compress(text)],
            *[[None]] * len(_INSPECTION_SCHEMA),
        ]
        first_line += text.count(b"\n") + 1
    yield [*[[None]] * len(_BLOCKS_SCHEMA), *[[value] for value in inspection]]


def _split_block_into_lines(first_line: int, block: bytes) -> Iterator[list]:
    lines = blocks.decompress(block).split(b"\n")
    yield [np.arange(first_line, first_line + len(lines)), lines]


def _get_source_columns(archives: DataFrame) -> list[str]:
    return [name for name in ("content", "location") if name in archives.columns]


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Read every archive in full and replace `content` and `location` with the inspection results.

    A valid archive is an intact zip with exactly one `.txt` member. Its row gets that file's
    `line_count`, `text_bytes` and `sha256`, and the elapsed `seconds`. Invalid archives get an `error`.
    """
    return blocks.flat_map_rows(
        archives, _get_source_columns(archives), _inspect_archive, _INSPECTION_SCHEMA
    )


@dataclass(frozen=True)
class ExtractedArchives:
    """Extraction output: the inspection results (`findings`, see `inspect_archives`) and text `blocks` by url."""

    findings: DataFrame
    blocks: DataFrame

    def lines(
        self, chosen: DataFrame, colocate_by: Sequence[Column | str]
    ) -> DataFrame:
        """Explode each `chosen` row into the lines (`line_no`, `raw`) of the valid archive with the same `url`.

        Large files are distributed across many tasks, while small files with the same `colocate_by`
        values share a task as long as they fit. Corruption may only be detected at the end of a file,
        so the blocks of invalid archives are filtered out here.
        """
        sizes_df = (
            self.findings.filter("error IS NULL")
            .groupBy("url")
            .agg(F.sum("text_bytes").alias("own_bytes"))
        )
        valid_df = chosen.join(sizes_df, "url")
        (text_bytes,) = valid_df.agg(F.sum("own_bytes")).first()
        part_bytes = F.sum(least("own_bytes", lit(spreading.BUCKET_BYTES))).over(
            Window.partitionBy(*colocate_by)
        )
        num_buckets = greatest(ceil(part_bytes / spreading.BUCKET_BYTES), lit(1))
        valid_df = valid_df.withColumn(
            "text_run", pmod(xxhash64("url"), num_buckets)
        ).drop("own_bytes")
        bucketed_df = self.blocks.join(valid_df, "url").withColumn(
            "part", F.hash(*colocate_by, "text_run", "part")
        )
        repartitioned_df = spreading.repartition_by_size(
            bucketed_df, text_bytes or 0, "part"
        ).drop("text_run", "part")
        return blocks.flat_map_rows(
            repartitioned_df,
            ["first_line", "block"],
            _split_block_into_lines,
            _LINES_SCHEMA,
        )


def extract_archives(
    archives: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> ExtractedArchives:
    """Decompress every archive once, staging the blocks and inspection results in a scratch table via `save`."""
    output_schema = pa.unify_schemas([_BLOCKS_SCHEMA, _INSPECTION_SCHEMA])
    staged_df = save(
        blocks.flat_map_rows(
            archives,
            _get_source_columns(archives),
            _extract_and_inspect_archive,
            output_schema,
        )
    )
    is_block = col("part").isNotNull()
    return ExtractedArchives(
        staged_df.filter(~is_block).drop(*_BLOCKS_SCHEMA.names),
        staged_df.filter(is_block).select("url", *_BLOCKS_SCHEMA.names),
    )
