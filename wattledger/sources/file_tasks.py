"""Executor-side helpers for listing, reading and writing named files.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

CHUNK_SCHEMA = "file_name string, part string, start bigint, size bigint"
# Matches a subfolder named after a date or date component: 2024-11-05/, 2024/, 11/ or day=05/.
DATED_FOLDER = "(?:[a-z_]+=)?[0-9][0-9-]*/"

_ENTRIES_PER_BATCH = 10_000
_WRITE_BUFFER = 64 * 1024
_FILE_NAME = re.compile(f"((?:{DATED_FOLDER})*)[^/]+")
_URI = re.compile(r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    parts = _URI.fullmatch(uri).groupdict("")
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{parts['authority']}/")
    return file_system, root.rstrip("/") + parts["path"]


def _build_listing_batch(
    names: Sequence[str], entries: Sequence[fs.FileInfo]
) -> pa.RecordBatch:
    mtime_micros = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries]
    return pa.record_batch(
        {
            "file_name": pa.array(names, pa.string()),
            "modified_at": pa.array(mtime_micros, pa.timestamp("us", "UTC")),
            "size": pa.array([entry.size for entry in entries], pa.int64()),
        }
    )


def list_subfolder(uri: str, subfolder: str, suffix: str) -> Iterator[pa.RecordBatch]:
    """List the files ending in ``suffix`` and the dated folders directly under ``subfolder``.

    Names are relative to ``uri``, and folder names end in a slash. Pass "" to list the root.
    """
    file_system, folder = resolve_filesystem(uri)

    def filter_entries(entries: list[fs.FileInfo]) -> Iterator[tuple[str, fs.FileInfo]]:
        for entry in entries:
            if entry.is_file and entry.base_name.endswith(suffix):
                yield subfolder + entry.base_name, entry
            elif not entry.is_file and re.fullmatch(
                DATED_FOLDER, f"{entry.base_name}/"
            ):
                yield f"{subfolder}{entry.base_name}/", entry

    selector = fs.FileSelector(
        f"{folder}/{subfolder}".rstrip("/"), allow_not_found=True
    )
    for batch in batched(
        filter_entries(file_system.get_file_info(selector)), _ENTRIES_PER_BATCH
    ):
        yield _build_listing_batch(*zip(*batch))


def list_subfolders(
    uri: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`list_subfolder` to each ``file_name`` in ``batches``."""
    for batch in batches:
        for subfolder in batch["file_name"].to_pylist():
            yield from list_subfolder(uri, subfolder, suffix)


def measure_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the recursive count of Parquet ``files`` in each ``folder`` and their total ``bytes``."""

    def get_parquet_sizes(uri: str) -> list[int]:
        file_system, folder = resolve_filesystem(uri)
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=True)
        entries = file_system.get_file_info(selector)
        return [
            entry.size
            for entry in entries
            if entry.is_file and entry.extension == "parquet"
        ]

    for batch in batches:
        totals = [
            (len(sizes), sum(sizes))
            for sizes in map(get_parquet_sizes, batch["folder"].to_pylist())
        ]
        file_counts, total_bytes = (
            pa.array(column, pa.int64()) for column in zip(*totals)
        )
        yield batch.append_column("files", file_counts).append_column(
            "bytes", total_bytes
        )


def _read_text(file_system: fs.FileSystem, path: str) -> str | None:
    """Return a file's text, or None if missing or inaccessible. Other I/O errors retry the task."""
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read().decode("utf-8-sig")
    except (FileNotFoundError, PermissionError):
        return None
    except UnicodeDecodeError:
        return ""


def read_texts(uri: str, names: pa.Array) -> pa.Array:
    """Read the text of each named file in a folder."""
    file_system, folder = resolve_filesystem(uri)
    texts = [_read_text(file_system, f"{folder}/{name}") for name in names.to_pylist()]
    return pa.array(texts, pa.string())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's lines into one text chunk per file."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        lines_by_file = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        texts = pc.binary_join(lines_by_file, pa.scalar("\n", batch["line"].type))
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))


def _write_files_atomically(
    uri: str, pieces: Iterator[tuple[str, pa.Buffer]]
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Write text chunks, sorted by file, and yield each completed file's name and metadata.

    Each file is renamed from a temporary path once complete, so failed or retried tasks are safe.
    """
    file_system, folder = resolve_filesystem(uri)
    for name, chunks in groupby(pieces, key=itemgetter(0)):
        if not (name_match := _FILE_NAME.fullmatch(name)):
            raise ValueError(
                f"{name!r} is not a plain file name, nor one in dated subfolders"
            )
        if subfolder := name_match[1]:
            file_system.create_dir(f"{folder}/{subfolder}".rstrip("/"))
        temp_path = f"{folder}/{subfolder}.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path, None, _WRITE_BUFFER) as stream:
            for _, text in chunks:
                stream.write(text)
                stream.write(b"\n")
        file_system.move(temp_path, f"{folder}/{name}")
        yield name, file_system.get_file_info(f"{folder}/{name}")


def _write_chunks(
    uri: str, pieces: Iterator[tuple[str, pa.Buffer]]
) -> Iterator[pa.RecordBatch]:
    """Write text chunks to their files, and yield the file listing in batches."""
    for batch in batched(_write_files_atomically(uri, pieces), _ENTRIES_PER_BATCH):
        yield _build_listing_batch(*zip(*batch))


def write_lines(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted ``(file_name, line)`` batches into files, and yield their listing."""
    return _write_chunks(uri, _pieces(batches))


def write_parts(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a task's sorted lines into one part file, and yield each chunk's offset and size.

    Part file names sort by partition ID.
    """
    file_system, folder = resolve_filesystem(uri)
    part_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(f"{folder}/{part_name}") as stream:
        for name, text in _pieces(batches):
            byte_range = {"start": [stream.tell()], "size": [stream.write(text)]}
            yield pa.record_batch(
                {"file_name": [name], "part": [part_name], **byte_range}
            )


def join_parts(
    parts_uri: str, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the sorted chunks from :func:`write_parts` into their target files."""
    file_system, folder = resolve_filesystem(parts_uri)

    def read_chunk(chunk: dict) -> tuple[str, bytes]:
        with file_system.open_input_file(f"{folder}/{chunk['part']}") as part_file:
            return chunk["file_name"], part_file.read_at(chunk["size"], chunk["start"])

    return _write_chunks(
        uri, (read_chunk(chunk) for batch in batches for chunk in batch.to_pylist())
    )
