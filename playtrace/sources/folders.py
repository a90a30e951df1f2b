"""List, read and write whole files on the executors, without collecting their paths to the driver.

Spark's readers skip empty files, cannot open local file names containing a colon, and merge the
schemas of all files; its writers choose their own file names. These tasks use Arrow filesystems
instead: local or mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from io import BufferedReader
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from playtrace.schemas import FILE_LISTING, TEXT, columns
from playtrace.session import create_literal_df
from playtrace.sources.files import Location
from playtrace.workers import prepare_workers

HIDDEN_PREFIXES = ("_", ".")

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI_PATTERN = re.compile(r"([^:/]+):((?://[^/]*)?)(.*)", re.DOTALL)
_BLOCK_BYTES = 1 << 22
# Number of entries sampled to estimate a directory's layout.
_LISTING_SAMPLE_SIZE = 256


def is_supported_filesystem(location: Location) -> bool:
    """Return whether this module supports the location's filesystem."""
    return location.resolved().path.partition(":")[0] in _SCHEMES


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{_SCHEMES[scheme]}:{authority}/")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a path from ``Location.resolved`` or ``list_files`` to an Arrow filesystem and path."""
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups()
    fs, root = _get_filesystem(scheme, authority)
    return fs, root.rstrip("/") + uri_path


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def read_blocks(path: str) -> Iterator[bytes]:
    with open_file(path) as file:
        yield from iter(partial(file.read, _BLOCK_BYTES), b"")


def iter_text_blocks(
    path: str, block_bytes: int, *, by_line: bool = False
) -> Iterator[Iterator[bytes]]:
    """Yield one block iterator for the whole file, or one per line with ``by_line``.

    Compression is inferred from the file extension, such as ``.gz``.
    """

    def iter_line_blocks() -> Iterator[bytes]:
        while block := reader.readline(block_bytes):
            yield block
            if block.endswith(b"\n"):
                return

    fs, fs_path = resolve_arrow_path(path)
    with BufferedReader(fs.open_input_stream(fs_path), _BLOCK_BYTES) as reader:
        if not by_line:
            yield iter(partial(reader.read, block_bytes), b"")
        while by_line and reader.peek(1):
            yield iter_line_blocks()


def move_file(path: str, target: str) -> None:
    """Rename a file unless the target already exists, so that retries are idempotent."""
    (fs, source_path), (_, target_path) = resolve_arrow_path(path), resolve_arrow_path(
        target
    )
    if not fs.get_file_info(target_path).is_file:
        fs.create_dir(target_path.rpartition("/")[0])
        fs.move(source_path, target_path)


def write_file(path: str, blocks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial write."""
    fs, fs_path = resolve_arrow_path(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as file:
        for block in blocks:
            file.write(block)
    fs.move(temp_path, fs_path)


def flat_map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Repartition by ``file_path`` across all cores and flat-map ``func`` over the rows.

    Tasks may be retried, so ``func`` must be idempotent.
    """
    return _flat_map(
        files_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
        ),
        func,
        schema,
    )


def list_files(
    spark: SparkSession, directory: str, hidden: tuple[str, ...] = HIDDEN_PREFIXES
) -> DataFrame:
    """Recursively list the ``file_path``, ``file_name``, ``size`` and ``modified`` time of every file.

    Files and directories with a ``hidden`` prefix are skipped. Each level of subdirectories is
    distributed across the executors, as are the entries of a large local directory, which is never
    loaded whole. On other filesystems a single task holds each directory's listing, so partition
    millions of files into directories, for example by day. The listing is recomputed on every action.
    """
    root = Location(spark, directory).resolved()
    if not is_supported_filesystem(root):
        raise ValueError(
            f"{directory} is not on one of these kinds of storage: {', '.join(_SCHEMES)}"
        )
    levels = _estimate_listing_rounds(root, hidden) if root.is_folder() else 0
    root_df = create_literal_df(spark, [(root.path, None, None, None)], FILE_LISTING)
    entries_df = _flat_map(
        root_df, partial(_expand_entry, hidden, levels == 0), FILE_LISTING
    )
    for level in range(1, levels + 1):
        entries_df = flat_map_files(
            entries_df, partial(_expand_entry, hidden, level == levels), FILE_LISTING
        )
    return entries_df


def uri_to_file_path(uri: Column | str) -> Column:
    """Decode a Spark file URI to the path format used by ``list_files``, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\A(\w+):///", "$1:/")


def read_texts(files_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the exact contents of each row's ``file_path``."""

    def read_file(file: dict) -> Iterator[dict]:
        yield file | {"text": b"".join(read_blocks(file["file_path"]))}

    contents_df = flat_map_files(
        files_df, read_file, columns(files_df.schema, text=BinaryType())
    )
    return contents_df.withColumn("text", F.col("text").cast(TEXT))


def _estimate_listing_rounds(directory: Location, hidden: tuple[str, ...]) -> int:
    """Estimate how many times to repartition: once per subdirectory level, plus once for a large leaf directory."""
    sample = list(islice(directory.entries(), _LISTING_SAMPLE_SIZE))
    subdir = next(
        (name for name in sample if name and not name.startswith(hidden)), None
    )
    return (
        int(len(sample) == _LISTING_SAMPLE_SIZE)
        if subdir is None
        else 1 + _estimate_listing_rounds(directory / subdir, hidden)
    )


def _expand_entry(
    hidden: tuple[str, ...], to_the_bottom: bool, entry: dict
) -> Iterator[dict]:
    """Yield a file's listing entry or a directory's children, recursing if ``to_the_bottom`` is set.

    Entries that already have a size pass through without a metadata lookup.
    """
    if entry["size"] is not None:
        yield entry
        return
    fs, fs_path = resolve_arrow_path(entry["file_path"])
    if (entry_info := fs.get_file_info(fs_path)).is_file:
        yield _build_listing_entry(entry["file_path"], entry_info)
    elif entry["file_name"] is None or not _was_deleted(fs, entry_info):
        for child_info in _iter_children(fs, fs_path):
            if not child_info.base_name.startswith(hidden):
                child = _build_listing_entry(
                    f"{entry['file_path']}/{child_info.base_name}", child_info
                )
                yield from (
                    _expand_entry(hidden, True, child) if to_the_bottom else [child]
                )


def _was_deleted(fs: FileSystem, info: FileInfo) -> bool:
    """Return whether a path is missing while its parent directory still exists.

    A missing parent does not count as a deletion, because an executor that lacks the mount must fail.
    """
    parent_dir = info.path.rpartition("/")[0]
    return (
        info.type == FileType.NotFound
        and fs.get_file_info(parent_dir).type == FileType.Directory
    )


def _iter_children(fs: FileSystem, directory: str) -> Iterator[FileInfo]:
    """Yield a directory's children. On local disks, stream only paths so that other tasks can do the stat calls."""
    if isinstance(fs, LocalFileSystem):
        with os.scandir(directory) as children:
            yield from (FileInfo(child.path) for child in children)
    else:
        yield from fs.get_file_info(FileSelector(directory))


def _build_listing_entry(path: str, info: FileInfo) -> dict:
    size, modified = (
        (info.size, info.mtime_ns // 1000) if info.is_file else (None, None)
    )
    return {
        "file_path": path,
        "file_name": info.base_name,
        "size": size,
        "modified": modified,
    }


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        ):
            buffer.append(result)
            buffered_bytes += sum(
                len(value)
                for value in result.values()
                if isinstance(value, str | bytes)
            )
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
