"""Distribute this package to the executors' Python workers."""

from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from playtrace.session import get_shared_folder
from playtrace.sources.files import ScratchFolder

_PACKAGE_DIR = Path(__file__).resolve().parent
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_prepared_contexts: set[SparkContext] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package through the shared folder so executors can import it without installing it.

    Also lower the Arrow batch size unless the session already sets one: large strings can fill a batch
    of any size, and each running task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        scratch_dir = ScratchFolder(get_shared_folder(spark), "code")
        archive_file = scratch_dir / f"{scratch_dir.name}.zip"
        archive_file.write_bytes(_build_package_archive())
        spark.sparkContext.addPyFile(archive_file.path)
        _prepared_contexts.add(spark.sparkContext)


@cache
def _build_package_archive() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as zip_file:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
