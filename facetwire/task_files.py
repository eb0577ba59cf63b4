"""Direct file I/O from tasks, for file names or formats that Spark's writers can't produce.

Paths are fully qualified Hadoop paths on any filesystem pyarrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

BUFFER_BYTES = 1024 * 1024

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, fs_path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(fs_path)}"
    )


def is_file(path: str) -> bool:
    file_system, fs_path = resolve_filesystem(path)
    return file_system.get_file_info(fs_path).is_file


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` on success, so that a task can safely fail or run twice."""
    file_system, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, fs_path)
