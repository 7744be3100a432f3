"""Unpack an archived drop folder (a table of ``file_name`` and ``content``) into files.

Used to replay past runs: the import reads the unpacked folder as it does in production.
"""

import re
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.runtime import register_pickle_by_value
from linkflow.sources.drop_folder import DropFolder
from linkflow.sources.filesystem import SharedPath

register_pickle_by_value(__name__)

# File systems allow 255 bytes; reserve the five that a checksum file adds to the name.
_MAX_NAME_BYTES = 250


def _encode_file_name(file_name: str) -> str:
    """Percent-encode characters that risk path traversal, hidden files or invalid file names.

    Wildcards and non-ASCII characters are also encoded if the result fits the length limit.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match[0].encode())

    safe_name = re.sub(
        r"[\x00-\x1f/\\:]|%(?=[0-9A-F]{2})|^[._]|_\Z", percent_encode, file_name
    )
    portable_name = re.sub(r"[^\x00-\x7f]|[*?\[\]{}]", percent_encode, safe_name)
    return portable_name if len(portable_name) <= _MAX_NAME_BYTES else safe_name


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if "://" in folder and not folder.startswith("file:"):
        filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))
    else:
        filesystem = fs.LocalFileSystem()
        root = re.sub(r"^file:/*", "/", folder)
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            temp_path = f"{root}/.{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(content.as_buffer())
            filesystem.move(temp_path, f"{root}/{_encode_file_name(name.as_py())}")
        yield batch.select(["file_name"])


class UnpackedFolder(DropFolder):
    """A drop folder populated from an archive that reports files by their original names."""

    def file_name(self, stored_name: Column) -> Column:
        escaped_name = F.regexp_replace(stored_name, "%(?![0-9A-F]{2})", "%25")
        return F.url_decode(F.replace(escaped_name, F.lit("+"), F.lit("%2B")))

    def land(self, files: DataFrame) -> "UnpackedFolder":
        """Write the files on the executors. Each write is atomic, even if a task is retried."""
        SharedPath(self.spark, self.path).make_folder()
        contents = files.select("file_name", "content")
        written = contents.mapInArrow(
            partial(_write_files, self.path), "file_name string"
        )
        written.write.format("noop").mode("append").save()
        return self
