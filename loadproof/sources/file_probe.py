"""Check on the executors whether the files referenced by a table exist.

Listing a document store would collect every file name in one process. Instead, each task looks up the files
for its own rows through PyArrow file systems, which cover local and mounted folders, HDFS and common object stores.
"""

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# File system limit on name length. Looking up a longer name raises an error instead of returning "not found".
_MAX_NAME_BYTES = 255


def file_size(root_uri: str, relative_path: Column) -> Column:
    """Return the size in bytes of the file at ``relative_path`` under ``root_uri``, or null if it does not exist.

    Paths that would escape ``root_uri`` are treated as missing.
    """

    @pandas_udf("bigint")
    def get_file_sizes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for paths in batches:
            valid_paths = [
                path for path in paths.dropna().unique() if _is_valid_path(path)
            ]
            file_infos = file_system.get_file_info(
                [f"{base_path}/{path}" for path in valid_paths]
            )
            size_by_path = {
                path: info.size
                for path, info in zip(valid_paths, file_infos)
                if info.is_file
            }
            yield pd.Series([size_by_path.get(path) for path in paths], dtype="Int64")

    # Nondeterministic because files can be added or deleted. This also stops the optimizer from running the UDF twice.
    return get_file_sizes.asNondeterministic()(relative_path)


def _is_valid_path(path: str) -> bool:
    parts = path.split("/")
    return "\0" not in path and all(
        part != ".." and len(part.encode()) <= _MAX_NAME_BYTES for part in parts
    )
