"""Binary files in the shared folder, written and read by Spark's tasks through Arrow."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(uri: str, create: bool = False) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it.

    Takes what Arrow can write to: local and mounted paths, ``file:``, ``hdfs:``, ``s3:``, ``gs:``.
    """
    if re.match(r"file:|/", uri):
        store, root = fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    else:
        store, root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
    if create:
        store.create_dir(root, recursive=True)
    return store, root.rstrip("/")
