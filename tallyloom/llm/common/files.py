"""Access to shared files inside a Spark task, where the Hadoop FileSystem API is unavailable."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to a PyArrow filesystem and the path within it.

    Supports mounted directories, HDFS, S3, Google Cloud Storage and Azure.
    """
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
