"""Fetching published files to shared storage, many at a time on the executors.

Each task streams its URLs to files in a destination folder in fixed-size
chunks, so no file is held in memory. The destination is a folder of any store
that Arrow can write (``hdfs:``, ``s3:``, ``gs:``, or a mount every executor
has); a store it does not know is an error, never a local folder. A file gets
its name only when it is complete.
"""

from __future__ import annotations

import base64
import posixpath
import shutil
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import deedlink.sources.fetch as _this

cloudpickle.register_pickle_by_value(_this)

CHUNK_BYTES = 100_000
FETCH_SCHEMA = "url string, path string, bytes bigint, error string"


def basic_auth_header(user: str, password: str) -> dict[str, str]:
    """An HTTP Basic authorization header."""
    token = base64.b64encode(f"{user}:{password}".encode()).decode()
    return {"Authorization": f"Basic {token}"}


def _inside(folder: str, name: str) -> str:
    """The path of ``name`` in ``folder``; names that lead out of it are refused."""
    path = posixpath.normpath(posixpath.join(folder, name))
    if not path.startswith(posixpath.normpath(folder) + "/"):
        raise ValueError(f"{name!r} is not a file name inside the target folder")
    return path


def open_folder(dest_dir: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store and path of a folder given as a URI or an absolute path."""
    uri = dest_dir.replace("file:/", "file:///", 1) if dest_dir.startswith("file:/") and not dest_dir.startswith(
        "file://") else dest_dir
    return pyarrow.fs.FileSystem.from_uri(uri)


def open_file(path: str) -> pyarrow.NativeFile:
    """A file of any store that Arrow can read, given as Spark lists it. Only the parts asked for are read."""
    store, inner = open_folder(urllib.parse.quote(path, safe=":/") if ":" in path else path)
    return store.open_input_file(inner)


def file_addresses(spark: SparkSession, root: str, glob: str) -> list[str]:
    """The files below ``root`` whose names match ``glob``, empty ones included."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return sorted(urllib.parse.unquote(f) for f in listing.load(root).inputFiles())


def spread(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """The files as a table (column ``file``) with one task for each, as far as there are cores."""
    table = spark.createDataFrame([(f,) for f in files], "file string")
    return table.repartitionByRange(max(min(len(files), spark.sparkContext.defaultParallelism), 1), "file")


def _fetcher(dest_dir: str, headers: dict[str, str], fail: bool, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = open_folder(dest_dir)
        for frame in batches:
            out = {"url": [], "path": [], "bytes": [], "error": []}
            for url, name in zip(frame["url"], frame["name"]):
                try:
                    target = _inside(folder, name)
                    store.create_dir(posixpath.dirname(target))
                    part = f"{target}.{uuid.uuid4().hex[:8]}.part"
                    request = urllib.request.Request(url, headers=headers)
                    with urllib.request.urlopen(request, timeout=timeout) as response, \
                            store.open_output_stream(part) as fh:
                        shutil.copyfileobj(response, fh, CHUNK_BYTES)
                    store.move(part, target)
                    out["path"].append(target)
                    out["bytes"].append(store.get_file_info(target).size)
                    out["error"].append(None)
                except Exception as exc:
                    if fail:
                        raise
                    out["path"].append(None)
                    out["bytes"].append(None)
                    out["error"].append(f"{type(exc).__name__}: {exc}")
                out["url"].append(url)
            if out["url"]:
                yield pd.DataFrame(out)

    return fetch


def fetch_files(urls: DataFrame, dest_dir: str, headers: dict[str, str] | None = None,
                fail: bool = True, tasks: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Download each (``url``, ``name``) row to ``dest_dir/name``.

    Returns (url, path, bytes, error). With ``fail=True`` the first failure
    stops the job (nothing is swallowed); with ``fail=False`` it becomes an
    error row. ``tasks`` spreads the URLs over that many parallel tasks.
    The result is computed once per action, so cache or write it before
    using it twice.
    """
    spread = urls.select("url", "name")
    if tasks:
        spread = spread.repartition(tasks)
    return spread.mapInPandas(_fetcher(dest_dir, dict(headers or {}), fail, timeout), FETCH_SCHEMA)
