"""Source manifests: a project's ``.sources.yml`` maps extra source file names
to the content hashes under which the blob store holds them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault import schemas
from pkgvault.session import ship_package

try:
    import yaml
except ImportError:  # the rest of the library works without a YAML parser
    yaml = None

#: File name of a project's source manifest.
MANIFEST_PATH = ".sources.yml"
#: Top-level key that holds the file name -> hash mapping.
SOURCES_KEY = "sources"


def parse_manifest_text(text: str | None) -> list[tuple[str | None, str | None, str | None]]:
    """Entries ``(path, sha1, error)`` of one manifest.

    Scalars stay text (``BaseLoader``), so an all-digit hash keeps its digits.
    Invalid YAML gives a single row with the error; no ``sources`` mapping or
    empty text gives no rows. A name given twice keeps its later entry.
    """
    if text is None or not text.strip():
        return []
    if yaml is None:
        raise RuntimeError("parsing source manifests needs the PyYAML package")
    try:
        doc = yaml.load(text, Loader=yaml.BaseLoader)
    except yaml.YAMLError as exc:
        return [(None, None, f"{type(exc).__name__}: {exc}".replace("\n", " "))]
    if not isinstance(doc, dict):
        return []
    sources = doc.get(SOURCES_KEY)
    if not isinstance(sources, dict):
        return []
    return [(str(k), None if isinstance(v, (dict, list)) else v, None)
            for k, v in sources.items()]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, paths, hashes, errors = [], [], [], []
        for build_id, text in zip(batch.column("build_id").to_pylist(),
                                  batch.column("text").to_pylist()):
            for path, sha1, error in parse_manifest_text(text):
                ids.append(build_id)
                paths.append(path)
                hashes.append(sha1)
                errors.append(error)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(paths, pa.string()),
             pa.array(hashes, pa.string()), pa.array(errors, pa.string())],
            names=["build_id", "path", "sha1", "error"])


def parse_source_manifests(project_files: DataFrame) -> DataFrame:
    """One row per declared source of each build's manifest.

    ``build_id, path, sha1, error``; an unreadable manifest gives one row with
    null path and sha1 and the parser's message in ``error``.
    """
    ship_package(project_files.sparkSession)
    manifests = (project_files.where(F.col("path") == MANIFEST_PATH)
                 .select("build_id", "text"))
    return manifests.mapInArrow(_parse_batches, schemas.SOURCE_REFS)
