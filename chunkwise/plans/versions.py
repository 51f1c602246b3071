"""Publish a dataset in versions, each of which readers see whole or not at all.

Every version is written to a folder of its own and never touched again. A
small file then names the versions on offer and the current one; an empty file
beside it says that it is complete. Creating that file is the only step that
readers notice, so nothing is ever renamed, which object stores would do by
copying. A run that fails before it changes nothing for readers.

One run at a time may publish to a place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chunkwise.sources.parquet import read_chunks, write_chunks, write_empty
from chunkwise.workspace import create_file, list_names, remove_staged

DEFAULT_KEEP = 2
# Folders of versions written by this process: the only ones that it may delete.
_WRITTEN_HERE: set[str] = set()


class Publications:
    """The versions published under ``root``, numbered from 1; the newest ``keep`` stay on offer."""

    def __init__(self, spark: SparkSession, root: str, keep: int = DEFAULT_KEEP):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def _state(self) -> dict:
        complete = [n for n in list_names(self.spark, f"{self.root}/states") if n.endswith(".complete")]
        if not complete:
            return {"current": None, "last": 0, "folders": {}}
        text = self.spark.read.text(f"{self.root}/states/{complete[-1].removesuffix('.complete')}.json").first()[0]
        return json.loads(text)

    def _save(self, state: dict) -> None:
        names = list_names(self.spark, f"{self.root}/states")
        number = int(names[-1].partition(".")[0]) + 1 if names else 1
        create_file(self.spark, f"{self.root}/states/{number:010d}.json", json.dumps(state))
        create_file(self.spark, f"{self.root}/states/{number:010d}.complete", "")

    def versions(self) -> list[int]:
        """The versions on offer."""
        return sorted(map(int, self._state()["folders"]))

    def current(self) -> int | None:
        """The version that readers get who name none; None before the first."""
        return self._state()["current"]

    def path(self, version: int | None = None) -> str:
        """The folder of a version, by default the current one. Raises LookupError if it is not on offer."""
        state = self._state()
        folder = state["folders"].get(str(state["current"] if version is None else version))
        if folder is None:
            raise LookupError(f"{self.root} does not offer version {version or 'any'}")
        return f"{self.root}/{folder}"

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The rows of a version with their ``chunk_id``; ``schema`` is that of the other columns."""
        return read_chunks(self.spark, self.path(version), schema)

    def publish(self, work_dir: str, chunk_col: str = "chunk_id") -> int:
        """Copy the chunked dataset at ``work_dir`` as the next version, make it current and return its number.

        A split without rows publishes an empty dataset with its columns. Versions
        beyond ``keep`` are no longer on offer; their folders are deleted if this
        process wrote them, and listed by :meth:`leftovers` otherwise.
        """
        folder = f"data-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        _WRITTEN_HERE.add(path)
        try:
            chunks = self.spark.read.parquet(work_dir)
            if chunk_col in chunks.columns:
                write_chunks(chunks, path, 0, chunk_col)
            else:
                write_empty(self.spark, chunks.schema, path)
            state = self._state()
            version = state["last"] + 1
            folders = state["folders"] | {str(version): folder}
            kept = {str(v): folders[str(v)] for v in sorted(map(int, folders))[-self.keep :]}
            self._save({"current": version, "last": version, "folders": kept})
        except BaseException:
            self._delete(path)
            raise
        for old in set(folders.values()) - set(kept.values()):
            self._delete(f"{self.root}/{old}")
        return version

    def _delete(self, path: str) -> None:
        if path in _WRITTEN_HERE:
            remove_staged(self.spark, path)
            _WRITTEN_HERE.discard(path)

    def make_current(self, version: int) -> None:
        """Give readers another version on offer, such as the one before a faulty run."""
        self.path(version)
        self._save(self._state() | {"current": version})

    def leftovers(self) -> list[str]:
        """Folders of versions no longer on offer and of broken-off runs, for the owner to delete."""
        offered = set(self._state()["folders"].values())
        return [f"{self.root}/{n}" for n in list_names(self.spark, self.root) if n.startswith("data-") and n not in offered]
