"""Versioned stage outputs with atomic commits."""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeloom.sources.formats import FileFormat, Parquet
from gradeloom.sources.storage import (
    find_last_glob_match,
    read_small_file,
    write_small_file,
)

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Stage:
    """A directory holding the versions of one output, numbered from 1.

    Each write goes to a new subdirectory and is committed by writing a marker file last. An interrupted write
    leaves the previous version readable, and a retry has nothing to clean up or overwrite. `inputs` is a
    fingerprint of the input data; versions with a different fingerprint are ignored.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat = Parquet()
    inputs: str = "any"

    def location(self, version: int | None = None) -> str | None:
        """Return the directory of a committed version (the latest by default), or None if there is none."""
        version_pattern = "*" if version is None else f"{version:08d}"
        marker = find_last_glob_match(
            self.spark,
            f"{self.folder}/v{version_pattern}-{self.inputs}-*/{FINISHED_MARKER}",
        )
        return marker and posixpath.dirname(marker)

    def is_finished(self, version: int | None = None) -> bool:
        return self.location(version) is not None

    def is_outdated(self) -> bool:
        """Return whether committed versions exist but none matches the current input fingerprint."""
        return not self.is_finished() and replace(self, inputs="*").is_finished()

    def newest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest_location = self.location()
        return (
            int(posixpath.basename(latest_location)[1:].partition("-")[0])
            if latest_location
            else 0
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version (the latest by default) using its saved schema."""
        location = self.location(version)
        if location is None:
            raise FileNotFoundError(f"{self.folder} holds no such finished version.")
        schema = json.loads(read_small_file(self.spark, f"{location}/{SCHEMA_FILE}"))
        return self._load(location, StructType.fromJson(schema))

    def read_all(self) -> DataFrame:
        """Read all versions in one scan, for stages whose versions are incremental appends."""
        locations = [
            self.location(version) for version in range(1, self.newest_version() + 1)
        ]
        return self._load(locations, self.read().schema)

    def save(self, df: DataFrame, version: int | None = None) -> str:
        """Save `df` as the given version (the next by default) and return its directory."""
        version = version or self.newest_version() + 1
        location = f"{self.folder}/v{version:08d}-{self.inputs}-{uuid.uuid4().hex[:8]}"
        self.file_format.write(df, location)
        write_small_file(self.spark, f"{location}/{SCHEMA_FILE}", df.schema.json())
        write_small_file(self.spark, f"{location}/{FINISHED_MARKER}", "")
        log.info("Saved %s", location)
        return location

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Save `df` and return a DataFrame that reads the saved files."""
        return self._load(self.save(df, version), df.schema)

    def save_once(self, build: Callable[[], DataFrame]) -> None:
        """Call `build` and save its result, unless a committed version already exists."""
        if not self.is_finished():
            self.save(build(), 1)

    def ensure(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest committed version, building and saving one first if none exists."""
        return self.read() if self.is_finished() else self.publish(build(), 1)

    def _load(self, location: str | list[str], schema: StructType) -> DataFrame:
        df = self.file_format.read(self.spark, location, schema)
        return df if df.columns == schema.names else df.select(schema.names)
