"""Input and output locations for a single run."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.distribution import ensure_parallelism
from gradeloom.session import limit_arrow_batch_size
from gradeloom.sources.formats import FileFormat, Parquet
from gradeloom.sources.stages import Stage
from gradeloom.sources.storage import describe, find_last_glob_match, new_work_dir
from gradeloom.sources.tables import CORPUS_TABLES, read_table, table_path


class Workspace:
    """The input and work directories of a job whose outputs depend on the tables listed in `reads`.

    Jobs with the same `work_dir` share committed stages, which also lets an interrupted run resume.
    Without a `work_dir`, the run starts from scratch in a new directory under `spark.checkpoint.dir`.
    `path_overrides` maps table names to paths for tables stored outside the input directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        reads: Sequence[str] = CORPUS_TABLES,
        path_overrides: Mapping[str, str] | None = None,
    ):
        limit_arrow_batch_size(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.work_dir = str(work_dir or new_work_dir(spark))
        self.reads = reads
        self._paths = {"deliveries": f"{data_dir}/deliveries", **(path_overrides or {})}
        self._tables: dict[tuple[str, bool], DataFrame] = {}
        self._states: dict[str, tuple | None] = {}

    def input_path(self, name: str) -> str:
        return self._paths.get(name) or table_path(self.data_dir, name)

    def table(self, name: str, all_columns: bool = False) -> DataFrame:
        """Return a table's memoised DataFrame, so that anything derived from it can be reused across the run."""
        if (name, all_columns) not in self._tables:
            df = read_table(self.spark, self.input_path(name), name, all_columns)
            self._tables.setdefault((name, all_columns), df)
        return self._tables[name, all_columns]

    def has_table(self, name: str) -> bool:
        return find_last_glob_match(self.spark, self.input_path(name)) is not None

    def texts(self, all_columns: bool = False) -> DataFrame:
        """Return the essays with enough partitions for text processing to use every core."""
        return ensure_parallelism(self.table("essays", all_columns), "essay_id")

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def stage(
        self,
        name: str,
        file_format: FileFormat = Parquet(),
        reads: Sequence[str] | None = None,
    ) -> Stage:
        """Return a stage that is invalidated when any table in `reads` (the job's inputs by default) changes."""
        table_states = [
            self._table_state(table)
            for table in (self.reads if reads is None else reads)
        ]
        fingerprint = hashlib.sha256(repr(table_states).encode()).hexdigest()[:12]
        return Stage(self.spark, self.path(name), file_format, fingerprint)

    def _table_state(self, name: str) -> tuple | None:
        if name not in self._states:
            self._states[name] = describe(self.spark, self.input_path(name))
        return self._states[name]
