"""Read and write the landing folder, where extraction stores its raw inputs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from stallbook import files
from stallbook.functions.text import WHITESPACE, normalize_name
from stallbook.operators.frames import conform, to_ddl, empty_frame
from stallbook.scratch import stage_with_metrics
from stallbook.sources.inputs import EXTRACT_RUNS, RUN_KEY, Input

log = logging.getLogger(__name__)

# Input file suffixes, in order of preference, mapped to their Spark data source format.
FORMATS = {"parquet": "parquet", "jsonl": "json"}

# Fields of Spark's `_metadata` column that identify a specific version of a file.
FILE_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}
_FILE_METADATA_FIELDS = [f"_metadata.{name}" for name in FILE_COLUMNS]

RUN_RANGES = 64

PARSE_TASKS_CONF = "spark.stallbook.parseTasks"
"""Config key for the number of partitions to repartition raw bodies into before parsing. Useful when an
input has too few row groups to use all cores. If unset, bodies are parsed without a shuffle."""


@dataclass(frozen=True)
class Landing:
    """Reads `<folder>/<input>.parquet` or `.jsonl` (a file or a folder) with its declared schema.

    A missing input is treated as empty, because a store may not use every marketplace.
    """

    spark: SparkSession
    folder: str
    tenant: str | None = None
    first_run_id: int | None = None
    run_ranges: tuple[tuple[int, int], ...] | None = None
    overrides: Mapping[Input, DataFrame] = field(default_factory=dict)
    typed: Mapping[Input, DataFrame] = field(default_factory=dict)
    saved_parses: dict[tuple, DataFrame] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"No input folder at {self.folder}")

    def read(self, source: Input) -> DataFrame:
        """Read an input. For `EXTRACT_RUNS`, also derive `tenant` from the user-entered store name."""
        df = self.overrides[source] if source in self.overrides else self._scan(source)
        if source is EXTRACT_RUNS:
            df = df.withColumn("tenant", normalize_name("store_name"))
        return self.restrict(df)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Apply this landing's tenant and run filters, if any."""
        if self.tenant is not None and "tenant" in df.columns:
            df = df.where(col("tenant") == self.tenant)
        if self.first_run_id is not None and "run_id" in df.columns:
            df = df.where(col("run_id") >= self.first_run_id)
        if self.run_ranges is not None and "run_id" in df.columns:
            df = df.where(
                reduce(
                    or_,
                    [
                        col("run_id").between(*run_range)
                        for run_range in self.run_ranges
                    ],
                    lit(False),
                )
            )
        return df

    def for_store(self, store_name: str) -> Landing:
        """Return a copy filtered to one store, ignoring case and surrounding whitespace in its name.

        Raises `ValueError` if the name is empty or the store has no runs.
        """
        tenant = store_name.strip(WHITESPACE).lower()
        if not tenant:
            raise ValueError("The store name is empty")
        if replace(self, tenant=tenant, first_run_id=None).read(EXTRACT_RUNS).isEmpty():
            raise ValueError(f"Unknown store: {store_name!r}")
        return replace(self, tenant=tenant)

    def from_run(self, run_id: int | None) -> Landing:
        """Return a copy filtered to runs from `run_id` onward, or to all runs if it is None.

        Parquet files of earlier runs are skipped.
        """
        return replace(self, first_run_id=run_id, run_ranges=None)

    def of_runs(self, runs_df: DataFrame) -> tuple[Landing, DataFrame]:
        """Return a copy filtered to ID ranges that cover `runs_df`, along with the staged `runs_df`.

        Run IDs are binned into at most `RUN_RANGES` ranges, which may include a few other runs, and
        pushed down to Parquet as filters. This keeps response bodies out of a join, and one old run
        among recent ones does not cause every run in between to be read.
        """
        runs_df, id_bounds = stage_with_metrics(
            runs_df, first=F.min("run_id"), last=F.max("run_id")
        )
        ranges = []
        if id_bounds["first"] is not None:
            bin_width = (id_bounds["last"] - id_bounds["first"]) // RUN_RANGES + 1
            bins = runs_df.groupBy(
                expr(f"(run_id - {id_bounds['first']}BD) div {bin_width}L")
            )
            ranges = bins.agg(F.min("run_id"), F.max("run_id")).take(RUN_RANGES)
        return (
            replace(
                self,
                run_ranges=tuple(sorted((first, last) for _, first, last in ranges)),
            ),
            runs_df,
        )

    def unrestricted(self) -> Landing:
        """Return a copy with the tenant and run filters cleared."""
        return replace(self, tenant=None, first_run_id=None, run_ranges=None)

    def with_inputs(self, overrides: Mapping[Input, DataFrame]) -> Landing:
        """Return a copy that reads the given inputs from DataFrames instead of the folder."""
        return replace(self, overrides={**self.overrides, **overrides})

    def with_typed(self, feed: Input, responses_df: DataFrame) -> Landing:
        """Return a copy that supplies valid, already parsed responses to `sources.responses.get_latest_responses`."""
        return replace(self, typed={**self.typed, feed: responses_df})

    def parsing_once(self) -> Landing:
        """Return a copy for which `sources.responses` caches parsed responses.

        Intended for jobs that read responses several times and quarantine the invalid ones.
        Landings derived from the copy have caching disabled.
        """
        landing = replace(self)
        object.__setattr__(landing, "saved_parses", {})
        return landing

    def files(self, source: Input) -> DataFrame:
        """Return the `FILE_COLUMNS` metadata of every file in an input, without reading file contents."""
        suffix = self._suffix(source)
        if suffix is None:
            return empty_frame(self.spark, FILE_COLUMNS)
        return self.spark.read.load(self._path(source, suffix), "binaryFile").select(
            *_FILE_METADATA_FIELDS
        )

    def runs_by_file(self, source: Input, since_micros: int) -> DataFrame:
        """Return the run key and file metadata of every row in files modified at or after `since_micros`."""
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(since_micros)
        )
        return (
            self._load(source, self._suffix(source))
            .where(is_recent)
            .select(*RUN_KEY, *_FILE_METADATA_FIELDS)
        )

    def read_stream(
        self, source: Input, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an input as a stream of the files that arrive in its folder."""
        suffix = self._suffix(source)
        if suffix is None:
            raise FileNotFoundError(
                f"{self.folder} has no folder to stream {source.name} from"
            )
        reader = self.spark.readStream.option("mode", "FAILFAST")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.restrict(
            reader.load(
                self._path(source, suffix), FORMATS[suffix], to_ddl(source.columns)
            )
        )

    def append(
        self, source: Input, df: DataFrame, suffix: str = "parquet", **options: str
    ) -> None:
        """Append rows as new files in an input's folder. `suffix` sets the format only if the input is new.

        `options` are passed to Spark's writer, for example `compression` for JSON Lines.
        """
        suffix = self._suffix(source) or suffix
        conform(df, source.columns, f"A batch for {source.name}").write.save(
            self._path(source, suffix),
            FORMATS[suffix],
            "append",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            **options,
        )

    def _path(self, source: Input, suffix: str) -> str:
        return f"{self.folder}/{source.name}.{suffix}"

    def _suffix(self, source: Input) -> str | None:
        """Return the file suffix of an input, or None if the input does not exist."""
        existing_suffixes = [
            suffix
            for suffix in FORMATS
            if files.exists(self.spark, self._path(source, suffix))
        ]
        if len(existing_suffixes) > 1:
            raise ValueError(f"{self.folder} has {source.name} in more than one format")
        return existing_suffixes[0] if existing_suffixes else None

    def _load(self, source: Input, suffix: str) -> DataFrame:
        return self.spark.read.load(
            self._path(source, suffix),
            FORMATS[suffix],
            to_ddl(source.columns),
            mode="FAILFAST",
        )

    def _scan(self, source: Input) -> DataFrame:
        suffix = self._suffix(source)
        if suffix is None:
            log.info("%s has no %s", self.folder, source.name)
            return empty_frame(self.spark, source.columns)
        df = self._load(source, suffix)
        num_partitions = int(self.spark.conf.get(PARSE_TASKS_CONF, "0"))
        return (
            df.repartition(num_partitions)
            if num_partitions and {"body", "content"} & source.columns.keys()
            else df
        )
