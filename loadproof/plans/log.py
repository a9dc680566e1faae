"""Audit log storage, with support for resuming interrupted runs.

The log is a Parquet table partitioned by area. Each partition is written by a separate job, so a restart
only reruns uncommitted partitions. The table's ``_SUCCESS`` marker is written once all partitions have
committed; until then the log cannot be read through this module.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from loadproof.errors import RuleError, StorageError
from loadproof.functions import first_case
from loadproof.plans.rules import RulePack
from loadproof.session import map_parallel
from loadproof.sources.staging import Staging
from loadproof.sources.storage import (
    MARK_SUCCESS_KEY,
    SUCCESS_MARKER,
    join_path,
    list_committed_folders,
    exists,
    read_text,
    write_parquet,
    write_text,
)

LOG_TYPES = {
    "log_id": "bigint",
    "area": "string",
    "checklist": "string",
    "guidance": "string",
    "reviewed": "string",
    "reviewer_initials": "string",
    "status": "string",
    "reviewed_at": "timestamp_ntz",
    "message": "string",
    "analyst_comments": "string",
    "record_id": "bigint",
}
SIGN_OFF_COLUMNS = ("reviewed", "reviewer_initials", "analyst_comments")

# The ids are nearly sequential, so delta encoding shrinks the files to about a tenth of the size.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#log_id": "false",
    "parquet.enable.dictionary#record_id": "false",
    "parquet.column.statistics.enabled#guidance": "false",
    "parquet.column.statistics.enabled#message": "false",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_review_columns(
    df: DataFrame, guidance: Mapping[str, str], run_at: datetime
) -> DataFrame:
    """Add guidance, the run timestamp and null sign-off columns to log or report rows."""
    null_string = lit(None).cast("string")
    checklist = col("checklist")
    guidance_col = (
        first_case((checklist == name, text) for name, text in guidance.items())
        if guidance
        else null_string
    )
    run_timestamp = lit(run_at.isoformat()).cast("timestamp_ntz")
    return df.withColumns(
        {"guidance": guidance_col, "reviewed_at": run_timestamp}
        | dict.fromkeys(SIGN_OFF_COLUMNS, null_string)
    )


class AuditLog:
    """Reader and writer for the audit log stored under ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.location = join_path(output, "log")
        self._run_file = join_path(self.location, "_run.json")

    @property
    def finished(self) -> bool:
        """Whether every area of the latest run has been written."""
        return exists(self.spark, join_path(self.location, SUCCESS_MARKER))

    @property
    def run_at(self) -> datetime:
        """The original start time of the latest run."""
        return datetime.fromisoformat(self._run()["run_at"])

    def read(self) -> DataFrame:
        """Read the completed log."""
        if not self.finished:
            raise StorageError(
                f"there is no finished log at {self.location}; run the audit to its end first"
            )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in LOG_TYPES.items())
        return self.spark.read.schema(schema).parquet(self.location).select(*LOG_TYPES)

    def write(
        self, pack: RulePack, staging: Staging, areas: Sequence[str] | None = None
    ) -> None:
        """Run the pack's logged rules and write their findings to the log.

        Resumes an incomplete run if the rules and tables are unchanged, and otherwise overwrites the
        log. If ``areas`` is given, only those partitions are written; a later call can write the rest.
        """
        pack = pack.logged()
        requested_areas = (pack if areas is None else pack.in_areas(*areas)).areas
        if not requested_areas:
            raise RuleError("there are no logged rules to run")
        staging.require_apart(self.location)
        fingerprint = _run_fingerprint(pack, staging.validate())

        if self.finished or self._run().get("identity") != fingerprint:
            self._start(pack, staging, requested_areas[0], fingerprint)
        written_areas = self._written_areas()
        run_at = self.run_at

        def write_area(area: str) -> None:
            area_df = _build_area_log(pack, staging, area, run_at).drop("area")
            write_parquet(area_df, self._area_folder(area), _PARQUET_OPTIONS)

        map_parallel(
            self.spark,
            write_area,
            [area for area in requested_areas if area not in written_areas],
        )
        if self._written_areas() >= set(pack.areas):
            write_text(self.spark, join_path(self.location, SUCCESS_MARKER), "")

    def _start(
        self, pack: RulePack, staging: Staging, area: str, fingerprint: str
    ) -> None:
        """Overwrite the entire log with a new run's first partition, without marking the table complete."""
        run_at = utc_now()
        (
            _build_area_log(pack, staging, area, run_at)
            .write.options(**_PARQUET_OPTIONS, partitionOverwriteMode="static")
            .option(MARK_SUCCESS_KEY, "false")
            .parquet(self.location, mode="overwrite", partitionBy="area")
        )
        write_text(self.spark, join_path(self._area_folder(area), SUCCESS_MARKER), "")
        write_text(
            self.spark,
            self._run_file,
            json.dumps({"identity": fingerprint, "run_at": run_at.isoformat()}),
        )

    def _run(self) -> dict[str, str]:
        if not exists(self.spark, self._run_file):
            return {}
        # The file is empty if a run was interrupted while writing it.
        return json.loads(read_text(self.spark, self._run_file) or "{}")

    def _area_folder(self, area: str) -> str:
        return join_path(self.location, f"area={area}")

    def _written_areas(self) -> set[str]:
        return {
            name.removeprefix("area=")
            for name in list_committed_folders(self.spark, self.location)
        }


def _run_fingerprint(pack: RulePack, staging: Staging) -> str:
    """Return a hash that matches across runs only if their rules and data are known to be identical."""
    return hashlib.sha256(
        f"{pack!r} {staging.version() or uuid.uuid4()}".encode()
    ).hexdigest()


def _build_area_log(
    pack: RulePack, staging: Staging, area: str, run_at: datetime
) -> DataFrame:
    # Interleave ids across areas so that their separate jobs never generate the same id.
    log_id = monotonically_increasing_id() * len(pack.areas) + pack.areas.index(area)
    rules = pack.in_areas(area)
    return add_review_columns(
        rules.log_rows(staging), rules.guidance, run_at
    ).withColumn("log_id", log_id)
