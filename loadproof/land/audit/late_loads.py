"""Incrementally update interest line findings as new loads arrive, without rerunning the full audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadproof.errors import StorageError
from loadproof.functions import named
from loadproof.land.rules import (
    LAND_RULES,
    LESSOR_AND_COMPANY_CHECK,
    SINGLE_LINE_CHECKS,
)
from loadproof.operators.findings import COUNTED_FINDINGS_SCHEMA
from loadproof.session import run_parallel
from loadproof.sources.batches import BatchTable, get_latest_rows
from loadproof.sources.staging import Staging
from loadproof.sources.storage import join_path

_TRACT_KEY = "agreement_tract_id"
_LINE_RULES = LAND_RULES.select(*SINGLE_LINE_CHECKS)
(_TRACT_RULE,) = LAND_RULES.select("tract_lessor_and_company").rules


class InterestLineAudit:
    """Incremental audit of interest lines that arrive in numbered loads, with findings stored under ``output``.

    Each new line adds its own findings and updates its tract's lessor-and-company finding.
    Earlier lines are never reread, because role counts per tract are stored for each load.
    All other ``staging`` tables must be complete from the first load onward.
    """

    def __init__(self, staging: Staging, output: str) -> None:
        spark = staging.spark
        counts_schema = ", ".join(
            f"{name} bigint"
            for name in [_TRACT_KEY, *LESSOR_AND_COMPANY_CHECK.count_columns]
        )
        self._staging = staging
        self._line_findings = BatchTable(
            spark, join_path(output, "line_findings"), COUNTED_FINDINGS_SCHEMA
        )
        self._role_counts = BatchTable(
            spark, join_path(output, "role_counts"), counts_schema
        )
        self._tract_findings = BatchTable(
            spark, join_path(output, "tract_findings"), COUNTED_FINDINGS_SCHEMA
        )

    def loads(self) -> list[int]:
        """Return the ids of fully applied loads. Tract findings are written last, so they mark a load as complete."""
        return self._tract_findings.batches()

    def apply(self, load_id: int, lines: DataFrame) -> None:
        """Audit a load of lines not present in any earlier load. Reapplying the latest load is idempotent."""
        applied_ids = self.loads()
        if applied_ids and load_id < applied_ids[-1]:
            raise StorageError(f"load {load_id} cannot follow load {applied_ids[-1]}")
        previous_ids = [
            applied_id for applied_id in applied_ids if applied_id < load_id
        ]
        staging = self._staging.replacing(tract_doi=lines)
        run_parallel(
            staging.spark,
            lambda: self._line_findings.write(_LINE_RULES.findings(staging), load_id),
            lambda: self._role_counts.write(_role_counts(staging), load_id),
        )
        self._tract_findings.write(
            self._rejudged_tracts(previous_ids, load_id), load_id
        )

    def findings(self) -> DataFrame:
        """Return the counted findings as of the latest applied load."""
        line_findings = self._line_findings.read(self.loads())
        return line_findings.unionByName(
            get_latest_rows(self._tract_findings.read_numbered(), ["record_id"])
        )

    def _rejudged_tracts(self, previous_ids: list[int], load_id: int) -> DataFrame:
        """Recompute findings for tracts with new lines, or for all tracts on the first load."""
        table = self._staging["agreement_tract"]
        tracts, counts = table.rows.select(_TRACT_KEY), self._role_counts.read(
            [*previous_ids, load_id]
        )
        if previous_ids:
            affected_keys = self._role_counts.read([load_id]).select(_TRACT_KEY)
            tracts, counts = (
                df.join(affected_keys, _TRACT_KEY, "semi") for df in (tracts, counts)
            )
        totals = counts.groupBy(_TRACT_KEY).agg(
            *(
                F.sum(name).alias(name)
                for name in LESSOR_AND_COMPANY_CHECK.count_columns
            )
        )
        tracts_with_counts = table.with_rows(tracts.join(totals, _TRACT_KEY, "left"))
        return _TRACT_RULE.label(
            LESSOR_AND_COMPANY_CHECK.judge_counts(tracts_with_counts)
        )


def _role_counts(staging: Staging) -> DataFrame:
    lines = staging["tract_doi"]
    return lines.rows.groupBy(_TRACT_KEY).agg(
        *named(LESSOR_AND_COMPANY_CHECK.role_counts(lines))
    )
