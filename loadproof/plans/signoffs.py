"""The signed report, which persists reviewer sign-offs and analyst comments across audit runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from loadproof.errors import RuleError
from loadproof.operators.report import REPORT_KEY, REPORT_METRICS
from loadproof.plans.audit import REPORT_COLUMNS, read_report
from loadproof.plans.log import SIGN_OFF_COLUMNS
from loadproof.plans.run_state import require_complete
from loadproof.sources.batches import BatchTable
from loadproof.sources.storage import join_path, exists

_SCHEMA = """
    area string, checklist string, message_digest string, failed_count bigint, example_ids string,
    reviewed string, reviewer_initials string, analyst_comments string"""


class SignedReport:
    """The versioned signed report stored in the ``output`` folder.

    Every change is written as a new version, so a failed write cannot lose sign-offs, and earlier
    versions provide an audit trail of approvals. The report cannot be read or updated while the
    folder's latest audit is incomplete.

    Updates apply to the rows that match the given ``checklists`` and ``areas``; None matches all.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self._editions = BatchTable(spark, join_path(output, "signed_report"), _SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest version, or an empty DataFrame if none has been written."""
        require_complete(self._spark, self._output)
        return self._editions.read(self._editions.batches()[-1:])

    def for_review(self) -> DataFrame:
        """Return the full stored audit report with the sign-offs and comments that still apply."""
        return self._carried_over(read_report(self._spark, self._output)).select(
            *REPORT_COLUMNS
        )

    def merge(self, report: DataFrame) -> DataFrame:
        """Merge in the report of a new run and return the stored result.

        A row keeps its sign-off and comment only if its digest, failure count and example ids are
        unchanged. Rows missing from the new report are removed.
        """
        return self._store(self._carried_over(report))

    def sign(
        self,
        initials: str,
        checklists: Sequence[str] | None = None,
        comment: str | None = None,
        areas: Sequence[str] | None = None,
    ) -> DataFrame:
        """Sign off items and return the stored result. Existing comments are kept unless ``comment`` is given."""
        updates = {"reviewed": "Y", "reviewer_initials": initials}
        return self._enter(
            updates if comment is None else updates | {"analyst_comments": comment},
            checklists,
            areas,
        )

    def note(
        self,
        comment: str | Column,
        checklists: Sequence[str] | None = None,
        areas: Sequence[str] | None = None,
    ) -> DataFrame:
        """Set the items' comments to a string or an expression over their metrics. Sign-offs are unchanged."""
        return self._enter({"analyst_comments": comment}, checklists, areas)

    def _enter(
        self,
        updates: Mapping[str, str | Column],
        checklists: Sequence[str] | None,
        areas: Sequence[str] | None,
    ) -> DataFrame:
        # Updates apply to the audit's current metrics, even if those have not been merged yet.
        report = (
            self.for_review()
            if exists(self._spark, join_path(self._output, "report"))
            else self.read()
        )
        key_rows, is_selected = report.select(*REPORT_KEY).collect(), lit(True)
        for column, names in (("checklist", checklists), ("area", areas)):
            if names is not None:
                if unknown := sorted(set(names) - {row[column] for row in key_rows}):
                    raise RuleError(f"the report has no {column} {', '.join(unknown)}")
                is_selected &= col(column).isin(list(names))
        updated_columns = {
            name: when(is_selected, value).otherwise(col(name))
            for name, value in updates.items()
        }
        return self._store(report.withColumns(updated_columns))

    def _carried_over(self, report: DataFrame) -> DataFrame:
        join_key = struct(*REPORT_KEY, *REPORT_METRICS).alias("facts")
        sign_offs = self.read().select(join_key, *SIGN_OFF_COLUMNS)
        return (
            report.drop(*SIGN_OFF_COLUMNS)
            .select("*", join_key)
            .join(sign_offs, "facts", "left")
            .drop("facts")
        )

    def _store(self, report: DataFrame) -> DataFrame:
        self._editions.write(report, max(self._editions.batches(), default=0) + 1)
        return self.read()
