"""Detection of directed links that have no reverse link."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct

from loadproof.functions import all_set, named
from loadproof.operators.findings import FAIL, Check, Verdict, build_findings
from loadproof.operators.joins import lookup_join
from loadproof.operators.table import Inputs, Table


@dataclass(frozen=True)
class Reciprocal(Check):
    """Check that every link has a reverse: a row, possibly itself, with ``source`` and ``target`` swapped.

    Only failures are reported, two per link: one for each endpoint. Messages can include row values with
    ``{column}`` placeholders. A null in a ``sentinels`` column is matched as its sentinel value and rendered
    as NULL; a link with any other null has no reverse.
    """

    source: Sequence[str]
    target: Sequence[str]
    source_message: str = "No link leads back to this link's source"
    target_message: str = "This link's target does not link back"
    sentinels: Mapping[str, Any] = field(default_factory=dict)

    def with_pairs(self, table: Table) -> DataFrame:
        """Add a ``_pair`` key shared by a link and its reverse, and the flags ``_forward`` and ``_backward``.

        Both flags are true for a self-link, and both are false for a link with a null that has no sentinel.
        """
        endpoints = [
            table.keys(cols, [self.sentinels.get(name) for name in cols])
            for cols in (self.source, self.target)
        ]
        is_complete = all_set(
            key for endpoint in endpoints for key in endpoint.values()
        )
        source, target = (struct(*named(endpoint)) for endpoint in endpoints)
        with_endpoints = table.rows.withColumns(
            {"_source": source, "_target": target, "_complete": is_complete}
        )
        paired = with_endpoints.selectExpr(
            "*",
            "struct(least(_source, _target) AS low, greatest(_source, _target) AS high) AS _pair",
            "_complete AND _source <= _target AS _forward",
            "_complete AND _source >= _target AS _backward",
        )
        return paired.drop("_source", "_target", "_complete")

    def one_way_links(self, table: Table) -> DataFrame:
        """Return the rows that have no reverse link."""
        links = self.with_pairs(table)
        unmatched_pairs = (
            aggregate_pair_states(links).where("NOT _closed").select("_pair")
        )
        return lookup_join(links, unmatched_pairs, "_pair", "semi").drop(
            "_pair", "_forward", "_backward"
        )

    def missing_reverses(self, table: Table) -> DataFrame:
        """Return the missing reverse for each one-way pair: its lowest-id link with the endpoints swapped."""
        swapped = dict(zip([*self.source, *self.target], [*self.target, *self.source]))
        reverse = struct(
            table.record_id.alias("source_id"),
            *(table.col(old).alias(new) for new, old in swapped.items())
        )
        pairs = (
            self.with_pairs(table)
            .where("_forward OR _backward")
            .groupBy("_pair")
            .agg(expr(_CLOSED_EXPR), F.min(reverse).alias("_reverse"))
        )
        return pairs.where("NOT _closed").select("_reverse.*")

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        null_text = dict.fromkeys(self.sentinels, "NULL")
        messages = [
            table.render(template, null_text)
            for template in (self.source_message, self.target_message)
        ]
        per_endpoint = self.one_way_links(table).withColumn(
            "_message", explode(array(*messages))
        )
        return build_findings(
            table.with_rows(per_endpoint), Verdict(lit(FAIL), col("_message"))
        )


_CLOSED_EXPR = "bool_or(_forward) AND bool_or(_backward) AS _closed"


def aggregate_pair_states(links: DataFrame) -> DataFrame:
    """Aggregate batch or streaming links by ``_pair`` into ``_closed`` (both directions exist) and a ``_links`` count."""
    return links.groupBy("_pair").agg(expr(_CLOSED_EXPR), count("*").alias("_links"))
