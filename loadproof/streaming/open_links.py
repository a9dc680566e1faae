"""Track links that are missing their reciprocal during a streaming load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from loadproof.operators.joins import lookup_join, union_all
from loadproof.operators.links import Reciprocal, aggregate_pair_states
from loadproof.operators.table import Table
from loadproof.streaming.stored_stream import StoredStream


class OpenLinks(StoredStream):
    """A streaming table of links whose reciprocal has not arrived yet.

    State is limited to two flags and a count per endpoint pair, so duplicate links do not increase
    its size. Each micro-batch writes its unmatched links, plus a tombstone for each pair from an
    earlier batch that is now matched. Per-batch cost does not grow with the data already loaded.
    """

    def __init__(self, check: Reciprocal, links: Table, output: str) -> None:
        keyed_df = check.with_pairs(links)
        incoming_df = keyed_df.select(
            "_pair", struct(*links.rows.columns).alias("link")
        )
        super().__init__(
            union_all([incoming_df, aggregate_pair_states(keyed_df)]),
            output,
            finish=_build_link_changes,
            schema=incoming_df.schema,
            merge=_exclude_tombstoned,
        )

    def read(self) -> DataFrame:
        return super().read().select("link.*")


def _build_link_changes(batch: DataFrame) -> DataFrame:
    """Return a batch's unmatched links, plus a tombstone (null ``link``) for each matched pair seen earlier."""
    incoming_df = batch.where("link IS NOT NULL").select("_pair", "link")
    matched_df = batch.where("_closed").select("_pair", "_links")
    tombstones_df = matched_df.join(
        incoming_df.groupBy("_pair").count(), "_pair"
    ).where("_links > count")
    return union_all(
        [
            lookup_join(incoming_df, matched_df, "_pair", "anti"),
            tombstones_df.select("_pair"),
        ]
    )


def _exclude_tombstoned(entries: DataFrame) -> DataFrame:
    tombstones_df = entries.where("link IS NULL").select("_pair").distinct()
    return lookup_join(
        entries.where("link IS NOT NULL"), tombstones_df, "_pair", "anti"
    )
