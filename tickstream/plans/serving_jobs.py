"""Jobs that serve summaries from the stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstream.operators.serving import serving_summary
from tickstream.sinks import tables as W


def refresh_serving_view(
    batch_docs: DataFrame,
    live_docs: DataFrame,
    first_batch_id: int,
    table_root: str,
    output_format: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Writes one up-to-date summary per symbol and returns them.

    By default they are upserted by symbol into the versioned table at
    ``table_root``. With ``output_format`` they are appended through that data
    source and its ``options`` instead, such as an installed document-store
    connector that replaces documents by key.
    """
    rows = serving_summary(batch_docs, live_docs, first_batch_id)
    if output_format:
        rows.write.format(output_format).options(**(options or {})).mode("append").save(table_root)
        return rows
    return rows.sparkSession.read.parquet(W.upsert(rows, table_root, ["symbol"]))
