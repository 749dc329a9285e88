"""Ingest policy rows as a stream into the cleaned policy table, exactly once across restarts.

Each micro-batch is merged into the table by ``pol_no``, by the same rule as a batch load: lapse is final
and a NULL never overwrites a value. The merge reads and rewrites only the buckets of the policies that
the micro-batch names. Applying it again changes nothing, so a micro-batch that is retried after a failure
does no harm, and the table is complete after every one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.plans.warehouse_jobs import merge_policies
from pricebook.sources.buckets import BucketedTable
from pricebook.sources.warehouse import Warehouse
from pricebook.streaming.common import StreamState, drain, read_stream

OUTPUT_COLUMNS = ("pol_no", "status", "elapse_date", "ppp", "user_id")


def policy_stream_ingest(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Drain the policy stream of ``root`` into the cleaned table and return it."""
    state = StreamState(warehouse or Warehouse(spark), "policy_ingest", root)
    table = BucketedTable(state.tables, "policies", key="pol_no")
    drain(
        read_stream(spark, root, "policy_benefit", files_per_batch),
        lambda batch, _: merge_policies(table, batch), state.checkpoint,
    )
    if not table.exists():
        return spark.createDataFrame([], "pol_no string, status string, elapse_date date, ppp int, user_id string")
    return table.read().select(*OUTPUT_COLUMNS)
