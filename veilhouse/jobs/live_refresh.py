"""Serve requests while the table is being refreshed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from veilhouse.concurrency import run_in_parallel
from veilhouse.dataset import LOADED_AT
from veilhouse.operators.joins import salted_join
from veilhouse.operators.lookups import match_requests
from veilhouse.operators.policy import ROLE_COLUMN, Policy, mask_by_row_role
from veilhouse.operators.requests import FILTERS, WANTED, accepted
from veilhouse.sources.snapshot_table import SnapshotTable


def _with_canonical_role(requests: DataFrame, policy: Policy) -> DataFrame:
    """Add ``view``, the canonical role shared by all roles with the same masks as the caller."""
    role_by_masks = {policy.masked_columns(role): role for role in policy.roles}
    canonical_roles = {
        role: role_by_masks[policy.masked_columns(role)] for role in policy.roles
    }
    return requests.withColumn("view", col(ROLE_COLUMN)).replace(
        canonical_roles, subset="view"
    )


def serve_requests_from_version(
    table: SnapshotTable, version: int, requests: DataFrame, policy: Policy, path: str
) -> DataFrame:
    """Serve all accepted ``requests`` from a single version of the table.

    Writes the masked rows to a new Parquet directory at ``path``. Requests with identical filters
    and masks share one extract, whose ``extract_id`` is their lowest request ID. Returns one
    receipt per request with the table version, extract ID, row count and latest load timestamp.
    """
    valid_requests = _with_canonical_role(accepted(requests, policy), policy)
    extracts = valid_requests.groupBy("view", *WANTED).agg(
        F.min("request_id").alias("extract_id")
    )
    matched = match_requests(
        table.read(version), extracts.withColumnRenamed("view", ROLE_COLUMN), FILTERS
    )
    results = mask_by_row_role(matched, policy).select(
        "extract_id", *table.schema.names
    )
    results.write.parquet(path)

    written = table.spark.read.schema(results.schema).parquet(path)
    stats = written.groupBy("extract_id").agg(
        count("*").alias("n_rows"), F.max(LOADED_AT).alias("newest_load")
    )
    extracts_with_stats = extracts.join(stats, "extract_id", "left").fillna(
        {"n_rows": 0}
    )
    version_col = lit(version).alias("table_version")
    receipts = salted_join(valid_requests, extracts_with_stats, ["view", *WANTED])
    return receipts.select(
        "request_id", ROLE_COLUMN, version_col, "extract_id", "n_rows", "newest_load"
    )


def refresh_while_serving(
    table: SnapshotTable,
    batch: DataFrame,
    requests: DataFrame,
    policy: Policy,
    output_dir: str,
) -> DataFrame:
    """Overwrite the day partitions in ``batch`` while serving requests with snapshot isolation.

    Requests without ``wants_refresh`` are served from the current version during the write. The
    rest are served from the new version once it is published. Returns the receipts for both groups.
    """
    current_version = table.version()
    wants_refresh = col("wants_refresh").eqNullSafe(True)

    def serve(version: int, request_group: DataFrame, subdir: str) -> DataFrame:
        return serve_requests_from_version(
            table, version, request_group, policy, f"{output_dir}/{subdir}"
        )

    receipts_before, receipts_after = run_in_parallel(
        table.spark,
        lambda: serve(current_version, requests.where(~wants_refresh), "before"),
        lambda: serve(
            table.replace_days(batch), requests.where(wants_refresh), "after"
        ),
    )
    return receipts_before.unionByName(receipts_after)
