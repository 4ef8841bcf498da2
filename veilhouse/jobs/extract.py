"""Serve a single request: filter on unmasked values, mask for the caller's role, export as CSV.

The caller is trusted to have authenticated the role. Masking is not anonymisation: hashes are
unsalted, IDs and free text stay unmasked, and a filter reveals whether an address is in the table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from veilhouse.concurrency import repartition_if_skewed
from veilhouse.jobs.ingest import ingest
from veilhouse.operators.lookups import apply_request_filters
from veilhouse.operators.policy import mask_for_role
from veilhouse.operators.requests import account_columns
from veilhouse.sources.exports import write_csv_file, write_csv_parts
from veilhouse.store import Store


def _validate_request(
    store: Store, role: str, filters: Mapping[str, str | None]
) -> None:
    store.policy.require(role)
    unknown = sorted(set(filters) - set(store.dataset.filters))
    if unknown:
        raise ValueError(
            f"cannot filter on {unknown}; choose from {list(store.dataset.filters)}"
        )


def _get_matching_rows(
    store: Store, role: str, filters: Mapping[str, str | None]
) -> DataFrame:
    _validate_request(store, role, filters)
    return apply_request_filters(
        store.rows_to_mask(), filters, store.policy.hashed_columns
    )


def _export_for_role(
    store: Store,
    df: DataFrame,
    role: str,
    export_path: str | None,
    single_file: bool = True,
) -> DataFrame:
    masked = mask_for_role(df, store.policy, role)
    if export_path:
        store.require_outside(export_path)
        write_csv = write_csv_file if single_file else write_csv_parts
        write_csv(masked, export_path)
    return masked


def extract(
    store: Store,
    role: str,
    export_path: str | None = None,
    single_file: bool = True,
    **filters: str | None,
) -> DataFrame:
    """Return the stored rows that match all equality ``filters``, masked for ``role``.

    Filters that are None or empty are ignored. If ``export_path`` is set, the result is also
    written as CSV, overwriting any previous export. Set ``single_file=False`` to write part files
    in parallel.
    """
    df = _get_matching_rows(store, role, filters)
    if export_path and not single_file:
        df = repartition_if_skewed(df)
    return _export_for_role(store, df, role, export_path, single_file)


def account_details(
    store: Store,
    role: str,
    export_path: str | None = None,
    reviewer_id: str | None = None,
    email_address: str | None = None,
) -> DataFrame:
    """Return the distinct account, name, address and country combinations for one data subject."""
    if not (reviewer_id or email_address):
        raise ValueError("account details need a reviewer_id or an email_address")
    df = _get_matching_rows(
        store, role, {"reviewer_id": reviewer_id, "email_address": email_address}
    )
    return _export_for_role(
        store, df.select(*account_columns(df)).distinct(), role, export_path
    )


def refresh_and_extract(
    store: Store,
    source: str | DataFrame,
    role: str,
    export_dir: str,
    refresh: bool = False,
    single_file: bool = True,
    **filters: str | None,
) -> DataFrame:
    """Run `ingest` on ``source`` if ``refresh`` is set or the table is missing, then `extract`.

    The result is written to ``extract.csv`` in ``export_dir``, alongside the batch export.
    Set ``single_file=False`` to write each export as part files in parallel.
    """
    _validate_request(store, role, filters)
    if refresh or not store.table.exists():
        ingest(store, source, export_dir, role, single_file=single_file)
    return extract(store, role, f"{export_dir}/extract.csv", single_file, **filters)
