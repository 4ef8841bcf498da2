"""Data governance on Spark: ingest, validate, store and export records with role-based masking."""

from veilhouse.dataset import Dataset, Field
from veilhouse.jobs.backfill import backfill
from veilhouse.jobs.compaction import compact
from veilhouse.jobs.erasure import erase
from veilhouse.jobs.extract import account_details, extract, refresh_and_extract
from veilhouse.jobs.ingest import ingest
from veilhouse.jobs.purge import purge_deliveries
from veilhouse.jobs.quality import replay_quarantine
from veilhouse.jobs.retention import sweep
from veilhouse.jobs.upsert import drop_superseded, merge_latest
from veilhouse.jobs.vault import Vault
from veilhouse.operators.policy import Policy, UnknownRole
from veilhouse.operators.rules import Rule, RuleError, RuleSet
from veilhouse.store import Store

__all__ = [
    "Dataset",
    "Field",
    "Policy",
    "Rule",
    "RuleError",
    "RuleSet",
    "Store",
    "UnknownRole",
    "Vault",
    "account_details",
    "backfill",
    "compact",
    "drop_superseded",
    "erase",
    "extract",
    "ingest",
    "merge_latest",
    "purge_deliveries",
    "refresh_and_extract",
    "replay_quarantine",
    "sweep",
]
