"""Small edge-case tables with many nulls, ties, duplicates and boundary values for each rule.

All data is synthetic, and much of it is intentionally malformed.
"""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at
from veilhouse.plans.tables import SCHEMAS
from veilhouse.presets import REVIEW_POLICY

LINE_ITEM_SCHEMA = (
    "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, "
    "l_returnflag string, l_shipdate timestamp_ntz"
)

ACCOUNT_IDS = [f"u{n}" for n in range(40)]
ROLES = [*REVIEW_POLICY.roles, "legal", "legal", "Legal", " legal", "support", "", None]
RAW_EDGE_CASES = {
    "review_rating": [
        *[
            None,
            "",
            " 4 ",
            "+3",
            "02",
            "4.5",
            "4.",
            "4.0",
            "-2.9",
            ".5",
            "0",
            "10",
            "five",
            "1e1",
        ],
        *[
            "\uff14",
            "\t4",
            "4\n",
            "2147483647",
            "2147483648",
            "-2147483648",
            "0" * 25 + "5",
        ],
    ],
    "review_date": [
        *[
            None,
            "",
            "2025-03-01",
            " 2025-03-01T10:00:00Z ",
            "2025-03-01 10:00:00-05:30",
        ],
        *[
            "2025-03-29 23:59:59",
            "2025-03-29 23:30:00-0100",
            "2025-03-30 00:30:00+0100",
        ],
        *[
            "01/03/2025",
            " 30/02/2025",
            "2025-02-30",
            "2024-02-29",
            "2025-03-01 25:00:00",
            "2025",
        ],
        *[
            "2025-3-1",
            "2025-03-01 10:00",
            "2025-03-01 10:00:00.5",
            "1969-12-31 23:59:59",
        ],
        *["2099-01-01", "today", "2025-03-01\n"],
    ],
}
STORED_EDGE_CASES = {
    "review_rating": [None, -1, 0, 10],
    "review_date": [
        None,
        at("1969-12-31 23:59:59.5"),
        at("2099-01-01"),
        at("2024-12-31 23:59:59"),
    ],
}

STORED_DAYS = [
    "01-30",
    "01-31",
    "02-01",
    "03-01",
    "03-02",
    "03-03",
    "03-28",
    "03-29",
    "04-02",
]
RAW_DAYS = ["03-28", "03-29", "03-30", "04-05"]
TIMES = ["00:00:00", "03:00:00", "03:30:00", "04:00:00.000001", "23:59:59.999999"]


def _random_timestamp(rng: random.Random, days: list[str]):
    return at(f"2025-{rng.choice(days)} {rng.choice(TIMES)}")


def _random_address(rng: random.Random, account_id: str) -> str:
    """Return a random email address, usually the account's own.

    Occasionally returns the next account's address, which links the two, or a shared address.
    """
    account_number = int(account_id[1:])
    return (
        rng.choices([account_id, f"u{account_number + 1}", "desk"], [16, 1, 3])[0]
        + "@post.example"
    )


def _build_rules() -> list[tuple]:
    rules = [
        ("review_id", "not_null", None),
        ("review_id", "unique", "ignored"),
        ("review_content", "unique", None),
        ("review_rating", "type", "integer"),
        ("review_rating", "type", "float"),
        ("review_rating", "allowed_values", "-2,0,4"),
        ("review_rating", "allowed_values", "1,two"),
        ("review_date", "type", "date"),
        ("review_date", "max_date", "today"),
        ("review_date", "max_date", None),
        ("email_address", "regex", r"^\w+@post\.example$"),
        ("review_title", "regex", "Fine|null"),
        ("review_title", "regex", "(unclosed"),
        ("review_content", "min_length", "5"),
        ("review_content", "min_length", "two"),
        ("Review_Id", "not_null", None),
        ("last_updated", "not_null", None),
        ("review_id", "palindrome", None),
    ]
    return [(rule_id, "draft", *rule) for rule_id, rule in enumerate(rules)]


def _random_line_items(rng: random.Random) -> list[tuple]:
    ship_dates = [
        None,
        *[at(d).replace(tzinfo=None) for d in ("2001-06-30 23:59:59", "2001-07-01")],
    ]
    return [
        (
            rng.randrange(60),
            rng.choice([1, 2, None]),
            rng.choice([1, 2, 3, None]),
            rng.choice([1.0, -3.0, 1e300, 2.5, float("nan"), float("inf"), None]),
            rng.choice(["A", "N", "R", "a", "", None]),
            rng.choice(ship_dates),
        )
        for _ in range(150)
    ]


def write_tables(tables: dict[str, list], output_dir: Path, n_files: int = 3) -> Path:
    """Write each table as multiple Parquet files so that scans run as multiple tasks."""
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(n_files):
            table = create_arrow_table(
                rows[part::n_files], SCHEMAS.get(name, LINE_ITEM_SCHEMA)
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return output_dir
