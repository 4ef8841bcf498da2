"""Job defaults: the customer review dataset, its validation rules and its access policy."""

import json
from importlib import resources

from pyspark.sql.types import IntegerType, TimestampType

from veilhouse.dataset import Dataset, Field
from veilhouse.operators.policy import Policy
from veilhouse.operators.rules import RuleSet


def read_preset_text(file_name: str) -> str:
    """Return the JSON text of a bundled rule set or policy, usable as a template for custom ones."""
    return resources.files(__name__).joinpath(file_name).read_text(encoding="utf-8")


# Review fields, with the same order and headers as the source files.
REVIEWS = Dataset(
    fields=(
        Field("Review Id", "review_id"),
        Field("Reviewer Name", "reviewer_name"),
        Field("Review Title", "review_title"),
        Field("Review Rating", "review_rating", IntegerType()),
        Field("Review Content", "review_content"),
        Field("Review IP Address", "review_ip_address"),
        Field("Business Id", "business_id"),
        Field("Business Name", "business_name"),
        Field("Reviewer Id", "reviewer_id"),
        Field("Email Address", "email_address"),
        Field("Reviewer Country", "reviewer_country"),
        Field("Review Date", "review_date", TimestampType()),
    ),
    key=("review_id",),
    written_at="review_date",
    filters=("business_id", "reviewer_id", "email_address"),
)

# Minimum and maximum valid rating, inclusive.
RATING_SCALE = (1, 5)

REVIEW_POLICY = Policy.from_document(json.loads(read_preset_text("review_policy.json")))
REVIEW_RULES = RuleSet.from_document(json.loads(read_preset_text("review_rules.json")))
LINE_ITEM_RULES = RuleSet.from_document(
    json.loads(read_preset_text("line_item_rules.json"))
)
