"""Privacy plans covering PII inventory, masking gaps and access audits."""

from pyspark.sql import DataFrame, SparkSession

from veilhouse.plans.tables import read_policy, read_table
from veilhouse.presets import REVIEW_POLICY
from veilhouse.reports import access, compliance, exposure


def policy_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the policy tables' treatment and the unmasked value count per role and column."""
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return exposure.compute_exposure_by_role(stored_df, read_policy(spark, data_dir))


def strict_ip_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict mask to stored IP addresses and flag those the standard mask would leak."""
    return exposure.compare_ip_masks(read_table(spark, data_dir, "stored_reviews"))


def free_text_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose public text contains the reviewer's name, email or IP address."""
    return exposure.find_pii_leaks_in_text(
        read_table(spark, data_dir, "stored_reviews")
    )


def reversible_email_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email hashes that masked roles can reverse because the address appears in public text."""
    return exposure.find_reversible_email_hashes(
        read_table(spark, data_dir, "stored_reviews")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of anonymity set sizes over country, masked IP and review month."""
    return exposure.compute_anonymity_set_sizes(
        read_table(spark, data_dir, "stored_reviews")
    )


def email_hash_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hashes of an email's spelling variants to a canonical hash, omitting the address."""
    return compliance.build_hash_crosswalk(
        read_table(spark, data_dir, "stored_reviews")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 reviews per day for manual audit, with sampling weights."""
    return compliance.sample_daily_reviews(
        read_table(spark, data_dir, "stored_reviews")
    )


def personal_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviewers, emails and IPs per country and load month, with subtotals."""
    return compliance.build_pii_inventory(read_table(spark, data_dir, "stored_reviews"))


def anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-anonymous mean ratings for publication, with at least five reviewers per group."""
    return compliance.compute_k_anonymous_ratings(
        read_table(spark, data_dir, "stored_reviews")
    )


def erasure_reappearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find erasure requests whose data subject had rows loaded after the request was received."""
    erasures_df = read_table(spark, data_dir, "erasure_requests")
    return compliance.count_loads_after_erasure(
        erasures_df, read_table(spark, data_dir, "stored_reviews")
    )


def request_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's acceptance status and expected row count at request time."""
    requests_df = read_table(spark, data_dir, "access_requests")
    expected_df = access.compute_expected_results(
        requests_df, read_table(spark, data_dir, "stored_reviews"), REVIEW_POLICY
    )
    return expected_df.select("request_id", "accepted", "n_rows", "newest_load")


def disclosure_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each reviewer's data was disclosed unmasked."""
    requests_df = read_table(spark, data_dir, "access_requests")
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return access.summarize_disclosures(requests_df, stored_df, REVIEW_POLICY)


def access_audit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day, role and scope, including denials, full exports and refreshes."""
    return access.count_daily_requests(
        read_table(spark, data_dir, "access_requests"), REVIEW_POLICY
    )


def email_probe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect callers in masked roles who use the email filter to enumerate stored addresses."""
    requests_df = read_table(spark, data_dir, "access_requests")
    stored_df = read_table(spark, data_dir, "stored_reviews")
    return access.detect_email_enumeration(requests_df, stored_df, REVIEW_POLICY)
