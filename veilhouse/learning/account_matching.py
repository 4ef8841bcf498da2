"""Entity resolution: find accounts that probably belong to one person but share no identifier.

There are no labelled pairs, but the reviews of a single account show how one person's attributes
vary. Same-account pairs therefore serve as positive examples. Similar pairs from different
accounts, most of which are different people, serve as negative examples.

Accounts are compared by their *profiles*, the distinct combinations of attributes observed.
Profiles that share a blocking key form a *block*. The model is trained on one pair per block
member. Its weights then determine which other attributes must match for a pair to reach the
threshold, and every such pair in a block is scored. No pair within a block that the model would
accept is missed.
"""

import logging
import math
from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    lower,
    max_by,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from veilhouse.concurrency import run_in_parallel
from veilhouse.functions.logic import all_of, explode_rows
from veilhouse.functions.masks import mask_last_octet
from veilhouse.functions.text import is_ascii, null_if_empty, strip
from veilhouse.operators.joins import grid_join, join_summary, salted_join
from veilhouse.reports.accounts import build_email_edges
from veilhouse.sources.scratch import materialize, materialize_measuring

log = logging.getLogger(__name__)

FEATURES = ("name_similarity", "mailbox_similarity", "same_subnet", "same_country")

# Common accented Latin letters and their unaccented equivalents, used for comparison.
_ACCENTED = "àáâãäåçčèéêëěìíîïñňòóôõöøřšùúûüůýÿž"
_UNACCENTED = "aaaaaacceeeeeiiiinnoooooorsuuuuuyyz"

_HELD_OUT_FOLDS = 5

# Longer names are blocked by prefix and suffix, which is coarser but needs two keys at any length.
_MAX_GAPPED_NAME_LENGTH = 64

# The attribute behind each feature, with an upper bound on the feature per match case. A pair that
# exceeds the _ANY bound falls into another case. If two names are one edit apart, either one of
# them is short or they share a prefix or suffix.
_ANY = "any"
_A_SHORT = "a"
_B_SHORT = "b"
_BEGIN = "begin"
_END = "end"
_EQUAL = "equal"
_EXACT_CASES = {_ANY: 0.0, _EQUAL: 1.0}
_BEST_CASES = {
    "name": {
        _ANY: 0.25,
        _A_SHORT: 0.5,
        _B_SHORT: 0.5,
        _BEGIN: 0.5,
        _END: 0.5,
        _EQUAL: 1.0,
    },
    "mailbox": {_ANY: 0.5, _EQUAL: 1.0},
    "subnet": _EXACT_CASES,
    "country": _EXACT_CASES,
}
_AFFIX_LENGTH = 4

# Attributes are re-entered for a second account, so they vary more than within one account. These
# are the probabilities that a similarity is unchanged, halved by a typo or reduced to zero.
_TYPO_TRANSITIONS = {
    "name_similarity": {1.0: 0.75, 0.5: 0.25},
    "mailbox_similarity": {1.0: 0.6, 0.5: 0.2, 0.0: 0.2},
}


class MatchResult(NamedTuple):
    """The proposed account pairs and the model's metrics on held-out pairs.

    ``recall`` is the fraction of same-account pairs predicted to match, and ``pass_rate`` is the
    fraction of similar pairs from different accounts predicted to match.
    """

    pairs: DataFrame
    recall: float | None
    pass_rate: float | None
    model: "MatchModel | None"


class MatchModel(NamedTuple):
    """A logistic match model. Weights are non-negative, so similarity never lowers the score."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Sequence[Column | str]) -> Column:
        terms = (
            weight * _fill_missing_feature(value)
            for weight, value in zip(self.weights, features)
        )
        return F.round(1 / (1 + exp(-(self.intercept + sum(terms)))), 4)

    def requirements(self, min_probability: float) -> list[tuple[str, ...]]:
        """Return the least restrictive requirements, each with one match case per attribute.

        Every pair that reaches ``min_probability`` meets at least one of them.
        """

        def is_feasible(cases: tuple[str, ...]) -> bool:
            upper_bounds = (
                bounds[case] for bounds, case in zip(_BEST_CASES.values(), cases)
            )
            logit = self.intercept + math.sumprod(self.weights, upper_bounds)
            return 1 / (1 + math.exp(-logit)) >= min_probability - 1e-4

        def get_relaxations(cases: tuple[str, ...]) -> set:
            return {(*cases[:i], _ANY, *cases[i + 1 :]) for i in range(len(cases))} - {
                cases
            }

        feasible = filter(is_feasible, product(*_BEST_CASES.values()))
        return [
            cases
            for cases in feasible
            if not any(map(is_feasible, get_relaxations(cases)))
        ]


def _fill_missing_feature(feature: Column | str) -> Column:
    """Replace null with 0, since a missing attribute is not evidence of a match."""
    return coalesce(feature, lit(0.0))


def _sorted_words(text: Column) -> Column:
    """Normalize to sorted, unaccented, lowercase words, so "Dóe, Jane" matches "jane.doe7"."""
    lowered = lower(text)
    unaccented = translate(
        regexp_replace(lowered, r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    normalized = when(is_ascii(text), lowered).otherwise(unaccented)
    words = regexp_extract_all(normalized, lit(r"\p{L}+"), 0)
    return null_if_empty(array_join(sort_array(words), " "))


def extract_observations(stored: DataFrame) -> DataFrame:
    """Return each distinct observation's ``account``, ``profile`` and pseudo-random ``draw``."""
    columns = [
        "reviewer_name",
        "email_address",
        "review_ip_address",
        "reviewer_country",
    ]
    df = (
        stored.where(col("reviewer_id").isNotNull())
        .select("reviewer_id", *columns)
        .distinct()
    )
    mailbox = regexp_extract("email_address", r"\A([^@+]*+)[^@]*+@", 1)
    profile = struct(
        _sorted_words(col("reviewer_name")).alias("name"),
        _sorted_words(mailbox).alias("mailbox"),
        regexp_extract(mailbox, "[0-9]+", 0).alias("mailbox_number"),
        mask_last_octet(strip(col("review_ip_address"))).alias("subnet"),
        null_if_empty(lower(strip(col("reviewer_country")))).alias("country"),
    )
    return df.select("reviewer_id", profile, xxhash64("*")).toDF(
        "account", "profile", "draw"
    )


def assign_blocks(profiles: DataFrame) -> DataFrame:
    """Explode each row by ``block``, a blocking key shared by profiles that should be compared."""
    first = substring_index("name", " ", 1)
    last = substring_index("name", " ", -1)
    blocking_rules = [
        ["name", "country"],
        # People with the same name often have mailboxes that differ only in their number.
        ["name", "mailbox", "mailbox_number"],
        ["mailbox", "subnet"],
        ["mailbox", "country"],
        [first, "subnet"],
        [last, "subnet"],
    ]
    exact_keys = [
        when(all_of(map(isnotnull, parts)), xxhash64(lit(index), *parts))
        for index, parts in enumerate(blocking_rules)
    ]

    # Names that are one edit apart become equal after deleting at most one character from each.
    # They also share a prefix or a suffix.
    length = F.length("name")
    affix_length = _MAX_GAPPED_NAME_LENGTH // 2
    deletion_variants = transform(
        sequence(lit(1), length + 1), lambda pos: overlay("name", lit(""), pos, 1)
    )
    affixes = array(left("name", lit(affix_length)), right("name", lit(affix_length)))
    name_variants = concat(
        when(length <= _MAX_GAPPED_NAME_LENGTH, deletion_variants).otherwise(array()),
        when(length >= _MAX_GAPPED_NAME_LENGTH, affixes).otherwise(array()),
    )
    fuzzy_keys = transform(name_variants, lambda name: xxhash64(name, "subnet"))
    blocks = array_union(
        array(*exact_keys), when(isnotnull("subnet"), fuzzy_keys).otherwise(array())
    )
    members = profiles.select("*", "profile.*").withColumn(
        "block", explode_outer(blocks)
    )
    return members.where("block IS NOT NULL").select(*profiles.columns, "block")


def _edit_similarity(a: Column, b: Column) -> Column:
    """Return 1 for equal strings, halved for each Levenshtein edit, or null if either is null."""
    distance = levenshtein(a, b, 8)
    return when(distance < 0, 0.0).otherwise(F.pow(0.5, distance))


def compute_pair_features(a: Column, b: Column) -> list[Column]:
    """Compute the `FEATURES` columns for a pair of profiles."""
    fuzzy = [_edit_similarity(a[attr], b[attr]) for attr in ("name", "mailbox")]
    exact = [(a[attr] == b[attr]).cast("double") for attr in ("subnet", "country")]
    return [feature.alias(name) for feature, name in zip(fuzzy + exact, FEATURES)]


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ordered accounts (``src``, ``dst``) and features of each ``a``, ``b`` pair."""
    accounts = "a.account", "b.account"
    return pairs.select(
        least(*accounts).alias("src"),
        greatest(*accounts).alias("dst"),
        *compute_pair_features(col("a.profile"), col("b.profile")),
    )


def _compare_star_pairs(sightings: DataFrame, group: str) -> DataFrame:
    """Compare one hub observation in each ``group`` with every other observation in that group."""
    members = sightings.select(
        col(group).alias("group"), struct("account", "profile").alias("b"), "draw"
    )
    hubs = members.groupBy("group").agg(
        F.min(struct("draw", "b")).alias("hub"), F.count("*")
    )
    hubs, n_rows = materialize_measuring(
        hubs.toDF("group", "hub", "n").where("n > 1"), F.max("n")
    )
    spokes = salted_join(members, hubs, ["group"], n_rows=n_rows or 0).where(
        "draw != hub.draw"
    )
    return _compare_pairs(spokes.withColumn("a", col("hub.b")))


def _multi_account_block_members(sightings: DataFrame) -> DataFrame:
    """Return the members of multi-account blocks, using the minimum account ID for each profile."""
    profiles = sightings.groupBy("profile").agg(
        *[F.min(c).alias(c) for c in ("account", "draw")]
    )
    members = assign_blocks(materialize(profiles))
    account = xxhash64("account")
    blocks = members.groupBy("block").agg(
        F.count("*").alias("n"), F.min(account) < F.max(account)
    )
    multi_account_blocks = blocks.toDF("block", "n", "is_mixed").where("is_mixed")
    return materialize(
        join_summary(members, multi_account_blocks, ["block"], "n", "left_semi")
    )


def _join_key_part(attr: str, case: str, side: str) -> Column:
    """Return the join key part for ``attr`` in a match case, or null if ``side`` cannot meet it."""
    value = col("profile")[attr]
    affix_length = lit(_AFFIX_LENGTH)
    is_short = F.length(value) <= 2 * affix_length
    parts = {
        _EQUAL: value,
        _BEGIN: left(value, affix_length),
        _END: right(value, affix_length),
    }
    return when(is_short, "") if case == side else parts.get(case, lit(""))


def _compare_candidate_pairs(
    members: DataFrame, requirements: list[tuple[str, ...]]
) -> DataFrame:
    """Compare members from different accounts that share a block and meet a requirement."""

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        keys = []
        for index, cases in enumerate(requirements):
            parts = [
                _join_key_part(attr, case, side)
                for attr, case in zip(_BEST_CASES, cases)
            ]
            has_all_parts = all_of(map(isnotnull, parts))
            keys.append(when(has_all_parts, xxhash64("block", lit(index), *parts)))
        join_key = explode(array(*keys).cast("array<long>")).alias("key")
        return df.select(struct("account", "profile").alias(side), join_key).dropna()

    # Exclude each block's most frequent account from one side to avoid joining it with itself.
    # Every cross-account pair has a member outside that account, so no pair is lost.
    per_account = members.groupBy("block", xxhash64("account").alias("busiest")).count()
    top_accounts = per_account.groupBy("block").agg(
        max_by("busiest", "count"), F.sum("count")
    )
    joined = join_summary(
        members, top_accounts.toDF("block", "busiest", "n"), ["block"], "n"
    )
    other_members = joined.where(xxhash64("account") != col("busiest"))
    pairs = grid_join(
        build_join_side(other_members, "a"), build_join_side(members, "b"), "key"
    )
    return _compare_pairs(pairs.where("a.account != b.account"))


def _augment_with_typos(patterns: DataFrame) -> DataFrame:
    """Expand each pattern into typo variants, splitting its ``weight`` by `_TYPO_TRANSITIONS`."""
    for feature, transitions in _TYPO_TRANSITIONS.items():
        variants = explode_rows(
            {feature: col(feature) * factor, "weight": col("weight") * probability}
            for factor, probability in transitions.items()
        )
        patterns = patterns.select(*patterns.drop(feature, "weight").columns, variants)
    return patterns


def _fit(examples: DataFrame) -> MatchModel | None:
    """Fit a model on labelled pairs, or return None if either class is missing."""
    features = {name: _fill_missing_feature(name) for name in FEATURES}
    # The features have low cardinality, so any number of examples reduces to a few hundred patterns.
    label, count = col("label"), col("count")
    patterns, n_positive, n_negative = materialize_measuring(
        examples.withColumns(features).groupBy("label", *FEATURES).count(),
        F.sum(label * count),
        F.sum((1 - label) * count),
    )
    if not (n_positive and n_negative):
        return None
    positives = patterns.where(label == 1).withColumn("weight", count / n_positive)
    negatives = patterns.where(label == 0).withColumn("weight", count / n_negative)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    assembled = assembler.transform(
        _augment_with_typos(positives).unionByName(negatives)
    )
    lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    model = LogisticRegression(
        weightCol="weight",
        regParam=0.001,
        maxIter=30,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(assembled.coalesce(1))
    return MatchModel(model.intercept, tuple(map(float, model.coefficients)))


def match_accounts(stored: DataFrame, min_probability: float = 0.5) -> MatchResult:
    """Propose account pairs for manual review before the scope of a legal request is extended.

    A pair is proposed if it reaches ``min_probability`` or if the accounts share a private email
    address. Each pair includes the features of its best-matching profiles. Accounts with identical
    profiles are paired with one representative, so use `connected_components` to get all accounts
    of a person. ``match_probability`` assumes equal class priors; use it for ranking, not as a
    calibrated probability.
    """
    sightings = materialize(extract_observations(stored))
    members = _multi_account_block_members(sightings)
    groups = (sightings, "account"), (sightings, "profile"), (members, "block")
    tasks = [partial(_compare_star_pairs, *group) for group in groups]
    by_account, by_profile, by_block = run_in_parallel(stored.sparkSession, *tasks)
    same_account = col("src") == col("dst")
    compared = materialize(
        by_account.union(by_profile.union(by_block).where(~same_account).distinct())
    )
    labelled = compared.withColumn("label", same_account.cast("int"))
    is_held_out = pmod(xxhash64("dst"), _HELD_OUT_FOLDS) == 0

    probability = lit(None).cast("double")
    rates = {}
    if model := _fit(labelled.where(~is_held_out)):
        probability = model.probability(FEATURES)
        is_match = probability >= min_probability
        rates_df = (
            labelled.where(is_held_out).groupBy("label").agg(avg(is_match.cast("int")))
        )
        rates = dict(rates_df.collect())
        candidates = _compare_candidate_pairs(
            members, model.requirements(min_probability)
        )
        compared = compared.union(candidates.where(is_match))
    log.info(
        "held-out recall %s, look-alikes let through %s", rates.get(1), rates.get(0)
    )

    best_match = F.max(struct(probability.alias("match_probability"), *FEATURES)).alias(
        "best"
    )
    scored_pairs = compared.where(~same_account).groupBy("src", "dst").agg(best_match)
    email_pairs = (
        build_email_edges(stored).distinct().withColumn("shares_address", lit(True))
    )
    pairs = scored_pairs.join(email_pairs, ["src", "dst"], "full").select(
        col("src").alias("reviewer_id"),
        col("dst").alias("other_reviewer_id"),
        col("shares_address").isNotNull().alias("shares_address"),
        "best.*",
    )
    proposed = pairs.where(
        (col("match_probability") >= min_probability) | col("shares_address")
    )
    return MatchResult(proposed, rates.get(1), rates.get(0), model)
