"""Learned jobs over incidents with Spark ML: fraud-use scoring and attack-type imputation.

Features are the incident's categorical columns, case-folded and trimmed so
that 'Yes', ' Yes' and 'YES' count as one level, plus the parsed year and the
order of magnitude of the parsed user count as levels of their own. Levels are hashed
to a fixed number of indicators, so no list of values is gathered however many
spellings the feed holds, and every row can be scored. The classifier is a naive Bayes
model: its fit is a single aggregation pass (per-class counts of every indicator,
partial in every task), with no iterations over the data, and the model is a small
matrix, so neither training rows nor scores pass through the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.functions.text import is_known, parse_user_count, parse_year
from breachlake.schema import INCIDENT_COLUMNS

# Columns describing the breached organisation and the attack.
CONTEXT_COLUMNS = [
    "critical_industry",
    "organisation_size",
    "sector",
    "country",
    "improper_network_segmentation",
    "inappropriate_remote_access",
    "absence_of_encryption",
    "restructuring_after_attack",
    "ransom_paid",
    "attacker",
    "names_exposed",
    "address_leaked",
    "pii_exposed",
    "credit_card_details_leaked",
    "ssn_taxid_leaked",
]

FRAUD_FEATURES = CONTEXT_COLUMNS + ["attack_type", "attack_vector"]
ATTACK_TYPE_FEATURES = CONTEXT_COLUMNS + ["attack_vector", "subsequent_fraudulent_use_of_data"]
MISSING_LEVEL = "(missing)"

#: Indicators that the levels of all features are hashed to.
INDICATORS = 1 << 13
#: Attack types with at least this share of the typed rows are common: there are at most 200, and only these are predicted.
COMMON_SHARE = 0.005


def _level(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(F.when(value != "", value), F.lit(MISSING_LEVEL)))


def with_features(raw: DataFrame, categorical: list[str]) -> DataFrame:
    """Raw incident rows plus ``_levels``, the row's level of every feature.

    Levels: every categorical column folded, the parsed year, and the user
    count's number of decimal digits (or missing).
    """
    users = parse_user_count(F.col("number_of_users_affected"))
    # digits of the count, sign dropped (abs() would overflow on the smallest BIGINT)
    digits = F.length(F.regexp_replace(users.cast("string"), "^-", ""))
    levels = [_level(c, F.lower(F.trim(F.col(c)))) for c in categorical]
    levels += [_level("users_band", digits.cast("string")), _level("year", parse_year(F.col("year")).cast("string"))]
    return raw.withColumn("_levels", F.array(*levels))


def _fit(training: DataFrame, smoothing: float) -> PipelineModel:
    hashed = HashingTF(inputCol="_levels", outputCol="_features", numFeatures=INDICATORS, binary=True)
    classifier = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[hashed, classifier]).fit(training)


def fraud_use_model(raw: DataFrame, smoothing: float = 0.1):
    """Fit a model of 'Yes' against 'No' fraud outcomes; returns the fitted pipeline."""
    outcome = F.col("subsequent_fraudulent_use_of_data")
    featured = with_features(raw.select(*INCIDENT_COLUMNS), FRAUD_FEATURES)
    training = featured.where(outcome.isin("Yes", "No")).withColumn(
        "_label", (outcome == "Yes").cast("double")
    )
    return _fit(training, smoothing)


def fraud_scores(raw: DataFrame, model=None) -> DataFrame:
    """Every feed row, unchanged, plus ``fraud_score`` in [0, 1]: the modelled chance of fraud use.

    Trains on the rows with a known outcome unless a fitted model is given.
    The score is a deterministic function of the row, so equal rows get equal
    scores.
    """
    rows = raw.select(*INCIDENT_COLUMNS)
    model = model or fraud_use_model(rows)
    scored = model.transform(with_features(rows, FRAUD_FEATURES))
    return scored.select(
        *INCIDENT_COLUMNS, vector_to_array("probability")[1].cast("double").alias("fraud_score")
    )


class AttackTypeModel(NamedTuple):
    """A fitted classifier and the attack types that its predictions number."""

    classifier: PipelineModel
    types: list[str]


def _folded_type() -> Column:
    return F.when(is_known("attack_type"), F.lower(F.trim("attack_type")))


def type_spellings(raw: DataFrame) -> DataFrame:
    """A row per known attack type: ``folded``, its most used spelling ``type`` (ties to the smallest), its ``rows``."""
    counts = raw.where(is_known("attack_type")).groupBy(_folded_type().alias("folded"), "attack_type").count()
    most_used = F.min(F.struct(-F.col("count"), F.col("attack_type").alias("type")))["type"]
    return counts.groupBy("folded").agg(most_used.alias("type"), F.sum("count").alias("rows"))


def common_types(spellings: DataFrame) -> dict[str, str]:
    """The folded form and spelling of every common attack type."""
    least = spellings.agg(F.sum("rows") * COMMON_SHARE).first()[0]
    return {r.folded: r.type for r in spellings.where(F.col("rows") >= least).orderBy("folded").collect()} if least else {}


def attack_type_model(raw: DataFrame, smoothing: float = 0.1) -> AttackTypeModel | None:
    """Fit a model of the common attack types; None when no row has a known type."""
    common = common_types(type_spellings(raw))
    if not common:
        return None
    label = F.array_position(F.array(*map(F.lit, common)), _folded_type()) - 1
    labelled = raw.select(*INCIDENT_COLUMNS, label.cast("double").alias("_label")).where("_label >= 0")
    return AttackTypeModel(_fit(with_features(labelled, ATTACK_TYPE_FEATURES), smoothing), list(common.values()))


def canonical_attack_types(raw: DataFrame) -> DataFrame:
    """Rows with ``_type``: the known attack type in its most common spelling.

    Spellings that differ only in case or outer spaces are one type; its
    canonical spelling is the one most rows use (ties to the smallest text).
    The common types, which nearly all rows have, are replaced in place; only rows of
    rarer types are joined with their spellings, so no hot type is shuffled.
    """
    spellings = type_spellings(raw)
    common = common_types(spellings)
    folded = _folded_type()
    names = F.create_map(*(F.lit(x) for pair in common.items() for x in pair)) if common else F.lit(None).cast("map<string,string>")
    is_rare = folded.isNotNull() & ~folded.isin(*common)
    rare = raw.where(is_rare).withColumn("folded", folded).join(spellings.withColumnRenamed("type", "_type"), "folded")
    return raw.where(~is_rare | folded.isNull()).withColumn("_type", names[folded]).unionByName(rare.select(*raw.columns, "_type"))


def attack_type_imputation(raw: DataFrame, model: AttackTypeModel | None = None, min_confidence: float = 0.5) -> DataFrame:
    """Every feed row plus the attack type filled in where it is 'NA' or missing.

    Output columns: the 22 raw columns, ``attack_type_filled`` (the canonical
    known type, or the predicted one), ``imputed`` (true where predicted) and
    ``confidence`` (the predicted type's probability; 1.0 for known types). A type
    predicted with less than ``min_confidence`` stays open: ``attack_type_filled`` is
    NULL and ``imputed`` false. So do all when the feed has no known type to learn from;
    ``confidence`` is then NULL.
    """
    rows = raw.select(*INCIDENT_COLUMNS)
    model = model or attack_type_model(rows)
    canonical = canonical_attack_types(rows)
    if model:
        scored = model.classifier.transform(with_features(canonical, ATTACK_TYPE_FEATURES))
        predicted = F.element_at(F.array(*map(F.lit, model.types)), F.col("prediction").cast("int") + 1)
        confidence = F.array_max(vector_to_array("probability"))
    else:
        scored, predicted, confidence = canonical, F.lit(None).cast("string"), F.lit(None).cast("double")
    known = F.col("_type").isNotNull()
    return scored.select(*INCIDENT_COLUMNS, "_type", F.when(known, 1.0).otherwise(confidence).alias("confidence"), predicted.alias("_predicted")).select(
        *INCIDENT_COLUMNS,
        F.coalesce("_type", F.when(F.col("confidence") >= min_confidence, F.col("_predicted"))).alias("attack_type_filled"),
        (~known & F.coalesce(F.col("confidence") >= min_confidence, F.lit(False))).alias("imputed"),
        "confidence",
    )
