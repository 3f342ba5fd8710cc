"""Learned jobs over the incident feed of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlake.operators import clusters, learning
from breachlake.plans.incident_jobs import incidents, raw_feed


def fraud_use_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its modelled chance that the stolen data is used for fraud."""
    return learning.fraud_scores(raw_feed(spark, data_dir))


def attack_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its attack type, predicted where the feed says 'NA' or nothing."""
    return learning.attack_type_imputation(raw_feed(spark, data_dir))


def organisation_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct organisation spelling with the cluster of spellings it belongs to."""
    return clusters.organisation_name_clusters(incidents(spark, data_dir))
