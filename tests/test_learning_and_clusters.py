from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from breachlake.operators import learning
from breachlake.operators.clusters import organisation_core, organisation_name_clusters
from breachlake.plans.incident_jobs import incidents, raw_feed
from breachlake.schema import INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA


def test_fraud_scores_rank_known_outcomes(spark, sf01):
    raw = raw_feed(spark, sf01)
    scored = learning.fraud_scores(raw).cache()
    assert scored.count() == raw.count()
    assert scored.columns == INCIDENT_COLUMNS + ["fraud_score"]
    assert scored.where(F.col("fraud_score").isNull() | (F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    outcome = F.col("subsequent_fraudulent_use_of_data")
    labelled = scored.where(outcome.isin("Yes", "No")).withColumn("label", (outcome == "Yes").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.70
    # equal rows, equal scores
    spread = scored.groupBy(*INCIDENT_COLUMNS).agg(F.countDistinct("fraud_score").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_fraud_model_generalises_to_held_out_rows(spark, sf01):
    raw = raw_feed(spark, sf01)
    train, test = raw.randomSplit([0.75, 0.25], seed=11)
    model = learning.fraud_use_model(train)
    outcome = F.col("subsequent_fraudulent_use_of_data")
    held = learning.fraud_scores(test, model).where(outcome.isin("Yes", "No"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(
        held.withColumn("label", (outcome == "Yes").cast("double"))
    )
    assert auc >= 0.65


def test_attack_type_imputation_beats_majority_on_held_out_rows(spark, sf01):
    raw = raw_feed(spark, sf01)
    known = raw.where(F.col("attack_type").isNotNull() & (F.col("attack_type") != "NA"))
    train, test = known.randomSplit([0.75, 0.25], seed=5)
    model = learning.attack_type_model(train)
    hidden = test.withColumn("truth", F.col("attack_type")).withColumn("attack_type", F.lit("NA"))
    filled = learning.attack_type_imputation(hidden.drop("truth"), model)
    joined = filled.join(hidden.select(*INCIDENT_COLUMNS[:12], "summary", "truth").dropDuplicates(), [*INCIDENT_COLUMNS[:12], "summary"])
    filled_in = joined.where("imputed")
    accuracy = filled_in.where(F.lower(F.trim("truth")) == F.lower("attack_type_filled")).count() / filled_in.count()
    assert filled_in.count() > 0.5 * joined.count()
    majority = test.groupBy(F.lower(F.trim("attack_type"))).count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority
    everything = learning.attack_type_imputation(raw, model)
    assert everything.where(F.col("attack_type_filled").isNull() != (F.col("confidence") < 0.5)).count() == 0
    assert everything.where(F.col("imputed") & (F.col("confidence") < 0.5)).count() == 0
    assert everything.count() == raw.count()


def test_name_core(spark):
    # Made-up organisation names.
    names = [" Hácy Störés ", "HACY STORES", "Hacy Stores, Inc.", "Hacy Stores & Co.", "Other Bank"]
    rows = spark.createDataFrame([(n,) for n in names], "organisation string")
    cores = [r.c for r in rows.select(organisation_core("organisation").alias("c")).collect()]
    assert cores[:4] == ["hacystores"] * 4 and cores[4] == "otherbank"


def test_clusters_link_variants_and_typos(spark):
    # Made-up organisation names: variants of two organisations and one typing slip.
    names = {
        "Belbri Gourkfiar County Council GmbH": 15,
        "Belbri Gourkfiar County Council GmbH ": 1,
        "BELBRI GOURKFIAR COUNTY COUNCIL": 2,
        "Belbri Gourkfair County Council": 1,
        "Bebrourk Stores LLC": 8,
        " bebrourk stores": 1,
        "Belbri Hospital": 1,
    }
    rows = [(n,) + ("x",) * 21 for n, k in names.items() for _ in range(k)]
    raw = spark.createDataFrame([(r[1],) + (r[0],) + r[2:] for r in rows], RAW_INCIDENT_SCHEMA)
    from breachlake.sources.feed import conform_incidents

    out = {r.organisation: r for r in organisation_name_clusters(conform_incidents(raw)).collect()}
    council = {out[n].cluster_id for n in names if "Belbri G" in n or "BELBRI" in n}
    assert len(council) == 1
    assert out["Belbri Gourkfiar County Council GmbH"].cluster_incidents == 19
    assert out["Belbri Gourkfiar County Council GmbH"].cluster_name == "Belbri Gourkfiar County Council GmbH"
    assert out["Bebrourk Stores LLC"].cluster_id == out[" bebrourk stores"].cluster_id
    assert out["Belbri Hospital"].cluster_spellings == 1
    assert out["Bebrourk Stores LLC"].cluster_id != out["Belbri Hospital"].cluster_id


def test_slips_link_names_of_every_length(spark):
    # Made-up organisation names.
    names = ["Orvla", "Ovrla", "Orvlla", "Orvly", "Orv", "Rov", "Norvane Harbour Trust", "Norvnae Harbuor Trust", "Depot 1234", "Depot 1324"]
    rows = spark.createDataFrame([(n,) for n in names], "organisation string")
    found = {r.organisation: r.cluster_id for r in organisation_name_clusters(rows).collect()}
    assert found["Orvla"] == found["Ovrla"] == found["Orvlla"]
    assert found["Norvane Harbour Trust"] == found["Norvnae Harbuor Trust"]
    assert len(set(found.values())) == 7


def test_rare_attack_types_keep_their_common_spelling(spark, sf001):
    # A made-up type, rarer than those a model is trained on.
    feed = raw_feed(spark, sf001)
    typed = feed.limit(3).withColumn("attack_type", F.when(F.monotonically_increasing_id() % 2 == 0, "Tidal Wipe").otherwise("tidal wipe "))
    many = feed.where("attack_type <> 'NA'").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
    types = learning.canonical_attack_types(many.union(typed)).where("lower(attack_type) like 'tidal%'")
    assert [r._type for r in types.collect()] == ["Tidal Wipe"] * 3


def test_attack_types_stay_open_without_any_known_type(spark, sf001):
    feed = raw_feed(spark, sf001).withColumn("attack_type", F.lit("NA"))
    filled = learning.attack_type_imputation(feed)
    assert filled.where("attack_type_filled is null and not imputed").count() == feed.count()


def test_clusters_cover_every_spelling(spark, odd_dir):
    rows = incidents(spark, odd_dir)
    out = organisation_name_clusters(rows)
    spellings = rows.where(F.col("organisation").isNotNull()).select("organisation").distinct().count()
    assert out.count() == spellings
    totals = out.groupBy("cluster_id").agg(F.sum("incidents").alias("s"), F.first("cluster_incidents").alias("c"))
    assert totals.where("s != c").count() == 0
