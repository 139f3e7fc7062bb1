"""Type suggestions for untyped resources, using naive Bayes trained on the properties of typed resources.

The model is a DataFrame of counts, so neither the vocabulary nor the set of types has to fit on one machine. Resources
with the same feature set get the same suggestion, so each distinct set is scored only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import terms
from quadflow.operators import state
from quadflow.operators.lookup import fits_broadcast
from quadflow.operators.skew import skew_join, skew_join_many
from quadflow.sources.scratch import materialize, materialize_measured
from quadflow.vocabulary import names

# Number of feature hashing buckets. This bounds a resource's row size however many predicates it uses.
NUM_FEATURES = 1 << 18
HOLDOUT_MODULUS = 5
_SMOOTHING = 0.5
_COUNT_ROW_BYTES = 64
# Present on every resource, so its counts give the class priors and it makes every type a candidate.
_BIAS_FEATURE = -1


def examples(entries: DataFrame) -> DataFrame:
    """Return the `known_type` and `features` of each existing resource with at most one user-assigned type.

    The features are the resource's interaction model and predicates. User-assigned types are always excluded.
    """
    is_model = state.is_own_property(names().type, names().server_graph)
    is_label = state.is_own_property(names().type, names().user_graph) & terms.is_iri(
        F.col("o")
    )
    is_user_type = (F.col("p") == names().type) & (F.col("g") == names().user_graph)
    feature = F.when(
        ~is_user_type,
        F.pmod(F.hash("g", "p", F.when(is_model, F.col("o"))), F.lit(NUM_FEATURES)),
    )
    label = F.when(is_label, terms.strip_brackets(F.col("o")))
    return (
        state.replay(entries)
        .groupBy("resource_key")
        .agg(
            F.bool_or(is_model).alias("exists"),
            F.count(label).alias("type_count"),
            F.max(label).alias("known_type"),
            F.array_prepend(F.sort_array(F.collect_set(feature)), _BIAS_FEATURE).alias(
                "features"
            ),
        )
        .filter(F.col("exists") & (F.col("type_count") <= 1))
        .select("resource_key", "known_type", "features")
    )


def suggest_types(entries: DataFrame) -> DataFrame:
    """Predict a `suggested_type` and its `confidence` for untyped resources and a holdout set of typed ones."""
    resources = materialize(examples(entries))
    is_holdout = F.crc32(F.col("resource_key").cast("binary")) % HOLDOUT_MODULUS == 0
    is_training = F.col("known_type").isNotNull() & ~is_holdout
    to_score = resources.filter(~is_training)
    predictions = classify(
        to_score.select("features").distinct(), resources.filter(is_training)
    )
    return (
        skew_join(to_score, predictions, "features", how="left")
        .select("resource_key", "known_type", "suggested_type", "confidence")
        .fillna({"confidence": 0.0})
    )


def classify(feature_sets: DataFrame, training: DataFrame) -> DataFrame:
    """Return each feature set's most probable type and its posterior. Ties go to the type that sorts first."""
    feature = F.explode("features").alias("feature")
    count = F.col("count")
    is_prior = F.col("feature") == _BIAS_FEATURE
    counts, stats = materialize_measured(
        training.select("known_type", feature).groupBy("known_type", "feature").count(),
        features=F.size(F.collect_set("feature")),
        size=F.sum(F.octet_length("known_type") + _COUNT_ROW_BYTES),
    )
    # Penalize every feature as if it were unseen for the type, then add a correction for those seen in training.
    penalties = counts.groupBy("known_type").agg(
        F.log(F.sum(count) / _SMOOTHING + stats.features).alias("cost")
    )
    base_score = F.when(
        is_prior, F.log(count) - (F.size("features") - 1) * F.col("cost")
    )
    exploded = feature_sets.select("features", feature)
    model = counts.join(penalties, "known_type")
    # Common features are hot keys on both sides of this join.
    if fits_broadcast(counts.sparkSession, stats.size or 0):
        matched = exploded.join(F.broadcast(model), "feature")
    else:
        matched = skew_join_many(materialize(exploded), materialize(model), "feature")
    score = F.sum(base_score.otherwise(F.log1p(count / _SMOOTHING))).alias("score")
    scores = matched.groupBy("features", "known_type").agg(score)
    best = scores.groupBy("features").agg(
        F.min(F.struct(-F.col("score"), "known_type")).alias("best")
    )
    return (
        scores.join(best, "features")
        .groupBy("features", F.col("best.known_type").alias("suggested_type"))
        .agg(
            F.least(
                1 / F.sum(F.exp(F.col("score") + F.col("best.col1"))), F.lit(1.0)
            ).alias("confidence")
        )
    )
