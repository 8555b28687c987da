"""Classify sources as attackers from web traffic features alone, using alerts as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log1p,
)

from wardlake.functions.addresses import ip_to_long, is_external
from wardlake.functions.web import uri_path
from wardlake.runtime.scratch import materialize
from wardlake.triage.alerts import get_active_attackers, is_attack_candidate

# Sources are split into this many folds, one of which is held out as the test set.
TEST_FOLDS = 5

_REG_PARAM = 0.003
_MAX_ITERATIONS = 25
_INJECTION_PATTERN = r"""['"<>;|(]|\.\.|%[0-9A-Fa-f]"""


def fraction_where(condition: Column) -> Column:
    """Aggregate the fraction of rows that satisfy a condition, treating null as false."""
    return count_if(condition) / count("*")


def build_traffic_features(audit: DataFrame) -> DataFrame:
    """Build a ``features`` array per external source. The IP address itself is not a feature."""
    status = col("status_code")
    method = col("http_method")
    uri = col("uri")
    is_error = status.rlike(r"\A[45]")
    features = array(
        fraction_where(is_error),
        fraction_where(status == "404"),
        fraction_where(status.isin("401", "403")),
        fraction_where(method == "POST"),
        fraction_where(~method.isin("GET", "POST")),
        fraction_where(uri.contains("?")),
        fraction_where(uri.rlike(_INJECTION_PATTERN)),
        fraction_where(col("request_body").rlike(_INJECTION_PATTERN)),
        log1p(count("*")),
        log1p(count_if(is_error)),
        log1p(approx_count_distinct(uri_path(uri), 0.15)),
        log1p(approx_count_distinct("dst_ip", 0.15)),
    )
    return (
        audit.filter(is_external("src_ip"))
        .groupBy("src_ip")
        .agg(features.alias("features"))
    )


def _fit_probability_column(train_df: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression over ``features``."""
    positives, total = train_df.agg(count_if("is_attacker"), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    examples = train_df.select(
        array_to_vector("features"), col("is_attacker").cast("double")
    )
    estimator = LogisticRegression(regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS)
    model = estimator.fit(examples.toDF("features", "label"))
    terms = (get("features", i) * float(w) for i, w in enumerate(model.coefficients))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_sources(audit: DataFrame, alerts: DataFrame) -> DataFrame:
    """Predict each external source's probability of triggering alerts, using logistic regression.

    ``is_attacker`` is the label and ``is_test`` flags the held-out sources. If the training set
    does not contain both classes, every source is scored with its Laplace-smoothed attacker rate.
    """
    attackers = get_active_attackers(alerts.filter(is_attack_candidate()))
    sources = materialize(
        build_traffic_features(audit)
        .join(attackers.withColumn("is_attacker", lit(True)), "src_ip", "left")
        .fillna(False, ["is_attacker"])
        .withColumn("is_test", ip_to_long("src_ip") % TEST_FOLDS == 0)
    )
    score = _fit_probability_column(sources.filter(~col("is_test")))
    return sources.select("src_ip", "is_attacker", "is_test", score.alias("score"))
