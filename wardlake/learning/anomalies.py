"""Per-server anomaly scoring for web requests.

Each request is described by a few features, such as its path and the special characters in its
query string. A server's baseline counts distinct visitors rather than requests, so a scanner cannot
make its probes look normal by repeating them. Baselines of servers with few visitors are smoothed
towards the global distribution.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    floor,
    greatest,
    length,
    lit,
    log,
    log2,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    when,
    xxhash64,
)

from wardlake.functions.text import null_to_empty
from wardlake.functions.web import percent_decode, uri_path, uri_query
from wardlake.operators.joins import lookup_join
from wardlake.runtime.scratch import materialize

# Weight of the global prior, as a pseudo-count of visitors per server.
_PRIOR_VISITOR_COUNT = 20


def _special_characters(text: Column) -> Column:
    """Return the distinct characters in the decoded text that plain form fields don't contain."""
    special_chars = regexp_replace(percent_decode(text), r"[\p{L}\p{N}=&_-]+", "")
    return sort_array(array_distinct(split(special_chars, "")))


def _length_bucket(text: Column) -> Column:
    return floor(log(4.0, length(null_to_empty(text)) + 16))


def _feature_columns() -> dict[str, Column]:
    uri, body = col("uri"), col("request_body")
    return {
        "method": col("http_method"),
        "port": col("dst_port"),
        "path": regexp_replace(uri_path(uri), "[0-9]+", "0"),
        "parameters": regexp_replace(uri_query(uri), "=[^&]*", ""),
        "query_symbols": _special_characters(uri_query(uri)),
        "body_symbols": _special_characters(body),
        "uri_size": _length_bucket(uri),
        "body_size": _length_bucket(body),
        "status": col("status_code"),
    }


def _compute_surprisal(requests: DataFrame) -> DataFrame:
    """Return ``bits`` per (server, trait, value): -log2 of the smoothed fraction of visitors."""
    visitor_counts = (
        requests.select("server", "visitor").distinct().groupBy("server").count()
    )
    total_visitors = visitor_counts.agg(F.sum("count")).scalar()
    server_counts = materialize(
        requests.select(
            "server", "visitor", posexplode("traits").alias("trait", "value")
        )
        .distinct()
        .groupBy("server", "trait", "value")
        .agg(count("*").alias("here"))
    )
    global_counts = server_counts.groupBy("trait", "value").agg(
        F.sum("here").alias("everywhere")
    )
    prior_count = _PRIOR_VISITOR_COUNT * col("everywhere") / total_visitors
    probability = (col("here") + prior_count) / (col("count") + _PRIOR_VISITOR_COUNT)
    joined = lookup_join(
        lookup_join(server_counts, global_counts, ["trait", "value"]),
        visitor_counts,
        ["server"],
    )
    return joined.select(
        "server", "trait", "value", log2(1 / probability).alias("bits")
    )


def score_requests(audit: DataFrame) -> DataFrame:
    """Assign each audit record an anomaly ``score``, the total surprisal of its features in bits.

    ``main_trait`` names the top contributing feature, to help analysts interpret the score.
    """
    features = _feature_columns()
    output_columns = [
        "arrival_seq",
        "event_id",
        "src_ip",
        "dst_ip",
        "http_method",
        "uri",
    ]
    requests = materialize(
        audit.select(
            *output_columns,
            xxhash64("dst_ip").alias("server"),
            xxhash64("src_ip").alias("visitor"),
            array(*map(xxhash64, features.values())).alias("traits"),
        )
    ).withColumn("shape", xxhash64("server", "traits"))

    # Deduplicate so that each feature vector is scored only once per server.
    distinct_vectors = requests.select("shape", "server", "traits").distinct()
    feature_values = distinct_vectors.select(
        "shape", "server", posexplode("traits").alias("trait", "value")
    )
    surprisals = [
        F.max(when(col("trait") == i, col("bits"))) for i in range(len(features))
    ]
    top_feature_index = array_position(array(*surprisals), greatest(*surprisals)).cast(
        "int"
    )
    scores = (
        lookup_join(
            feature_values,
            _compute_surprisal(requests),
            ["server", "trait", "value"],
            "left",
        )
        .groupBy("shape")
        .agg(
            reduce(operator.add, surprisals).alias("score"),
            element_at(lit(list(features)), top_feature_index).alias("main_trait"),
        )
    )
    return lookup_join(
        requests.select(*output_columns, "shape"), scores, ["shape"], "left"
    ).drop("shape")
