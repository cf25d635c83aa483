"""Per-client behaviour features, behaviour clusters and a bot classifier.

Features come from partially aggregated group-bys, so a busy client costs one row
per task; Spark ML then fits the models on the executors: k-means for clusters, a
random forest for bots and for labels that no longer fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.functions import predicates as Q

# Words that automated clients commonly put in their user agent.
AUTOMATION_AGENT_PATTERN = (
    r"(?i)(bot|crawl|spider|scan|probe|monitor|uptime|fetch|python|curl|wget|okhttp|"
    r"http-?client|java/|go-http|libwww|headless)"
)

FEATURES = (
    "log_requests",
    "distinct_path_ratio",
    "automation_agent_share",
    "no_agent_share",
    "client_error_share",
    "server_error_share",
    "static_share",
    "non_get_share",
    "head_share",
    "log_requests_per_hour",
    "active_hour_share",
    "night_share",
    "log_mean_bytes",
    "distinct_agents",
    "top_path_share",
)


def client_rows(lines: DataFrame) -> DataFrame:
    """The columns that client features need, of parsed lines with a client.

    ``lines`` holds the parsed request columns plus the raw ``value``. Store the
    result before ``client_features``, which reads it several times.
    """
    return lines.where(F.col("is_parsed") & (F.col("ip") != "")).select(
        "ip", "path", "method", "status", "size", "event_time", Q.user_agent(F.col("value")).alias("agent")
    )


def client_features(rows: DataFrame) -> DataFrame:
    """One row per client of ``client_rows``, with numeric features of volume,
    timing, status mix, paths and user agents.

    Every group-by keeps plain counts: requests per client, and the distinct
    (client, path), (client, hour) and (client, agent) pairs.
    """
    agent, status, hour = F.col("agent"), F.col("status"), P.utc_hour(F.col("event_time"))

    def share(condition: Column) -> Column:
        return F.count(F.when(condition, 1)) / F.count(F.lit(1))

    totals = rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        share(agent.rlike(AUTOMATION_AGENT_PATTERN)).alias("automation_agent_share"),
        share(agent.isin("", "-")).alias("no_agent_share"),
        share(Q.in_range(status, Q.CLIENT_ERROR_RANGE)).alias("client_error_share"),
        share(Q.in_range(status, Q.SERVER_ERROR_RANGE)).alias("server_error_share"),
        share(Q.is_static_file(F.col("path"))).alias("static_share"),
        share(F.col("method") != "GET").alias("non_get_share"),
        share(F.col("method") == "HEAD").alias("head_share"),
        share(P.utc_hour_of_day(F.col("event_time")) < 6).alias("night_share"),
        F.avg("size").alias("mean_bytes"),
        ((F.unix_seconds(F.max(hour)) - F.unix_seconds(F.min(hour))) / 3600 + 1).alias("span_hours"),
    )
    paths = rows.groupBy("ip", "path").count().groupBy("ip").agg(F.count(F.lit(1)).alias("paths"), F.max("count").alias("top_path"))
    hours = rows.select("ip", hour.alias("hour")).distinct().groupBy("ip").agg(F.count("hour").alias("hours"))
    agents = rows.select("ip", "agent").distinct().groupBy("ip").agg(F.count("agent").cast("double").alias("distinct_agents"))
    requests = F.col("requests")
    return totals.join(paths, "ip").join(hours, "ip").join(agents, "ip").select(
        "ip",
        "requests",
        F.log1p(requests).alias("log_requests"),
        (F.col("paths") / requests).alias("distinct_path_ratio"),
        "automation_agent_share",
        "no_agent_share",
        "client_error_share",
        "server_error_share",
        "static_share",
        "non_get_share",
        "head_share",
        F.log1p(requests / F.greatest("hours", F.lit(1))).alias("log_requests_per_hour"),
        (F.col("hours") / F.col("span_hours")).alias("active_hour_share"),
        "night_share",
        F.log1p(F.greatest("mean_bytes", F.lit(0.0))).alias("log_mean_bytes"),
        "distinct_agents",
        (F.col("top_path") / requests).alias("top_path_share"),
    ).fillna(0.0, subset=list(FEATURES))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def ip_behavior_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Behaviour clusters of clients by k-means on standardised features:
    ip, cluster, requests and the features that characterise a cluster."""
    pipeline = Pipeline(
        stages=[
            _assembler(),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "ip",
        F.col("cluster").cast("int").alias("cluster"),
        "requests",
        "automation_agent_share",
        "client_error_share",
        "static_share",
        "distinct_path_ratio",
        "log_requests_per_hour",
    )


def _bot_forest(labelled: DataFrame, seed: int) -> PipelineModel | None:
    """A random forest learned from features with is_bot; None if a class is missing.

    Classes are weighted to balance, so that a score of 0.5 is even odds.
    """
    labelled = labelled.withColumn("label", F.col("is_bot").cast("double"))
    balance = labelled.agg(F.avg("label")).first()[0]
    if balance in (None, 0.0, 1.0):
        return None
    weight = F.when(F.col("label") == 1.0, 0.5 / balance).otherwise(0.5 / (1.0 - balance))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight",
        numTrees=100, maxDepth=6, minInstancesPerNode=2, seed=seed,
    )
    return Pipeline(stages=[_assembler(), forest]).fit(labelled.withColumn("weight", weight))


def _bot_score() -> Column:
    return vector_to_array(F.col("probability"))[1]


def bot_client_classifier(
    features: DataFrame, labels: DataFrame, seed: int = 11, threshold: float = 0.5
) -> DataFrame:
    """Score every client as automated or human: ip, is_bot_pred, score.

    The forest learns from the labelled clients (exact ip match; labels of
    clients without parsed lines are unused).
    """
    model = _bot_forest(features.join(labels.select("ip", "is_bot"), "ip"), seed)
    if model is None:
        raise ValueError("training needs labelled clients of both classes")
    return model.transform(features).select("ip", (_bot_score() >= threshold).alias("is_bot_pred"), _bot_score().alias("score"))


def rows_since_label(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Parsed lines of labelled clients from the moment of their label on."""
    since = labels.where("labeled_at is not null").select("ip", "labeled_at")
    return lines.join(since, "ip").where("event_time >= labeled_at").drop("labeled_at")


def client_label_drift(features: DataFrame, labels: DataFrame, folds: int = 5, seed: int = 11) -> DataFrame:
    """Labelled clients, and whether their behaviour fits the other label better.

    ``features`` describe the behaviour since the label. Each client is judged by a
    forest that learned from other clients only, so a wrong label can't vouch for
    itself. Columns: ip, is_bot, requests, drifted, score (0 to 1, the odds of the
    other label). Without clients of both labels to learn from, none has drifted.
    """
    labelled = features.join(labels.select("ip", "is_bot"), "ip").withColumn("fold", F.pmod(F.xxhash64("ip"), F.lit(folds)))
    judged = []
    for fold in range(folds):
        model = _bot_forest(labelled.where(F.col("fold") != fold), seed)
        clients = labelled.where(F.col("fold") == fold)
        score = F.lit(0.0)
        if model is not None:
            clients = model.transform(clients)
            score = F.when(F.col("is_bot"), 1 - _bot_score()).otherwise(_bot_score())
        judged.append(clients.select("ip", "is_bot", "requests", (score > 0.5).alias("drifted"), score.alias("score")))
    return reduce(DataFrame.union, judged)
