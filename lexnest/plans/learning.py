"""Models over the export, trained and applied with Spark ML (JVM-side, distributed).

* ``predict_precedential_status``: logistic regression on the court and on counts; learns Published versus Unpublished from labelled cases
  and predicts cases whose status is Unknown or missing.
* ``opinion_topic_groups``: LDA topics over opinion word counts; each opinion gets its dominant
  topic and the topic's leading words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.functions import array_len, words
from lexnest.operators.graph import require_checkpoint_dir
from lexnest.plans.text_mining import distinct_texted_opinions

LABELS = ("Published", "Unpublished")
TARGET_STATUSES = ("Unknown",)


def status_features(records: DataFrame) -> DataFrame:
    """One feature row per case id: court and counts.

    The words of a case say nothing about its status beyond its court, and in a model they outweigh
    the features that do.
    """
    features = records.select(
        "id",
        "precedential_status",
        F.coalesce("court_type", F.lit("?")).alias("court_type_f"),
        F.coalesce("court_full_name", F.lit("?")).alias("court_f"),
        F.log1p(F.greatest(F.coalesce("citation_count", F.lit(0)), F.lit(0)).cast("double")).alias("log_cites"),
        array_len("opinions").cast("double").alias("n_opinions"),
        array_len("citations").cast("double").alias("n_citations"),
    )
    return features.dropDuplicates(["id"])


def status_pipeline() -> Pipeline:
    stages = [
        StringIndexer(inputCols=["court_type_f", "court_f"], outputCols=["ct_i", "c_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["ct_i", "c_i"], outputCols=["ct_v", "c_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["ct_v", "c_v", "log_cites", "n_opinions", "n_citations"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=60),
    ]
    return Pipeline(stages=stages)


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("precedential_status").isin(*LABELS)).withColumn(
        "label", (F.col("precedential_status") == LABELS[1]).cast("double")
    )


def fit_status_model(train: DataFrame):
    return status_pipeline().fit(labelled(train))


def apply_status_model(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    p_unpublished = vector_to_array("probability")[1]
    return scored.select(
        "id",
        F.when(p_unpublished > 0.5, F.lit(LABELS[1])).otherwise(F.lit(LABELS[0])).alias("predicted"),
        F.greatest(p_unpublished, 1 - p_unpublished).alias("probability"),
    )


def predict_precedential_status(records: DataFrame) -> DataFrame:
    """Predicted status (and its probability) for every case whose status is Unknown or null."""
    require_checkpoint_dir(records.sparkSession)
    feats = status_features(records).checkpoint()
    model = fit_status_model(feats)
    targets = feats.where(
        F.col("precedential_status").isNull() | F.col("precedential_status").isin(*TARGET_STATUSES)
    )
    return apply_status_model(model, targets)


TOPICS = 8
TOPIC_TERMS = 8
# Words are counted in this many buckets, so the model keeps its size however many words there are.
WORD_BUCKETS = 1 << 16


def opinion_topic_groups(opinions: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """Each opinion's dominant LDA topic, its weight and the topic's leading words.

    Every word counts.  A bucket of words is named by its most frequent one.  An opinion without
    words has no topic.
    """
    spark = opinions.sparkSession
    require_checkpoint_dir(spark)
    bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("string")
    texts = distinct_texted_opinions(opinions).select("opinion_id", words("opinion_text").alias("tokens"))
    kept = StopWordsRemover(inputCol="tokens", outputCol="kept").transform(texts).select("opinion_id", "kept").checkpoint()
    docs = kept.where(F.size("kept") > 0).select("opinion_id", F.transform("kept", bucket).alias("buckets"))
    counts = CountVectorizer(inputCol="buckets", outputCol="features", vocabSize=WORD_BUCKETS, minDF=1.0)
    lda = LDA(k=k, maxIter=20, seed=seed, optimizer="online", featuresCol="features")
    model = Pipeline(stages=[counts, lda]).fit(docs)
    vocab = model.stages[0].vocabulary
    leading = [
        (int(r["topic"]), place, vocab[i])
        for r in model.stages[1].describeTopics(TOPIC_TERMS).collect()
        for place, i in enumerate(r["termIndices"])
    ]
    places = F.broadcast(spark.createDataFrame(leading, "topic int, place int, bucket string"))
    names = (
        kept.select(F.explode("kept").alias("word"))
        .groupBy("word")
        .count()
        .withColumn("bucket", bucket(F.col("word")))
        .groupBy("bucket")
        .agg(F.max_by("word", F.struct("count", "word")).alias("word"))
    )
    terms = F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda t: t["word"])
    topic_terms = names.join(places, "bucket").groupBy("topic").agg(terms.alias("top_terms"))
    mix = vector_to_array(F.col("topicDistribution"))
    scored = model.transform(docs).select(
        "opinion_id", (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic"), F.array_max(mix).alias("weight")
    )
    named = scored.join(F.broadcast(topic_terms), "topic")
    return kept.select("opinion_id").join(named, "opinion_id", "left").select("opinion_id", "topic", "weight", "top_terms")
