"""Category classification and topic clustering of article text.

Feature hashing uses a fixed number of features, so model size does not grow with the archive.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    StringIndexer,
    VarianceThresholdSelector,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from facetwire.analytics.news import get_latest_articles
from facetwire.functions.formats import string_or_empty
from facetwire.functions.text import words
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.ranking import top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize

log = logging.getLogger(__name__)

N_FEATURES = 2**16
TEST_DAYS = 14
MIN_WORD_WEIGHT = 1e-3


class CategoryModelResult(NamedTuple):
    predictions: DataFrame
    test_accuracy: float | None


def article_words() -> Column:
    """Return the distinct words of an article's title and description, tokenized separately."""
    return array_union(
        words(string_or_empty("title")), words(string_or_empty("description"))
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol="counts", numFeatures=N_FEATURES, binary=True
    )


def train_category_model(
    news_lines: DataFrame, output_dir: str, test_days: int = TEST_DAYS
) -> CategoryModelResult:
    """Train a classifier, holding out the last `test_days`, and predict every article's category.

    Saves the model to `<output_dir>/model` and its test accuracy to `<output_dir>/accuracy`.
    Complement naive Bayes trains in one pass and handles class imbalance well.
    """
    label = nullif(lower("category"), lit(""))
    is_recent = (
        datediff(scalar_aggregate(news_lines, F.max("file_day")), "first_day")
        < test_days
    )
    split = (
        when(label.isNull(), "unlabelled").when(is_recent, "test").otherwise("train")
    )
    examples = materialize(
        get_latest_articles(news_lines).select(
            "link",
            split.alias("split"),
            label.alias("label"),
            article_words().alias("words"),
        )
    )
    train_df = examples.filter(col("split") == "train")
    if train_df.isEmpty():
        return CategoryModelResult(
            examples.drop("words").withColumn("predicted", lit(None).cast("string")),
            None,
        )

    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train_df)
    # Drop zero-variance features: smoothing over unused hash buckets would favour the majority class.
    selector = VarianceThresholdSelector(featuresCol="counts", outputCol="varying").fit(
        _build_hashing_tf().transform(train_df)
    )
    features_col = "varying" if selector.selectedFeatures else "counts"
    stages = [
        _build_hashing_tf(),
        selector,
        NaiveBayes(featuresCol=features_col, labelCol="class", modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    model.save(f"{output_dir}/model")

    predictions = materialize(
        model.transform(examples).select("link", "split", "label", "predicted")
    )
    is_correct = (col("label") == col("predicted")).cast("int")
    metrics = predictions.filter(col("split") == "test").agg(
        count("*").alias("n"), avg(is_correct).alias("accuracy")
    )
    metrics.write.json(f"{output_dir}/accuracy")
    n_tested, accuracy = metrics.first()
    log.info("category accuracy on %d test article(s): %s", n_tested, accuracy)
    return CategoryModelResult(predictions, accuracy)


def predict_categories(news_lines: DataFrame, artifact_dir: str) -> DataFrame:
    """Predict categories for new articles using the model saved by `train_category_model`."""
    model = PipelineModel.load(f"{artifact_dir}/model")
    return model.transform(
        get_latest_articles(news_lines).withColumn("words", article_words())
    ).select("link", "predicted")


def discover_topics(
    news_lines: DataFrame, n_topics: int = 10, n_words: int = 10, seed: int = 1
) -> DataFrame:
    """Return each article's topic and the topic's top words, using cosine k-means on TF-IDF vectors."""
    tokenized_df = (
        get_latest_articles(news_lines)
        .select("link", article_words().alias("words"))
        .filter(size("words") > 0)
    )
    articles = materialize(tokenized_df)
    if articles.isEmpty():
        assignments = articles.withColumn("topic", lit(0))
    else:
        counts = _build_hashing_tf().transform(articles)
        # A word in every article has zero IDF, which could yield a zero vector with undefined cosine distance.
        idf_weights = IDF(inputCol="counts").fit(counts).idf.toArray() + MIN_WORD_WEIGHT
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(idf_weights),
            inputCol="counts",
            outputCol="features",
        )
        vectors = idf_scaler.transform(counts)
        kmeans = KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            initMode="random",
            seed=seed,
            predictionCol="topic",
        )
        # Run until the centroids converge, with effectively no iteration limit.
        kmeans.setMaxIter(2**31 - 1)
        assignments = materialize(
            kmeans.fit(vectors).transform(vectors).select("link", "words", "topic")
        )
    enriched_df = skew_aware_join(
        assignments, materialize(_top_words(assignments, n_words)), ["topic"]
    )
    return enriched_df.select(
        "link", size("words").alias("n_words"), "topic", "top_words"
    )


def _top_words(assignments: DataFrame, n_words: int) -> DataFrame:
    """Return each topic's top words, favouring those common in its articles and rare in others."""
    counts = (
        assignments.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    score = col("count") * (
        col("count") / F.sum("count").over(Window.partitionBy("word"))
    )
    top_words = top_k(
        counts.withColumn("strength", score),
        ["topic"],
        [desc("strength"), "word"],
        n_words,
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )
