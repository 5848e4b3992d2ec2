"""Topic model over article text with MLlib: tokens, TF-IDF and latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def fit_topics(docs: DataFrame, k: int = 5, seed: int = 3, min_df: float = 2.0, max_df: float = 0.95,
               model_path: str | None = None) -> DataFrame:
    """Fit one k-topic model on ``docs`` (news_id, article_no, text) and return each row's mixture.

    TF-IDF follows the smoothed convention ln((1 + n) / (1 + df)) + 1 with
    L2-normalised rows: Spark's IDF gives the logarithm, and an elementwise
    product adds the term frequency once more.
    """
    spark = docs.sparkSession
    features = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="tf", minDF=min_df, maxDF=max_df,
                        vocabSize=2**31 - 1),
        IDF(inputCol="tf", outputCol="idf_part"),
    ]).fit(docs)
    idf_model = features.stages[-1]
    plus_one = Vectors.dense([w + 1.0 for w in idf_model.idf.toArray()])
    weighting = Pipeline(stages=[
        ElementwiseProduct(inputCol="tf", outputCol="tfidf", scalingVec=plus_one),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ])
    prepared = features.transform(docs)
    weighted_model = weighting.fit(prepared)
    weighted = weighted_model.transform(prepared)
    lda = LDA(k=k, seed=seed, maxIter=30, optimizer="online", subsamplingRate=1.0, featuresCol="features")
    lda_model = lda.fit(weighted)
    model = PipelineModel(stages=[*features.stages, *weighted_model.stages, lda_model])
    model.write().overwrite().save(model_path or scratch_path(spark, "news-topics-model"))
    distinct_text = docs.select("text").distinct()
    mixes = model.transform(distinct_text).select("text", vector_to_array("topicDistribution").alias("topic_mix"))
    # A text without any kept term says nothing about its topics: all are equally likely.
    even = F.array(*[F.lit(1.0 / k)] * k)
    mixes = mixes.withColumn("topic_mix", F.when(F.exists("topic_mix", lambda x: x > 0), F.col("topic_mix")).otherwise(even))
    top = F.array_position("topic_mix", F.array_max("topic_mix")) - 1
    return (docs.join(mixes, "text", "left")
                .select("news_id", "article_no", "topic_mix", top.cast("int").alias("top_topic")))

