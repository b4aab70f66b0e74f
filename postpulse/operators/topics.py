"""Topics of posts, found by the words that posts share.

Each post becomes a vector of its words, rare words weighing more, and k-means
groups the vectors by angle, so that long and short posts count alike.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOPICS = 50
# Words share this many places, so that the topics' centres have a fixed size.
WORD_PLACES = 1 << 13
STEPS = 15
# Added to each weight: a post of words that all posts have still needs a direction.
LEAST_WEIGHT = 0.01
# Each step holds the vectors of a task in memory, 12 bytes a word.
WORDS_PER_TASK = 10_000_000


def in_even_parts(posts: DataFrame) -> DataFrame:
    """``posts`` dealt out so that a task holds about ``WORDS_PER_TASK`` words at most; few words stay as they lie."""
    words = posts.agg(F.sum(F.size("words"))).first()[0] or 0
    if words <= WORDS_PER_TASK:
        return posts
    return posts.repartition(max(words // WORDS_PER_TASK + 1, posts.sparkSession.sparkContext.defaultParallelism))


def with_topics(posts: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``posts`` with ``topic``, a number below ``topics``; null where the array ``words`` is empty.

    ``posts`` is read in every step, so it should be a stored table.  All posts
    take part in finding the topics.
    """
    wordless = posts.where("size(words) = 0").withColumn("topic", F.lit(None).cast("int"))
    worded = posts.where("size(words) > 0")
    if worded.isEmpty():
        return wordless
    hashing = HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="words", outputCol="held")
    counted = hashing.transform(worded)
    rarity = IDF(inputCol="held").fit(counted).idf.toArray()
    weights = ElementwiseProduct(scalingVec=Vectors.dense(rarity + LEAST_WEIGHT), inputCol="held", outputCol="features")
    learned = weights.transform(hashing.transform(in_even_parts(worded.select("words"))))
    model = KMeans(k=topics, distanceMeasure="cosine", maxIter=STEPS, seed=1, predictionCol="topic").fit(learned.select("features"))
    return model.transform(weights.transform(counted)).select(*posts.columns, "topic").unionByName(wordless)


def typical_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per topic the ``k`` words that set it apart: ``topic, rank, word, posts``.

    A word counts by the posts of the topic that hold it, times the log of how
    much more often it is held there than in all posts.
    """
    held = posts.where("topic is not null").select("topic", F.explode(F.array_distinct("words")).alias("word"))
    counts = held.groupBy("topic", "word").agg(F.count("*").alias("posts"))
    sizes = posts.where("topic is not null").groupBy("topic").agg(F.count("*").alias("size"))
    everywhere = counts.groupBy("word").agg(F.sum("posts").alias("all_posts"))
    total = sizes.agg(F.sum("size").alias("total"))
    joined = counts.join(everywhere, "word").join(F.broadcast(sizes.crossJoin(total)), "topic")
    scored = joined.withColumn("weight", F.expr("posts * ln((posts / size) / (all_posts / total))"))
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("topic", "rank", "word", "posts")
