"""Corpus tokenisation, token statistics and skip-gram word vectors."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import split_on_space
from tributary.operators.points import top_k_cosine_blocks


def tokenize(lines: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the space-split token array of ``text`` (order, case, punctuation
    and empty tokens kept; trailing empty tokens dropped)."""
    return lines.withColumn(out, split_on_space(F.col(text)))


def token_rows(lines: DataFrame, key: str = "line_id", text: str = "text") -> DataFrame:
    """One row per token: key, pos (0-based) and token."""
    return (lines.select(key, F.posexplode(split_on_space(F.col(text))).alias("pos", "token"))
                 .select(key, F.col("pos").cast("int").alias("pos"), "token"))


def token_counts(tokens: DataFrame, key: str = "line_id") -> DataFrame:
    """Per distinct token: occurrences and lines holding it. Counted per
    (token, line) first, so a very frequent token is pre-aggregated on the
    map side in both steps."""
    per_line = tokens.groupBy("token", key).agg(F.count(F.lit(1)).alias("_n"))
    return (per_line.groupBy("token")
                    .agg(F.sum("_n").cast("bigint").alias("count"),
                         F.count(F.lit(1)).alias("lines")))


def fit_word_vectors(sentences: DataFrame, tokens: str = "tokens", vector_size: int = 100,
                     window: int = 5, step: float = 0.025, iterations: int = 1,
                     min_count: int = 5, seed: int = 42,
                     num_partitions: int = 16) -> Word2VecModel:
    """Skip-gram word vectors (Mikolov et al. 2013) with MLlib.

    The vocabulary is counted in a distributed pass; training runs in
    ``num_partitions`` tasks whose updates are averaged after each pass.
    More partitions train faster on large corpora and change the vectors, so
    the number is a parameter and does not follow the cluster's size.
    Sentences are never cut, however long.
    """
    w2v = Word2Vec(vectorSize=vector_size, windowSize=window, stepSize=step, maxIter=iterations,
                   minCount=min_count, seed=seed, numPartitions=num_partitions, maxSentenceLength=2**31 - 1, inputCol=tokens,
                   outputCol="_sentence_vector")
    return w2v.fit(sentences.select(tokens))


def vector_table(model: Word2VecModel) -> DataFrame:
    """The model's vectors as (word, vector array<double>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def save_vectors(model: Word2VecModel, path: str) -> DataFrame:
    """Write the model's vectors as a parquet table at ``path`` and return
    the table read back, so that every later step uses the saved vectors."""
    spark = model.getVectors().sparkSession
    vector_table(model).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def nearest_words(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` (word, vector), the k nearest other words of
    ``vectors`` by cosine: word, pos, synonym, similarity."""
    best = top_k_cosine_blocks(vectors.select(F.col("word").alias("item_id"), "vector"),
                               queries.select(F.col("word").alias("query_id"), "vector"), k)
    return best.select(F.col("query_id").alias("word"), "pos", F.col("item_id").alias("synonym"), "similarity")


def lookup_synonyms(vectors: DataFrame, lookups: DataFrame, k: int = 5) -> DataFrame:
    """For each lookup row whose word is in the vocabulary, its k nearest
    vocabulary words: lookup_id, word, pos, synonym, similarity."""
    best = nearest_words(vectors, vectors.join(lookups, "word", "left_semi"), k)
    return (lookups.join(best, "word")
                   .select("lookup_id", "word", "pos", "synonym", "similarity"))


def search_lines(model: Word2VecModel, sentences: DataFrame, vectors: DataFrame, lookups: DataFrame, k: int = 5,
                 key: str = "line_id") -> DataFrame:
    """For each lookup row whose word is in the vocabulary, the ``k`` rows of
    ``sentences`` closest to it in meaning: lookup_id, pos, ``key`` and
    similarity, the cosine between the word's vector and the mean vector of the
    sentence's vocabulary words. Sentences whose mean is zero are left out.

    ``sentences`` has the token column that ``model`` was trained on.
    """
    lines = model.transform(sentences).select(F.col(key).alias("item_id"), vector_to_array(model.getOutputCol()).alias("vector"))
    asked = vectors.join(lookups, "word").select(F.col("lookup_id").alias("query_id"), "vector")
    best = top_k_cosine_blocks(lines.where(F.exists("vector", lambda x: x != 0)), asked, k, exclude_self=False)
    return best.select(F.col("query_id").alias("lookup_id"), "pos", F.col("item_id").alias(key), "similarity")
