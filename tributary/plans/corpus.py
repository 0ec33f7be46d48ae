"""Queries over the text corpus (``corpus_lines``) and word-vector lookups
(``lookup_words``)."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import corpus as cp
from tributary.session import scratch_path
from tributary.sources.tables import read_table

MIN_COUNT = 5
VECTOR_SIZE = 100
WINDOW = 5
STEP = 0.025
ITERATIONS = 1
SEED = 42
SYNONYMS = 5
#: Word vectors are trained in this many tasks, or more where a task would
#: hold over TASK_BYTES of text.
TRAINING_TASKS, TASK_BYTES = 16, 16 << 20


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return cp.token_counts(cp.token_rows(_lines(spark, root)))


def tokenize_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every corpus line: line_id, pos, token."""
    return cp.token_rows(_lines(spark, root))


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and holding lines of every distinct token."""
    return _counts(spark, root)


def frequent_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens occurring more than twice."""
    return _counts(spark, root).where(F.col("count") > 2).select("token", "count")


def corpus_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Tokens kept by word-vector training: at least five occurrences."""
    return _counts(spark, root).where(F.col("count") >= MIN_COUNT).select("token", "count")


def unknown_lookup_words(spark: SparkSession, root: str) -> DataFrame:
    """Lookup words (taken exactly) that are not vocabulary tokens."""
    vocab = corpus_vocabulary(spark, root).select(F.col("token").alias("word"))
    return read_table(spark, root, "lookup_words").join(vocab, "word", "left_anti") \
        .select("lookup_id", "word")


VECTORS_SCHEMA = "word string, vector array<double>"
SYNONYMS_SCHEMA = "lookup_id bigint, word string, pos int, synonym string, similarity double"


def _has_vocabulary(spark: SparkSession, root: str, sample: int = 1000) -> bool:
    """Whether any token reaches the minimum count. A token that does so in a few
    lines settles it; all lines are counted only if none does."""
    lines = _lines(spark, root)
    often = lambda some: cp.token_rows(some).groupBy("token").count().where(F.col("count") >= MIN_COUNT)
    return not (often(lines.limit(sample)).isEmpty() and often(lines).isEmpty())


def _train(spark: SparkSession, root: str):
    """Fit the skip-gram model on the tokenised corpus. The number of tasks
    grows with the text, so that none takes longer on a larger corpus."""
    lines = _lines(spark, root)
    size = lines.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return cp.fit_word_vectors(cp.tokenize(lines), "tokens", VECTOR_SIZE, WINDOW, STEP, ITERATIONS,
                               MIN_COUNT, SEED, max(TRAINING_TASKS, -(-size // TASK_BYTES)))


def word_vectors_fit(spark: SparkSession, root: str) -> DataFrame:
    """Train word vectors and save the model under the shared checkpoint
    folder; one row per vocabulary word: word, vector (no rows when no token
    reaches the minimum count)."""
    if not _has_vocabulary(spark, root):
        return spark.createDataFrame([], VECTORS_SCHEMA)
    path = scratch_path(spark, "word-vector-model")
    _train(spark, root).save(path)
    return cp.vector_table(Word2VecModel.load(path))


def similar_words_from(spark: SparkSession, root: str, vectors_path: str) -> DataFrame:
    """Train, save the vectors at ``vectors_path``, and list the five nearest
    vocabulary words of every known lookup word from the saved vectors."""
    if not _has_vocabulary(spark, root):
        spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(vectors_path)
        return spark.createDataFrame([], SYNONYMS_SCHEMA)
    vectors = cp.save_vectors(_train(spark, root), vectors_path)
    return cp.lookup_synonyms(vectors, read_table(spark, root, "lookup_words"))


def similar_words(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest vocabulary words for every known lookup word; the vectors
    are saved to a fresh table under the shared checkpoint folder."""
    return similar_words_from(spark, root, scratch_path(spark, "word-vectors"))


def search_corpus_lines_from(spark: SparkSession, root: str, vectors_path: str) -> DataFrame:
    """Train, save the vectors at ``vectors_path``, and list the five corpus
    lines closest in meaning to every known lookup word."""
    if not _has_vocabulary(spark, root):
        spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(vectors_path)
        return spark.createDataFrame([], "lookup_id bigint, pos int, line_id bigint, similarity double")
    model = _train(spark, root)
    vectors = cp.save_vectors(model, vectors_path)
    return cp.search_lines(model, cp.tokenize(_lines(spark, root)), vectors, read_table(spark, root, "lookup_words"))


def search_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The five corpus lines closest in meaning to every known lookup word; the
    vectors are saved to a fresh table under the shared checkpoint folder."""
    return search_corpus_lines_from(spark, root, scratch_path(spark, "word-vectors"))


def all_synonyms_from(spark: SparkSession, root: str, vectors_path: str) -> DataFrame:
    """Train, save the vectors at ``vectors_path``, and list the five nearest
    other words of every vocabulary word from the saved vectors."""
    if not _has_vocabulary(spark, root):
        spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(vectors_path)
        return spark.createDataFrame([], "word string, pos int, synonym string, similarity double")
    vectors = cp.save_vectors(_train(spark, root), vectors_path)
    return cp.nearest_words(vectors, vectors, SYNONYMS)


def word_vectors_all_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest other words for every vocabulary word."""
    return all_synonyms_from(spark, root, scratch_path(spark, "word-vectors"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over views named like the
# tables.

TOKENS_CTE = """
split_lines AS (
    SELECT line_id,
           CASE WHEN text = '' THEN ['']
                WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS toks
    FROM corpus_lines),
tokens AS (
    SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
    FROM split_lines),
token_counts AS (
    SELECT token, count(*) AS count, count(DISTINCT line_id) AS lines FROM tokens GROUP BY token)"""

TOKENIZE_CORPUS_LINES_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, token FROM tokens"

CORPUS_TOKEN_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT token, count, lines FROM token_counts"

FREQUENT_CORPUS_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT token, count FROM token_counts WHERE count > 2"

CORPUS_VOCABULARY_SQL = f"WITH {TOKENS_CTE} SELECT token, count FROM token_counts WHERE count >= 5"

UNKNOWN_LOOKUP_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT lookup_id, word FROM lookup_words
WHERE word NOT IN (SELECT token FROM token_counts WHERE count >= 5)
"""
