"""Word-vector job: tokenise the corpus, train skip-gram vectors, save them
as a table and list the five nearest words of every lookup word.

Outputs under ``--output``: ``vectors`` (word, vector), ``unknown_lookups``
(lookup words outside the vocabulary, which the lookup cannot answer),
``synonyms`` (lookup_id, word, pos, synonym, similarity) and ``lines``
(text: ``<synonym> <similarity>``).
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tributary.jobs.cli import log, parser, session
from tributary.operators import corpus as cp
from tributary.plans.corpus import (ITERATIONS, MIN_COUNT, SEED, STEP, SYNONYMS, VECTOR_SIZE,
                                    WINDOW)
from tributary.sources.tables import read_table


def main(argv=None) -> int:
    p = parser(__doc__)
    p.add_argument("--partitions", type=int, default=16, help="Word2Vec training partitions")
    args = p.parse_args(argv)
    spark = session(args, "similar-words")
    out = args.output.rstrip("/")
    sentences = cp.tokenize(read_table(spark, args.input, "corpus_lines"))
    model = cp.fit_word_vectors(sentences, "tokens", VECTOR_SIZE, WINDOW, STEP, ITERATIONS,
                                MIN_COUNT, SEED, args.partitions)
    vectors = cp.save_vectors(model, f"{out}/vectors")
    lookups = read_table(spark, args.input, "lookup_words")
    unknown = lookups.join(vectors.select("word"), "word", "left_anti").select("lookup_id", "word")
    unknown.write.parquet(f"{out}/unknown_lookups")
    missing = spark.read.parquet(f"{out}/unknown_lookups")
    log.warning("%d lookup words are not in the vocabulary, for example %s (all in %s/unknown_lookups)",
                missing.count(), [r["word"] for r in missing.orderBy("lookup_id").take(20)], out)
    cp.lookup_synonyms(vectors, lookups, SYNONYMS).write.parquet(f"{out}/synonyms")
    syn = spark.read.parquet(f"{out}/synonyms")
    syn.orderBy("lookup_id", "pos").select(
        F.concat_ws(" ", "synonym", F.col("similarity").cast("string")).alias("line")) \
        .write.text(f"{out}/lines")
    return 0


if __name__ == "__main__":
    sys.exit(main())
