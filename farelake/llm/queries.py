"""Preconfigured queries that run the operators on a parquet directory with production settings.

Each query takes `(spark, data_dir)` and returns one row per document, with digests in place of long
texts so that runs can be compared. Each `_SQL` constant is the DuckDB equivalent of the preceding
function, written against views named after the tables.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2

from farelake.llm import bpe
from farelake.llm.columns import sanitize_text, word_count
from farelake.llm.language import identify_language, train_language_model
from farelake.llm.lines import drop_duplicate_lines
from farelake.llm.mixing import Source, Weights, mix_sources
from farelake.llm.near_duplicates import find_near_duplicate_groups
from farelake.llm.passages import remove_repeated_passages
from farelake.llm.search import quantize, top_inner_products
from farelake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from farelake.queries.inputs import read_table
from farelake.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"

# The mix targets 1.5 times the corpus size, with at most two copies of any document.
MIX_EPOCHS = 1.5
MIX_MAX_COPIES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return bpe.BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def mix_weights(sources: list[Source]) -> Weights:
    return dict(zip(sources, cycle([5, 2, 1])))


def assign_fold(n_folds: int) -> Column:
    """Assign each document a fold for holdout splits, stable across tables and runs."""
    return crc32(col("doc_id").cast("string")) % n_folds


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out the first of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return train_toxicity(read_texts(spark, data_dir), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text as BPE tokens and decode them again."""
    encoded = bpe.encode(read_texts(spark, data_dir), load_tokenizer(), decoded=True)
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix with source weights 5, 2, 1, 5, ..."""
    size = word_count(sanitize_text("text")).alias("size")
    doc_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    mixed = mix_sources(doc_sizes, mix_weights, MIX_EPOCHS, MIX_MAX_COPIES)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all passages of at least 35 words that occur more than once in the corpus."""
    deduped = remove_repeated_passages(read_texts(spark, data_dir), window=35)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


PASSAGE_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM docs
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
    FROM words
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity and locate its offending sentences, using a 20% holdout."""
    scored = score_toxicity(read_texts(spark, data_dir), fit_toxicity(spark, data_dir))
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "offending")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(quantized.filter("vec_id % 50 = 0"), quantized, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.75 on five-word shingles) and keep one per group."""
    return find_near_duplicate_groups(read_texts(spark, data_dir))


NEAR_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared.n >= 75 * (one.n + other.n - shared.n)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other_id FROM reach JOIN links ON one_id = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of at least ten characters from all but the first document containing them."""
    deduped = drop_duplicate_lines(
        read_texts(spark, data_dir), min_documents=2, min_length=10
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10
              AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc, doc_id
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language and flag poor matches as rejected, using a 25% holdout."""
    model = train_language_model(
        read_documents(spark, data_dir).filter(assign_fold(4) != 2)
    )
    return identify_language(read_texts(spark, data_dir), model).select(
        "doc_id",
        assign_fold(4).eqNullSafe(2).alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )
