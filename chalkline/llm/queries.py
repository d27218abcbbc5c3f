"""Queries that run each corpus operator with its production parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Texts and token ids are
reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.decontamination import find_contamination
from chalkline.llm.frames import read_table, settle, text_bytes
from chalkline.llm.labels import is_in_fold
from chalkline.llm.neighbours import quantise, find_top_inner_products
from chalkline.llm.packing import tokenize_and_chunk, pack_chunks
from chalkline.llm.quality import fit_quality, score_quality
from chalkline.llm.repeats import remove_duplicate_substrings
from chalkline.llm.sharding import shard_by_hilbert_curve
from chalkline.llm.simhash import find_near_duplicate_groups
from chalkline.llm.token_files import read_token_files, write_token_files
from chalkline.llm.tokens import get_tokenizer_path
from chalkline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chalkline.llm.urls import classify_urls, extract_page_text, count_words
from chalkline.storage import resolve_output_folder

MIN_REPEAT_BYTES = 100
SHINGLE_WORDS, FINGERPRINT_DISTANCE = 3, 3
BENCHMARK_NGRAM_SIZE = 10
SEQUENCE_TOKENS, END_ID = 2048, 0
TOXIC_FROM, GOOD_FROM = 0.7, 0.3

# (number of folds, index of the fold held out from training)
TOXICITY_HELD_OUT = (3, 1)
QUALITY_HELD_OUT = (5, 0)

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB SQL reference implementations of two of the queries, which the tests compare against.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT is_item, id, place, size, run[1:size] AS phrase
    FROM onward JOIN sizes ON size <= len(run) AND (NOT is_item OR size = least(n, 10))
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.size)) AS place
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document removal counts and the remainder's SHA-256."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    Ties are broken by text checksum first, which keeps identical texts together. Shards are balanced by row count
    rather than bound to a key, so ``grown_shard`` is null. A document's size is its byte length plus 16, and a
    null text is treated as empty.
    """
    size = (F.length(text_bytes()).cast("long") + 16).alias("size")
    crc = F.crc32(text_bytes()).alias("text_crc32")
    metadata_df = settle(
        read_table(spark, folder, "documents").select(
            "doc_id", "lang", "source", size, crc
        )
    )
    sharded_df = shard_by_hilbert_curve(
        metadata_df, ["lang", "source", "size"], shards, ["text_crc32", "doc_id"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_in_fold(*held_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(
    score_col: str, threshold: float, held_out: tuple[int, int]
) -> list[Column]:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        is_in_fold(*held_out).alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    ]


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the grammar-based toxicity model on the folder's labels, excluding the held-out third."""
    labels = _load_training_labels(spark, folder, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label (score >= 0.7) and held-out flag."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored_df.select(
        *_prediction_columns("toxicity", TOXIC_FROM, TOXICITY_HELD_OUT), "n_clauses"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label (score >= 0.3) and held-out flag."""
    docs = read_table(spark, folder, "documents")
    network = fit_quality(
        docs, _load_training_labels(spark, folder, "quality", QUALITY_HELD_OUT)
    )
    return score_quality(docs, network).select(
        _prediction_columns("quality", GOOD_FROM, QUALITY_HELD_OUT)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts of words covered by benchmark 10-grams, and the SHA-256 of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, BENCHMARK_NGRAM_SIZE).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the words in its URL, segmented with the pages' vocabulary."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages,
        count_words(pages.select(extract_page_text("html").alias("text"))),
        URL_RULES,
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's start, token count and token id CRC-32."""
    output_path = str(resolve_output_folder(spark, output_dir))
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), output_path, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents into chunks of at most 2,048 tokens, each with the CRC-32 of its token ids."""
    chunks = tokenize_and_chunk(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document chunk after best-fit packing into 2,048-token sequences."""
    chunks = build_token_chunks(read_table(spark, folder, "documents"), tokenizer_dir)
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)
