"""Queries that run each corpus operator on its full input table, given a Spark session and the data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.llm import (
    hamming_search,
    jaccard_join,
    language,
    licenses,
    main_text,
    mixing,
    secret_scan,
    tokenizer,
    toxicity,
)
from motormart.llm.labelled_pages import generate_labelled_pages

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
LOW_QUALITY = "low_quality"
# Limit low-quality text to a small share and upsample low-resource languages.
MIXTURE_TARGETS = mixing.MixtureTargets(weights={LOW_QUALITY: 0.03}, smoothing=0.5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` with its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = tokenizer.round_trip(
        read_table(spark, sf_dir, "documents"), tokenizer.PieceModel.load(), packed=True
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / tokenizer.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all license notices in the documents."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with the labels of one of five folds ``held_out`` from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = language.detect_language(docs, language.train(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = main_text.extract_main_text(
        read_table(spark, sf_dir, "pages"),
        main_text.train(generate_labelled_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    n_bits = vectors.agg(F.greatest(F.max(F.size("embedding")), F.lit(1))).first()[0]
    code = hamming_search.sign_code(F.col("embedding"), n_bits)
    codes = vectors.select(F.col("vec_id").alias("id"), code.alias("code"))
    return hamming_search.find_nearest_neighbors(
        codes.where("id % 50 = 0"), codes, n_bits
    ).withColumnRenamed("id", "vec_id")


NEAREST_CODES_SQL = """
WITH codes AS (
    SELECT vec_id, list_transform(range(1, max(len(embedding)) OVER () + 1),
                                  lambda i: coalesce(embedding[i] > 0 AND NOT isnan(embedding[i]), false)::INT) AS signs
    FROM embeddings WHERE len(embedding) > 0
), bits AS (SELECT vec_id, array_to_string(signs, '')::BIT AS code FROM codes)
SELECT q.vec_id AS query_id, row_number() OVER nearer::INT AS rank, c.vec_id,
       bit_count(xor(q.code, c.code))::INT AS distance
FROM bits q, bits c
WHERE q.vec_id % 50 = 0
WINDOW nearer AS (PARTITION BY q.vec_id ORDER BY bit_count(xor(q.code, c.code)), c.vec_id)
QUALIFY rank <= 10
"""


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the pattern matches.

    A pattern's span covers the full match, so an assignment's span runs from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [rule.kind for rule in secret_scan.PATTERN_RULES]
    return secret_scan.find_secrets(
        read_table(spark, sf_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    config = jaccard_join.SimilarityConfig(shingle_words=3, threshold=0.9)
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, sf_dir, "documents"), config
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
                                                  lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS s
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s)
          GROUP BY ALL) common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 90 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS via FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, n AS n_shingles, min(via) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def fit_mixture(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit rates to ``MIXTURE_TARGETS``. A labelled document's domain is its language, unless it is low quality."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    model = mixing.train(docs, labelled_docs.withColumn("domain", domain))
    return mixing.fit_rates(
        mixing.predict_domain_posteriors(docs, model), model.classes, MIXTURE_TARGETS
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, fitted sampling rate and copy count."""
    mixture = fit_mixture(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    posterior_by_domain = F.map_from_arrays(
        F.lit(list(mixture.target)).cast("array<string>"), "posterior"
    )
    return mixing.with_copy_counts(mixture.rates).withColumn(
        "posterior", posterior_by_domain
    )
