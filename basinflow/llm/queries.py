"""Predefined `(spark, data_dir)` queries that run each corpus operator on its full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    length,
    lower,
    lpad,
    sha2,
)

from basinflow.llm.clustering import cluster_vectors, exact_sum
from basinflow.llm.embedding_dedup import group_similar_vectors
from basinflow.llm.html_text import extract_main_text
from basinflow.llm.language import fit_language_model, identify_languages
from basinflow.llm.licenses import scan_licenses
from basinflow.llm.mixing import ADDED_COLUMNS, mix_sources
from basinflow.llm.packing import fill_sequences, pack_documents
from basinflow.llm.pii import detect_pii, fit_span_model, format_spans
from basinflow.llm.pii_candidates import RULES
from basinflow.llm.pii_examples import generate_example_sentences
from basinflow.llm.simhash import group_near_duplicates
from basinflow.llm.tables import read_corpus_table
from basinflow.llm.top_k import quantize, top_inner_products
from basinflow.llm.toxicity import (
    THRESHOLD,
    ClassifierChain,
    fit_classifier_chain,
    score_categories,
)
from basinflow.llm.warc import (
    MAX_RECORD_BYTES,
    read_archives,
    resolve_revisits,
    write_archives,
)
from basinflow.storage import materialize, scratch_path


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every license notice and grant in the documents, with its position and matched text."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by quantized inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=20,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the minimum id in its near-duplicate group.

    Groups are connected components, with edges between fingerprints at a Hamming distance of at most 4.
    """
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    root = output_dir or scratch_path(spark, "warc")
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"), root, min_revisit_bytes=0
    )
    records = resolve_revisits(
        read_archives(
            manifest, root, with_payload=False, max_record_bytes=MAX_RECORD_BYTES
        )
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents, marked `held_out`, is excluded from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents by source and pack them, in mix order, into padded sequences of token ids for training."""
    return fill_sequences(
        mix_sources(read_corpus_table(spark, data_dir, "documents")), order="position"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9), group, and group representative flag."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with nearly balanced sources, using each document at most twice."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *ADDED_COLUMNS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `is_toxic` flag with its toxicity and spam probabilities."""
    scored_docs = score_categories(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_chain(spark, data_dir),
    )
    is_toxic = (col("toxic_probability") > THRESHOLD).alias("is_toxic")
    return scored_docs.select(
        "doc_id", is_toxic, "toxic_probability", "spam_probability"
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three k-means iterations (k=16) on the quantized vectors and return assignments, distances and inertias."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    clustering = cluster_vectors(vectors, dimensions=64, k=16, rounds=3, seed=1)
    clusters = materialize(clustering.clusters(), "clusters")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clusters.select(exact_sum("inertia")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, with per-kind counts and a digest of the rule matches.

    `n_selected` counts the spans selected by the model, and `n_added` counts those that no rule matched.
    """
    model = fit_span_model(generate_example_sentences(spark))
    detections = detect_pii(read_corpus_table(spark, data_dir, "documents"), model)
    count_exprs = (
        f"bigint(size(filter(base, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in RULES
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.by_rule)")
    ).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        expr("bigint(size(array_compact(spans.probability))) AS n_selected"),
        expr("bigint(size(spans) - size(base)) AS n_added"),
    )


def fit_corpus_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels: first spam (defined as quality 0), then toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    return fit_classifier_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )
