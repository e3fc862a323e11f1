"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables. All but the
last return rows of `docs`. Each stage's output is materialized as Parquet before the next reads it, so executor loss
never reruns a completed stage.

No stage truncates long texts, and empty input gives empty output. All but the last pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.llm.language import fit_language_model, filter_by_language
from basinflow.llm.mixing import MixtureConfig, mix_rows, restore_positions
from basinflow.llm.packing import pack_sequences, packed_length
from basinflow.llm.queries import fit_corpus_chain
from basinflow.llm.simhash import drop_near_duplicates
from basinflow.llm.tables import read_corpus_table
from basinflow.llm.toxicity import drop_toxic
from basinflow.storage import intermediates, materialize, release

# A fixed block count lets the packing stage reconstruct the mixture order from the sampled documents alone.
MIXTURE = MixtureConfig(n_blocks=4096)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted to the corpus labels.

    Without labels, all rows are kept. Null or empty texts are scored at the base rate; duplicates get the same result.
    """
    return drop_toxic(docs, fit_corpus_chain(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match any language labelled in `docs`."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, and deduplicate identical rows.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, repeating their documents up to twice.

    Null is treated as a separate source. Null or empty texts have zero weight and are sampled along with their block.
    """
    return mix_rows(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences, with sequence IDs in mixture order.

    A document that appears twice is packed twice. A null or empty text contributes only its end-of-text token.
    """
    return pack_sequences(
        restore_positions(docs, MIXTURE, "doc_id", packed_length("text")),
        order="position",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the sequence placement of each chunk of the retained documents.

    A stage's output is deleted once the next is written, so scratch space holds at most two copies of the texts.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        with intermediates() as scope:
            previous_docs, docs = docs, scope.keep(
                materialize(stage(spark, docs, sf_dir), name)
            )
        if stage_index:
            release(previous_docs)
    return docs
