from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from basinflow.llm import queries
from basinflow.storage import materialize, release, scratch_root
from tests.llm.support import (
    SCHEMAS,
    frame,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

# The insult is made up for the test.
INSULT = "blorgish zibbet"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    languages = enumerate(["north", "south", "east"] * 40)
    clean = [
        (
            doc_id,
            generate_text(doc_id, 200, lang),
            lang,
            "web" if doc_id % 4 else "books",
        )
        for doc_id, lang in languages
    ]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 150)} {INSULT}", "north", "web")
        for doc_id in range(200, 240)
    ]
    unknown_language = [
        (300, None, "north", "web"),
        (301, "", None, None),
        (302, "12 34", "north", ""),
        (303, "漢", None, ""),
    ]
    edge_cases = [
        (None, generate_text(400, 80), None, None),
        (401, generate_text(401, 12_000), "north", "web"),
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1], "south", "books"),
        (501, edge_cases[1][1] + " ru", "north", "web"),
    ]
    rows = clean + toxic + unknown_language + edge_cases + duplicates
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id, *_ in (clean + toxic)[::2]]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs_df = with_conflicting_columns(frame(spark, rows, SCHEMAS["documents"]))
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        id_counts_by_stage.append(
            Counter(
                row.doc_id
                for row in docs_df.collect()
                if not row.asDict().get("token_start")
            )
        )

    expected = [
        clean + unknown_language + edge_cases + duplicates,
        clean + edge_cases + duplicates,
        clean + edge_cases,
    ]
    assert id_counts_by_stage[:3] == [
        Counter(doc_id for doc_id, *_ in stage_rows) for stage_rows in expected
    ]
    mixed_counts, packed_counts = id_counts_by_stage[3:]
    assert (
        set(mixed_counts) < set(id_counts_by_stage[2])
        and max(mixed_counts.values()) == 2
        and all(mixed_counts[doc_id] for doc_id in range(0, 120, 4))
    )
    assert packed_counts == mixed_counts

    scratch_dir = Path(scratch_root(spark))
    scratch_table_counts = []
    existing_paths = set(scratch_dir.iterdir())

    def count_and_release(table):
        scratch_table_counts.append(len(set(scratch_dir.iterdir()) - existing_paths))
        release(table)

    monkeypatch.setattr(corpus_pipeline, "release", count_and_release)
    assert Counter(corpus_pipeline.run(spark, corpus_dir).collect()) == Counter(
        docs_df.collect()
    )
    assert (
        scratch_table_counts == [2] * 4
        and len(set(scratch_dir.iterdir()) - existing_paths) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.exact_top_k,
        queries.simhash_groups,
        queries.warc_round_trip,
        queries.language_id,
        queries.best_fit_packing,
        queries.mixed_sequences,
        queries.html_main_text,
        queries.embedding_groups,
        queries.temperature_mix,
        queries.toxicity_scores,
        queries.personal_data,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
