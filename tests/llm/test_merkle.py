import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import array_join, expr

from basinflow.llm import merkle
from basinflow.llm.merkle import (
    audit_copy,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
    verify_documents,
)
from tests.llm.support import (
    SCHEMAS,
    collect_multiset,
    frame,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = SCHEMAS["documents"]


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof: the left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % fanout
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + fanout]),
                )
            )
        nodes, span = [
            sha256(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ], span * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout, hash_leaf=leaf_of):
    """Yield each document with its leaf hash, subroot, root and inclusion proof."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    trees = [
        build_merkle_tree([hash_leaf(*row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        yield from (
            (row, hash_leaf(*row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def assert_matches_reference(docs, rows, fanout):
    manifest = build_manifest(docs, fanout=fanout)
    steps = array_join("proof", " ")
    actual = manifest.select(
        "doc_id",
        "lang",
        "leaf",
        "subroot",
        "root",
        compute_root_from_proof("leaf"),
        steps,
        proof_digest(),
    )
    assert collect_multiset(actual) == Counter(
        (
            row[0],
            row[2],
            leaf,
            subroot,
            root,
            root,
            " ".join(map("*".join, proof)),
            sha256(*map("".join, proof)),
        )
        for row, leaf, subroot, root, proof in reference_manifest(rows, fanout)
    )


def documents(sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009 - 500, generate_text(i, 3), lang, "web", i)
        for i, lang in enumerate(langs)
    ]


def test_leaf_digest_encodes_byte_lengths_and_nulls(spark):
    df = frame(spark, [(-12, "é:", None, "", 2)], DOCUMENT_SCHEMA)
    assert df.select(leaf_digest(*df.columns)).first()[0] == sha256("3:-123:é:-0:1:2")


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        ({"en": 1}, 8),
        ({"en": 9}, 8),
        (
            {
                None: 1,
                "": 8,
                "en": 65,
                "Z": 2,
                "é": 64,
                "\uffff": 1,
                "😀": 3,
                "top": 1,
                "+": 1,
                "a/1": 17,
            },
            8,
        ),
    ],
)
def test_manifest_matches_reference_for_any_tree_shape(spark, sizes, fanout):
    rows = documents(sizes)
    assert_matches_reference(frame(spark, rows, DOCUMENT_SCHEMA), rows, fanout)


def test_large_table_plans_handle_edge_case_rows_and_hot_key(spark, as_if_large):
    rows = [(7, "same", "en", "web", 4)] * 60 + documents({"en": 30, "de": 4})
    rows += [
        (None,) * 5,
        (None, "", "en", None, 0),
        (7, None, "en", "web", 4),
        (8, generate_text(1, 200_000), "de", "", 1),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA)).selectExpr(
        "*", "1 AS tree", "2 AS leaf", "3 AS copy"
    )
    assert_matches_reference(docs, rows, 6)


def test_pointer_jumping_doubles_distance_per_join(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(merkle, "release", release_calls.append)
    rows = documents({"en": 33, "de": 1})
    assert_matches_reference(frame(spark, rows, DOCUMENT_SCHEMA), rows, 2)
    assert len(release_calls) == 3


def test_verification_detects_altered_rows_added_rows_and_forged_proofs(spark):
    rows = [(doc_id, generate_text(doc_id, 4), "en", "web", 9) for doc_id in range(8)]
    manifest = build_manifest(
        frame(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", "'mine' AS root"),
        keep=["source", "root"],
    )
    assert manifest.columns == [
        "doc_id",
        "lang",
        "source",
        "leaf",
        "subroot",
        "root",
        "proof",
    ]
    root = manifest.first().root
    forged_manifest = manifest.withColumn(
        "proof", expr("if(doc_id = 2, array('*'), proof)")
    )
    received_rows = [
        rows[0],
        rows[0],
        (1, "altered", "en", "web", 9),
        rows[2],
        rows[3],
        (99, "added", "en", "web", 9),
    ]
    results = collect_multiset(
        verify_documents(
            frame(spark, received_rows, DOCUMENT_SCHEMA), forged_manifest, root
        )
    )
    assert results == Counter(
        [(0, True), (0, True), (1, False), (2, False), (3, True), (99, False)]
    )


def test_rejects_proof_without_leaf_placeholder(spark):
    manifest = build_manifest(frame(spark, documents({"en": 12}), DOCUMENT_SCHEMA))
    valid_entry = manifest.first()
    # Synthetic forged proof: with a valid leaf replacing the placeholder, the step hashes the same for any input leaf.
    injected_row = (99, "planted", "en", "web", 7)
    proof = [
        valid_entry.proof[0].replace("*", valid_entry.leaf),
        *valid_entry.proof[1:],
    ]
    forged_manifest = frame(
        spark, [(leaf_of(*injected_row), proof)], "leaf string, proof array<string>"
    )
    assert collect_multiset(
        verify_documents(
            frame(spark, [injected_row], DOCUMENT_SCHEMA),
            forged_manifest,
            valid_entry.root,
        )
    ) == Counter([(99, False)])


def test_audit_detects_missing_duplicate_and_altered_rows(spark, as_if_large):
    edge_cases = [(None, None, None, None, None)] * 3 + [
        (20, "", "en", "web", 0),
        (21, generate_text(1, 12_000), "de", "web", 9),
    ]
    rows = [
        (doc_id, generate_text(doc_id, 4), "en", "web", 9) for doc_id in range(6)
    ] + edge_cases
    manifest = build_manifest(frame(spark, rows, DOCUMENT_SCHEMA))
    root = manifest.first().root
    assert (
        audit_copy(
            with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA)),
            manifest,
            root,
        ).collect()
        == []
    )

    corrupted_rows = [
        rows[0],
        rows[0],
        (1, "altered", "en", "web", 9),
        *rows[3:6],
        *edge_cases[1:],
    ]
    forged_manifest = manifest.withColumn(
        "proof", expr("if(doc_id = 3, array('*'), proof)")
    )
    mismatches = audit_copy(
        frame(spark, corrupted_rows, DOCUMENT_SCHEMA), forged_manifest, root
    ).drop("leaf")
    assert collect_multiset(mismatches) == Counter(
        [(0, 1, 2), (1, 1, 0), (1, 0, 1), (2, 1, 0), (3, 0, 1), (None, 3, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, [], DOCUMENT_SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.collect() == []
    assert audit_copy(docs, manifest, "").collect() == []
