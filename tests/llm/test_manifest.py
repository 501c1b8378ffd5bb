import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from closecast.llm.manifest import MerkleManifest
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, plan_of, values


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, index in zip(proofs, indices):
            siblings, offset = groups[index // arity], index % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, indices = [digest(*siblings) for siblings in groups], [
            index // arity for index in indices
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    langs = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    leaf_groups = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(*row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in leaf_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, lang, leaf, subroot, root, proof + subroot_proof)
        for lang, leaves, (subroot, proofs), subroot_proof in zip(
            langs, leaf_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs)
    ]


def assert_matches_reference_manifest(merkle, docs_df, rows):
    actual = [
        (*row[:-1], list(map(tuple, row.proof)))
        for row in merkle.build(docs_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_manifest(rows, merkle.arity), key=repr
    )


@pytest.mark.parametrize(("arity", "block_levels"), [(2, 9), (2, 2), (3, 2)])
def test_manifest_matches_reference_across_tree_shapes(spark, arity, block_levels):
    doc_counts = {
        None: 3,
        "": 1,
        "de": 2,
        "en": 33,
        "fr": 16,
        "Z": 17,
        "é": 5,
        "🙂": 4,
        "￮": 9,
    }
    langs = [lang for lang, count in doc_counts.items() for _ in range(count)]
    rows = [
        (7 * n % 97 - 20, f"text {n}", lang, "web", n) for n, lang in enumerate(langs)
    ]
    merkle = MerkleManifest(arity=arity, block_levels=block_levels)
    assert_matches_reference_manifest(
        merkle, create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3), rows
    )


def test_edge_case_rows_are_hashed_as_regular_leaves(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000]
    rows = [(n // 2, text, "en", None, None) for n, text in enumerate(texts)]
    rows += [(None, None, None, None, None)] * 2 + [
        rows[3],
        (None, "-", "en", "1:", -1),
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["tree", "leaf", "rank", "node"], F.lit(1))
    )
    assert_matches_reference_manifest(MerkleManifest(), docs_df, rows)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    [row] = MerkleManifest().build(documents(spark, ["alone"])).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    empty_df = documents(spark, [])
    assert MerkleManifest().verify(MerkleManifest().build(empty_df), empty_df).isEmpty()


def test_builds_proofs_without_joins_and_detects_changed_missing_and_added_rows(spark):
    merkle = MerkleManifest(block_levels=2)
    docs_df = documents(spark, "abcdefg")
    manifest_df = merkle.build(docs_df)
    assert "Join" not in plan_of(manifest_df) and "Python" not in plan_of(manifest_df)

    modified_df = documents(spark, "aBcdefgh").filter("doc_id != 4")
    result_df = merkle.verify(manifest_df, modified_df).withColumn(
        "absent", F.isnull("folded_root")
    )
    assert values(result_df.filter("NOT verified"), "doc_id", "absent") == [
        (1, False),
        (4, True),
    ]
    assert result_df.count() == 7
    differences = values(
        merkle.differences(manifest_df, modified_df), "doc_id", "listed", "found"
    )
    assert differences == [(1, 0, 1), (1, 1, 0), (4, 1, 0), (7, 0, 1)]
