import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
)

from doiweave.errors import IncompleteTableError
from doiweave.llm.merkle import MerkleManifest, compute_root_from_proof, proof_digest
from tests.llm import merkle_model
from tests.llm.merkle_model import Document, digest, leaf_of
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, get_physical_plan
from tests.support.data import to_multiset, rows


def table(spark, docs):
    df = spark.createDataFrame(
        docs, "doc_id LONG, source STRING, lang STRING, n_chars LONG, text STRING"
    )
    return df.withColumns(
        dict.fromkeys(["tree", "index", "digest", "leaf", "key", "root"], lit("mine"))
    )


def generate_documents(counts_by_lang: dict) -> list[Document]:
    rng = random.Random(0)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-1000, 1000), len(langs))
    return [
        Document(n, "s", lang, 7, generate_text(rng, 3)) for n, lang in zip(ids, langs)
    ]


@pytest.mark.parametrize(("fanout", "largest"), [(2, 17), (8, 513)])
def test_trees_of_all_heights_match_reference_implementation(
    spark, as_if_large, fanout, largest
):
    # The last two keys sort in opposite orders in UTF-8 and UTF-16.
    counts_by_lang = {
        "hot": largest,
        None: 1,
        "": 2,
        "B": 7,
        "a": 8,
        "c": 9,
        "é": 16,
        "Ａ": 3,
        "🙂": 1,
    }
    docs = generate_documents(counts_by_lang)
    expected = merkle_model.proofs(docs, fanout)
    manifest = MerkleManifest.build(table(spark, docs), fanout=fanout)
    proofs_df = manifest.proofs().select(
        "*", compute_root_from_proof("leaf", "proof"), proof_digest("proof")
    )
    assert to_multiset(proofs_df) == to_multiset(
        (doc.doc_id, leaf, subroot, root, proof, root, digest(*map("".join, proof)))
        for doc, leaf, subroot, root, proof in expected
    )
    assert dict(rows(manifest.subroots())) == {
        doc.lang: subroot for doc, _, subroot, *_ in expected
    }
    assert manifest.root() == expected[0][3]
    assert "Python" not in get_physical_plan(proofs_df)


def test_saved_manifest_detects_changed_added_and_missing_rows(spark, mount):
    edge_cases = [
        Document(n, None, "xx", None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS, 2000)
    ]
    duplicates = [Document(3000, "a", "xx", 1, text) for text in "aab"] + [
        Document(None, "-", "", 0, "1:-")
    ] * 2
    docs = generate_documents({"xx": 9, None: 3}) + edge_cases + duplicates
    with pytest.raises(IncompleteTableError):
        MerkleManifest.load(spark, mount)
    original_manifest = MerkleManifest.build(table(spark, docs), fanout=3)
    original_manifest.save(mount)
    with pytest.raises(FileExistsError):
        original_manifest.save(mount)

    # Synthetic rows, deliberately modified for this test.
    changed = [
        docs[0]._replace(text="other"),
        docs[1]._replace(lang="yy"),
        docs[2]._replace(source=None),
    ]
    current_df = table(spark, [*changed, *docs[4:], Document(4000, "s", "xx", 0, "")])
    manifest = MerkleManifest.load(spark, mount)
    proofs_by_doc = {
        doc: proof_fields
        for doc, *proof_fields in reversed(merkle_model.proofs(docs, 3))
    }
    expected = [
        (
            old.doc_id,
            *proofs_by_doc[old],
            merkle_model.fold(leaf_of(new), proofs_by_doc[old][-1]),
            new == old,
        )
        for old, new in [*zip(docs, changed), *zip(docs[4:], docs[4:])]
    ]
    assert to_multiset(manifest.verify(current_df)) == to_multiset(
        [*expected, (4000, *[None] * 5, False)]
    )
    assert to_multiset(manifest.missing(current_df)) == to_multiset(
        (doc.doc_id, leaf_of(doc)) for doc in docs[:4]
    )


def test_diffs_two_releases_using_only_their_manifests(spark):
    docs = generate_documents({"same": 5, "edited": 4, None: 2, "lost": 1})
    duplicate_doc = Document(3000, "s", "edited", 1, "a")
    null_doc = Document(None, None, None, None, None)
    # Synthetic rows, deliberately modified for this test.
    changed = [docs[5]._replace(text="other"), docs[6]._replace(lang="new")]
    old_manifest = MerkleManifest.build(
        table(spark, [*docs, duplicate_doc, duplicate_doc])
    )
    new_manifest = MerkleManifest.build(
        table(spark, [*docs[:5], *changed, *docs[7:-1], duplicate_doc, null_doc])
    )
    expected = {
        docs[5].doc_id: "changed",
        docs[6].doc_id: "changed",
        docs[-1].doc_id: "removed",
        3000: "removed",
    }
    assert to_multiset(new_manifest.changes_since(old_manifest)) == to_multiset(
        [*expected.items(), (None, "added")]
    )
    assert rows(new_manifest.changes_since(new_manifest)) == []
    with pytest.raises(ValueError, match="different fields"):
        new_manifest.changes_since(replace(old_manifest, fields=("text",)))


def test_verify_spreads_a_skewed_key_across_tasks(spark, as_if_large):
    docs = generate_documents({"xx": 9})
    skewed_df = table(spark, docs[:1]).withColumn(
        "text", expr("explode(sequence(1, 6000))")
    )
    result_df = MerkleManifest.build(table(spark, docs)).verify(skewed_df)
    task_counts = rows(
        result_df.groupBy(spark_partition_id()).agg(
            count_if(isnotnull("proof") & ~col("verified"))
        )
    )
    assert (
        sum(n for _, n in task_counts) == 6000 and max(n for _, n in task_counts) < 4000
    )


def test_single_row_root_equals_leaf_hash(spark):
    docs_df = table(spark, [Document(-1, None, "en", 1, "é")])
    leaf = digest("2:-1", "-", "2:en", "1:1", "2:é")
    assert rows(MerkleManifest.build(docs_df).verify(docs_df)) == [
        (-1, leaf, leaf, leaf, (), leaf, True)
    ]


def test_empty_input_has_no_root(spark):
    manifest = MerkleManifest.build(table(spark, []))
    assert manifest.root() is None and rows(manifest.verify(table(spark, []))) == []
