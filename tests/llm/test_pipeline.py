import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from doiweave.llm.bpe import read_ranks
from doiweave.llm.frames import store
from doiweave.llm.queries import MULTILINGUAL_RANKS, read_table, get_tokenizer_path
from doiweave.scratch import new_scratch_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, generate_words, words_of
from tests.support.data import to_multiset, rows

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def write_data_dir(spark, data_dir, docs, labels) -> str:
    spark.createDataFrame(docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id LONG, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    clean_texts = {n: generate_text(rng, 200) for n in range(40)}
    # Synthetic, deliberately corrupted text.
    corrupted_texts = {n: "## ".join(generate_words(rng, 200)) for n in range(40, 60)}
    duplicate_texts = {
        60: clean_texts[0],
        61: f"{clean_texts[1]} with three more",
        39: f"{clean_texts[39]}\n{clean_texts[2]}!",
    }
    input_rows = [
        (n, text, "xx", f"s{n % 2}", len(text))
        for n, text in (clean_texts | corrupted_texts | duplicate_texts).items()
    ]
    data_dir = write_data_dir(
        spark, tmp_path, input_rows, [(n, int(n in clean_texts)) for n in range(10, 55)]
    )

    docs_df = spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir), "stage")
        outputs.append(rows(docs_df))
    quality_filtered, line_deduped, near_deduped, mixed, encoded = outputs
    assert {row[0] for row in quality_filtered} == {*clean_texts, 60, 61}
    assert {row[0] for row in line_deduped} == {*clean_texts, 61}
    assert sorted(near_deduped) == [
        (n, text, "xx", f"s{n % 2}", len(text)) for n, text in clean_texts.items()
    ]
    assert set(mixed) <= set(near_deduped) and to_multiset(
        row[3:4] for row in mixed
    ) == {("s0",): 13, ("s1",): 27}
    tokens = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    decoded = {
        position: (n, b"".join(tokens[i] for i in ids).decode(), *rest)
        for n, *rest, position, ids, _ in encoded
    }
    training_order_df = corpus_pipeline.mix_sources(
        spark, spark.createDataFrame(near_deduped, DOCUMENTS_SCHEMA), data_dir
    )
    assert decoded == dict(enumerate(rows(training_order_df)))


def test_removes_near_duplicate_after_line_dedup_strips_shared_lines(spark, tmp_path):
    rng = random.Random(1)
    lines = [generate_text(rng, 15) for _ in range(40)]
    lines_per_doc = [
        lines,
        [*lines[:7], generate_text(rng, 15), *lines[8:39], generate_text(rng, 15)],
        [lines[0], "new " * 30],
    ]
    input_rows = [
        (n, "\n".join(doc_lines), "xx", "s", 0)
        for n, doc_lines in enumerate(lines_per_doc)
    ]
    data_dir = write_data_dir(spark, tmp_path, input_rows, [])
    docs_df = read_table(spark, data_dir, "documents")
    line_deduped_df = store(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, data_dir), "lines"
    )
    assert sorted(row[1].count("\n") + 1 for row in rows(line_deduped_df)) == [1, 2, 40]
    assert sorted(
        row[0]
        for row in rows(
            corpus_pipeline.keep_one_of_near_copies(spark, line_deduped_df, data_dir)
        )
    ) == [0, 2]


def test_chained_tokenize_preserves_mix_order_and_overwrites_existing_columns(
    spark, tmp_path
):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [(n, "a few words", "xx", f"s{n % 3}", 11) for n in range(60)],
        [],
    )
    docs_df = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(["position", "n_tokens"], lit("mine"))
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    encoded_df = corpus_pipeline.tokenize(spark, mixed_df, data_dir).select(
        "position", "doc_id", "n_tokens"
    )
    assert sorted(rows(encoded_df)) == [
        (position, row[0], 3) for position, row in enumerate(rows(mixed_df))
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    edge_case_rows = [
        (n, text, None, None, None)
        for n, text in [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    ]
    extra_columns = {
        column: lit("mine")
        for column in (
            "kept",
            "n_removed",
            "lines",
            "lot",
            "step",
            "key",
            "component_id",
        )
    }
    docs_df = spark.createDataFrame(edge_case_rows, DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    )
    result_df = stage(
        spark, docs_df, write_data_dir(spark, tmp_path, [], [(4, 1), (None, None)])
    )
    if name != "bpe_encode":
        assert result_df.dtypes == docs_df.dtypes
    actual = to_multiset(result_df.select("doc_id", *extra_columns))
    all_rows = to_multiset(
        (row[0], *["mine"] * len(extra_columns)) for row in edge_case_rows
    )
    rows_with_words = to_multiset(
        (row[0], *["mine"] * len(extra_columns))
        for row in edge_case_rows
        if words_of(row[1])
    )
    if name == "quality_classifier":
        assert actual == {
            row: count for row, count in rows_with_words.items() if row[0] is not None
        }
    elif name == "mix_sources":
        assert actual == rows_with_words
    else:
        assert actual == all_rows


def test_empty_corpus_returns_no_tokens_and_leaves_only_stage_outputs(spark, tmp_path):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "table")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert (
        rows(corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))) == []
    )
    remaining_tables = [
        table.name.rpartition("-")[0]
        for table in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert sorted(remaining_tables) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )
