"""Test the built-in queries on the sample tables against reference SQL and the tokenizer libraries."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from doiweave.llm import embedding_dedup, queries
from doiweave.llm.bpe import read_ranks
from doiweave.llm.multi_index import normalize_rows
from doiweave.llm.pieces import SPLIT_PATTERN
from tests.llm import mixing_model, quality_model
from tests.llm.support import documents, generate_text, words_of
from tests.llm.test_line_dedup import brute_force_line_dedup as lines_by_brute_force
from tests.llm.test_line_dedup import apply_random_edits
from tests.support.data import to_multiset, rows, read_table_rows


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return dict(sorted(read_table_rows(sample_data, "documents", "doc_id", "text")))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.minhash_near_dedup, queries.MINHASH_NEAR_DEDUP_SQL, id="minhash"
        ),
        pytest.param(
            queries.embedding_near_dedup,
            queries.EMBEDDING_NEAR_DEDUP_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="substrings"
        ),
        pytest.param(queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, id="warc"),
        pytest.param(
            queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL, id="divergence"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.register(table, pq.read_table(f"{sample_data}/{table}.parquet"))
        assert to_multiset(query(spark, sample_data)) == to_multiset(
            connection.sql(statement).to_arrow_table()
        )


def test_bpe_round_trip_matches_tiktoken(spark, sample_data, texts):
    ranks = {
        token: rank
        for rank, token in enumerate(
            read_ranks(queries.get_tokenizer_path(queries.MULTILINGUAL_RANKS))
        )
    }
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), map(encoding.encode_ordinary, texts.values())
        )
    ]
    assert sorted(rows(queries.bpe_round_trip(spark, sample_data))) == expected


def test_token_files_match_tokenizer_output(spark, sample_data, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.ENGLISH_TOKENIZER)
    )
    ids = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert sorted(rows(queries.packed_token_files(spark, sample_data))) == expected


def test_line_dedup_leaves_no_duplicate_lines(spark, sample_data, texts):
    deduped_rows = rows(queries.line_dedup(spark, sample_data))
    line_counts = Counter(
        line for *_, text in deduped_rows for line in text.split("\n") if words_of(line)
    )
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert len(deduped_rows) == len(texts) and set(line_counts.values()) == {1}
    assert (
        0.99 * len(distinct_lines)
        < len(line_counts.keys() & distinct_lines)
        == len(line_counts)
    )


def test_line_dedup_removes_lines_within_two_edits_of_earlier_line(spark, tmp_path):
    rng = random.Random(0)
    lines = [generate_text(rng, 6) for _ in range(12)]
    input_rows = [
        (
            n,
            "\n".join(
                apply_random_edits(rng, line, n % 5) for line in rng.sample(lines, 4)
            ),
        )
        for n in range(25)
    ]
    documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected, exact_dedup_rows = (
        list(lines_by_brute_force(input_rows, n_edits, 20)) for n_edits in (2, 0)
    )
    assert (
        sum(row[3] for row in expected) > sum(row[3] for row in exact_dedup_rows) + 20
    )
    result_df = queries.line_dedup(spark, str(tmp_path))
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(expected)


def test_links_near_duplicate_vectors_across_grid_cells(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.standard_normal((6_000, 32)))
    vectors[4_000:] = vectors[:2_000] + rng.uniform(
        0.01, 0.045, (2_000, 1)
    ) * rng.standard_normal((2_000, 32))
    table = pa.table(
        {
            "vec_id": np.arange(6_000),
            "embedding": vectors.tolist(),
            "label": np.zeros(6_000, np.int32),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with mock.patch.object(
        embedding_dedup, "_visits", wraps=embedding_dedup._visits
    ) as visits_spy:
        _, n_links, canonical_ids, _ = map(
            np.array,
            zip(*sorted(rows(queries.embedding_near_dedup(spark, str(tmp_path))))),
        )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98
    true_link_counts = is_similar.sum(axis=1) - 1
    assert (
        len(visits_spy.call_args.args[1].first) >= 8
        and 2_000 < true_link_counts.sum() < 4_000
    )
    assert (
        all(n_links <= true_link_counts)
        and n_links.sum() >= 0.995 * true_link_counts.sum()
    )
    assert all(
        canonical_ids
        == np.where(n_links > 0, is_similar.argmax(axis=1), np.arange(6_000))
    )


@pytest.mark.parametrize("data", ["small_data", "sample_data"])
def test_each_source_meets_word_target_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    word_counts = defaultdict(list)
    doc_ids = defaultdict(list)
    for doc_id, source, text in read_table_rows(
        data_dir, "documents", "doc_id", "source", "text"
    ):
        word_counts[source].append(len(words_of(text)))
        doc_ids[source].append(doc_id)
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted(word_counts))}
    report = {row[0]: row[1:5] for row in rows(queries.curriculum_mix(spark, data_dir))}
    for source, target in mixing_model.compute_word_targets(
        {source: sum(counts) for source, counts in word_counts.items()}, weights
    ).items():
        source_rows = [report.pop(doc_id) for doc_id in doc_ids[source]]
        assert [row[:3] for row in source_rows] == [
            (n_words, sum(word_counts[source]), pytest.approx(target))
            for n_words in word_counts[source]
        ]
        assert all(
            n_sampled in (0, n_words, 2 * n_words, 3 * n_words)
            for n_words, _, _, n_sampled in source_rows
        )
        assert abs(
            sum(row[3] for row in source_rows) - target
        ) <= mixing_model.compute_tolerance(word_counts[source], target)
    assert not report


def test_resampling_matches_reference_implementation(spark, small_data):
    texts = dict(read_table_rows(small_data, "documents", "doc_id", "text"))
    expected = quality_model.resample(
        texts, dict(read_table_rows(small_data, "labels", "doc_id", "quality"))
    )
    actual = sorted(
        rows(queries.quality_resampling(spark, small_data)), key=lambda row: row[3]
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        (row[0], *row[3:]) for row in expected
    ]
    assert np.allclose([row[1:3] for row in actual], [row[1:3] for row in expected])
    assert 0.5 * len(texts) < sum(row[4] for row in expected) < len(texts)
