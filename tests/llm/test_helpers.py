from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from doiweave.llm.frames import bounded_sample, bloom_prefilter
from doiweave.llm.tiles import cut_into_blocks, map_tiles
from doiweave.llm.words import Words
from tests.llm.support import words_of
from tests.support.data import to_multiset, rows


@given(
    st.lists(
        st.none() | st.text("aé\0 \t\n\v\x1c\xa0", max_size=40), min_size=1, max_size=4
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = list(map(words_of, texts))
    assert list(words.counts) == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'mine' AS word")
    candidates = set(
        rows(bloom_prefilter(docs_df, docs_df.filter("doc_id < 2000"), 2000))
    )
    assert candidates >= {(n, "mine") for n in range(2000)} and len(candidates) < 3000


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, n), 5000, xxhash64("id"), 100))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100


def test_each_pair_with_an_active_row_is_in_exactly_one_small_tile(spark, as_if_large):
    def list_pairs(tiles):
        ids = tiles.rows["id"].to_numpy()
        max_tile_size = max(tiles.right_ends - tiles.left_starts)
        pairs = [
            (*sorted(pair), max_tile_size)
            for left, right in tiles.pairs()
            for pair in zip(ids[left], ids[right])
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(pairs, pa.struct(dict.fromkeys("abc", pa.int64())))
        )

    input_rows = [(n, 0 if n < 90 else n // 4, n % 3 == 0) for n in range(130)]
    input_df = spark.createDataFrame(input_rows, "id LONG, key LONG, active BOOLEAN")
    blocks_df = cut_into_blocks(input_df, ["key"], col("id"), lit(1), 10)
    actual = rows(map_tiles(blocks_df, ["key"], list_pairs, "a LONG, b LONG, c LONG"))
    expected = [
        (a[0], b[0])
        for a, b in combinations(input_rows, 2)
        if a[1] == b[1] and (a[2] or b[2])
    ]
    assert (
        to_multiset(row[:2] for row in actual) == to_multiset(expected)
        and max(row[2] for row in actual) < 40
    )
