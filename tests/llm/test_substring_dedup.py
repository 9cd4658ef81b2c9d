import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from doiweave.llm import super_kmers
from doiweave.llm.substring_dedup import dedup_substrings
from doiweave.llm.words import Words, single_spaced
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    words_of,
)
from tests.support.data import to_multiset, rows


def brute_force_substring_dedup(input_rows: list[tuple], window: int):
    words_per_doc = [words_of(text) for _, text in input_rows]
    ngrams_per_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(input_rows, words_per_doc, ngrams_per_doc):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def summary(deduped_df):
    return to_multiset(
        deduped_df.select("doc_id", "n_words", "n_removed", single_spaced("text"))
    )


@pytest.mark.parametrize("window", [1, 3, 12, 35])
def test_removed_words_match_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    passage, texts = generate_words(rng, 120), list(EDGE_CASE_TEXTS)
    for _ in range(1500):
        start = rng.randrange(40)
        words = (
            generate_words(rng, rng.randrange(30))
            + passage[start : start + rng.randrange(80)]
        )
        texts.append(
            rng.choice([" ", "\n", " \t "]).join(
                words + generate_words(rng, rng.randrange(30))
            )
        )
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(20)] + [
        texts[-1],
        texts[20],
    ]
    input_rows = [(n - 5, text) for n, text in enumerate(texts)]
    assert summary(
        dedup_substrings(documents(spark, input_rows), window)
    ) == to_multiset(brute_force_substring_dedup(input_rows, window))


def test_hash_collisions_are_not_flagged_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        super_kmers,
        "window_hashes",
        lambda hashes, starts, width: np.zeros(len(starts), np.uint64),
    )
    words = Words.of(pa.array(["a b c a b"]))
    assert list(super_kmers._flag_duplicate_windows(words, words.windows(2)[0], 2)) == [
        True,
        False,
        False,
        True,
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 50)
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}")
            for n in range(3000)
        ],
    )
    partitioning = super_kmers.Partitioning.of(docs_df, 35, 20_000)
    bucket_sizes = Counter()
    for record in pa.Table.from_batches(
        partitioning.parcels(docs_df.toArrow().to_batches())
    ).to_pylist():
        bucket_sizes[record["bucket"]] += len(record["strings"])
    assert (
        max(bucket_sizes.values())
        < 2 * sum(bucket_sizes.values()) / partitioning.n_buckets
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (1, " own\tstart a b c\nown end ", " own\tstart own end ", 7, 3, [(2, 5)]),
        (2, "a  b c x a b c", "x ", 7, 6, [(0, 3), (4, 7)]),
        (3, "given twice over", "", 3, 3, [(0, 3)]),
        (3, "given twice over", "", 3, 3, [(0, 3)]),
        (4, "A b c", "A b c", 3, 0, []),
        (5, None, None, 0, 0, []),
        (None, "A b c", "A b c", 3, 0, []),
    ]
    docs_df = documents(
        spark,
        [case[:2] for case in cases],
        spans="mine",
        computed="too",
        n_words="replaced",
    )
    assert to_multiset(dedup_substrings(docs_df, 3)) == to_multiset(
        (n, text, "mine", "too", *rest) for n, _, text, *rest in cases
    )


@pytest.mark.parametrize("given_rows", [[], [(1, None), (2, "too short")]])
def test_input_without_full_windows_is_unchanged(spark, given_rows):
    assert to_multiset(
        dedup_substrings(documents(spark, given_rows)).select("doc_id", "text")
    ) == to_multiset(given_rows)
    assert rows(super_kmers.repeated_spans(documents(spark, given_rows), 50)) == []
