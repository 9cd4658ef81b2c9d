import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from doiweave.llm.divergence import _scaled_frequency, audit_sources
from doiweave.llm.iceberg import find_frequent_terms
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support.data import to_multiset, rows


def table(spark, input_rows):
    df = spark.createDataFrame(input_rows, "lang STRING, source STRING, text STRING")
    return df.withColumns(
        dict.fromkeys(["term", "count", "item", "rank", "total"], lit("mine"))
    )


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())


def compute_smoothed_shares(counts: Counter, vocabulary: set) -> dict:
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def brute_force_divergence(
    input_rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    docs = [
        (lang or "", source or "", extract_terms(text))
        for lang, source, text in input_rows
    ]
    result = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        vocabulary = {
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        }
        counts = {
            source: Counter(t for s, terms in lang_docs if s == source for t in terms)
            for source in dict(lang_docs)
        }
        overall = compute_smoothed_shares(sum(counts.values(), Counter()), vocabulary)
        by_source = {
            source: compute_smoothed_shares(term_counts, vocabulary)
            for source, term_counts in counts.items()
        }
        for source, p in by_source.items():
            others = {other: q for other, q in by_source.items() if other != source}
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary)
                for other, q in others.items()
            }
            overrepresented = [
                t for t in vocabulary if counts[source][t] and p[t] > overall[t]
            ]
            terms = {
                t.decode(): (p[t] - overall[t]) ** 2 // (p[t] + overall[t])
                for t in overrepresented
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return result


def generate_documents() -> list[tuple]:
    """Generate skewed documents, with about a third from one source.

    Long terms share long prefixes, some of which end inside a multi-byte character.
    """
    rng = random.Random(0)

    def generate_source_text(source: int) -> str:
        long_terms = [
            f"a{'é' * rng.choice([3, 8, 40])}{word}" for word in generate_words(rng, 3)
        ]
        return rng.choice(" _9,").join(
            [
                *generate_words(rng, rng.randrange(40)),
                *long_terms,
                *["Own" * source] * 3,
            ]
        )

    sources = [rng.choice([0, rng.randrange(9), rng.randrange(9)]) for _ in range(400)]
    return [
        (rng.choice(["aa", "aa", "bb"]), f"s{source}", generate_source_text(source))
        for source in sources
    ]


@pytest.mark.parametrize(("block_sources", "block_counts"), [(64, 1024), (3, 50)])
def test_audit_matches_brute_force(spark, as_if_large, block_sources, block_counts):
    input_rows = generate_documents() + [
        ("aa", "silent", "123"),
        ("rare", "x", "few"),
        ("rare", "y", "words"),
    ]
    result_df = audit_sources(
        table(spark, input_rows), 5, 4, block_sources, block_counts
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_divergence(input_rows, 5, 4)
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]


def test_audit_matches_brute_force_for_many_sparse_sources(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdef", k=6)) for _ in range(300)]
    input_rows = [
        ("xx", f"s{n}", " ".join(rng.choices(vocabulary, k=n % 12))) for n in range(60)
    ]
    input_rows += [("xx", "all", " ".join(vocabulary))] * 2
    assert to_multiset(
        audit_sources(table(spark, input_rows), 2, 3, 8, 100)
    ) == to_multiset(brute_force_divergence(input_rows, 2, 3))


def test_each_level_keeps_prefixes_meeting_min_document_frequency(spark):
    docs = [(lang, set(extract_terms(text))) for lang, _, text in generate_documents()]
    result = find_frequent_terms(
        table(spark, generate_documents()), min_documents=6, prefix_bytes=3
    )
    assert len(result.levels) == 6
    for depth, level_df in enumerate(result.levels):
        prefix_length, min_length = 3 << depth, 3 << depth >> 1 if depth else 0
        prefixes = (
            {(lang, term[:prefix_length]) for term in terms if len(term) >= min_length}
            for lang, terms in docs
        )
        counts = Counter(prefix for doc_prefixes in prefixes for prefix in doc_prefixes)
        assert to_multiset(
            level_df.select("lang", "prefix", "n_documents")
        ) == to_multiset((*p, n) for p, n in counts.items() if n >= 6)
    counts = Counter((lang, term) for lang, terms in docs for term in terms)
    assert to_multiset(result.terms.drop("n_occurrences")) == to_multiset(
        (*term, n) for term, n in counts.items() if n >= 6
    )


def test_handles_edge_case_rows_and_ties(spark):
    edge_cases = [
        (lang, source, text)
        for lang, source in [(None, None), ("", ""), (None, "b")]
        for text in EDGE_CASE_TEXTS[:-1]
    ]
    # The last two terms sort in opposite orders in UTF-8 and UTF-16.
    ties = [("t", "one", "b É a Ａ 🙂")] * 2 + [
        ("t", source, "z " * 9) for source in ("🙂", "Ａ", "two")
    ]
    input_rows = [
        *edge_cases,
        (None, "b", EDGE_CASE_TEXTS[-1]),
        ("", "c", "AB"),
        *ties,
        *[("lone", "s", "word")] * 2,
    ]
    assert to_multiset(audit_sources(table(spark, input_rows), 2, 4)) == to_multiset(
        brute_force_divergence(input_rows, 2, 4)
    )


def test_scaled_frequency_is_exact_for_large_counts(spark):
    counts = [0, 9_223_372_033, 9_223_372_034, 9_223_372_035, 10**13 + 1]
    counts_df = spark.createDataFrame(
        [(n, 3 * 10**13, 7) for n in counts], "count LONG, total LONG, n_terms LONG"
    )
    assert rows(counts_df.select(_scaled_frequency("count", "total"))) == [
        (1 + 10**9 * (n + 2) // (3 * 10**13 + 14),) for n in counts
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_sources(table(spark, []))) == []
