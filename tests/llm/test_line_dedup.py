import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doiweave.llm import line_dedup
from doiweave.llm.edit_distance import parity_sketches, is_within_edit_distance
from doiweave.llm.line_dedup import dedup_lines
from tests.llm.support import documents, generate_text, words_of
from tests.support.data import to_multiset, rows


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(second, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        offset = rng.randrange(len(line) + 1)
        line = (
            line[:offset]
            + rng.choice(["", "z", "ö", "🙂"])
            + line[offset + rng.randrange(2) :]
        )
    return line


def brute_force_line_dedup(input_rows: list[tuple], max_edits: int, min_length: int):
    def is_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (comparable and levenshtein(line, other) <= max_edits)

    seen = []
    for doc_id, text in sorted(input_rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not words_of(line) or not any(
                is_duplicate(line, other) for other in seen
            ):
                kept_lines.append(line)
            seen += [line] if words_of(line) else []
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_levenshtein(first, second, limit):
    assert is_within_edit_distance(first, second, limit) == (
        levenshtein(first, second) <= limit
    )


@given(
    st.text("abcdé", min_size=1, max_size=12), st.text("abcdé", min_size=1, max_size=12)
)
def test_parity_sketches_have_no_false_negatives(first, second):
    hamming_distances = np.bitwise_count(
        np.bitwise_xor.reduce(parity_sketches([first, second]), axis=1)
    )
    assert all(hamming_distances <= np.array([2, 4]) * levenshtein(first, second))


@pytest.mark.parametrize(("max_edits", "block_weight"), [(2, 3_000), (3, 2_000_000)])
def test_similarity_join_matches_brute_force(
    spark, as_if_large, max_edits, block_weight
):
    rng = random.Random(max_edits)
    originals = [
        generate_text(rng, 30)[:length]
        for length in (5, 11, 12, 13, 24, 47, 48, 53, 54, 64, 72)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(240)
    ] + ["", " \t"] * 5
    rng.shuffle(lines)
    input_rows = [(7 - n, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]
    result_df = dedup_lines(
        documents(spark, input_rows),
        max_edits,
        min_length=12,
        block_weight=block_weight,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_line_dedup(input_rows, max_edits, 12)
    )


def test_templated_lines_are_rebucketed_without_missing_duplicates(spark):
    rng = random.Random(1)
    fields = [generate_text(rng, 5)[:12] for _ in range(60)]
    lines = [
        f"Posted on the board by {apply_random_edits(rng, rng.choice(fields), rng.randrange(4))}."
        for _ in range(150)
    ]
    input_rows = list(
        enumerate(
            lines + [apply_random_edits(rng, rng.choice(lines), 2) for _ in range(30)]
        )
    )
    with mock.patch.object(
        line_dedup, "cut_into_blocks", wraps=line_dedup.cut_into_blocks
    ) as cut_into_blocks_spy:
        result_df = dedup_lines(documents(spark, input_rows), block_weight=10_000)
    assert to_multiset(result_df) == to_multiset(
        brute_force_line_dedup(input_rows, 2, 20)
    )
    assert (
        max(
            to_multiset(
                cut_into_blocks_spy.call_args.args[0].filter("active").select("key")
            ).values()
        )
        < 80
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(0), 12_000)
    many_lines = "\n".join(map(str, range(20_000)))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "short\n\nshort\nshirt\n", "short\n\nshirt\n", 5, 1),
        (4, "a line that is given twice\nshort", "a line that is given twice", 2, 1),
        (4, "a line that is given twice\nshort", "a line that is given twice", 2, 1),
        (5, "a line that is given thrice", "", 1, 1),
        (6, long_line, long_line, 1, 0),
        (7, f"<{long_line}>", "", 1, 1),
        (8, many_lines, many_lines, 20_000, 0),
        (None, "short\nshort", "short\nshort", 2, 0),
    ]
    docs_df = documents(
        spark,
        [case[:2] for case in cases],
        lines="mine",
        KEPT="too",
        n_lines="replaced",
    )
    assert to_multiset(dedup_lines(docs_df)) == to_multiset(
        (n, text, "mine", "too", *counts) for n, _, text, *counts in cases
    )


def test_downstream_filter_does_not_reevaluate_split_per_line(spark):
    filtered_df = dedup_lines(documents(spark, [(1, "a\na")])).filter(
        "text != '' OR n_removed = 0"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(documents(spark, []))) == []
