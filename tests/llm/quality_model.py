"""Pure-Python, word-by-word reference implementation of importance resampling that shares no library code."""

import math
import struct
from collections import Counter
from itertools import pairwise

from xxhash import xxh64_intdigest

from tests.llm.support import words_of

# The constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST = 0xBF58476D1CE4E5B9
SECOND = 0x94D049BB133111EB


def mix(value: int) -> int:
    value %= 2**64
    value = (value ^ value >> 30) * FIRST % 2**64
    value = (value ^ value >> 27) * SECOND % 2**64
    return value ^ value >> 31


def spelling(word: bytes) -> int:
    lanes = (
        int.from_bytes(word[i : i + 8], "little") + (len(word) - i) * GOLDEN
        for i in range(0, len(word), 8)
    )
    return sum(map(mix, lanes)) % 2**64


def kind(byte: bytes) -> int:
    return ord(
        "0"
        if byte.isdigit()
        else (
            "A" if byte.isupper() else "a" if byte.islower() or byte > b"\x7f" else byte
        )
    )


def buckets(text: str) -> Counter:
    words = [word.encode() for word in words_of(text)]
    shape_hashes = [
        mix(kind(b[:1]) << 16 | kind(b[-1:]) << 8 | (a == b))
        for a, b in pairwise([None, *words])
    ]
    hashes = []
    for unigrams in (list(map(spelling, words)), shape_hashes):
        hashes += unigrams + [mix(a * GOLDEN + b) for a, b in pairwise(unigrams)]
    return Counter(value >> 48 for value in hashes)


def hash_doc_id(doc_id: int) -> int:
    """Reproduce Spark's ``xxhash64`` of the seed 0 and a document ID."""
    return xxh64_intdigest(struct.pack("<q", doc_id), xxh64_intdigest(bytes(4), 42))


def resample(texts: dict[int, str], labels: dict[int, int]) -> list[tuple]:
    """Return (ID, log weight, Gumbel key, rank, selected) tuples in rank order. Every text must contain a word."""
    features = {doc_id: buckets(text) for doc_id, text in texts.items()}
    raw_counts = Counter()
    target_counts = Counter()
    for doc_id, counts in features.items():
        raw_counts.update(counts)
        target_counts.update(
            counts if labels.get(doc_id) and hash_doc_id(doc_id) % 2 else ()
        )
    rate = target_counts.total() / raw_counts.total()
    log_weights = {
        doc_id: sum(
            n
            * math.log((target_counts[bucket] + 10) / (raw_counts[bucket] * rate + 10))
            for bucket, n in counts.items()
        )
        for doc_id, counts in features.items()
    }

    held_out = [
        (log_weights[doc_id], bool(label))
        for doc_id, label in labels.items()
        if hash_doc_id(doc_id) % 2 == 0
    ]
    thresholds = [
        -math.inf,
        *(
            (a + b) / 2
            for a, b in pairwise(
                [*sorted({weight for weight, _ in held_out}), math.inf]
            )
        ),
    ]
    best_threshold = min(
        thresholds,
        key=lambda threshold: sum(
            (weight > threshold) != label for weight, label in held_out
        ),
    )
    k = sum(weight > best_threshold for weight in log_weights.values())

    def compute_gumbel_key(doc_id: int) -> float:
        uniform = (
            (xxh64_intdigest(texts[doc_id].encode(), hash_doc_id(doc_id)) >> 12) + 0.5
        ) / 2**52
        return log_weights[doc_id] - math.log(-math.log(uniform))

    ranked = enumerate(sorted(texts, key=compute_gumbel_key, reverse=True), 1)
    return [
        (doc_id, log_weights[doc_id], compute_gumbel_key(doc_id), rank, rank <= k)
        for rank, doc_id in ranked
    ]
