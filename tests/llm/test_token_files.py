import io
import random
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from doiweave.llm.bit_packing import (
    TokenFile,
    TokenWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from doiweave.llm.queries import ENGLISH_TOKENIZER, get_tokenizer_path
from doiweave.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.data import rows


def test_bit_width_is_minimum_that_fits_all_ids():
    assert [
        required_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_little_endian_integer_encoding(width):
    ids = np.random.default_rng(width).integers(2**width, size=75)
    packed = pack_ids(ids, width)
    assert packed == sum(
        int(value) << n * width for n, value in enumerate(ids)
    ).to_bytes(12 * width, "little")
    assert list(unpack_ids(packed, width, 75)) == list(ids)


def test_token_file_supports_random_access_by_range_and_doc_id():
    ids = np.random.default_rng(0).integers(2**13, size=60)
    stream = io.BytesIO()
    writer = TokenWriter(stream, 13, block_ids=11)
    writer.add(np.array([-4, 2]), np.array([25, 0]), ids[:25])
    writer.add(np.array([9]), np.array([35]), ids[25:])
    assert writer.finish() == (3, 60)

    token_file = TokenFile(stream)
    assert all(
        list(token_file.read(start, end)) == list(ids[start:end])
        for start in range(61)
        for end in range(start, 61)
    )
    assert [list(token_file.document(doc_id)) for doc_id in (-4, 2, 9)] == [
        list(ids[:25]),
        [],
        list(ids[25:]),
    ]
    with pytest.raises(KeyError):
        token_file.document(3)
    with pytest.raises(IndexError):
        token_file.read(0, 61)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(io.BytesIO(stream.getvalue()[:-3]))


@pytest.mark.parametrize("name", [ENGLISH_TOKENIZER, "word_bpe_49k.json"])
def test_files_match_tokenizer_output_in_doc_id_order(spark, tmp_path, name):
    rng = random.Random(0)
    output_dir = tmp_path / "a folder"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    fuzz_texts = ["".join(rng.choices("ab's1.,é \n\x85 　", k=30)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(generate_text(rng, n) for n in range(100)),
    ]
    input_rows = [
        *zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts),
        (7, "a"),
        (7, "a"),
        (7, "b"),
    ]
    docs_df = documents(spark, [*input_rows, (None, "no id")], file_no=1, size=2)
    write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(name),
        end_id=5,
        file_text_bytes=10_000,
    )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "tokens-000000-unfinished.bin").write_bytes(b"cut off")

    input_rows.sort(key=lambda row: row[0])
    ids = [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 5)
        for _, text in input_rows
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in input_rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    assert sorted(rows(read_token_files(spark, str(output_dir)))) == expected
    expected_binary = [
        (*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected
    ]
    assert (
        sorted(rows(read_token_files(spark, str(output_dir), binary=True)))
        == expected_binary
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), get_tokenizer_path(name))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(ENGLISH_TOKENIZER)
    )
    assert (
        rows(read_token_files(spark, str(tmp_path)))
        == list(tmp_path.glob("*.bin"))
        == []
    )


def test_files_roll_over_and_round_trip_on_mounted_storage(spark, tmp_path, mount):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENGLISH_TOKENIZER))
    texts = [f"{n} b" * 400 for n in range(3)]
    docs_df = documents(spark, [(1, text) for text in texts])
    with mock.patch("doiweave.llm.token_files.BATCH_BYTES", 1_000):
        write_token_files(
            docs_df,
            f"{mount}/tokens",
            get_tokenizer_path(ENGLISH_TOKENIZER),
            file_text_bytes=2_000,
        )
    ids = [
        np.array([*encoding.ids, 0], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            (token_ids.tobytes() for token_ids in ids),
        )
    )
    assert (
        sorted(
            rows(
                read_token_files(spark, f"{mount}/tokens", True).select(
                    "start", "token_ids"
                )
            )
        )
        == expected
    )
    assert len(list(tmp_path.glob("tokens/tokens-000000-*.bin"))) == 2
