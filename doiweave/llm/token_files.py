"""Write a corpus as bit-packed token files ordered by ``doc_id``, and read it back.

Texts are shuffled once, range-partitioned by ``doc_id``. Each task tokenizes its partition and streams it to files on
any filesystem the session can access, so token ids are never shuffled. Every task attempt writes to unique file names,
and only the files listed in the ``manifest``, which Spark commits last, belong to the corpus. A failed or retried task
leaves at most some orphaned files.
"""

import io
import json
import math
import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, row_number, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from doiweave import filesystem
from doiweave.llm.arrays import (
    to_binary_array,
    unflatten_bytes,
    unflatten_lists,
    list_offsets,
    iter_batch_slices,
    iter_text_slices,
)
from doiweave.llm.bit_packing import TokenFile, TokenWriter, required_bit_width
from doiweave.llm.frames import broadcast_per_worker, store
from doiweave.llm.pieces import (
    BATCH_BYTES,
    TOKEN_IDS_TYPE,
    PieceEncoder,
    encode_in_chains,
)
from doiweave.session import get_shuffle_partitions
from doiweave.storage.in_tasks import read_file_content, write_files

FILE_TEXT_BYTES = 64 << 20

_IDS_PER_BATCH = 1 << 20
_BYTES_PER_CALL = 1 << 17
_MANIFEST_SCHEMA = (
    "file_no INT, file STRING, n_docs BIGINT, n_tokens BIGINT, start BIGINT"
)
_CHUNK_SCHEMA = pa.schema(
    {"file": pa.string(), "content": pa.binary()}
    | dict.fromkeys(["range_no", "serial", "n_docs", "n_tokens"], pa.int64())
)
# Tokenizer settings that are required and disallowed, respectively, for encoding a text piece by piece.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "use_regex": True,
    "add_prefix_space": False,
}
_CONTEXT_SETTINGS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as lists of token ids. Special token strings are treated as plain text."""
    # Each task has one core, but the library would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    settings = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        strings = [
            text.decode(errors="replace") for text in np.asarray(to_binary_array(texts))
        ]
        batches = (
            strings[batch_slice]
            for batch_slice in iter_text_slices(texts, _BYTES_PER_CALL)
        )
        encodings = (
            encoding
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    vocabulary = tokenizer.get_vocab()
    supports_piece_encoding = (
        all(
            (settings["pre_tokenizer"] or {}).get(name) == value
            for name, value in _BYTE_LEVEL_PRE_TOKENIZER.items()
        )
        and not settings["normalizer"]
        and not any(settings["model"].get(name) for name in _CONTEXT_SETTINGS)
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and settings["model"].get("type") == "BPE"
        and all(token["special"] for token in settings["added_tokens"])
    )
    if not supports_piece_encoding:
        return encode
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return PieceEncoder(
        partial(encode_in_chains, encode=encode, token_bytes=token_bytes)
    ).encode


def _drain_buffer(buffer: io.BytesIO) -> bytes:
    content = buffer.getvalue()
    buffer.truncate(buffer.seek(0))
    return content


def _generate_file_chunks(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.Array],
    bit_width: int,
    end_id: int,
    target_file_bytes: int,
) -> Iterator[dict]:
    """Yield the content chunks of each file in one range partition, followed by that file's manifest entry."""
    for serial, first_batch in enumerate(batches):
        range_no = first_batch["range_no"][0].as_py()
        buffer = io.BytesIO()
        n_bytes = 0
        file_name = f"tokens-{range_no:06d}-{serial:03d}-{uuid.uuid4().hex}.bin"
        writer = TokenWriter(buffer, bit_width)
        for batch in chain([first_batch], batches):
            ids = encode(batch["text"])
            offsets = list_offsets(ids)
            terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
            writer.add(batch["doc_id"].to_numpy(), np.diff(offsets) + 1, terminated_ids)
            n_bytes += buffer.tell()
            yield {"file": file_name, "content": _drain_buffer(buffer)}
            if n_bytes >= target_file_bytes:
                break
        n_docs, n_tokens = writer.finish()
        yield {"file": file_name, "content": _drain_buffer(buffer)}
        yield {
            "file": file_name,
            "range_no": range_no,
            "serial": serial,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Encode each full ``text`` with a ``tokenizers`` file, append ``end_id``, and write the token ids to ``folder``.

    A null or empty text produces only the end id. Rows with duplicate ``doc_id`` values are all written, ordered by
    text. Rows with a null ``doc_id`` cannot be ordered and are dropped. Other columns are ignored, and empty input
    produces an empty manifest. Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
    )
    get_encoder = broadcast_per_worker(spark, definition, _build_encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_text_slices(batch["text"], BATCH_BYTES)
        )
        for chunk in _generate_file_chunks(
            sub_batches,
            lambda texts: get_encoder()(texts),
            bit_width,
            end_id,
            file_text_bytes,
        ):
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)

    texts = docs.where("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_bytes / file_text_bytes)
    )
    partitioned = texts.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    chunks = partitioned.withColumn("range_no", spark_partition_id()).mapInArrow(
        encode_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )
    files = store(
        write_files(
            chunks.withColumn("file_path", filesystem.path_in(spark, folder, "file"))
        ),
        "token-files",
    )
    # An unpartitioned window is fine here because there is only one row per file.
    file_window = Window.orderBy("range_no", "serial")
    file_no = row_number().over(file_window) - 1
    start = F.sum("n_tokens").over(file_window) - col("n_tokens")
    manifest = files.select(
        file_no.alias("file_no"), "file", "n_docs", "n_tokens", start.alias("start")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, binary: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    If ``binary`` is set, the ids are one binary value of little-endian unsigned 32-bit integers instead of an array.
    """

    def read_documents(file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_batch_slices(np.diff(file.doc_starts), _IDS_PER_BATCH):
            starts = file.doc_starts[batch_slice.start : batch_slice.stop + 1]
            ids = file.read(starts[0], starts[-1])
            offsets = starts - starts[0]
            values = (
                unflatten_bytes(ids, 4 * offsets).cast(pa.binary())
                if binary
                else unflatten_lists(ids.view("<i4"), offsets)
            )
            metadata = {
                "doc_id": file.doc_ids[batch_slice],
                "start": file_start + starts[:-1],
                "n_tokens": np.diff(starts),
            }
            yield pa.record_batch({**metadata, "token_ids": values})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"], batch["content"]):
                yield from read_documents(
                    TokenFile(pa.BufferReader(content.as_buffer())), start.as_py()
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    content = read_file_content(spark, filesystem.path_in(spark, folder, "file")).alias(
        "content"
    )
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {'BINARY' if binary else 'ARRAY<INT>'}"
    return (
        manifest.repartitionById(manifest.count() or 1, "file_no")
        .select("start", content)
        .mapInArrow(read_partition, schema)
    )
