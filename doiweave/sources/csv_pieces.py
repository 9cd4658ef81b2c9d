"""Split large CSV files on record boundaries, reading their byte ranges in parallel.

Whether a line feed ends a record depends on all preceding quotes. A first pass therefore computes, for each range and
each possible initial parser state, the end offset of the first record and the final state. Chaining these transitions
across a file gives the exact split boundaries without rereading it, and detects unclosed quotes.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat, least, sort_array, struct

from doiweave.scratch import materialize
from doiweave.sources.files import NOT_UTF8
from doiweave.sources.large_files import flat_map_files, repartition_by_bytes
from doiweave.storage.in_tasks import file_bytes

BAD_QUOTING = "bad_quoting"
PIECE_NO = "piece_no"

# Parser states, and the prefixes that put the parser in them. _BROKEN (a malformed closing quote) is terminal.
_FIELD_START, _IN_PLAIN_FIELD, _IN_QUOTES, _BROKEN = range(4)
_LEAD_INS = (b",", b"x", b'"x')

_QUOTES = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"(?![^,\r\n])'
_WELL_QUOTED = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTES)
_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTES)
_BLANK_LINES = re.compile(rb"(?:\r?\n)*+")
_OPEN_QUOTE = re.compile(rb'"(?:[^"]++|"")*+')
_REST_OF_CHARACTER = re.compile(rb"[\x80-\xbf]{0,3}")

# Extra bytes read past the end of a range, enough to complete any UTF-8 character or line ending that starts in it.
LOOK_AHEAD = 3

_NOTES = pa.schema(
    {
        "file_path": pa.string(),
        "length": pa.int64(),
        "start": pa.int64(),
        "is_utf8": pa.bool_(),
        "first_ends": pa.list_(pa.int64()),
        "next_states": pa.list_(pa.int32()),
        "header_start": pa.int64(),
        "header_stop": pa.int64(),
    }
)
_CUT = pa.schema(
    {"file_path": pa.string(), PIECE_NO: pa.int32(), "read_fault": pa.string()}
    | dict.fromkeys(["header_start", "header_stop", "start", "stop"], pa.int64())
)


def _parser_state_after(text: bytes) -> int:
    if (match_end := _WELL_QUOTED.match(text).end()) < len(text):
        return _IN_QUOTES if _OPEN_QUOTE.fullmatch(text, match_end) else _BROKEN
    # A closing quote is equivalent to the start of a field: in both cases another quote enters the quoted state.
    if text.endswith((b",", b"\n")) or (
        text.endswith(b'"') and not _WELL_QUOTED.fullmatch(text + b'"')
    ):
        return _FIELD_START
    return _IN_PLAIN_FIELD


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _find_first_record_end(state_prefix: bytes, data: bytes, start: int) -> int | None:
    """Return the file offset at which the first record in ``data`` ends, or None if it does not end in ``data``."""
    record = _RECORD.match(state_prefix + data)
    return record and start + record.end() - len(state_prefix)


def note_range(
    file_path: str, length: int, start: int, size: int, data: bytes
) -> Iterator[dict]:
    """Yield a byte range's parser state transitions, and the header offsets assuming only blank lines precede it.

    Each range validates the encoding of the characters that start in it.
    """
    range_data = data[:size]
    n_blank_bytes = _BLANK_LINES.match(data).end()
    utf8_start, utf8_stop = (
        _REST_OF_CHARACTER.match(data, bound).end() for bound in (0, size)
    )
    yield {
        "file_path": file_path,
        "length": length,
        "start": start,
        "is_utf8": _is_utf8(data[utf8_start if start else 0 : utf8_stop]),
        "first_ends": [
            _find_first_record_end(prefix, range_data, start) for prefix in _LEAD_INS
        ],
        "next_states": [
            _parser_state_after(prefix + range_data) for prefix in _LEAD_INS
        ],
        "header_start": (
            start + n_blank_bytes if n_blank_bytes < len(range_data) else None
        ),
        "header_stop": _find_first_record_end(
            _LEAD_INS[_FIELD_START], range_data[n_blank_bytes:], start + n_blank_bytes
        ),
    }


def _find_header_range(
    ranges: list[dict], record_ends: list[int | None], length: int
) -> tuple[int, int]:
    """Return the start and stop offsets of the first record in a correctly quoted file."""
    for index, summary in enumerate(ranges):
        if summary["header_start"] is not None:
            return summary["header_start"], next(
                filter(None, [summary["header_stop"], *record_ends[index + 1 :]]),
                length,
            )
    return length, length


def plan_cuts(file_path: str, length: int, ranges: list[dict]) -> Iterator[dict]:
    """Yield the byte ranges of each split and of the header to prepend, or one row with the file's ``read_fault``."""
    state, record_ends = _FIELD_START, []
    for summary in ranges:
        if state != _BROKEN:
            record_ends.append(summary["first_ends"][state])
            state = summary["next_states"][state]
    if not all(summary["is_utf8"] for summary in ranges):
        yield {"file_path": file_path, PIECE_NO: 0, "read_fault": NOT_UTF8}
    elif state in (_IN_QUOTES, _BROKEN):
        yield {"file_path": file_path, PIECE_NO: 0, "read_fault": BAD_QUOTING}
    else:
        header_start, body_start = _find_header_range(ranges, record_ends, length)
        boundaries = [
            0,
            *(end for end in record_ends if end and body_start < end < length),
            length,
        ]
        for piece_no, (start, stop) in enumerate(pairwise(boundaries)):
            header = {
                "header_start": header_start,
                "header_stop": body_start if piece_no else header_start,
            }
            yield {
                "file_path": file_path,
                PIECE_NO: piece_no,
                **header,
                "start": start,
                "stop": stop,
            }


def split_csv_files(files: DataFrame, n_bytes: int, size: int) -> DataFrame:
    """Read listed files totaling ``n_bytes`` as numbered splits of about ``size`` bytes, each with the header."""
    spark = files.sparkSession
    path = col("file_path")
    start = col("start")
    ranges = files.selectExpr(
        "file_path",
        "length",
        f"explode(sequence(0L, length - 1, {size}L)) AS start",
        str(size),
    )
    data = file_bytes(spark, path, start, least(start + size + LOOK_AHEAD, "length"))
    repartitioned = repartition_by_bytes(ranges, n_bytes, "file_path", "start")
    summaries = flat_map_files(
        repartitioned.withColumn("data", data), note_range, _NOTES
    )
    per_file = summaries.groupBy("file_path", "length").agg(
        sort_array(collect_list(struct(*_NOTES.names[2:])))
    )
    splits = materialize(flat_map_files(per_file, plan_cuts, _CUT), "csv-cuts")

    header = file_bytes(spark, path, col("header_start"), col("header_stop"))
    content = concat(header, file_bytes(spark, path, start, col("stop"))).alias(
        "content"
    )
    return repartition_by_bytes(splits, n_bytes, "file_path", PIECE_NO).select(
        "file_path", PIECE_NO, "read_fault", content
    )
