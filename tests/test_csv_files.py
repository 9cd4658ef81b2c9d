import csv
import io
from itertools import product
from unittest import mock

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, spark_partition_id, when

from doiweave.errors import BadInputError
from doiweave.queries import extraction, resolution
from doiweave.session import overriding
from doiweave.sinks.tables import write_csv_table
from doiweave.sources import csv_files, csv_pieces
from doiweave.sources.csv_tables import (
    BR_CITATION_LINKS,
    EXTRACTED_TABLES,
    ID_DOI_MAP,
    read_csv_table,
)
from doiweave.sources.large_files import PIECE_BYTES_SETTING
from doiweave.storage.in_tasks import file_bytes
from tests.support import file_models
from tests.support.data import to_multiset, rows, read_table_rows, write_files

EDGE_CASE_VALUES = [
    "",
    " x ",
    "007",
    "null",
    "#x",
    "a,b",
    '"',
    '\\"',
    "a\\",
    "\n",
    "a\r\nb",
    "a\rb",
    "\t",
    "\0",
    "é😀",
]


def parse_contents(spark, contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_path INT, content STRING"
    )
    return parse_files(files_df)


def parse_files(files_df):
    records_df, _ = csv_files.load_csv_files(files_df, ID_DOI_MAP)
    return to_multiset(csv_files.check_csv_files(files_df, ID_DOI_MAP)), to_multiset(
        records_df
    )


def compute_expected_results(files, table=ID_DOI_MAP):
    parsed = {
        path: file_models.read_csv(content, table.columns) for path, content in files
    }
    checks = [
        (path, status, len(body) if status == "ok" else None)
        for path, (status, body) in parsed.items()
    ]
    records = [
        (path, n, *record)
        for path, (_, body) in parsed.items()
        for n, record in enumerate(body, 1)
    ]
    return to_multiset(checks), to_multiset(records)


def test_parser_matches_stdlib_on_all_short_inputs(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    contents = [
        "doi,id\n" + "".join(body)
        for length in range(6)
        for body in product(tokens, repeat=length)
    ]
    assert parse_contents(spark, contents) == compute_expected_results(
        enumerate(contents)
    )


def test_header_columns_are_matched_by_exact_name(spark):
    contents = [
        None,
        "\n\r\n",
        'x,"doi",id\n\n1,2,3',
        "id,doi",
        "id,DOI\n1",
        "id,doi,x,x\n",
        'id,id\n"',
        "id, doi\n",
    ]
    assert parse_contents(spark, contents) == compute_expected_results(
        enumerate(contents)
    )


def test_preserves_bare_carriage_returns_and_long_fields(spark):
    long_value = '"a\n' * 200_000
    _, records = parse_contents(
        spark,
        ["id,doi\r\na\rb,c\r\r\n", 'id,doi\n1,"' + long_value.replace('"', '""') + '"'],
    )
    assert records == to_multiset([(0, 1, "a\rb", "c\r"), (1, 1, "1", long_value)])


@pytest.mark.parametrize("piece_bytes", [1, 23])
def test_split_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    body = 'a,"x\ny"\r\n\n"""",é"\n,\n' * 7
    # All but the first two files are intentionally malformed.
    contents = [
        f'\n\r\n"doi",id\r\n{body}',
        f'id,doi\n{body}last,"line"',
        f"id,doi\n{body}short\n{body}",
        f'id,doi\n{body}short\n"a"b,c\n{body}',
        f'id,doi\n{body}a,"unclosed\n\n',
        "\n" * 50,
        "",
    ]
    files = {f"a b%/{n}.csv": content for n, content in enumerate(contents)}
    with overriding(spark, {PIECE_BYTES_SETTING: str(piece_bytes)}):
        splits_df = csv_files.resolve_csv_files(
            spark, f"{write_files(tmp_path, files)}/*/*.csv"
        )
    assert splits_df.count() > 3 * len(files)
    assert parse_files(splits_df) == compute_expected_results(
        (f"file:{tmp_path}/{name}", content) for name, content in files.items()
    )


def plan_splits(content: bytes, size: int) -> list[dict]:
    ranges = (
        (start, content[start : start + size + csv_pieces.LOOK_AHEAD])
        for start in range(0, len(content), size)
    )
    range_summaries = [
        next(csv_pieces.note_range("file", len(content), start, size, data))
        for start, data in ranges
    ]
    return list(csv_pieces.plan_cuts("file", len(content), range_summaries))


@pytest.mark.parametrize("header", ["id,doi\n", '\n\r\n\r\n"id",doi\r\n'])
@pytest.mark.parametrize("size", [1, 3, 4])
def test_splitting_preserves_parse_result_of_short_files(size, header):
    def parse_split(data: bytes, split: dict) -> tuple:
        if "read_fault" in split:
            return split["read_fault"], []
        split_with_header = (
            data[split["header_start"] : split["header_stop"]]
            + data[split["start"] : split["stop"]]
        )
        return file_models.read_csv(split_with_header.decode(), ID_DOI_MAP.columns)

    for body in product(["é", ",", '"', "\n"], repeat=6):
        content = header + "".join(body)
        statuses, records = zip(
            *(
                parse_split(content.encode(), split)
                for split in plan_splits(content.encode(), size)
            )
        )
        status = min(statuses, key=csv_files.STATUSES.index)
        assert (
            status,
            sum(records, []) if status == "ok" else [],
        ) == file_models.read_csv(content, ID_DOI_MAP.columns)


@pytest.mark.parametrize(
    ("damage", "rest", "fault"),
    [
        (b"", b"", None),
        (b'"', b"", "bad_quoting"),
        (b'"', b'"b",c\n', "bad_quoting"),
        (b'"\x80', b"", "not_utf8"),
    ],
)
def test_reads_are_bounded_by_split_size_even_for_malformed_files(
    spark, tmp_path, mount, damage, rest, fault
):
    def read_bounded_bytes(session, path, start, stop):
        return file_bytes(
            session,
            path,
            start,
            when(stop - start >= 10_010, raise_error("long")).otherwise(stop),
        )

    # The corruption is synthetic.
    write_files(
        tmp_path, {"large.csv": b"id,doi\n" + damage + b"a,b\n" * 100_000 + rest}
    )
    with mock.patch.object(csv_pieces, "file_bytes", read_bounded_bytes):
        with overriding(spark, {PIECE_BYTES_SETTING: "10000"}):
            splits_df = csv_files.resolve_csv_files(spark, f"{mount}/large.csv")
    faults, partition_ids, sizes = zip(
        *rows(splits_df.select("read_fault", spark_partition_id(), F.length("content")))
    )
    assert set(faults) == {fault}
    assert fault or (
        len(set(partition_ids)) >= 4 and len(sizes) > 40 and max(sizes) < 10_020
    )


def test_writer_output_matches_stdlib(spark, tmp_path):
    values = [(value, value) for value in EDGE_CASE_VALUES] + [(None, None)]
    write_csv_table(
        spark.createDataFrame(values, "id STRING, doi STRING").coalesce(1),
        str(tmp_path),
        ID_DOI_MAP,
    )
    expected = io.StringIO()
    csv.writer(expected, lineterminator="\n").writerows([ID_DOI_MAP.columns, *values])
    assert [
        part.read_bytes().decode() for part in tmp_path.glob("id-doi-map/*.csv")
    ] == [expected.getvalue()]


def assert_round_trip_preserves_order(spark, folder: str, values: list[str]) -> None:
    records = list(zip(values, reversed(values)))
    indexed_records = [(*record, n) for n, record in enumerate(records)][::-1]
    write_csv_table(
        spark.createDataFrame(indexed_records, "id STRING, doi STRING, ord INT"),
        folder,
        ID_DOI_MAP,
    )
    assert (
        rows(
            read_csv_table(spark, folder, ID_DOI_MAP, with_order=True)
            .orderBy("ord")
            .drop("ord")
        )
        == records
    )


def test_all_short_special_character_sequences_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a,"\0\n\r \\#', repeat=length)
    ]
    assert_round_trip_preserves_order(spark, str(tmp_path), values)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    values=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_VALUES) | st.text(), max_size=3).map(
            "".join
        ),
        min_size=40,
    )
)
def test_arbitrary_text_round_trips(spark, tmp_path_factory, values):
    assert_round_trip_preserves_order(
        spark, str(tmp_path_factory.mktemp("csv")), values
    )


def test_empty_table_overwrites_existing_output_with_header_only(spark, tmp_path):
    existing_df = spark.createDataFrame(
        [("a", "b"), ("c", "d")], "id STRING, doi STRING"
    )
    (tmp_path / "neighbour.txt").write_text("stays")
    write_csv_table(existing_df, str(tmp_path), ID_DOI_MAP)
    write_csv_table(existing_df.filter("id = 'none'"), str(tmp_path), ID_DOI_MAP)
    assert [part.read_text() for part in tmp_path.glob("id-doi-map/*.csv")] == [
        "id,doi\n"
    ]
    assert (tmp_path / "neighbour.txt").exists()


def test_queries_on_sample_data(spark, sample_data):
    files = read_table_rows(sample_data, "csv_files", "file_path", "content")
    checks, records = zip(
        *(
            compute_expected_results(
                [f for f in files if f[0].endswith(f"/{table.name}.csv")], table
            )
            for table in EXTRACTED_TABLES
        )
    )
    assert to_multiset(extraction.check_csv_files(spark, sample_data)) == sum(
        checks, to_multiset([])
    )
    assert (
        to_multiset(extraction.scan_csv_columns(spark, sample_data))
        == records[EXTRACTED_TABLES.index(BR_CITATION_LINKS)]
    )
    expected_links = file_models.resolve_citations(
        *([record[2:] for record in sorted(table)] for table in records)
    )
    assert to_multiset(
        resolution.map_citations_to_doi(spark, sample_data)
    ) == to_multiset(expected_links)


@pytest.mark.parametrize(
    "query", [extraction.check_csv_files, extraction.scan_csv_columns]
)
def test_strict_mode_error_includes_invalid_file_path(spark, sample_data, query):
    with pytest.raises(BadInputError, match=r"exports/\d+/.*\.csv"):
        query(spark, sample_data, strict=True)
