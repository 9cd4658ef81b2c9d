"""Check queries against hand-computed results for a small synthetic corpus."""

import pytest

from doiweave.plans import publishing
from doiweave.queries import graph, resolution
from doiweave.sources.corpus import read_corpus
from tests.support.data import add_graph, add_rows, to_multiset, day, document, rows

A = "10.1000/a"
B = "10.1000/b"
C = "10.2000/c"
D = "10.1000/d"
E = "10.1000/e"
U = "DOI:10.1000/A"
J = "junk"
W = "10.9/w"
OLD = "10.1000/old"
FIXED = "10.1000/fixed"
FIRST = "10.1000"
SECOND = "10.2000"
UNKNOWN = "unknown"
ID_FILE = "corpus_id/1/1.json"
OTHER_ID_FILE = "corpus_id/1/2.json"
BR_FILE = "corpus_br/1/1.json"

STATEMENTS = [
    ("ia", A),
    ("ib", OLD),
    ("ib", ""),
    ("ib", None),
    ("ib", OLD),
    ("ib", B),
    ("ic", C),
    ("ic2", C),
]
STATEMENTS += [("id", D), ("ie", E), ("iu", U), ("ij", J), ("iw", W), ("iw", "")]
IDENTIFIERS = {
    "a": ["ij", "ia", "pmid", None],
    "b": ["ib"],
    "c": ["ic"],
    "c2": ["ic2"],
    "c3": ["ic", "ic"],
}
IDENTIFIERS |= {
    "d": ["id"],
    "e": ["ie"],
    "u": ["iu"],
    "j": ["ij"],
    "w": ["iw"],
    "n": ["pmid"],
}
REFERENCES = {
    "a": ["b", "w", "w", "n", "ghost", None],
    "b": ["a", "a"],
    "c": ["a", "c2"],
    "c2": ["a"],
}
REFERENCES |= {"d": ["a", "b", "c"], "u": ["d"], "j": ["c"], "n": ["w"]}
TITLES = {"a": "Alpha", "b": "Beta", "c": "Gamma", "c2": "Alpha gamma", "d": ""}
DATES = [
    ("a", "2010"),
    ("b", "2011-03"),
    ("c", "2012"),
    ("c2", "2011-12-31"),
    ("d", "1999"),
    ("d", "2012"),
]
DATES += [("e", "2010"), ("e", None), ("u", " 2013"), ("j", "2009")]

EXPECTED = {
    "id_doi_history": [
        *(
            (key, 1, doi, n, None, day(n))
            for n, (key, doi) in enumerate(STATEMENTS)
            if key not in ("ib", "iw")
        ),
        ("ib", 1, OLD, 1, 2, day(1)),
        ("ib", 2, "", 2, 4, day(2)),
        ("ib", 3, OLD, 4, 5, day(4)),
        ("ib", 4, B, 5, None, day(5)),
        ("iw", 1, W, 12, 13, day(12)),
        ("iw", 2, "", 13, None, day(13)),
    ],
    "group_values_per_key": [
        (key, [value or "" for value in ids], len(ids))
        for key, ids in IDENTIFIERS.items()
    ],
    "resolution_coverage": [
        ("resolved", "resolved", 11, 11 / 17),
        ("resolved", "withdrawn", 2, 2 / 17),
        ("no_doi", "withdrawn", 1, 1 / 17),
        ("resolved", "no_doi", 1, 1 / 17),
        ("resolved", "no_identifier", 1, 1 / 17),
        ("resolved", "blank", 1, 1 / 17),
    ],
    "unresolved_cited_resources": [
        ("w", "withdrawn", 3, 2, 2),
        ("n", "no_doi", 1, 1, 1),
        ("ghost", "no_identifier", 1, 1, 1),
    ],
    "conflicting_br_dois": [("a", A, [J], 2)],
    "shared_dois": [(C, 3, ["c", "c2", "c3"], 2)],
    "doi_spelling_variants": [(A, A, 1, 5, 2), (A, U, 1, 0, 2)],
    "identifier_type_profile": [
        ("doi", 2, 2, 2, 0, 1),
        ("pmid", 3, 2, 2, 0, 2),
        ("DOI", 1, 1, 0, 1, 1),
        ("", 1, 0, 0, 1, 1),
    ],
    "identifier_crosswalk": [("pmid", "7", W), ("pmid", "8", W)],
    "dangling_references": [
        ("undeclared_resource", "a", 1, BR_FILE),
        ("undeclared_identifier", "lost", 1, BR_FILE),
        ("unused_identifier", "ib", 1, ID_FILE),
        ("unused_identifier", "x", 1, ID_FILE),
        ("unused_identifier", "p2", 1, OTHER_ID_FILE),
    ],
    "release_citation_diff": [
        *(
            (citing, cited, n, 0, "removed")
            for citing, cited, n in [(B, A, 2), (A, B, 1), (D, B, 1)]
        ),
        *(
            (citing, cited, 0, n, "added")
            for citing, cited, n in [(FIXED, A, 2), (A, FIXED, 1), (D, FIXED, 1)]
        ),
        (A, W, 0, 2, "added"),
        (W, D, 0, 1, "added"),
        (D, A, 1, 2, "recounted"),
    ],
    "citation_counts": [
        (A, 3, 1, 5, 0),
        (B, 2, 1, 2, 0),
        (C, 2, 1, 3, 1),
        (D, 1, 3, 1, 0),
        (E, 0, 0, 0, 0),
        (U, 0, 1, 0, 0),
        (J, 0, 1, 0, 0),
    ],
    "top_cited_per_registrant": [
        (FIRST, 1, A, 3, "Alpha"),
        (FIRST, 2, B, 2, "Beta"),
        (FIRST, 3, D, 1, ""),
        (SECOND, 1, C, 2, "Alpha gamma"),
    ],
    "citation_percentiles": [
        (A, FIRST, 3, 1, 6 / 7, 0.75),
        (B, FIRST, 2, 2, 4 / 7, 0.5),
        (C, SECOND, 2, 2, 4 / 7, 0.0),
        (D, FIRST, 1, 4, 3 / 7, 0.25),
        (E, FIRST, 0, 5, 0.0, 0.0),
        (U, UNKNOWN, 0, 5, 0.0, 0.0),
        (J, UNKNOWN, 0, 5, 0.0, 0.0),
    ],
    "registrant_impact": [
        (FIRST, 4, 1, 6, 1.5, 2),
        (SECOND, 1, 0, 2, 2.0, 1),
        (UNKNOWN, 2, 2, 0, 0.0, 0),
    ],
    "registrant_citation_flows": [
        (FIRST, FIRST, 4, 3, 2, 0.8),
        (FIRST, SECOND, 1, 1, 1, 0.2),
        (SECOND, FIRST, 1, 1, 1, 1.0),
        (UNKNOWN, FIRST, 1, 1, 1, 0.5),
        (UNKNOWN, SECOND, 1, 1, 1, 0.5),
    ],
    "mutual_citations": [(A, B, 1, 2)],
    "citation_disruption": [
        (A, 3, 1, 1 / 3),
        (B, 2, 1, 0.0),
        (C, 2, 1, 0.0),
        (D, 1, 0, 1.0),
    ],
    "export_citation_graph": [
        (0, A, [1]),
        (1, B, [0]),
        (2, D, [0, 1, 3]),
        (3, C, [0]),
        (4, U, [2]),
        (5, J, [3]),
    ],
    "cited_by_index": [
        (A, 1, [B, D, C], 3),
        (B, 1, [A, D], 2),
        (C, 1, [D, J], 2),
        (D, 1, [U], 1),
    ],
    "consolidate_works": [
        ("a", 2, J, "Alpha", 3, 5),
        ("b", 1, B, "Beta", 2, 1),
        ("c", 3, C, "Alpha gamma", 2, 1),
        ("d", 1, D, "", 1, 3),
        ("e", 1, E, "", 0, 0),
        ("u", 1, U, "", 0, 1),
        ("w", 1, "", "", 2, 0),
        ("n", 1, "", "", 1, 1),
        ("ghost", 1, "", "", 1, 0),
    ],
    "annual_citation_report": [
        (FIRST, 2010, 1, 0, 0, 0, None, None, None),
        (FIRST, 2011, 1, 2, 1, 2, 2.0, 1.0, 1),
        (FIRST, 2012, 1, 2, 2, 2, 1.0, 0.0, 1),
        (SECOND, 2011, 1, 0, 0, 0, None, None, None),
        (SECOND, 2012, 0, 1, 1, 1, 1.0, 1.0, 1),
        (UNKNOWN, 2009, 1, 0, 0, 0, None, None, None),
    ],
}


def make_id_file(*nodes: tuple) -> str:
    return document(*(dict(zip(("iri", "type", "id"), node)) for node in nodes))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    br_id_pairs = [
        (br_id, identifier)
        for br_id, identifiers in IDENTIFIERS.items()
        for identifier in identifiers
    ]
    corrections = [
        ("ib", "doi", FIXED),
        ("iw", "doi", W),
        ("p1", "pmid", 7),
        ("p1", "pmid", "8"),
        ("x", "DOI", ""),
    ]
    resources = {"iri": "d", "citation": ["a"]}, {
        "iri": "w",
        "identifier": ["iw", "p1", "lost"],
        "citation": "d",
    }
    return add_rows(
        tmp_path_factory.mktemp("worked"),
        id_doi_rows=[(n, *statement, day(n)) for n, statement in enumerate(STATEMENTS)][
            ::-1
        ],
        br_id_rows=[(n, *pair) for n, pair in enumerate(br_id_pairs)][::-1],
        br_citation_rows=[
            (br_id, TITLES.get(br_id), cited_id)
            for br_id, cited_ids in REFERENCES.items()
            for cited_id in cited_ids
        ],
        br_date_rows=[(n, *date) for n, date in enumerate(DATES)][::-1],
        id_json_files=[
            (ID_FILE, None, make_id_file(*corrections)),
            (OTHER_ID_FILE, None, make_id_file(("p2", "pmid", "7"), ())),
        ],
        br_json_files=[(BR_FILE, None, document(*resources))],
    )


@pytest.fixture(scope="module")
def results(start_queries, data_dir):
    return start_queries(test_a_query_gives_the_worked_result, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_a_query_gives_the_worked_result(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])


def test_rejects_links_with_invalid_dois(spark, data_dir, tmp_path):
    valid_df = publishing.write_canonical_links(
        read_corpus(spark, data_dir), str(tmp_path)
    )
    assert to_multiset(valid_df) == to_multiset(
        [(A, B, 1), (A, D, 1), (B, A, 2), (C, A, 2), (D, A, 1), (D, B, 1), (D, C, 1)]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/rejects/invalid-dois")) == [(J, C, 1)]


def test_writes_records_and_citations_with_work_ids(spark, data_dir, tmp_path):
    publishing.write_works(spark, data_dir, str(tmp_path))
    work_id_by_br_id = dict(rows(spark.read.parquet(f"{tmp_path}/work-records")))
    assert work_id_by_br_id == {br_id: br_id for br_id in [*IDENTIFIERS, "ghost"]} | {
        "j": "a",
        "c2": "c",
        "c3": "c",
    }
    expected_edges = [
        *map(tuple, "ba ca da ab db dc ud ac aw nw an".split()),
        ("a", "ghost"),
    ]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/work-citations")) == to_multiset(
        expected_edges
    )


def test_cited_by_index_paginates_after_1000_citing_dois(spark, tmp_path):
    citing_dois = [f"{n:04}" for n in range(1001)]
    edges = [(doi, "full") for doi in citing_dois[:1000]] + [
        (doi, "over") for doi in citing_dois
    ]
    expected = [
        ("full", 1, citing_dois[:1000], 1000),
        ("over", 1, citing_dois[:1000], 1001),
        ("over", 2, ["1000"], 1001),
    ]
    assert to_multiset(
        graph.cited_by_index(spark, add_graph(tmp_path, edges))
    ) == to_multiset(expected)


def test_paged_values_per_key_paginates_after_100_identifiers(spark, tmp_path):
    identifiers = [str(n % 7) for n in range(101)]
    data_dir = add_rows(
        tmp_path,
        br_id_rows=[(n, "a", value) for n, value in enumerate(identifiers)][::-1],
    )
    expected = [("a", 1, identifiers[:100], 101), ("a", 2, ["2"], 101)]
    assert to_multiset(resolution.paged_values_per_key(spark, data_dir)) == to_multiset(
        expected
    )
