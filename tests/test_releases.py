from itertools import groupby

import pytest

from doiweave.errors import BadInputError
from doiweave.operators import catalog
from doiweave.plans.releases import write_manifest
from doiweave.queries import inputs, releases
from doiweave.queries.inputs import API_BASE
from tests.support import file_models, sites
from tests.support.data import add_rows, to_multiset, day, rows, read_table_rows
from tests.support.file_models import DATASETS
from tests.support.small_release import BR_FILES, ID_FILES, build_dataset_archive

EXPECTED_LINKS_BY_PAGE = {
    "<p>No table": [],
    "<!-- <table><tr><td>a<td>b</table> --><script>'<table>'</script><TABLE><TR><TD>n<TD><A HREF=u>l": [
        (0, "n", 0, "l", "u")
    ],
    "<table><thead><tr><th>h<td>x<tbody><tr><td> n &amp; m&nbsp;<td>none</table><table><tr><td>o<td>p</table>": [
        (1, "n & m", -1, None, None)
    ],
    "<table><tr><td><b>bold</b><td><a href=u>l</a><tr><td><img><i>x</i>n<br>m<td><a href=u><b>l</b></a></table>": [
        (1, "n", -1, None, None)
    ],
    "<table><tr><td>n<td><a><img></a><p><a href='?a&amp;b' href=v>l <i>x</i><a>k</a><a href>j<td><a href=w>i</table>": [
        (0, "n", 1, "l", "?a&b"),
        (0, "n", 2, "k", None),
        (0, "n", 3, "j", ""),
    ],
    "<table><tr><td>n<td><table><tr><td>m<td><a href=u>l</a></table><a href=v>k</a><tr><td>o<td><![odd]></table>": [
        (0, "n", 0, "l", "u"),
        (0, "n", 1, "k", "v"),
        (1, "m", 0, "l", "u"),
        (2, "o", -1, None, None),
    ],
}


def test_extracts_table_links_from_malformed_html(spark):
    pages_df = spark.createDataFrame(
        list(enumerate([*EXPECTED_LINKS_BY_PAGE, None])), "page_id BIGINT, html STRING"
    )
    expected = [
        (page_id, *link)
        for page_id, links in enumerate(EXPECTED_LINKS_BY_PAGE.values())
        for link in links
    ]
    assert to_multiset(catalog.extract_table_links(pages_df)) == to_multiset(expected)


def test_latest_version_uses_latest_response_body_and_requires_integer_versions(
    spark, tmp_path
):
    def make_entries(*versions):
        return [
            {"version": version, "url": f"u{pos}"}
            for pos, version in enumerate(versions)
        ]

    invalid_bodies = [
        make_entries(1, None),
        make_entries(1, "2"),
        make_entries(1.5),
        [],
        [*make_entries(1), 7],
        [{"version": 1}],
        make_entries(1)[0],
    ]
    responses = [
        sites.make_versions_response(1, make_entries(2, 10, 9, 10)),
        sites.make_versions_response(1, None),
        sites.make_versions_response(2, make_entries(1)),
        sites.make_versions_response(2, "<html>", fetched=1),
        *(
            sites.make_versions_response(article_id, body)
            for article_id, body in enumerate(invalid_bodies, 3)
        ),
    ]
    assert rows(
        releases.latest_version(spark, add_rows(tmp_path, api_responses=responses))
    ) == [("1", 10, "u3", 4)]


def test_manifest_includes_fully_resolved_pages_and_rejects_the_rest(spark, tmp_path):
    html_pages = [
        sites.make_download_page(1, 2),
        sites.make_download_page(1, 3),
        sites.make_download_page(4, "x"),
        None,
    ]
    data_dir = add_rows(
        tmp_path / "data",
        listing_pages=[
            (page_id, "site", day(0), html) for page_id, html in enumerate(html_pages)
        ],
        api_responses=[
            *sites.make_article_responses(
                1, (2**40, "first"), (2**40, "later"), (9, "small")
            ),
            *sites.make_article_responses(2, (1, "br")),
            *sites.make_article_responses(3, (1, "sized"), (None, "unsized")),
        ],
    )
    manifest_args = (
        inputs.listing_pages(spark, data_dir),
        inputs.api_responses(spark, data_dir),
        API_BASE,
        str(tmp_path),
    )
    with pytest.raises(BadInputError, match="bad_file_list"):
        write_manifest(*manifest_args, strict=True)
    assert not (tmp_path / "manifest").exists()

    manifest_df = write_manifest(*manifest_args).select(
        "page_id", "download_url", "target"
    )
    assert to_multiset(manifest_df) == to_multiset(
        [(0, "later", "corpus_id.zip"), (0, "br", "corpus_br.zip")]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/rejects/pages").select("page_id", "reason")
    ) == to_multiset(
        [
            (1, "bad_file_list"),
            (2, "bad_version_list"),
            (2, "unrecognised_link"),
            (3, "no_name"),
            (3, "no_name"),
        ]
    )


def expected_from_pages(pages, api) -> dict[str, list[tuple]]:
    table_rows = [
        (page[0], *row)
        for page in pages
        for row in file_models.parse_page_rows(page[3])
    ]
    catalogues = {page[0]: file_models.parse_catalogue(page[3]) for page in pages}
    dataset_links = [
        (page_id, name, catalogue.get(name))
        for page_id, catalogue in catalogues.items()
        for name in DATASETS
    ]
    article_ids = {
        href: file_models.parse_article_id(href)
        for *_, anchors in table_rows
        for *_, href in anchors
        if href is not None
    }

    def build_versions_url(article_id):
        return article_id and f"{API_BASE}/articles/{article_id}/versions"

    def get_reject_reason(links):
        if not links or not links.get("data"):
            return (
                "no_name"
                if links is None
                else "empty_href" if "data" in links else "no_data_link"
            )
        lookups = zip(
            api.follow(links["data"]),
            ["unrecognised_link", "bad_version_list", "bad_file_list"],
        )
        return next((reason for value, reason in lookups if value is None), None)

    return {
        "html_table_links": [
            (page_id, pos, name.strip(), *anchor)
            for page_id, pos, name, anchors in table_rows
            for anchor in anchors or [(-1, None, None)]
        ],
        "strip_text": [
            (page_id, pos, name, name.strip()) for page_id, pos, name, _ in table_rows
        ],
        "links_by_name": [
            (page_id, name, sorted(links.items()))
            for page_id, catalogue in catalogues.items()
            for name, links in catalogue.items()
        ],
        "map_get_default": [
            (page_id, *(catalogue.get(name, {}).get("data") or "" for name in DATASETS))
            for page_id, catalogue in catalogues.items()
        ],
        "article_id_from_url": list(article_ids.items()),
        "versions_url": [
            (article_id, build_versions_url(article_id))
            for article_id in set(article_ids.values()) - {None}
        ],
        "select_dataset_links": [
            (
                page_id,
                name,
                href,
                article_ids[href],
                build_versions_url(article_ids[href]),
            )
            for page_id, name, links in dataset_links
            if (href := (links or {}).get("data"))
        ],
        "missing_datasets": [
            (*key, get_reject_reason(links))
            for *key, links in dataset_links
            if not (links or {}).get("data")
        ],
        "join_release_metadata": [
            (*key, *api.follow((links or {}).get("data")), get_reject_reason(links))
            for *key, links in dataset_links
        ],
    }


def expected_from_offers(release_files, downloads) -> dict[str, list[tuple]]:
    size_by_url = {
        download_url: size
        for *_, size, download_url in sorted(
            release_files, key=lambda release_file: release_file[4]
        )
    }
    fetches = sorted(
        (url, name, fetched_at, page_id, download_url)
        for page_id, url, fetched_at, name, _, download_url in release_files
    )
    histories = [
        list(history) for _, history in groupby(fetches, key=lambda fetch: fetch[:2])
    ]

    def verify_download(download_url):
        copies = [
            (path, content or b"")
            for path, url, content in downloads
            if url == download_url
        ]
        completed = [content for path, content in copies if path.endswith(".zip")]
        size_matched = [
            content
            for content in completed
            if len(content) == size_by_url[download_url]
        ]
        valid = [
            content
            for content in size_matched
            if file_models.unzip(content) is not None
        ]
        status_checks = {
            "ok": valid,
            "corrupt": size_matched,
            "wrong_size": completed,
            "unfinished": copies,
            "missing": True,
        }
        return (
            download_url,
            size_by_url[download_url],
            len(copies),
            next(filter(status_checks.get, status_checks)),
        )

    return {
        "release_manifest": [
            (page_id, name, download_url, DATASETS[name])
            for page_id, _, _, name, _, download_url in release_files
        ],
        "release_changes": [
            (page_id, name, url, fetched_at, download_url, previous[-1])
            for history in histories
            for previous, (url, name, fetched_at, page_id, download_url) in zip(
                [[None], *history], history
            )
            if download_url != previous[-1]
        ],
        "stream_release_watch": [
            (url, name, page_id, fetched_at, download_url)
            for *_, (url, name, fetched_at, page_id, download_url) in histories
        ],
        "verify_release_archives": [
            verify_download(download_url) for download_url in size_by_url
        ],
        "release_to_doi_citation_links": file_models.extract_links_from_archives(
            [(path, content) for path, url, content in downloads if url in size_by_url]
        ),
    }


def expected_results(data_dir: str) -> dict[str, list[tuple]]:
    pages = read_table_rows(data_dir, "listing_pages")
    api = file_models.ApiModel(read_table_rows(data_dir, "api_responses"))
    downloads = read_table_rows(
        data_dir, "zip_archives", "file_path", "download_url", "content"
    )
    return expected_from_pages(pages, api) | expected_from_offers(
        list(api.offers(pages)), downloads
    )


def add_edge_case_sites(data_dir) -> str:
    """Write synthetic sites with duplicate names and labels, late and failed fetches, and every download status."""
    id_archive = build_dataset_archive(ID_FILES)
    br_archive = build_dataset_archive(BR_FILES)
    duplicate_row_template = "<tr><td>identifiers (id)<td><a href='figshare.1'>data</a><a href='x'>a</a><a {}>data</a></table>"
    fetches = [
        ("a", 0, sites.make_download_page(1, 2)),
        ("a", 3, sites.make_download_page(1, 2)),
        ("a", 1, sites.make_download_page(3, 2)),
        ("a", 4, sites.make_download_page(1, "7/")),
        ("b", 0, sites.make_download_page(4, 5)),
        (
            "b",
            0,
            sites.make_download_page(4, 5).replace(
                "</table>", duplicate_row_template.format("href='figshare.6'")
            ),
        ),
        (
            "b",
            1,
            sites.make_download_page(4, 5).replace(
                "</table>", duplicate_row_template.format("")
            ),
        ),
        (
            "b",
            2,
            sites.make_download_page(4, 5).replace(
                "</table>", "<tr><td>&nbsp;identifiers (id)<td>soon</table>"
            ),
        ),
        ("c", 0, None),
    ]
    sizes = {1: len(id_archive), 2: len(br_archive), 3: 6, 4: 6, 5: 6, 6: 2**40}
    downloads = [
        (1, "corpus_id.zip", id_archive),
        (1, "corpus_id.zip", None),
        (2, "corpus_br.zip", br_archive),
    ]
    downloads += [
        (3, "corpus_id.zip", b"<html>"),
        (4, "corpus_id.zip", None),
        (5, "corpus_br.zip.part", b"<html>"),
    ]
    return add_rows(
        data_dir,
        listing_pages=[
            (page_id, url, day(day_offset), html)
            for page_id, (url, day_offset, html) in enumerate(fetches)
        ],
        api_responses=[
            response
            for n in sizes
            for response in sites.make_article_responses(n, (sizes[n], f"file/{n}"))
        ]
        * 2,
        zip_archives=[
            (f"{pos}/{name}", f"file/{n}", day(0), content)
            for pos, (n, name, content) in enumerate(downloads)
        ],
    )


QUERY_NAMES = [*expected_from_pages([], None), *expected_from_offers([], [])]


@pytest.fixture(scope="module", params=["sample", "odd"])
def outcomes(request, start_queries, sample_data, tmp_path_factory):
    data_dir = (
        sample_data
        if request.param == "sample"
        else add_edge_case_sites(tmp_path_factory.mktemp("sites"))
    )
    return start_queries(
        test_queries_agree_with_plain_python, data_dir
    ), expected_results(data_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_queries_agree_with_plain_python(outcomes, name):
    results, expected = outcomes
    assert expected[name], "the input does not exercise this query"
    assert to_multiset(results[name].result()) == to_multiset(expected[name])
