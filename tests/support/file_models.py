"""Reference implementations of the file jobs, processing one file at a time with standard library parsers."""

import csv
import html
import io
import json
import re
import zipfile
from collections.abc import Iterable, Iterator

from doiweave.queries.inputs import API_BASE

DATASETS = {
    "identifiers (id)": "corpus_id.zip",
    "bibliographic resources (br)": "corpus_br.zip",
}


def resolve_citations(
    id_dois: Iterable[tuple], id_links: Iterable[tuple], citations: Iterable[tuple]
) -> list[tuple]:
    latest_doi_by_id = dict(id_dois)
    dois = dict(
        (resource, latest_doi_by_id[identifier])
        for resource, identifier in id_links
        if latest_doi_by_id.get(identifier)
    )
    return [
        (dois[citing], title, dois[cited])
        for citing, title, cited in citations
        if {citing, cited} <= dois.keys()
    ]


def _try_parse_json(text: str | bytes | None):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def parse_graph_objects(content: str | bytes | None) -> list[tuple[int, dict]]:
    parsed = _try_parse_json(content)
    graph = parsed.get("@graph") if isinstance(parsed, dict) else None
    return [
        (pos, node)
        for pos, node in enumerate(graph if isinstance(graph, list) else [])
        if isinstance(node, dict)
    ]


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _iter_link_targets(node: dict, field: str) -> Iterator[str]:
    if field in node:
        for element in node[field] if isinstance(node[field], list) else [node[field]]:
            if not isinstance(element, list | dict):
                yield as_text(element) or ""


def unzip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except zipfile.BadZipFile:
        return None


def extract_archived_files(
    archives: Iterable[tuple[str, bytes]], archive_name: str
) -> list[tuple[str, bytes]]:
    return sorted(
        (f"{path.removesuffix('.zip')}/{member}", data)
        for path, content in archives
        if path.endswith(f"/{archive_name}")
        for member, data in (unzip(content) or {}).items()
        if re.fullmatch(r"[^/]+/[^/]*\.json", member)
    )


def extract_links_from_archives(archives: list[tuple[str, bytes]]) -> list[tuple]:
    identifiers, resources = (
        [
            node
            for _, data in extract_archived_files(archives, name)
            for _, node in parse_graph_objects(data)
            if node.get("iri") is not None
        ]
        for name in DATASETS.values()
    )
    return resolve_citations(
        [
            (n["iri"], as_text(n["id"]))
            for n in identifiers
            if n.get("type") == "doi" and n.get("id") is not None
        ],
        [
            (n["iri"], target)
            for n in resources
            for target in _iter_link_targets(n, "identifier")
        ],
        [
            (n["iri"], as_text(n.get("title")) or "", target)
            for n in resources
            for target in _iter_link_targets(n, "citation")
        ],
    )


def read_csv(content: str | None, columns: tuple[str, ...]) -> tuple[str, list[tuple]]:
    """Return a CSV file's parse status and, if it is ``ok``, the requested columns of each record."""
    try:
        records = [
            record
            for record in csv.reader(
                io.StringIO(content or "", newline=""), strict=True
            )
            if record
        ]
    except csv.Error:
        return "bad_quoting", []
    if not records:
        return "empty", []
    header, *data_records = records
    if len(set(header)) < len(header):
        return "repeated_column", []
    if not set(columns) <= set(header):
        return "missing_column", []
    if any(len(record) != len(header) for record in data_records):
        return "ragged", []
    return "ok", [
        tuple(map(dict(zip(header, record)).get, columns)) for record in data_records
    ]


def parse_page_rows(page: str | None) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield ``row_pos``, the unstripped name and the anchors of each table row, using regexes instead of a parser."""
    table = re.search(
        r"(?is)<table.*?</table>", re.sub(r"(?s)<!--.*?-->", "", page or "")
    )
    for row_pos, row in enumerate(
        re.split(r"(?i)<tr\b[^>]*>", table[0])[1:] if table else []
    ):
        cells = [
            re.split(r"(?i)</t[dr]>", cell)[0]
            for cell in re.split(r"(?i)<td\b[^>]*>", row)[1:]
        ]
        text_nodes = (
            re.split(r"(?is)<b>.*?</b>|<sup>.*?</sup>|<img[^>]*>", cells[0])
            if len(cells) > 1
            else []
        )
        if any(text_nodes):
            anchors = []
            for link_pos, (attributes, label) in enumerate(
                re.findall(r"(?i)<a\b([^>]*)>([^<]*)", cells[1])
            ):
                href = re.search(r"""(?i)href=(["'])(.*?)\1""", attributes)
                if label:
                    anchors.append(
                        (
                            link_pos,
                            html.unescape(label).strip(),
                            href and html.unescape(href[2]),
                        )
                    )
            yield row_pos, html.unescape(next(filter(None, text_nodes))), anchors


def parse_catalogue(page: str | None) -> dict[str, dict[str, str | None]]:
    return {
        name.strip(): {label: href for _, label, href in anchors}
        for _, name, anchors in parse_page_rows(page)
    }


def parse_article_id(href: str) -> str | None:
    prefix = href.rstrip("0123456789")
    return href[len(prefix) :] if prefix != href and "figshare" in prefix[:-1] else None


class ApiModel:
    """Reference model of the API that uses the latest response body for each fetched URL."""

    def __init__(self, responses: Iterable[tuple]) -> None:
        oldest_first = sorted(
            responses, key=lambda row: (row[1], row[2] is not None, row[2])
        )
        self._bodies = {url: _try_parse_json(body) for url, _, body in oldest_first}

    @staticmethod
    def _best(entries, rank_field: str, url_field: str) -> tuple:
        if (
            not isinstance(entries, list)
            or not entries
            or any(rank_field not in entry for entry in entries)
        ):
            return None, None
        max_entry = max(reversed(entries), key=lambda entry: entry[rank_field])
        return (
            (max_entry[rank_field], max_entry[url_field])
            if max_entry.get(url_field)
            else (None, None)
        )

    def follow(self, href: str | None) -> tuple:
        """Resolve a link to its article ID, version, size and download URL, with None from the first failed step on."""
        article_id = parse_article_id(href or "")
        version, url = self._best(
            self._bodies.get(f"{API_BASE}/articles/{article_id}/versions"),
            "version",
            "url",
        )
        detail = self._bodies.get(url)
        files = detail.get("files") if isinstance(detail, dict) else None
        return article_id, version, *self._best(files, "size", "download_url")

    def offers(self, pages: Iterable[tuple]) -> Iterator[tuple]:
        """Yield ``page_id``, ``url``, ``fetched_at``, name, size and download URL for pages where all datasets resolve."""
        for *page_metadata, page in pages:
            downloads = [
                (
                    name,
                    *self.follow(parse_catalogue(page).get(name, {}).get("data"))[2:],
                )
                for name in DATASETS
            ]
            if all(download_url for *_, download_url in downloads):
                yield from ((*page_metadata, *download) for download in downloads)
