"""Builders for synthetic download pages and API responses."""

import json

from doiweave.queries.inputs import API_BASE
from tests.support.data import day


def make_download_page(id_article: int | str, br_article: int | str) -> str:
    return f"""<table>
        <tr><td>identifiers (id)<td><a href="https://x.example/figshare.{id_article}">data</a>
        <tr><td>bibliographic resources (br)<td><a href="https://x.example/figshare.{br_article}">data</a>
    </table>"""


def make_versions_response(article_id: int, body, fetched: float = 0) -> tuple:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return f"{API_BASE}/articles/{article_id}/versions", day(fetched), text


def make_article_responses(
    article_id: int, *files: tuple[int | None, str]
) -> list[tuple]:
    """Build the versions and detail responses for a single-version article from (size, download URL) pairs."""
    detail = {
        "files": [
            {"size": size, "download_url": download_url} for size, download_url in files
        ]
    }
    url = f"detail/{article_id}"
    return [
        make_versions_response(article_id, [{"version": 1, "url": url}]),
        (url, day(0), json.dumps(detail)),
    ]
