"""URL helpers for the data repository that hosts the corpus releases."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, regexp_extract, when

from doiweave.functions.text import null_if_empty

# Article links end with the article id.
ARTICLE_LINK_PATTERN = r"figshare.*\D(\d+)$"

# API endpoint that lists an article's versions, relative to the base URL.
VERSIONS_PATH = "/articles/%s/versions"

_UNIX_LINES_FLAG = "(?d)"


def article_id_from_url(href: Column | str) -> Column:
    """Extract the trailing article id from a dataset link; return null if the link is not recognised."""
    return null_if_empty(
        regexp_extract(href, _UNIX_LINES_FLAG + ARTICLE_LINK_PATTERN, 1)
    )


def versions_url(article_id: Column, api_base: str) -> Column:
    """Build the URL of an article's version list; return null if the article id is null."""
    url = concat(lit(api_base.rstrip("/")), format_string(VERSIONS_PATH, article_id))
    return when(article_id.isNotNull(), url)


def article_id_from_versions_url(url: Column | str, api_base: str) -> Column:
    """Extract the article id from a URL built by :func:`versions_url`; return null for any other URL."""
    pattern = (
        r"\A" + re.escape(api_base.rstrip("/")) + VERSIONS_PATH % "([0-9]++)" + r"\z"
    )
    return null_if_empty(regexp_extract(url, pattern, 1))
