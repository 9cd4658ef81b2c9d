"""Column expressions for file paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    struct,
    substring_index,
)

WILDCARD = r"(\*+|\?|\[[^]/]+\]|\{[^}/]*\})"
_VERSIONED_ARCHIVE = r"(?s)\A(.*)/v(?=[0-9])0*+([0-9]*+)\.0(/[^/]*\.zip)\z"


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def archive_stem(path: Column | str) -> Column:
    """Strip the last extension from an archive path, giving the directory that its members are extracted to."""
    return regexp_replace(path, r"\.[^./]*+\z", "")


def unversioned_directory(path: Column | str) -> Column:
    """Return the directory shared by all versions of an archive: ``a/v2.0/b.zip`` and ``a/b.zip`` map to ``a/b``."""
    return archive_stem(regexp_replace(path, _VERSIONED_ARCHIVE, "$1$3"))


def version_sort_key(path: Column | str) -> Column:
    """Return a key that sorts archives by the number in ``/vN.0/`` (any length, 0 if absent), then by path."""
    digits = regexp_extract(path, _VERSIONED_ARCHIVE, 2)
    return struct(length(digits).alias("n_digits"), digits.alias("digits"), path)


def _glob_to_regex(pattern: str) -> str:
    def translate_wildcard(token: str) -> str:
        if token[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        if token[0] == "[":
            negated = token[1] in "!^"
            return f"[{'^/' * negated}{'-'.join(map(re.escape, token[1 + negated : -1].split('-')))}]"
        return "[^/]" if token == "?" else "[^/]*"

    return "".join(
        translate_wildcard(part) if i % 2 else re.escape(part)
        for i, part in enumerate(re.split(WILDCARD, pattern))
    )


def matches_glob(path: Column | str, pattern: str) -> Column:
    """Check whether the full path matches a glob. ``*``, ``?``, ``[a-c]`` and ``{a,b}`` match within one segment."""
    segments = (
        "[^/]+" if set(segment) == {"*"} else _glob_to_regex(segment)
        for segment in pattern.split("/")
    )
    return rlike(path, lit(r"\A" + "/".join(segments) + r"\z"))
