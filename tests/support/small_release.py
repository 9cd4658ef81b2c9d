"""A synthetic release that covers every resolution rule and is small enough to verify by hand."""

from tests.support.data import document, build_zip

ID_FILES = {
    "corpus_id/a/1.json": document(
        {"iri": "gid:1", "type": "doi", "id": "10.5555/a"},
        {"iri": "gid:2", "type": "doi", "id": "10.5555/b-old"},
        {"iri": "gid:3", "type": "pmid", "id": "123"},
        {"iri": "gid:4", "type": "doi", "id": "10.5555/z"},
        {"iri": "gid:5", "type": "doi", "id": "10.5555/C"},
        {"iri": "gid:6", "type": "doi", "id": "10.5555/withdrawn"},
        {"iri": "gid:7", "type": "DOI", "id": "10.5555/upper"},
        {"note": "no type, iri or id"},
    ),
    "corpus_id/b/2.json": document(
        {"iri": "gid:2", "type": "doi", "id": "10.5555/b"},
        {"iri": "gid:6", "type": "doi", "id": ""},
        {"iri": "gid:8", "type": "doi", "id": "10.5555/a"},
    ),
}

ALPHA_TITLE = 'Alpha, "é"\r\n\\'

BR_FILES = {
    "corpus_br/a/1.json": document(
        {
            "iri": "gbr:1",
            "title": ALPHA_TITLE,
            "identifier": "gid:1",
            "citation": ["gbr:2", "gbr:2", "gbr:3", "gbr:4", "gbr:99"],
        },
        {
            "iri": "gbr:2",
            "identifier": ["gid:2", "gid:3", "gid:6"],
            "citation": "gbr:1",
        },
        {
            "iri": "gbr:3",
            "title": "Gamma",
            "identifier": ["gid:4", "gid:5"],
            "citation": ["gbr:3", "gbr:6"],
        },
        {
            "iri": "gbr:4",
            "title": "Delta",
            "identifier": ["gid:6", "gid:7"],
            "citation": "gbr:1",
        },
        {"iri": "gbr:5", "title": None, "identifier": None, "citation": None},
        {"iri": "gbr:6", "title": "Zeta", "identifier": "gid:8", "citation": []},
        {"iri": "gbr:7"},
    )
}

N_IDS = 6
N_RESOLVED_RESOURCES = 4

DOI_LINKS = [
    ("10.5555/a", ALPHA_TITLE, "10.5555/b"),
    ("10.5555/a", ALPHA_TITLE, "10.5555/b"),
    ("10.5555/a", ALPHA_TITLE, "10.5555/C"),
    ("10.5555/b", "", "10.5555/a"),
    ("10.5555/C", "Gamma", "10.5555/C"),
    ("10.5555/C", "Gamma", "10.5555/a"),
]


def build_dataset_archive(files: dict[str, str]) -> bytes:
    """Zip a dataset in its published layout: no top-level directory, and members deliberately out of order."""
    return build_zip(
        (path.split("/", 1)[1], content) for path, content in reversed(files.items())
    )
