"""Predefined queries, each applying one operator to a full table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``pages`` (``page_id``, ``url``, ``html``), each
stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, sha2

from doiweave.llm.bpe import BytePairCodec
from doiweave.llm.divergence import audit_sources
from doiweave.llm.embedding_dedup import find_near_duplicate_vectors
from doiweave.llm.iceberg import TERM_PATTERN
from doiweave.llm.line_dedup import dedup_lines
from doiweave.llm.minhash import SimilarityConfig, find_near_duplicates
from doiweave.llm.mixing import Curriculum
from doiweave.llm.quality import resample
from doiweave.llm.substring_dedup import dedup_substrings
from doiweave.llm.token_files import read_token_files, write_token_files
from doiweave.llm.warc import read_warc, write_warc
from doiweave.llm.words import WORD_PATTERN, single_spaced
from doiweave.operators.ordered_groups import add_global_row_number
from doiweave.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_TOKENIZER = "byte_bpe_50k.json"

# Weights at the start, middle and end of training. The schedules decay, peak and ramp up, and integrate to 1, 2 and 3.
ROTATING_SCHEDULES = [[1.5, 1.0, 0.5], [1.0, 3.0, 1.0], [1.5, 3.0, 4.5]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def assign_rotating_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``ROTATING_SCHEDULES`` round-robin to the sources, ordered by code point with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(),
        [asc_nulls_last("source")],
        "source_no",
        first=0,
    )
    schedule_index = (col("source_no") % len(ROTATING_SCHEDULES)).cast("int")
    return sources.select(
        "source", lit(ROTATING_SCHEDULES)[schedule_index].alias("weights")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(MULTILINGUAL_RANKS))
    return codec.round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have Jaccard similarity >= 0.85, and flag one to keep per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the text labelled as good, and whether resampling keeps it."""
    return resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to a corpus-sized mix, with source weights 1, 2 and 3 set round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return Curriculum.plan(
        docs, assign_rotating_schedules(docs), share=1.0, max_epochs=3
    ).report()


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity >= 0.98, and flag one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans, and return each document's word counts and a digest of its remaining text."""
    cleaned = dedup_substrings(read_table(spark, data_dir, "documents"), window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(single_spaced("text"), 256).alias("kept_sha256"),
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(ENGLISH_TOKENIZER),
        end_id=0,
    )
    stored = read_token_files(spark, output_dir, binary=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, with duplicate payloads as revisit records, then read back the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    records = read_warc(spark, output_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from the others in its language, and its ten most distinctive terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=10, top_terms=10
    )


# DuckDB reference implementations of the queries expressible in SQL. They compare all pairs, so suit small tables only.
_WORDS_SQL = f"SELECT *, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents"
_COMPONENTS_SQL = """
reached AS (SELECT a AS id, b AS other FROM links UNION SELECT id, b FROM reached JOIN links ON a = other)
, components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

MINHASH_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, [translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR w IN words] AS words
    FROM ({_WORDS_SQL}))
, placed AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM lowered)
, shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY pos) QUALIFY pos <= greatest(n - 2, 1))
, sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles)
, links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized AS x JOIN sized AS y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*)))
, {_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN components ON id = doc_id
"""

EMBEDDING_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding]))
, links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable AS x JOIN usable AS y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98)
, {_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(smallest, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM ({_WORDS_SQL}))
, phrases AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
              AS phrase
    FROM placed)
, counted AS (SELECT *, pos + 34 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM phrases)
, marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY pos ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1] FOR n IN range(1, 160, 5)],
                       '') AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
, found AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS term FROM docs)
, kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 10)
, sources AS (SELECT DISTINCT lang, source FROM docs)
, counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM found GROUP BY ALL)
, shares AS (
    SELECT lang, source, term, coalesce(counts.n, 0) AS own,
           1 + 1000000000 * (own + 2) // sum(own + 2) OVER whole AS p,
           1 + 1000000000 * (kept.n + 2) // sum(kept.n + 2) OVER whole AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW whole AS (PARTITION BY lang, source))
, sums AS (
    SELECT lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
    FROM shares AS x JOIN shares AS y USING (lang, term) GROUP BY ALL)
, pairs AS (SELECT lang, x.source, y.source AS item FROM sources AS x JOIN sources AS y USING (lang))
, items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE own > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
