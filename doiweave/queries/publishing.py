"""Tables published from the corpus: consolidated works, citation link history and the annual report."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.plans import publishing
from doiweave.queries.inputs import STORED_CORPUS_CTES, WITH_STORED_CORPUS
from doiweave.scratch import new_scratch_path

CONSOLIDATE_WORKS_SQL = rf"""WITH RECURSIVE {STORED_CORPUS_CTES}
, held AS (
    SELECT DISTINCT br_id, translate(regexp_replace(doi, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi
    FROM resolving)
, ties AS (SELECT DISTINCT a.br_id AS a, b.br_id AS b FROM held AS a JOIN held AS b USING (doi) WHERE doi <> '')
, records AS (SELECT br_id FROM id_links UNION SELECT unnest([citing_br_id, cited_br_id]) FROM citations)
, chained AS (SELECT br_id, br_id AS other FROM records UNION SELECT br_id, b FROM chained JOIN ties ON a = other)
, merged AS (SELECT br_id, min(other) AS work FROM chained WHERE br_id <> '' AND other <> '' GROUP BY br_id)
, work_pairs AS MATERIALIZED (
    SELECT DISTINCT a.work AS citing, b.work AS cited
    FROM citations JOIN merged AS a ON a.br_id = citing_br_id JOIN merged AS b ON b.br_id = cited_br_id OFFSET 0)
, titles AS (
    SELECT work, citing_title AS title FROM citations JOIN merged ON br_id = citing_br_id WHERE citing_title <> ''
    GROUP BY work, citing_title
    QUALIFY row_number() OVER (PARTITION BY work ORDER BY count(DISTINCT br_id) DESC, citing_title) = 1)
SELECT work AS work_id, n_records, coalesce(doi, '') AS doi, coalesce(title, '') AS title,
       (SELECT count(*) FILTER (citing <> cited) FROM work_pairs WHERE cited = work) AS n_citations,
       (SELECT count(*) FILTER (citing <> cited) FROM work_pairs WHERE citing = work) AS n_references
FROM (SELECT work, count(*) AS n_records FROM merged GROUP BY work)
LEFT JOIN (SELECT work, arg_max(doi, ord) AS doi FROM resolving JOIN merged USING (br_id) GROUP BY work) USING (work)
LEFT JOIN titles USING (work)
"""


def consolidate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records transitively connected by shared DOIs into a single work and reassign their citations to it."""
    return publishing.write_works(spark, data_dir, new_scratch_path(spark, "output"))


_RECORDED = "coalesce(epoch_us(recorded_at), 0)"

CITATION_LINK_HISTORY_SQL = f"""
WITH stated AS (SELECT id, line_no, coalesce(doi, '') AS doi, {_RECORDED} AS t FROM id_doi_rows)
, linked AS (SELECT br_id, line_no, coalesce(id_id, '') AS id, {_RECORDED} AS t FROM br_id_rows)
, instants AS (SELECT br_id, t FROM linked UNION SELECT br_id, stated.t FROM linked JOIN stated USING (id))
, link_states AS (
    SELECT i.br_id, i.t, l.line_no, arg_max(doi, s.line_no) AS doi
    FROM instants AS i JOIN linked AS l ON l.br_id = i.br_id AND l.t <= i.t JOIN stated AS s ON s.id = l.id
    WHERE s.t <= i.t GROUP BY ALL)
, states AS MATERIALIZED (
    SELECT br_id, t, lead(t, 1, {2**62}) OVER (PARTITION BY br_id ORDER BY t) AS until,
           arg_max(doi, line_no) FILTER (doi <> '') AS doi
    FROM instants LEFT JOIN link_states USING (br_id, t) GROUP BY br_id, t)
, spans AS (
    SELECT a.doi AS citing_doi, b.doi AS cited_doi, greatest({_RECORDED}, a.t, b.t) AS since,
           least(a.until, b.until) AS until
    FROM br_citation_rows
    JOIN states AS a ON a.br_id = citing_br_id JOIN states AS b ON b.br_id = coalesce(cited_br_id, '') OFFSET 0)
, marked AS (
    SELECT *, coalesce(since > max(until) OVER (PARTITION BY citing_doi, cited_doi ORDER BY since
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spans WHERE since < until AND citing_doi IS NOT NULL AND cited_doi IS NOT NULL)
SELECT citing_doi, cited_doi, make_timestamptz(start) AS valid_from,
       make_timestamptz(nullif(max(until), {2**62})) AS valid_to
FROM (SELECT *, max(since) FILTER (opens) OVER (PARTITION BY citing_doi, cited_doi ORDER BY since) AS start FROM marked)
GROUP BY citing_doi, cited_doi, start
"""


def citation_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of each DOI citation (SCD Type 2) to support point-in-time queries."""
    return publishing.write_link_history(
        spark, data_dir, new_scratch_path(spark, "output")
    )


ANNUAL_CITATION_REPORT_SQL = f"""{WITH_STORED_CORPUS}
, resource_years AS (
    SELECT br_id, try_cast(regexp_extract(published, '^[0-9]{{4}}') AS INT) AS year FROM br_date_rows
    QUALIFY row_number() OVER (PARTITION BY br_id ORDER BY line_no DESC) = 1)
, dated AS (
    SELECT doi, registrant, min(year) AS year FROM works JOIN br_doi USING (doi) JOIN resource_years USING (br_id)
    WHERE year IS NOT NULL GROUP BY ALL)
, aged AS (
    SELECT b.registrant, a.year, a.year - b.year AS age, a.registrant <> b.registrant AS is_external
    FROM edges JOIN dated AS a ON a.doi = citing_doi JOIN dated AS b ON b.doi = cited_doi OFFSET 0)
, received AS (SELECT * FROM aged WHERE age >= 0)
, output AS (
    SELECT *, (SELECT count(*) FROM dated AS d WHERE d.registrant = k.registrant AND d.year = k.year) AS n_works,
           (SELECT count(*) FROM dated AS d WHERE d.registrant = k.registrant AND k.year - d.year IN (1, 2))
               AS n_recent_works
    FROM (SELECT registrant, year FROM dated UNION SELECT registrant, year FROM received) AS k)
SELECT registrant, year, n_works, count(age) AS n_citations, n_recent_works,
       count(*) FILTER (age IN (1, 2)) AS n_recent_citations,
       n_recent_citations / nullif(n_recent_works, 0) AS impact_factor,
       count(*) FILTER (age IN (1, 2) AND is_external) / nullif(n_recent_works, 0) AS external_impact_factor,
       quantile_disc(age, 0.5) AS half_life
FROM output LEFT JOIN received USING (registrant, year) GROUP BY registrant, year, n_works, n_recent_works
"""


def annual_citation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual work counts, two-year impact factor (with and without self-cites) and half-life per registrant."""
    return publishing.write_annual_report(
        spark, data_dir, new_scratch_path(spark, "output")
    )
