"""Election results and turnout, flattened from the current tally documents of each site.

Results: walk the ``elecciones_presidente`` listings down to polling tables and flatten each
table's current ``computomesas`` tally. Turnout: walk the ``participacion`` listings down to
polling places and flatten each place's current ``computo/locales`` tally (one row per polling
table). The two meet on (precinct, polling place, table label); the join is checked for rows
it lost or multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.cleaning import PRESIDENTIAL, TURNOUT, ElectionProfile, clean_rows
from tallyframe.operators.documents import attach_documents, current_documents, site_origins, site_url
from tallyframe.operators.hierarchy import (current_listings, listing_edges, path_columns, tally_request_path, walk,
                                            walk_edges)
from tallyframe.operators.storage import stored_in_run
from tallyframe.operators.tallies import named_columns, tally_rows
from tallyframe.functions.scalars import label_column
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import fetches as read_fetches

SITES = ("pv", "sv")
JOIN_KEYS = ("circ_electoral_c", "locales_c")


def tally_marker(election: str, level: str) -> str:
    """The URL path part shared by every tally of an election at a level."""
    return f"/data/{election}/computomesas/" if level == "mesas" else f"/data/{election}/computo/{level}/"


def tally_documents(fetches: DataFrame, election: str, level: str, sites: list[str] | None = None) -> DataFrame:
    """Current tally documents of one election and level, matched by URL path."""
    return current_documents(fetches, kind="computo", sites=sites, url_contains=tally_marker(election, level))


def shared_edges(fetches: DataFrame, elections: list[str], sites: list[str] | None = None) -> DataFrame:
    """Distinct walk edges of several elections, parsed once and checkpointed for the job's walks."""
    return materialize(walk_edges(listing_edges(current_listings(fetches, elections=elections, sites=sites))))


def nodes_with_tallies(fetches: DataFrame, election: str, level: str, sites: list[str] | None = None,
                       how: str = "inner", doc_columns: tuple[str, ...] = ("body",),
                       edges: DataFrame | None = None, origins: DataFrame | None = None,
                       tallies: DataFrame | None = None, units: DataFrame | None = None,
                       listing_election: str | None = None) -> DataFrame:
    """Every path from regiones to ``level`` with the current tally of its last node.

    ``units`` (column unit) keeps the paths of some precincts, and then only fetches of their
    tallies are compared. ``listing_election`` names the election whose listings are walked,
    when it is another one.
    """
    listing_election = listing_election or election
    if edges is None:
        edges = shared_edges(fetches, [listing_election], sites)
    if origins is None:
        origins = site_origins(fetches)
    paths = walk(edges.where(F.col("election") == listing_election), "regiones", level)
    tally_path = tally_request_path(election, level, F.col(f"{level}_c"))
    if units is not None:
        paths = paths.join(units.select(F.col("unit").alias("circ_electoral_c")), "circ_electoral_c", "left_semi")
        urls = paths.join(origins.select("site", "host"), "site").select(site_url(F.col("host"), tally_path).alias("url"))
        fetches = fetches.join(urls, "url", "left_semi")
    if tallies is None:
        docs = tally_documents(fetches, election, level, sites)
    else:
        docs = tallies.where(F.col("url").contains(tally_marker(election, level)))
    return attach_documents(paths, docs, origins, tally_path, how=how, doc_columns=doc_columns)


def flattened_rows(fetches: DataFrame, profile: ElectionProfile, sites: list[str] | None = None,
                   edges: DataFrame | None = None, origins: DataFrame | None = None,
                   tallies: DataFrame | None = None, units: DataFrame | None = None) -> DataFrame:
    """One row per data and resumen entry of each reached tally, columns named by title label."""
    keep = ["site"] + path_columns("regiones", profile.tally_level)
    docs = nodes_with_tallies(fetches, profile.name, profile.tally_level, sites, edges=edges, origins=origins,
                              tallies=tallies, units=units)
    return named_columns(tally_rows(docs, keep), list(profile.labels), keep)


def result_columns(profile: ElectionProfile) -> list[str]:
    return path_columns("regiones", profile.tally_level) + [label_column(lbl) for lbl, _ in profile.labels] + [
        "tipo_mesa", "reg_cod"]


def presidential_results(fetches: DataFrame, sites: list[str] | None = None, edges: DataFrame | None = None,
                         origins: DataFrame | None = None, tallies: DataFrame | None = None,
                         units: DataFrame | None = None) -> DataFrame:
    """Cleaned results: one row per option and polling table; totals dropped, type and region added.

    ``units`` (column unit) keeps some precincts only.
    """
    rows = clean_rows(flattened_rows(fetches, PRESIDENTIAL, sites, edges, origins, tallies, units), PRESIDENTIAL)
    return rows.select("site", *result_columns(PRESIDENTIAL))


def turnout(fetches: DataFrame, sites: list[str] | None = None, edges: DataFrame | None = None,
            origins: DataFrame | None = None, tallies: DataFrame | None = None) -> DataFrame:
    """Cleaned turnout: one row per polling-table row of each place's document; TOTAL rows dropped."""
    rows = clean_rows(flattened_rows(fetches, TURNOUT, sites, edges, origins, tallies), TURNOUT)
    return rows.select("site", *result_columns(TURNOUT))


def results_and_turnout(fetches: DataFrame, sites: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cleaned results and turnout of the same sites, sharing one parse of the listings."""
    edges = shared_edges(fetches, [PRESIDENTIAL.name, TURNOUT.name], sites)
    origins = site_origins(fetches)
    # each side chooses the current documents of its own (disjoint) tally URLs, so no
    # aggregation over bodies runs twice
    return presidential_results(fetches, sites, edges, origins), turnout(fetches, sites, edges, origins)


def join_cardinality(results: DataFrame, turnout_rows: DataFrame) -> DataFrame:
    """Per site: input, output, unmatched and extra rows of the join in :func:`join_and_check`.

    Turnout rows are counted per key first (one small aggregation), then joined once, so the
    check costs one pass over the results and never materialises the multiplied rows.
    """
    keys = ["site", *JOIN_KEYS, "mesas_d"]
    matches = (turnout_rows.select("site", *JOIN_KEYS, F.col("Mesa").alias("mesas_d"))
               .where(F.col("mesas_d").isNotNull() & F.col("circ_electoral_c").isNotNull()
                      & F.col("locales_c").isNotNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("matches")))
    joined = results.select(*keys).join(matches, keys, "left")
    m = F.col("matches")
    report = joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias("output_rows"),
        F.count(F.when(m.isNull(), 1)).alias("unmatched_rows"),
        F.coalesce(F.sum(m - 1), F.lit(0)).cast("bigint").alias("extra_rows"))
    return report.withColumn("kept", F.col("output_rows") == F.col("input_rows"))


def join_and_check(results: DataFrame, turnout_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results joined to turnout on precinct, polling place and table label (exact text), and the
    join's cardinality report.

    Repeated turnout keys repeat rows and null keys never match; ``Mesa`` and ``Total_Electores`` are
    added. One left join is written once, with the turnout rows of a key numbered. Rows without a number
    are the unmatched results, and a result's first match stands for its input row, so the report
    only reads narrow columns of the stored join.
    """
    keys = ["site", *JOIN_KEYS, "mesas_d"]
    copies = Window.partitionBy(*keys).orderBy("Total_Electores")
    right = (turnout_rows.select("site", *JOIN_KEYS, F.col("Mesa").alias("mesas_d"), "Mesa", "Total_Electores")
             .dropna(subset=keys).withColumn("copy", F.row_number().over(copies)))
    stored = materialize(results.join(right, keys, "left").select(*results.columns, "Mesa", "Total_Electores", "copy"))
    copy = F.col("copy")
    counts = stored.groupBy("site").agg(
        F.count(F.when(copy.isNull() | (copy == 1), 1)).alias("input_rows"), F.count(copy).alias("output_rows"),
        F.count(F.when(copy.isNull(), 1)).alias("unmatched_rows"))
    report = counts.withColumn(
        "extra_rows", F.col("output_rows") - F.col("input_rows") + F.col("unmatched_rows")).withColumn(
        "kept", F.col("output_rows") == F.col("input_rows"))
    return stored.where(copy.isNotNull()).drop("copy"), report


def results_with_turnout(fetches: DataFrame, site: str) -> tuple[DataFrame, DataFrame]:
    """Results joined to turnout for one site, and the join's cardinality report."""
    results, turnout_rows = results_and_turnout(fetches, [site])
    joined, report = join_and_check(results, turnout_rows)
    return joined.drop("site"), report


# Registered jobs: (spark, data_dir) -> DataFrame.

def presidential_results_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned presidential results of both rounds, written as a table and read back."""
    apply_job_settings(spark)
    return stored_in_run(spark, presidential_results(read_fetches(spark, data_dir), list(SITES)), "presidential_results")


def turnout_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned turnout of both rounds, written as a table and read back."""
    apply_job_settings(spark)
    return stored_in_run(spark, turnout(read_fetches(spark, data_dir), list(SITES)), "turnout")


def _with_turnout_job(spark: SparkSession, data_dir: str, site: str, job: str) -> DataFrame:
    apply_job_settings(spark)
    joined, cardinality = results_with_turnout(read_fetches(spark, data_dir), site)
    stored_in_run(spark, cardinality, job + "_cardinality")
    return joined


def presidential_results_with_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round results per option and polling table, with registered electors."""
    return _with_turnout_job(spark, data_dir, "pv", "results_with_turnout_pv")


def runoff_results_with_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-off results per option and polling table, with registered electors."""
    return _with_turnout_job(spark, data_dir, "sv", "results_with_turnout_sv")


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether joining results to turnout kept the row count, per round."""
    apply_job_settings(spark)
    results, turnout_rows = results_and_turnout(read_fetches(spark, data_dir), list(SITES))
    return join_cardinality(results, turnout_rows)


# Reference SQL (DuckDB, tables registered as views under their names). It restates the jobs
# above straight from the fetch log with DuckDB's own JSON functions, as an independent check.

def sql_walk_ctes(prefix: str, election: str, stop: str, start: str = "regiones") -> list[str]:
    levels = ["regiones", "circ_senatorial", "distritos", "comunas", "circ_electoral", "locales", "mesas"]
    levels = levels[levels.index(start):levels.index(stop) + 1]
    ctes = [f"{prefix}_{start} AS (SELECT DISTINCT site, election, code AS {start}_c, label AS {start}_d "
            f"FROM edges WHERE election = '{election}' AND level = '{start}' AND parent = 'all')"]
    for parent, level in zip(levels, levels[1:]):
        ctes.append(
            f"{prefix}_{level} AS (SELECT p.*, e.code AS {level}_c, e.label AS {level}_d FROM {prefix}_{parent} p "
            f"JOIN (SELECT DISTINCT site, election, parent_code, code, label FROM edges "
            f"WHERE election = '{election}' AND level = '{level}') e "
            f"ON e.site = p.site AND e.election = p.election AND e.parent_code = p.{parent}_c)")
    return ctes


SQL_BASE_CTES = [
    "usable AS (SELECT url, site, election, kind, level, code, unit, fetched_at, fetch_id, body FROM fetches "
    "WHERE status = 'ok' AND body IS NOT NULL AND json_valid(body))",
    "cur AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)",
    "hosts AS (SELECT site, min(regexp_extract(url, '^[A-Za-z]+://([^/]+)', 1)) AS host FROM fetches "
    "WHERE regexp_extract(url, '^[A-Za-z]+://([^/]+)', 1) <> '' GROUP BY site)",
    "edges AS (SELECT c.site, c.election, c.level, c.code AS parent, TRY_CAST(trim(c.code) AS BIGINT) AS parent_code, "
    "TRY_CAST(trim(e ->> 'c') AS BIGINT) AS code, e ->> 'd' AS label "
    "FROM cur c, unnest(CAST(c.body AS JSON[])) AS t(e) WHERE c.kind = 'filtro' AND json_type(c.body) = 'ARRAY')",
]


def _sql_rows(name: str, walk: str, path_tail: str, tally_path: str) -> list[str]:
    """Rows of the tallies attached to ``walk``: labels and values in key order, data then resumen."""
    return [
        f"{name}_docs AS (SELECT w.*, c.body FROM {walk} w JOIN hosts h USING (site) JOIN cur c "
        f"ON c.url = 'https://' || h.host || '{tally_path}' || CAST(w.{path_tail} AS VARCHAR) || '.json')",
        f"{name}_rows AS (SELECT d.* EXCLUDE (body), "
        f"list_transform(json_keys(d.body -> '$.title'), lambda k: json_extract_string(d.body -> '$.title', '$.\"' || k || '\"')) AS labels, "
        f"list_transform(json_keys(r.rw), lambda k: json_extract_string(r.rw, '$.\"' || k || '\"')) AS vals "
        f"FROM {name}_docs d, unnest(list_concat(coalesce(CAST(d.body -> '$.data' AS JSON[]), []), "
        f"coalesce(CAST(d.body -> '$.resumen' AS JSON[]), []))) AS r(rw))",
    ]


def _sql_label(label: str, count: bool = False) -> str:
    v = f"vals[list_position(labels, '{label}')]"
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN TRY_CAST({v} AS BIGINT) END" if count else v


_SQL_PATH = ", ".join(f"{lvl}_{s}" for lvl in ("regiones", "circ_senatorial", "distritos", "comunas",
                                               "circ_electoral", "locales") for s in ("c", "d"))

_SQL_RESULTS = (
    "results AS (SELECT site, " + _SQL_PATH + ", mesas_c, mesas_d, "
    + _sql_label("Nombre de los Candidatos") + " AS Nombre_de_los_Candidatos, " + _sql_label("Partido") + " AS Partido, "
    + _sql_label("Votos", True) + " AS Votos, " + _sql_label("Porcentaje") + " AS Porcentaje, "
    + _sql_label("Electo") + " AS Electo, coalesce(regexp_extract(mesas_d, '([VM])$', 1), '') AS tipo_mesa, "
    "CAST(regiones_c % 100 AS BIGINT) AS reg_cod FROM pres_rows "
    "WHERE coalesce(" + _sql_label("Nombre de los Candidatos") + " NOT IN ('Válidamente Emitidos', 'Total Votación'), true))")

_SQL_TURNOUT = (
    "turnout AS (SELECT site, " + _SQL_PATH + ", " + _sql_label("Mesa") + " AS Mesa, "
    + _sql_label("Total Electores", True) + " AS Total_Electores, " + _sql_label("Votantes", True) + " AS Votantes, "
    + _sql_label("Participación") + " AS Participacion, coalesce(regexp_extract(" + _sql_label("Mesa")
    + ", '([VM])$', 1), '') AS tipo_mesa, CAST(regiones_c % 100 AS BIGINT) AS reg_cod FROM turn_rows "
    "WHERE coalesce(" + _sql_label("Mesa") + " <> 'TOTAL', true))")

_SQL_CTES = (SQL_BASE_CTES + sql_walk_ctes("pres", "elecciones_presidente", "mesas")
             + sql_walk_ctes("part", "participacion", "locales")
             + _sql_rows("pres", "pres_mesas", "mesas_c", "/data/elecciones_presidente/computomesas/")
             + _sql_rows("turn", "part_locales", "locales_c", "/data/participacion/computo/locales/")
             + [_SQL_RESULTS, _SQL_TURNOUT])

RESULTS_CTE_SQL = "WITH " + ",\n".join(_SQL_CTES)

PRESIDENTIAL_RESULTS_BY_TABLE_SQL = RESULTS_CTE_SQL + "\nSELECT * FROM results"

TURNOUT_BY_TABLE_SQL = RESULTS_CTE_SQL + "\nSELECT * FROM turnout"


def _with_turnout_sql(site: str) -> str:
    return (RESULTS_CTE_SQL + "\nSELECT r.* EXCLUDE (site), t.Mesa, t.Total_Electores FROM results r JOIN turnout t "
            "ON r.site = t.site AND r.circ_electoral_c = t.circ_electoral_c AND r.locales_c = t.locales_c "
            f"AND r.mesas_d = t.Mesa WHERE r.site = '{site}'")


PRESIDENTIAL_RESULTS_WITH_TURNOUT_SQL = _with_turnout_sql("pv")
RUNOFF_RESULTS_WITH_TURNOUT_SQL = _with_turnout_sql("sv")

JOIN_CARDINALITY_CHECK_SQL = RESULTS_CTE_SQL + """,
matches AS (SELECT site, circ_electoral_c, locales_c, Mesa AS mesas_d, count(*) AS m FROM turnout
            WHERE Mesa IS NOT NULL AND circ_electoral_c IS NOT NULL AND locales_c IS NOT NULL GROUP BY ALL),
joined AS (SELECT r.site, m.m FROM results r LEFT JOIN matches m ON r.site = m.site
           AND r.circ_electoral_c = m.circ_electoral_c AND r.locales_c = m.locales_c AND r.mesas_d = m.mesas_d)
SELECT site, count(*) AS input_rows, CAST(coalesce(sum(m), 0) AS BIGINT) AS output_rows,
       count(*) FILTER (WHERE m IS NULL) AS unmatched_rows, CAST(coalesce(sum(m - 1), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(m), 0) = count(*) AS kept
FROM joined GROUP BY site"""
