"""Crawl jobs: the territory of each site, its requests, and what the next crawl round must fetch.

Everything here is derived from the fetch log: listings give the tree, tallies hang off its
nodes, and a node "reached" by the walk is one listed under a reached parent (whether or not
it has children). All joins are keyed by (site, election, code) or by URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.jsontext import json_valid, parsed_json
from tallyframe.functions.scalars import slugify
from tallyframe.operators.documents import (attach_documents, current_documents, documented_urls, site_origins,
                                           site_url)
from tallyframe.operators.fetching import fetch_documents, retry_requests
from tallyframe.operators.hierarchy import (LEVELS, current_listings, expand_level as expand_one_level, listing_edges,
                                            listing_request_path, path_columns, reach, reached_nodes, tally_level, tally_request_path,
                                            to_territory_table, walk, walk_edges)
from tallyframe.operators.storage import kept_path, read_if_exists, read_latest_version, write_version
from tallyframe.plans.fetchlog import MAX_ATTEMPTS, failed_urls
from tallyframe.plans.results import SQL_BASE_CTES, sql_walk_ctes
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import fetches as read_fetches, table_path


def site_edges(fetches: DataFrame, site: str, election: str) -> DataFrame:
    """All entries of one site's current listings of an election (positions and extra keys kept)."""
    return listing_edges(current_listings(fetches, elections=[election], sites=[site]))


def site_walk_edges(fetches: DataFrame, sites: list[str] | None, election: str) -> DataFrame:
    """Distinct walk edges of an election, parsed once and checkpointed for the job's walk."""
    return materialize(walk_edges(listing_edges(current_listings(fetches, elections=[election], sites=sites))))


def territory(fetches: DataFrame, site: str, election: str) -> DataFrame:
    """The ten-column territory table: one row per path from a region to an electoral precinct."""
    return to_territory_table(walk(site_walk_edges(fetches, [site], election), "regiones", "circ_electoral"))


def cached_territory(spark: SparkSession, fetches: DataFrame, site: str, election: str, store_path: str,
                     refresh: bool = False) -> DataFrame:
    """The territory table stored under ``store_path``: the newest stored version, unless there is
    none or a refresh is asked; then the listings are walked and a new version is written."""
    if not refresh:
        existing = read_latest_version(spark, store_path)
        if existing is not None:
            return existing
    return write_version(spark, territory(fetches, site, election), store_path)


def crawl_territory(spark: SparkSession, data_dir: str, site: str = "pv", election: str = "elecciones_presidente",
                    refresh: bool = False) -> DataFrame:
    """Territory table of one site's election, stored under the shared folder and reused unless refreshed."""
    apply_job_settings(spark)
    path = kept_path(spark, table_path(data_dir, "fetches"), f"territory/{site}/{election}")
    return cached_territory(spark, read_fetches(spark, data_dir), site, election, path, refresh)


def territory_paths(spark: SparkSession, data_dir: str, site: str = "pv", election: str = "participacion",
                    start: str = "regiones", stop: str = "locales") -> DataFrame:
    """All distinct paths from ``start`` to ``stop`` (inclusive) of one site's election."""
    apply_job_settings(spark)
    edges = site_walk_edges(read_fetches(spark, data_dir), [site], election)
    return walk(edges, "regiones", stop, output_from=start).select(*path_columns(start, stop))


def expand_level(spark: SparkSession, data_dir: str, site: str = "pv", election: str = "elecciones_presidente",
                 parent_level: str = "comunas") -> DataFrame:
    """Children of every node listed at ``parent_level``, with their position and extra keys."""
    apply_job_settings(spark)
    edges = site_edges(read_fetches(spark, data_dir), site, election)
    return expand_one_level(edges, parent_level).select("parent_code", "pos", "code", "label", "extra")


def tallies_at_level(spark: SparkSession, data_dir: str, site: str = "pv", election: str = "participacion") -> DataFrame:
    """Every polling-place path with the place's current tally (null when it has none)."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    paths = walk(site_walk_edges(fetches, [site], election), "regiones", "locales")
    docs = current_documents(fetches, sites=[site], url_contains=f"/data/{election}/computo/locales/")
    out = attach_documents(paths, docs, site_origins(fetches), tally_request_path(election, "locales", F.col("locales_c")),
                           how="left", doc_columns=("fetched_at", "body"))
    return out.select(*path_columns("regiones", "locales"), "url", "fetched_at", "body")


def listed_level(kind: str, level: str) -> F.Column:
    """The level a request's document describes: a listing holds the nodes one level below its parent."""
    below = F.lit(None).cast("string")
    for parent, child in zip(LEVELS, LEVELS[1:]):
        below = F.when(F.col(level) == parent, child).otherwise(below)
    return F.when(F.col(kind) == "filtro", below).otherwise(F.col(level))


def request_urls(spark: SparkSession, data_dir: str, site: str = "pv", election: str = "elecciones_presidente") -> DataFrame:
    """Listing and tally URL of every node reached in one site's walk down to polling tables."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    nodes = reached_nodes(site_walk_edges(fetches, [site], election), "regiones", "mesas").select("site", "level", "code")
    nodes = nodes.dropDuplicates(["site", "level", "code"]).join(site_origins(fetches).select("site", "host"), "site")
    listing = F.lit(None).cast("string")
    for level in reversed(LEVELS[:-1]):
        listing = F.when(F.col("level") == level,
                         site_url(F.col("host"), listing_request_path(election, level, F.col("code")))).otherwise(listing)
    tally = F.when(F.col("level") == "mesas", site_url(F.col("host"), tally_request_path(election, "mesas", F.col("code"))))
    for level in LEVELS[:-1]:
        tally = tally.when(F.col("level") == level,
                           site_url(F.col("host"), tally_request_path(election, level, F.col("code"))))
    return nodes.select("level", "code", listing.alias("listing_url"), tally.alias("tally_url"))


def requests_below(nodes: DataFrame, election: str, hosts: DataFrame) -> DataFrame:
    """The urls of the child listings and tallies of ``nodes``, each once.

    ``hosts`` holds the site's host name (columns site and host).
    """
    stop, level, code = tally_level(election), F.col("level"), F.col("code")
    path = F.when(level == stop, tally_request_path(election, stop, code))
    for parent in LEVELS[:LEVELS.index(stop)]:
        path = path.when(level == parent, listing_request_path(election, parent, code))
    kind = F.when(level == stop, "computo").otherwise("filtro")
    return nodes.join(hosts, "site").select(
        site_url(F.col("host"), path).alias("url"), kind.alias("kind"), "level", code.cast("string").alias("code")
    ).where(F.col("url").isNotNull()).dropDuplicates(["url"])


def next_crawl_requests(spark: SparkSession, data_dir: str, site: str = "pv",
                        election: str = "elecciones_presidente") -> DataFrame:
    """Requests the next crawl round must make: reached nodes whose listing or tally has no current document."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    nodes = reached_nodes(site_walk_edges(fetches, [site], election), "regiones", tally_level(election))
    wanted = requests_below(nodes, election, site_origins(fetches).select("site", "host"))
    return wanted.join(documented_urls(fetches, sites=[site]), "url", "left_anti")


def crawl_election(spark: SparkSession, transport, log_path: str, site: str, host: str, election: str,
                   max_attempts: int = MAX_ATTEMPTS, parallelism: int = 20, min_interval: float = 0.0) -> DataFrame:
    """Crawls one election of a results site into the fetch log at ``log_path`` and returns the log.

    Starts at the root listing. Each round requests the child listings and tallies of the nodes that the
    round before it found, and again what failed there, until its attempts run out. A round's responses
    are stored in one commit before the next one begins. A crawl that was stopped first takes all stored
    responses as its last round, so it continues where it stopped and asks for no stored document again.
    """
    apply_job_settings(spark)
    hosts = spark.createDataFrame([(site, host)], "site string, host string")
    root_listing = spark.createDataFrame(
        [(f"https://{host}/data/{election}/filters/{LEVELS[0]}/all.json", "filtro", LEVELS[0], "all", 1)],
        "url string, kind string, level string, code string, attempts int")
    log = read_if_exists(spark, log_path)
    step = 0 if log is None else log.agg(F.max("step")).first()[0] + 1
    latest = log
    while True:
        if latest is None:
            requests = root_listing
        else:
            listings = listing_edges(current_listings(latest, elections=[election], sites=[site]))
            nodes = listings.select("site", "level", "code").where(F.col("code").isNotNull()).distinct()
            new = requests_below(nodes, election, hosts).join(log.select("url"), "url", "left_anti").select(
                "url", "kind", listed_level("kind", "level").alias("level"), "code", F.lit(1).alias("attempts"))
            again = retry_requests(failed_urls(latest, max_attempts)).select(*new.columns)
            requests = materialize(new.unionByName(again))
            if requests.isEmpty():
                return log.drop("step")
        requests = requests.withColumns({"site": F.lit(site), "election": F.lit(election)})
        fetch_documents(requests, transport, parallelism, min_interval).write.mode("append").parquet(f"{log_path}/step={step}")
        log = spark.read.parquet(log_path)
        latest = log.where(F.col("step") == step)
        step += 1


def final_responses(log: DataFrame) -> DataFrame:
    """The last response to every url of a crawl's log, the number of requests made and whether it is usable."""
    last = log.groupBy("url").agg(F.max_by(F.struct("kind", "level", "status", "error", "body"), "attempts").alias("r"),
                                  F.max("attempts").alias("attempts")).select("url", "attempts", "r.*")
    http_status = F.when(F.col("status") == "ok", 200).otherwise(F.regexp_extract("error", "^HTTP ([0-9]+)", 1).try_cast("int"))
    usable = (F.col("status") == "ok") & F.coalesce(json_valid("body"), F.lit(False))
    return last.select("url", "kind", "level", "attempts", http_status.alias("http_status"), usable.alias("usable"), "body")


def crawl_and_report(spark: SparkSession, transport, folder: str, site: str, host: str, election: str,
                     **limits) -> DataFrame:
    """Crawls an election and returns the final response of every url requested.

    ``folder`` keeps the log and, once the crawl has ended, its failures: the urls that never gave a
    usable document. ``limits`` are those of :func:`crawl_election`.
    """
    log = crawl_election(spark, transport, f"{folder}/log", site, host, election, **limits)
    responses = final_responses(log)
    write_version(spark, responses.where(~F.col("usable")), f"{folder}/failures")
    return responses


def coverage_by_precinct(spark: SparkSession, data_dir: str, election: str = "elecciones_presidente") -> DataFrame:
    """Per site and precinct: places and tables reached, tables with and without a usable tally,
    and places whose table listing has no current document."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    frontiers = reach(site_walk_edges(fetches, None, election), "regiones", "mesas")
    docs = documented_urls(fetches, url_contains=f"/data/{election}/")
    hosts = site_origins(fetches).select("site", "host")
    precincts = frontiers["circ_electoral"].select("site", "circ_electoral_c").dropDuplicates()
    places = frontiers["locales"].select("site", "circ_electoral_c", "locales_c").dropDuplicates()
    places = (places.join(hosts, "site")
              .withColumn("url", site_url(F.col("host"), listing_request_path(election, "locales", F.col("locales_c"))))
              .join(docs.withColumn("listed", F.lit(True)), "url", "left"))
    tables = frontiers["mesas"].select("site", "circ_electoral_c", "mesas_c").dropDuplicates()
    tables = (tables.join(hosts, "site")
              .withColumn("url", site_url(F.col("host"), tally_request_path(election, "mesas", F.col("mesas_c"))))
              .join(docs.withColumn("tallied", F.lit(True)), "url", "left"))
    place_counts = places.groupBy("site", "circ_electoral_c").agg(
        F.count(F.lit(1)).alias("places"), F.count(F.when(F.col("listed").isNull(), 1)).alias("places_unlisted"))
    table_counts = tables.groupBy("site", "circ_electoral_c").agg(
        F.count(F.lit(1)).alias("tables_listed"), F.count(F.when(F.col("tallied"), 1)).alias("tables_with_tally"))
    out = precincts.join(place_counts, ["site", "circ_electoral_c"], "left").join(
        table_counts, ["site", "circ_electoral_c"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "site", "circ_electoral_c", F.coalesce("places", zero).alias("places"),
        F.coalesce("tables_listed", zero).alias("tables_listed"),
        F.coalesce("tables_with_tally", zero).alias("tables_with_tally"),
        (F.coalesce("tables_listed", zero) - F.coalesce("tables_with_tally", zero)).alias("tables_missing"),
        F.coalesce("places_unlisted", zero).alias("places_unlisted"))


def listing_changes_between_rounds(spark: SparkSession, data_dir: str,
                                   election: str = "elecciones_presidente") -> DataFrame:
    """Nodes added, removed or relabelled between the first round (pv) and the run-off (sv)."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    nodes = reached_nodes(site_walk_edges(fetches, ["pv", "sv"], election), "regiones", "mesas")
    labels = nodes.groupBy("site", "level", "code").agg(F.min("label").alias("label"))
    pv = labels.where(F.col("site") == "pv").select("level", "code", F.col("label").alias("pv_label"), F.lit(True).alias("in_pv"))
    sv = labels.where(F.col("site") == "sv").select("level", "code", F.col("label").alias("sv_label"), F.lit(True).alias("in_sv"))
    both = pv.join(sv, ["level", "code"], "full_outer")
    change = (F.when(F.col("in_sv").isNull(), "only_pv").when(F.col("in_pv").isNull(), "only_sv")
              .when(~F.col("pv_label").eqNullSafe(F.col("sv_label")), "relabelled"))
    return both.select("level", "code", "pv_label", "sv_label", change.alias("change")).where(F.col("change").isNotNull())


def label_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct territory label of the current listings, with its plain-ASCII slug."""
    apply_job_settings(spark)
    edges = listing_edges(current_listings(read_fetches(spark, data_dir)))
    labels = edges.select("label").where(F.col("label").isNotNull()).dropDuplicates()
    return labels.select("label", slugify("label").alias("slug"), F.expr("is_valid_utf8(label)").alias("keep"))


def active_elections(menus: DataFrame) -> DataFrame:
    """Entries of menu groups whose ``activo`` is the JSON literal true, with their first four fields."""
    groups = menus.select("site", F.posexplode(parsed_json("body", "array<string>")).alias("group_pos", "group"))
    parsed = groups.select("site", "group_pos",
                           parsed_json("group", "struct<activo:boolean, data:array<map<string,string>>>").alias("g"))
    active = parsed.where(F.col("g.activo") == F.lit(True))
    entries = active.select("site", "group_pos", F.posexplode("g.data").alias("entry_pos", "entry"))
    vals = F.map_values("entry")
    return entries.select("site", F.col("group_pos").cast("int").alias("group_pos"),
                          F.col("entry_pos").cast("int").alias("entry_pos"),
                          *[F.get(vals, i).alias(f"field{i + 1}") for i in range(4)])


def list_active_elections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elections each results site's current menu marks active."""
    apply_job_settings(spark)
    return active_elections(current_documents(read_fetches(spark, data_dir), kind="menu"))




# Reference SQL (DuckDB, tables registered as views under their names).

def _walk_sql(site: str, election: str, stop: str, select: str) -> str:
    ctes = SQL_BASE_CTES + sql_walk_ctes("w", election, stop)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT DISTINCT {select} FROM w_{stop} WHERE site = '{site}'"


CRAWL_TERRITORY_SQL = _walk_sql(
    "pv", "elecciones_presidente", "circ_electoral",
    "regiones_c AS cod_reg, regiones_d AS reg, circ_senatorial_c AS cod_cs, circ_senatorial_d AS cs, "
    "distritos_c AS cod_dis, distritos_d AS dis, comunas_c AS cod_com, comunas_d AS com, "
    "circ_electoral_c AS cod_circ, circ_electoral_d AS circ")

TERRITORY_PATHS_SQL = _walk_sql(
    "pv", "participacion", "locales",
    ", ".join(f"{lvl}_{s}" for lvl in LEVELS[:6] for s in ("c", "d")))

LIST_ACTIVE_ELECTIONS_SQL = """
WITH usable AS (SELECT * FROM fetches WHERE kind = 'menu' AND status = 'ok' AND body IS NOT NULL AND json_valid(body)),
cur AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
groups AS (SELECT c.site, g.pos - 1 AS group_pos, g.grp FROM cur c,
           unnest(CAST(c.body AS JSON[])) WITH ORDINALITY AS g(grp, pos) WHERE json_type(c.body) = 'ARRAY'),
active AS (SELECT * FROM groups WHERE json_type(grp -> '$.activo') = 'BOOLEAN' AND grp ->> '$.activo' = 'true'),
entries AS (SELECT a.site, a.group_pos, e.pos - 1 AS entry_pos, e.entry FROM active a,
            unnest(CAST(a.grp -> '$.data' AS JSON[])) WITH ORDINALITY AS e(entry, pos)),
vals AS (SELECT *, list_transform(json_keys(entry), lambda k: json_extract_string(entry, '$."' || k || '"')) AS v
         FROM entries)
SELECT site, CAST(group_pos AS INTEGER) AS group_pos, CAST(entry_pos AS INTEGER) AS entry_pos,
       v[1] AS field1, v[2] AS field2, v[3] AS field3, v[4] AS field4 FROM vals"""


def _url(level_path: str, code: str) -> str:
    return f"'https://' || h.host || '{level_path}' || CAST({code} AS VARCHAR) || '.json'"


_PARENT_SEGMENT_SQL = ("CASE n.level WHEN 'regiones' THEN 'circ_senatorial/byregion' "
                       "WHEN 'circ_senatorial' THEN 'distritos/bycirc_senatorial' WHEN 'distritos' THEN 'comunas/bydistrito' "
                       "WHEN 'comunas' THEN 'circ_electoral/bycomuna' WHEN 'circ_electoral' THEN 'locales/bycirc_electoral' "
                       "WHEN 'locales' THEN 'mesas/bylocales' END")


def _reached_sql(site: str, election: str, stop: str) -> str:
    levels = LEVELS[:LEVELS.index(stop) + 1]
    ctes = SQL_BASE_CTES + sql_walk_ctes("w", election, stop)
    nodes = " UNION ".join(f"SELECT DISTINCT site, '{lvl}' AS level, {lvl}_c AS code FROM w_{lvl}" for lvl in levels)
    return "WITH " + ",\n".join(ctes) + f",\nnodes AS (SELECT * FROM ({nodes}) WHERE site = '{site}')"


REQUEST_URLS_SQL = _reached_sql("pv", "elecciones_presidente", "mesas") + f"""
SELECT n.level, n.code,
       CASE WHEN n.level <> 'mesas' THEN 'https://' || h.host || '/data/elecciones_presidente/filters/' || {_PARENT_SEGMENT_SQL}
            || '/' || CAST(n.code AS VARCHAR) || '.json' END AS listing_url,
       CASE WHEN n.level = 'mesas' THEN 'https://' || h.host || '/data/elecciones_presidente/computomesas/' || CAST(n.code AS VARCHAR) || '.json'
            ELSE 'https://' || h.host || '/data/elecciones_presidente/computo/' || n.level || '/' || CAST(n.code AS VARCHAR) || '.json' END AS tally_url
FROM nodes n JOIN hosts h USING (site)"""

NEXT_CRAWL_REQUESTS_SQL = _reached_sql("pv", "elecciones_presidente", "mesas") + f""",
wanted AS (
  SELECT CASE WHEN n.level = 'mesas' THEN 'https://' || h.host || '/data/elecciones_presidente/computomesas/' || CAST(n.code AS VARCHAR) || '.json'
              ELSE 'https://' || h.host || '/data/elecciones_presidente/filters/' || {_PARENT_SEGMENT_SQL} || '/' || CAST(n.code AS VARCHAR) || '.json' END AS url,
         CASE WHEN n.level = 'mesas' THEN 'computo' ELSE 'filtro' END AS kind, n.level, CAST(n.code AS VARCHAR) AS code
  FROM nodes n JOIN hosts h USING (site))
SELECT DISTINCT ON (url) url, kind, level, code FROM wanted WHERE url NOT IN (SELECT url FROM cur)"""

COVERAGE_BY_PRECINCT_SQL = "WITH " + ",\n".join(SQL_BASE_CTES + sql_walk_ctes("w", "elecciones_presidente", "mesas")) + """,
prec AS (SELECT DISTINCT site, circ_electoral_c FROM w_circ_electoral),
places AS (SELECT DISTINCT site, circ_electoral_c, locales_c FROM w_locales),
tabs AS (SELECT DISTINCT site, circ_electoral_c, mesas_c FROM w_mesas),
pl AS (SELECT p.*, d.url IS NOT NULL AS listed FROM places p JOIN hosts h USING (site) LEFT JOIN cur d
       ON d.url = 'https://' || h.host || '/data/elecciones_presidente/filters/mesas/bylocales/' || CAST(p.locales_c AS VARCHAR) || '.json'),
tb AS (SELECT t.*, d.url IS NOT NULL AS tallied FROM tabs t JOIN hosts h USING (site) LEFT JOIN cur d
       ON d.url = 'https://' || h.host || '/data/elecciones_presidente/computomesas/' || CAST(t.mesas_c AS VARCHAR) || '.json'),
a AS (SELECT site, circ_electoral_c, count(*) AS places, count(*) FILTER (WHERE NOT listed) AS unlisted FROM pl GROUP BY ALL),
b AS (SELECT site, circ_electoral_c, count(*) AS listed, count(*) FILTER (WHERE tallied) AS tallied FROM tb GROUP BY ALL)
SELECT p.site, p.circ_electoral_c, coalesce(a.places, 0) AS places, coalesce(b.listed, 0) AS tables_listed,
       coalesce(b.tallied, 0) AS tables_with_tally, coalesce(b.listed, 0) - coalesce(b.tallied, 0) AS tables_missing,
       coalesce(a.unlisted, 0) AS places_unlisted
FROM prec p LEFT JOIN a USING (site, circ_electoral_c) LEFT JOIN b USING (site, circ_electoral_c)"""

EXPAND_LEVEL_SQL = "WITH " + ",\n".join(SQL_BASE_CTES[:2]) + """,
lst AS (SELECT * FROM cur WHERE kind = 'filtro' AND site = 'pv' AND election = 'elecciones_presidente'
        AND json_type(body) = 'ARRAY'),
entries AS (SELECT l.level, TRY_CAST(trim(l.code) AS BIGINT) AS parent_code, e.o - 1 AS pos, e.x AS entry
            FROM lst l, unnest(CAST(l.body AS JSON[])) WITH ORDINALITY AS e(x, o)),
parents AS (SELECT DISTINCT TRY_CAST(trim(entry ->> 'c') AS BIGINT) AS code FROM entries WHERE level = 'comunas')
SELECT parent_code, CAST(pos AS INTEGER) AS pos, TRY_CAST(trim(entry ->> 'c') AS BIGINT) AS code, entry ->> 'd' AS label,
       map_from_entries(list_transform(list_filter(json_keys(entry), lambda k: k NOT IN ('c', 'd')),
                        lambda k: struct_pack(k := k, v := json_extract_string(entry, '$."' || k || '"')))) AS extra
FROM entries WHERE level = 'circ_electoral' AND parent_code IN (SELECT code FROM parents WHERE code IS NOT NULL)"""

TALLIES_AT_LEVEL_SQL = "WITH " + ",\n".join(SQL_BASE_CTES + sql_walk_ctes("w", "participacion", "locales")) + """,
places AS (SELECT w.*, 'https://' || h.host || '/data/participacion/computo/locales/' || CAST(w.locales_c AS VARCHAR)
                  || '.json' AS url FROM w_locales w JOIN hosts h USING (site) WHERE w.site = 'pv')
SELECT p.* EXCLUDE (site, election), c.fetched_at, c.body FROM places p LEFT JOIN cur c USING (url)"""

LISTING_CHANGES_BETWEEN_ROUNDS_SQL = "WITH " + ",\n".join(
    SQL_BASE_CTES + sql_walk_ctes("w", "elecciones_presidente", "mesas")) + ",\nnodes AS (" + " UNION ".join(
    f"SELECT site, '{lvl}' AS level, {lvl}_c AS code, {lvl}_d AS label FROM w_{lvl}" for lvl in LEVELS) + """),
labels AS (SELECT site, level, code, min(label) AS label FROM nodes WHERE site IN ('pv', 'sv') GROUP BY ALL),
pv AS (SELECT * FROM labels WHERE site = 'pv'), sv AS (SELECT * FROM labels WHERE site = 'sv')
SELECT coalesce(pv.level, sv.level) AS level, coalesce(pv.code, sv.code) AS code, pv.label AS pv_label, sv.label AS sv_label,
       CASE WHEN sv.site IS NULL THEN 'only_pv' WHEN pv.site IS NULL THEN 'only_sv' ELSE 'relabelled' END AS change
FROM pv FULL OUTER JOIN sv ON pv.level = sv.level AND pv.code = sv.code
WHERE pv.site IS NULL OR sv.site IS NULL OR pv.label IS DISTINCT FROM sv.label"""
