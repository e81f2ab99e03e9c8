"""Analysis of cleaned results and turnout: totals, shares, winners, rates, checks and samples.

Every job aggregates before it shuffles wide rows: sums per (site, group, candidate) are
partial-aggregated map-side, and windows only run over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import strip_space
from tallyframe.operators.cleaning import NON_CANDIDATE_LABELS, candidates_only
from tallyframe.operators.documents import usable_fetches
from tallyframe.operators.hierarchy import reach
from tallyframe.operators.sampling import bernoulli_units, new_seed, smallest_k_per_group, unit_key
from tallyframe.plans.results import (RESULTS_CTE_SQL, SITES, JOIN_KEYS, presidential_results,
                                     results_and_turnout, shared_edges, turnout)
from tallyframe.plans.tallies import COALITION_ROWS_SQL, coalition_results
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import fetches as read_fetches

NAME = "Nombre_de_los_Candidatos"
def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return presidential_results(read_fetches(spark, data_dir), list(SITES))


def _ratio(num, den) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def candidate_totals(results: DataFrame) -> DataFrame:
    """Votes, reporting tables and national share of each candidate per site."""
    per = candidates_only(results).groupBy("site", F.col(NAME).alias("candidate")).agg(
        F.coalesce(F.sum("Votos"), _zero()).alias("votes"), F.count("Votos").alias("tables"))
    site_total = F.sum("votes").over(Window.partitionBy("site"))
    return per.withColumn("share", _ratio(F.col("votes"), site_total))


def national_candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total votes and vote share of each presidential candidate per round."""
    return candidate_totals(_results(spark, data_dir)).select("site", "candidate", "votes", "tables", "share")


def shares_by_table_type(results: DataFrame) -> DataFrame:
    per = candidates_only(results).groupBy("site", "tipo_mesa", F.col(NAME).alias("candidate")).agg(
        F.coalesce(F.sum("Votos"), _zero()).alias("votes"))
    total = F.sum("votes").over(Window.partitionBy("site", "tipo_mesa"))
    return per.withColumn("share", _ratio(F.col("votes"), total))


def candidate_share_by_table_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presidential vote shares by table type (V, M, unmarked) in each round."""
    return shares_by_table_type(_results(spark, data_dir))


def votes_by_region(results: DataFrame) -> DataFrame:
    return results.groupBy("site", "regiones_c", F.col(NAME).alias("option")).agg(
        F.min("regiones_d").alias("regiones_d"), F.coalesce(F.sum("Votos"), _zero()).alias("votes"),
        F.count("Votos").alias("tables")).select("site", "regiones_c", "regiones_d", "option", "votes", "tables")


def votes_by_candidate_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per region and option for each round, null and blank votes included."""
    return votes_by_region(_results(spark, data_dir))


def precinct_winners(results: DataFrame) -> DataFrame:
    """The most-voted candidate(s) of each precinct with the margin over the runner-up."""
    per = candidates_only(results).groupBy("site", "circ_electoral_c", F.col(NAME).alias("winner")).agg(
        F.coalesce(F.sum("Votos"), _zero()).alias("votes"), F.min("circ_electoral_d").alias("label"))
    p = Window.partitionBy("site", "circ_electoral_c")
    ranked = (per.withColumn("top", F.max("votes").over(p))
              .withColumn("n_top", F.sum(F.when(F.col("votes") == F.col("top"), 1).otherwise(0)).over(p))
              .withColumn("second", F.max(F.when(F.col("votes") < F.col("top"), F.col("votes"))).over(p))
              .withColumn("circ_electoral_d", F.min("label").over(p)))
    margin = (F.when(F.col("n_top") > 1, _zero())
              .when(F.col("second").isNull(), F.col("votes"))
              .otherwise(F.col("votes") - F.col("second")))
    return ranked.where(F.col("votes") == F.col("top")).select(
        "site", "circ_electoral_c", "circ_electoral_d", "winner", "votes", margin.alias("margin"))


def winner_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of each precinct and round, with the margin over the runner-up; ties give all tied."""
    return precinct_winners(_results(spark, data_dir))


def municipality_turnout(turnout_rows: DataFrame) -> DataFrame:
    per = turnout_rows.groupBy("site", "comunas_c").agg(
        F.min("comunas_d").alias("comunas_d"), F.coalesce(F.sum("Total_Electores"), _zero()).alias("electors"),
        F.coalesce(F.sum("Votantes"), _zero()).alias("voters"), F.count(F.lit(1)).alias("tables"))
    return per.withColumn("rate", _ratio(F.col("voters"), F.col("electors")))


def turnout_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered electors, voters and turnout rate per municipality and round."""
    apply_job_settings(spark)
    return municipality_turnout(turnout(read_fetches(spark, data_dir), list(SITES)))


def votes_vs_electors(results: DataFrame, turnout_rows: DataFrame) -> DataFrame:
    """Polling tables whose counted votes exceed their registered electors.

    Votes are summed per table before meeting turnout, so a repeated turnout row neither
    multiplies the votes nor the work; each distinct electors value of a table is one row.
    """
    per_table = results.groupBy("site", *JOIN_KEYS, "mesas_c", "mesas_d").agg(F.sum("Votos").alias("votes"))
    values = (turnout_rows.select("site", *JOIN_KEYS, F.col("Mesa").alias("mesas_d"),
                                  F.col("Total_Electores").alias("electors")).dropDuplicates())
    joined = per_table.join(values, ["site", *JOIN_KEYS, "mesas_d"], "inner")
    out = joined.groupBy("site", *JOIN_KEYS, "mesas_c", "electors").agg(
        F.min("mesas_d").alias("mesas_d"), F.sum("votes").alias("votes_cast"))
    return out.select("site", *JOIN_KEYS, "mesas_c", "mesas_d", "electors", "votes_cast",
                      (F.col("votes_cast") > F.col("electors")).alias("exceeds"))


def turnout_vs_votes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables where votes counted exceed registered electors, both rounds."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    return votes_vs_electors(*results_and_turnout(fetches, list(SITES)))


def compare_rounds(results: DataFrame) -> DataFrame:
    per = candidates_only(results).groupBy("site", "mesas_c", F.col(NAME).alias("candidate")).agg(
        F.sum("Votos").alias("votes"))
    pv = per.where(F.col("site") == "pv").select("mesas_c", "candidate", F.col("votes").alias("pv_votes"))
    sv = per.where(F.col("site") == "sv").select("mesas_c", "candidate", F.col("votes").alias("sv_votes"))
    return pv.join(sv, ["mesas_c", "candidate"], "inner").withColumn("change", F.col("sv_votes") - F.col("pv_votes"))


def round_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round against run-off votes of the run-off candidates, table by table."""
    return compare_rounds(_results(spark, data_dir))


def wide_by_table(results: DataFrame) -> DataFrame:
    """One row per table and round: candidate votes in a map beside null, blank and total votes.

    The map is built from one aggregate row per (table, candidate), so a table's group holds
    one entry per ballot option.
    """
    per_option = results.groupBy("site", "mesas_c", F.col(NAME).alias("option")).agg(
        F.sum("Votos").alias("votes"), F.min("circ_electoral_c").alias("circ"), F.min("locales_c").alias("loc"),
        F.min("mesas_d").alias("label"))
    cand = F.col("option").isNotNull() & ~F.col("option").isin(*NON_CANDIDATE_LABELS)
    per_table = per_option.groupBy("site", "mesas_c").agg(
        F.min("circ").alias("circ_electoral_c"), F.min("loc").alias("locales_c"), F.min("label").alias("mesas_d"),
        F.map_from_entries(F.collect_list(F.when(cand, F.struct("option", "votes")))).alias("votes"),
        F.sum(F.when(F.col("option") == "Votos Nulos", F.col("votes"))).alias("nulos"),
        F.sum(F.when(F.col("option") == "Votos Blancos", F.col("votes"))).alias("blancos"),
        F.sum(F.when(cand, F.col("votes"))).alias("cand_sum"))
    parts = F.array("cand_sum", "nulos", "blancos")
    present = F.filter(parts, lambda v: v.isNotNull())
    cast = F.when(F.size(present) > 0, F.aggregate(present, _zero(), lambda a, v: a + v))
    return per_table.select("site", "mesas_c", "circ_electoral_c", "locales_c", "mesas_d", "votes", "nulos",
                            "blancos", cast.alias("cast"))


def results_wide_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presidential results reshaped to one row per polling table and round."""
    return wide_by_table(_results(spark, data_dir))


def unmatched_labels(results: DataFrame, turnout_rows: DataFrame) -> DataFrame:
    """Result tables with no turnout row, with the turnout label that likely was meant."""
    keys = ["site", *JOIN_KEYS, "mesas_d"]
    tables = results.select("site", *JOIN_KEYS, "mesas_c", "mesas_d").dropDuplicates()
    labels = turnout_rows.select("site", *JOIN_KEYS, F.col("Mesa").alias("mesas_d")).where(F.col("mesas_d").isNotNull())
    missing = tables.join(labels.dropDuplicates(), keys, "left_anti")

    def norm(c):
        return F.lower(strip_space(c))

    near = (labels.select("site", *JOIN_KEYS, norm("mesas_d").alias("norm"), F.col("mesas_d").alias("Mesa"))
            .groupBy("site", *JOIN_KEYS, "norm").agg(F.min("Mesa").alias("near_label")))
    return (missing.withColumn("norm", norm("mesas_d"))
            .join(near, ["site", *JOIN_KEYS, "norm"], "left")
            .select("site", *JOIN_KEYS, "mesas_c", "mesas_d", "near_label"))


def unmatched_turnout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling tables whose results found no turnout row, with the likely intended label."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    return unmatched_labels(*results_and_turnout(fetches, list(SITES)))


def turnout_quantiles(turnout_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of table turnout rates per region and round."""
    rates = (turnout_rows.where((F.col("Total_Electores") > 0) & F.col("Votantes").isNotNull())
             .select("site", "regiones_c", (F.col("Votantes") / F.col("Total_Electores")).alias("rate")))
    return rates.groupBy("site", "regiones_c").agg(
        F.count(F.lit(1)).alias("tables"),
        F.percentile_approx("rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rate", 0.9, accuracy).alias("p90"))


def approx_turnout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of polling-table turnout per region and round."""
    apply_job_settings(spark)
    return turnout_quantiles(turnout(read_fetches(spark, data_dir), list(SITES)))


def quick_count(results: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Candidate shares estimated from a Bernoulli sample of polling tables per round.

    Every table is kept with probability ``fraction``, decided by a hash of (site, table, seed),
    so all rows of a table agree and a recomputed task draws the same sample. A new seed is
    drawn per call unless one is given.
    """
    seed = new_seed() if seed is None else seed
    cand = candidates_only(results)
    sampled = bernoulli_units(cand, ["site", "mesas_c"], fraction, seed)
    units = (bernoulli_units(results.select("site", "mesas_c").dropDuplicates(), ["site", "mesas_c"], fraction, seed)
             .groupBy("site").agg(F.count(F.lit(1)).alias("sampled_tables")))
    votes = sampled.groupBy("site", F.col(NAME).alias("candidate")).agg(F.coalesce(F.sum("Votos"), _zero()).alias("v"))
    names = cand.select("site", F.col(NAME).alias("candidate")).dropDuplicates()
    est = names.join(votes, ["site", "candidate"], "left").withColumn("v", F.coalesce("v", _zero()))
    total = F.sum("v").over(Window.partitionBy("site"))
    return (est.withColumn("share_est", _ratio(F.col("v"), total))
            .join(units, "site", "left")
            .select("site", "candidate", "share_est", F.coalesce("sampled_tables", _zero()).alias("sampled_tables")))


def quick_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Election-night quick count: national shares from a 10% random sample of tables."""
    return quick_count(_results(spark, data_dir))


def audit_sample(results: DataFrame, fraction: float = 0.05, seed: int | None = None, site: str = "pv") -> DataFrame:
    """ceil(fraction * n) distinct tables drawn uniformly without replacement in each region.

    A new seed is drawn per call unless one is given, so repeated audits draw different tables.
    """
    seed = new_seed() if seed is None else seed
    tables = (results.where(F.col("site") == site).groupBy("regiones_c", "mesas_c")
              .agg(F.min("mesas_d").alias("mesas_d")))
    sizes = tables.groupBy("regiones_c").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("k", F.ceil(F.col("n") * F.lit(fraction)).cast("bigint")).drop("n")
    keyed = tables.join(sizes, "regiones_c").withColumn("_key", unit_key(["regiones_c", "mesas_c"], seed))
    drawn = smallest_k_per_group(keyed, ["regiones_c"], "_key", "k")
    return drawn.select("regiones_c", "mesas_c", "mesas_d")


def sample_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified random sample of first-round polling tables per region for a recount audit."""
    return audit_sample(_results(spark, data_dir))


def coalition_totals(rows: DataFrame) -> DataFrame:
    cand = rows.where(F.col("pacto").isNotNull())
    return cand.groupBy("comunas_c", "pacto", "subpacto").agg(
        F.min("comunas_d").alias("comunas_d"), F.coalesce(F.sum("votos"), _zero()).alias("votes"),
        F.countDistinct("nombre").alias("candidates"), F.countDistinct("mesas_c").alias("tables"))


def coalition_totals_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalition and sub-coalition votes per municipality."""
    apply_job_settings(spark)
    return coalition_totals(coalition_results(read_fetches(spark, data_dir)))


def elected(rows: DataFrame) -> DataFrame:
    """Candidates marked elected somewhere, with how many of their tables carry the mark."""
    cand = rows.where(F.col("pacto").isNotNull())
    keys = ["pacto", "subpacto", "partido", "nombre"]
    per = cand.groupBy(*keys).agg(
        F.countDistinct("mesas_c").alias("tables"),
        F.countDistinct(F.when(F.col("electo"), F.col("mesas_c"))).alias("marked"),
        F.sum("votos").alias("votes"))
    return per.where(F.col("marked") > 0).withColumn("consistent", F.col("marked") == F.col("tables"))


def elected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates the coalition tallies mark as elected, and how consistently."""
    apply_job_settings(spark)
    return elected(coalition_results(read_fetches(spark, data_dir)))


def _distance(own: str, other: str) -> Column:
    """Half the summed differences of two sets of shares; candidates without a row here have the share zero."""
    return (F.sum(F.abs(F.col(own) - F.col(other))) + 1 - F.sum(other)) / 2


def anomalies(results: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Tables whose vote distribution departs from their precinct's and region's.

    Distance is the total-variation distance between the table's candidate shares and the
    precinct's (and the region's); a table is flagged when its precinct distance is more than
    ``z_threshold`` standard deviations above the mean distance of the region's tables.
    """
    cand = candidates_only(results).where(F.col("Votos").isNotNull())
    # per-table votes feed four aggregates and a join, so they are written once
    per_table = materialize(cand.groupBy("site", "regiones_c", "circ_electoral_c", "mesas_c",
                                         F.col(NAME).alias("cand")).agg(F.sum("Votos").alias("v"),
                                                                         F.min("mesas_d").alias("mesas_d")))
    t_tot = per_table.groupBy("site", "regiones_c", "circ_electoral_c", "mesas_c").agg(F.sum("v").alias("t_total"))
    p = per_table.groupBy("site", "circ_electoral_c", "cand").agg(F.sum("v").alias("pv"))
    p_tot = p.groupBy("site", "circ_electoral_c").agg(F.sum("pv").alias("p_total"))
    r = per_table.groupBy("site", "regiones_c", "cand").agg(F.sum("v").alias("rv"))
    r_tot = r.groupBy("site", "regiones_c").agg(F.sum("rv").alias("r_total"))
    x = (per_table.join(t_tot, ["site", "regiones_c", "circ_electoral_c", "mesas_c"]).join(p, ["site", "circ_electoral_c", "cand"])
         .join(p_tot, ["site", "circ_electoral_c"]).join(r, ["site", "regiones_c", "cand"])
         .join(r_tot, ["site", "regiones_c"]))
    x = x.withColumn("ts", _ratio(F.col("v"), F.col("t_total"))).withColumn(
        "ps", _ratio(F.col("pv"), F.col("p_total"))).withColumn("rs", _ratio(F.col("rv"), F.col("r_total")))
    dist = x.groupBy("site", "regiones_c", "circ_electoral_c", "mesas_c").agg(
        F.min("mesas_d").alias("mesas_d"), F.first("t_total").alias("votes"),
        _distance("ts", "ps").alias("precinct_distance"), _distance("ts", "rs").alias("region_distance"))
    stats = dist.groupBy("site", "regiones_c").agg(F.avg("precinct_distance").alias("mu"),
                                                   F.stddev_samp("precinct_distance").alias("sd"))
    out = dist.join(stats, ["site", "regiones_c"]).withColumn(
        "z", F.when(F.col("sd") > 0, (F.col("precinct_distance") - F.col("mu")) / F.col("sd")))
    return out.select("site", "regiones_c", "circ_electoral_c", "mesas_c", "mesas_d", "votes",
                      "precinct_distance", "region_distance", "z",
                      F.coalesce(F.col("z") > F.lit(z_threshold), F.lit(False)).alias("flagged"))


def anomalous_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling tables with unusual vote distributions against their precinct and region."""
    return anomalies(_results(spark, data_dir))


def report_times(first_reports: DataFrame, as_of_fraction: float) -> DataFrame:
    """Per site, the time by which this part of its reported tables had first come in."""
    return first_reports.groupBy("site").agg(
        F.percentile_approx(F.unix_micros("first_at"), as_of_fraction, 10000).alias("as_of_us"))


def known_by(fetches: DataFrame, times: DataFrame) -> DataFrame:
    """The fetches made by their site's time in ``times``; later corrections weren't known then.

    There is one time for each site, so the times go to the fetches: sorting the fetches by site would put
    all documents of a site into one task.
    """
    return fetches.join(F.broadcast(times), "site").where(F.unix_micros("fetched_at") <= F.col("as_of_us")).select(*fetches.columns)


def projected_shares(results: DataFrame, first_reports: DataFrame, listed: DataFrame,
                     as_of_fraction: float = 0.5) -> DataFrame:
    """Each candidate's final share projected from the tables reported by a point of the count.

    The point is the time by which ``as_of_fraction`` of the site's reported tables had first
    come in. Reported shares are taken per region and weighted by the region's listed tables, so
    regions that report late are not under-represented; regions with nothing reported yet are
    left out of the projection.
    """
    times = report_times(first_reports, as_of_fraction)
    reported = (first_reports.join(times, "site")
                .where(F.unix_micros("first_at") <= F.col("as_of_us"))
                .select("site", "mesas_c", F.timestamp_micros("as_of_us").alias("as_of")).dropDuplicates(["site", "mesas_c"]))
    cand = candidates_only(results).where(F.col("Votos").isNotNull())
    votes = cand.join(reported, ["site", "mesas_c"], "left_semi").groupBy("site", "regiones_c", F.col(NAME).alias("candidate")).agg(
        F.sum("Votos").alias("v"))
    region_total = F.sum("v").over(Window.partitionBy("site", "regiones_c"))
    shares = votes.withColumn("region_share", _ratio(F.col("v"), region_total)).where(F.col("region_share").isNotNull())
    weights = listed.groupBy("site", "regiones_c").agg(F.countDistinct("mesas_c").alias("w"))
    weighted = shares.join(weights, ["site", "regiones_c"])
    reporting_regions = weighted.select("site", "regiones_c", "w").dropDuplicates(["site", "regiones_c"])
    w_total = reporting_regions.groupBy("site").agg(F.sum("w").alias("w_total"))
    proj = weighted.groupBy("site", "candidate").agg(F.sum(F.col("region_share") * F.col("w")).alias("ws"),
                                                      F.sum("v").alias("votes"))
    site_votes = F.sum("votes").over(Window.partitionBy("site"))
    counts = reported.groupBy("site").agg(F.count(F.lit(1)).alias("reported_tables"), F.first("as_of").alias("as_of"))
    listed_counts = listed.groupBy("site").agg(F.countDistinct("mesas_c").alias("listed_tables"))
    return (proj.join(w_total, "site").join(counts, "site").join(listed_counts, "site")
            .select("site", "candidate", "as_of", "reported_tables", "listed_tables",
                    _ratio(F.col("votes"), site_votes).alias("share_reported"),
                    (F.col("ws") / F.col("w_total")).alias("share_projected")))


def projected_final_results(spark: SparkSession, data_dir: str, as_of_fraction: float = 0.5) -> DataFrame:
    """Projected final national shares per round from the tables reported by mid-count."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    edges = shared_edges(fetches, ["elecciones_presidente"], list(SITES))
    tallies = usable_fetches(fetches.where((F.col("kind") == "computo")
                                           & F.col("url").contains("/data/elecciones_presidente/computomesas/"))
                             .select("site", "url", "status", "body", "fetched_at"))
    first = tallies.select("site", F.regexp_extract("url", r"/computomesas/([0-9]+)\.json$", 1).try_cast("bigint").alias("mesas_c"),
                           "fetched_at").groupBy("site", "mesas_c").agg(F.min("fetched_at").alias("first_at"))
    listed = reach(edges, "regiones", "mesas")["mesas"].select("site", "regiones_c", "mesas_c")
    first = materialize(first)
    known = known_by(fetches, report_times(first, as_of_fraction))
    results = presidential_results(known, list(SITES), edges=edges)
    return projected_shares(results, first, materialize(listed), as_of_fraction)


# Reference SQL (DuckDB, tables registered as views under their names), built on the
# reference SQL of the cleaned results and turnout.

def _on_results(body: str) -> str:
    return RESULTS_CTE_SQL + ",\ncand AS (SELECT * FROM results WHERE Nombre_de_los_Candidatos IS NOT NULL AND " \
        "Nombre_de_los_Candidatos NOT IN ('Válidamente Emitidos', 'Total Votación', 'Votos Nulos', 'Votos Blancos'))\n" + body


NATIONAL_CANDIDATE_TOTALS_SQL = _on_results("""
SELECT site, candidate, votes, tables,
       CASE WHEN sum(votes) OVER (PARTITION BY site) <> 0 THEN votes / sum(votes) OVER (PARTITION BY site) END AS share
FROM (SELECT site, Nombre_de_los_Candidatos AS candidate, CAST(coalesce(sum(Votos), 0) AS BIGINT) AS votes,
             count(Votos) AS tables FROM cand GROUP BY ALL)""")

VOTES_BY_CANDIDATE_AND_REGION_SQL = _on_results("""
SELECT site, regiones_c, min(regiones_d) AS regiones_d, Nombre_de_los_Candidatos AS option,
       CAST(coalesce(sum(Votos), 0) AS BIGINT) AS votes, count(Votos) AS tables
FROM results GROUP BY site, regiones_c, Nombre_de_los_Candidatos""")

TURNOUT_BY_MUNICIPALITY_SQL = _on_results("""
SELECT site, comunas_c, min(comunas_d) AS comunas_d, CAST(coalesce(sum(Total_Electores), 0) AS BIGINT) AS electors,
       CAST(coalesce(sum(Votantes), 0) AS BIGINT) AS voters, count(*) AS tables,
       CASE WHEN coalesce(sum(Total_Electores), 0) <> 0 THEN coalesce(sum(Votantes), 0) / sum(Total_Electores) END AS rate
FROM turnout GROUP BY site, comunas_c""")

WINNER_BY_PRECINCT_SQL = _on_results("""
, per AS (SELECT site, circ_electoral_c, Nombre_de_los_Candidatos AS winner, CAST(coalesce(sum(Votos), 0) AS BIGINT) AS votes
          FROM cand GROUP BY ALL),
labels AS (SELECT site, circ_electoral_c, min(circ_electoral_d) AS circ_electoral_d FROM cand GROUP BY ALL),
tops AS (SELECT site, circ_electoral_c, max(votes) AS top FROM per GROUP BY ALL),
stats AS (SELECT p.site, p.circ_electoral_c, t.top, count(*) FILTER (WHERE p.votes = t.top) AS n_top,
                 max(p.votes) FILTER (WHERE p.votes < t.top) AS second
          FROM per p JOIN tops t USING (site, circ_electoral_c) GROUP BY ALL)
SELECT p.site, p.circ_electoral_c, l.circ_electoral_d, p.winner, p.votes,
       CAST(CASE WHEN s.n_top > 1 THEN 0 WHEN s.second IS NULL THEN p.votes ELSE p.votes - s.second END AS BIGINT) AS margin
FROM per p JOIN stats s USING (site, circ_electoral_c) JOIN labels l USING (site, circ_electoral_c)
WHERE p.votes = s.top""")

ROUND_COMPARISON_SQL = _on_results("""
, per AS (SELECT site, mesas_c, Nombre_de_los_Candidatos AS candidate, sum(Votos) AS votes FROM cand GROUP BY ALL)
SELECT p.mesas_c, p.candidate, CAST(p.votes AS BIGINT) AS pv_votes, CAST(s.votes AS BIGINT) AS sv_votes,
       CAST(s.votes - p.votes AS BIGINT) AS change
FROM per p JOIN per s ON p.mesas_c = s.mesas_c AND p.candidate = s.candidate AND p.site = 'pv' AND s.site = 'sv'""")

CANDIDATE_SHARE_BY_TABLE_TYPE_SQL = _on_results("""
SELECT site, tipo_mesa, candidate, votes,
       CASE WHEN sum(votes) OVER w <> 0 THEN votes / sum(votes) OVER w END AS share
FROM (SELECT site, tipo_mesa, Nombre_de_los_Candidatos AS candidate, CAST(coalesce(sum(Votos), 0) AS BIGINT) AS votes
      FROM cand GROUP BY ALL)
WINDOW w AS (PARTITION BY site, tipo_mesa)""")

RESULTS_WIDE_BY_TABLE_SQL = _on_results("""
, per AS (SELECT site, mesas_c, Nombre_de_los_Candidatos AS option, sum(Votos) AS votes FROM results GROUP BY ALL),
meta AS (SELECT site, mesas_c, min(circ_electoral_c) AS circ_electoral_c, min(locales_c) AS locales_c,
                min(mesas_d) AS mesas_d FROM results GROUP BY ALL),
agg AS (SELECT site, mesas_c,
               map_from_entries(list(struct_pack(k := option, v := CAST(votes AS BIGINT)))
                   FILTER (WHERE option IS NOT NULL AND option NOT IN ('Válidamente Emitidos', 'Total Votación',
                                                                      'Votos Nulos', 'Votos Blancos'))) AS votes,
               CAST(sum(votes) FILTER (WHERE option = 'Votos Nulos') AS BIGINT) AS nulos,
               CAST(sum(votes) FILTER (WHERE option = 'Votos Blancos') AS BIGINT) AS blancos,
               sum(votes) FILTER (WHERE option IS NOT NULL AND option NOT IN ('Válidamente Emitidos', 'Total Votación',
                                                                           'Votos Nulos', 'Votos Blancos')) AS cand_sum
        FROM per GROUP BY ALL)
SELECT a.site, a.mesas_c, m.circ_electoral_c, m.locales_c, m.mesas_d, coalesce(a.votes, MAP {}) AS votes, a.nulos,
       a.blancos,
       CASE WHEN a.cand_sum IS NULL AND a.nulos IS NULL AND a.blancos IS NULL THEN NULL
            ELSE CAST(coalesce(a.cand_sum, 0) + coalesce(a.nulos, 0) + coalesce(a.blancos, 0) AS BIGINT) END AS cast
FROM agg a JOIN meta m USING (site, mesas_c)""")

TURNOUT_VS_VOTES_CHECK_SQL = _on_results("""
, per_table AS (SELECT site, circ_electoral_c, locales_c, mesas_c, mesas_d, sum(Votos) AS votes FROM results GROUP BY ALL),
vals AS (SELECT DISTINCT site, circ_electoral_c, locales_c, Mesa AS mesas_d, Total_Electores AS electors FROM turnout)
SELECT p.site, p.circ_electoral_c, p.locales_c, p.mesas_c, min(p.mesas_d) AS mesas_d, v.electors,
       CAST(sum(p.votes) AS BIGINT) AS votes_cast, sum(p.votes) > v.electors AS exceeds
FROM per_table p JOIN vals v ON p.site = v.site AND p.circ_electoral_c = v.circ_electoral_c
     AND p.locales_c = v.locales_c AND p.mesas_d = v.mesas_d
GROUP BY p.site, p.circ_electoral_c, p.locales_c, p.mesas_c, v.electors""")

UNMATCHED_TURNOUT_LABELS_SQL = _on_results("""
, tabs AS (SELECT DISTINCT site, circ_electoral_c, locales_c, mesas_c, mesas_d FROM results),
labels AS (SELECT DISTINCT site, circ_electoral_c, locales_c, Mesa FROM turnout WHERE Mesa IS NOT NULL),
missing AS (SELECT t.* FROM tabs t WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.site = t.site
            AND l.circ_electoral_c = t.circ_electoral_c AND l.locales_c = t.locales_c AND l.Mesa = t.mesas_d))
SELECT m.site, m.circ_electoral_c, m.locales_c, m.mesas_c, m.mesas_d,
       (SELECT min(l.Mesa) FROM labels l WHERE l.site = m.site AND l.circ_electoral_c = m.circ_electoral_c
          AND l.locales_c = m.locales_c
          AND lower(regexp_replace(l.Mesa, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.mesas_d, '^\\s+|\\s+$', '', 'g'))) AS near_label
FROM missing m""")

COALITION_TOTALS_BY_COMMUNE_SQL = COALITION_ROWS_SQL + """
SELECT comunas_c, pacto, subpacto, min(comunas_d) AS comunas_d, CAST(coalesce(sum(votos), 0) AS BIGINT) AS votes,
       count(DISTINCT nombre) AS candidates, count(DISTINCT mesas_c) AS tables
FROM coalition_rows WHERE pacto IS NOT NULL GROUP BY comunas_c, pacto, subpacto"""

ELECTED_CANDIDATES_SQL = COALITION_ROWS_SQL + """
SELECT pacto, subpacto, partido, nombre, count(DISTINCT mesas_c) AS tables,
       count(DISTINCT mesas_c) FILTER (WHERE electo) AS marked, CAST(sum(votos) AS BIGINT) AS votes,
       count(DISTINCT mesas_c) FILTER (WHERE electo) = count(DISTINCT mesas_c) AS consistent
FROM coalition_rows WHERE pacto IS NOT NULL GROUP BY pacto, subpacto, partido, nombre
HAVING count(DISTINCT mesas_c) FILTER (WHERE electo) > 0"""


def place_reconciliation(results: DataFrame, turnout_rows: DataFrame) -> DataFrame:
    """Per site, precinct and polling place: tables in the results, in turnout and in both, and
    on the matched tables the votes counted (every option of the cleaned results) against the
    voters turnout records, with the difference.

    Each side is first aggregated to one row per table (a table repeated in a turnout document
    counts once, with its largest voter count), so the full outer join meets one row per table
    on each side; tables are matched by label as in the results-to-turnout join.
    """
    keys = ["site", *JOIN_KEYS]
    above = ["regiones_c", "circ_senatorial_c", "distritos_c", "comunas_c"]
    per_path = results.groupBy(*keys, *above, "mesas_d").agg(F.sum("Votos").alias("votes"))
    # a place listed under two parents has its rows once for each path; one path counts
    votes = per_path.groupBy(*keys, "mesas_d").agg(F.max("votes").alias("votes"), F.lit(True).alias("in_results"))
    voters = (turnout_rows.where(F.col("Mesa").isNotNull())
              .groupBy(*keys, F.col("Mesa").alias("mesas_d"))
              .agg(F.max("Votantes").alias("voters"), F.lit(True).alias("in_turnout")))
    both = votes.join(voters, [*keys, "mesas_d"], "full_outer")
    matched = F.col("in_results").isNotNull() & F.col("in_turnout").isNotNull()
    per_place = both.groupBy(*keys).agg(
        F.count("in_results").alias("result_tables"), F.count("in_turnout").alias("turnout_tables"),
        F.count(F.when(matched, 1)).alias("matched_tables"),
        F.sum(F.when(matched, F.col("votes"))).alias("votes_counted"),
        F.sum(F.when(matched, F.col("voters"))).alias("voters_recorded"))
    return per_place.withColumn("difference", F.col("votes_counted") - F.col("voters_recorded"))


def votes_vs_voters_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes counted against voters recorded per polling place and round, with table coverage."""
    apply_job_settings(spark)
    return place_reconciliation(*results_and_turnout(read_fetches(spark, data_dir), list(SITES)))
