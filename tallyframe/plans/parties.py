"""Parties and lists: their votes across elections, and the seats that they win in each district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import parse_grouped_count, strip_space
from tallyframe.operators.cleaning import PRESIDENTIAL, candidates_only
from tallyframe.plans.crawl import territory
from tallyframe.plans.markup import page_rows
from tallyframe.plans.results import presidential_results
from tallyframe.plans.tallies import coalition_results
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import fetches as read_fetches, result_pages as read_pages

DEPUTIES = "elecciones_diputados"


def page_party_votes(pages: DataFrame) -> DataFrame:
    """Candidates of the latest page of every election, region and municipality."""
    placed = pages.where((F.size("path") == 3) & F.forall("path", lambda label: label.isNotNull()))
    latest = placed.groupBy("path").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    rows = page_rows(placed.join(latest.select("page_id"), "page_id", "left_semi")).join(latest, "page_id")
    cell = lambda i: F.get("cells", i)
    return rows.where(cell(0).rlike("^[0-9]")).select(
        F.get("path", 0).alias("election"), F.get("path", 2).alias("municipality"), cell(1).alias("party"), parse_grouped_count(cell(2)).alias("votes"))


def party_votes(candidates: DataFrame) -> DataFrame:
    """Votes and share of every party by election and municipality, from rows of election, municipality, party and votes."""
    keys = ["election", "municipality"]
    named = candidates.select("election", strip_space("municipality").alias("municipality"), F.coalesce(strip_space("party"), F.lit("")).alias("party"), "votes")
    per = named.groupBy(*keys, "party").agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"))
    total = F.sum("votes").over(Window.partitionBy(*keys))
    return per.withColumn("share", F.when(total != 0, F.col("votes") / total))


def party_votes_across_elections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party votes per municipality from older result pages, coalition tallies and first-round presidential tallies."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    deputies = coalition_results(fetches).where("pacto is not null").select(
        F.lit(DEPUTIES).alias("election"), F.col("comunas_d").alias("municipality"), F.col("partido").alias("party"), F.col("votos").alias("votes"))
    president = candidates_only(presidential_results(fetches, ["pv"])).select(
        F.lit(PRESIDENTIAL.name).alias("election"), F.col("comunas_d").alias("municipality"), F.col("Partido").alias("party"), F.col("Votos").alias("votes"))
    return party_votes(page_party_votes(read_pages(spark, data_dir)).unionByName(deputies).unionByName(president))


def seats_won(groups: DataFrame, within: list[str], ties: list[Column]) -> DataFrame:
    """Divides ``seats`` among the groups of each ``within`` by highest averages (D'Hondt).

    ``groups`` has votes, candidates (the most seats a group can take) and seats (those to divide). A
    group's k-th seat costs it its votes divided by k. Equal quotients go to the group with more votes, then by ``ties``.
    Adds ``won``; groups without a seat are left out.
    """
    each = groups.withColumn("k", F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest("candidates", F.lit(1)))))
    order = Window.partitionBy(*within).orderBy(F.desc(F.col("votes") / F.col("k")), F.desc("votes"), *ties, "k")
    taken = each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= F.col("seats"))
    return taken.groupBy(*[c for c in groups.columns if c != "seats"]).agg(F.count(F.lit(1)).alias("won"))


def district_seats(rows: DataFrame) -> DataFrame:
    """Who wins each district's seats, from coalition rows with ``cod_dis``.

    A district has as many seats as candidates marked as elected in most of their rows. Seats go to
    coalitions, within them to their lists, and within a list to the candidates with most votes. A candidate
    outside any list stands as one.
    """
    person = ["cod_dis", "pacto", "subpacto", "partido", "nombre"]
    people = materialize(rows.groupBy(*person).agg(
        F.coalesce(F.sum("votos"), F.lit(0)).cast("bigint").alias("votes"), (2 * F.count_if("electo") > F.count(F.lit(1))).alias("marked")))
    alone = F.col("subpacto").isNull()
    people = people.withColumns({"list_name": F.coalesce("subpacto", "nombre"), "list_party": F.when(alone, F.col("partido")),
                                 "list_id": F.to_json(F.struct("subpacto", F.when(alone, F.col("nombre")).alias("n"), F.when(alone, F.col("partido")).alias("p")))})
    sums = [F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("candidates")]
    seats = people.groupBy("cod_dis").agg(F.count_if("marked").alias("seats"))
    coalitions = seats_won(people.groupBy("cod_dis", "pacto").agg(*sums).join(seats, "cod_dis"), ["cod_dis"], [F.asc("pacto")])
    lists = people.groupBy("cod_dis", "pacto", "list_id", "list_name", "list_party").agg(*sums).join(
        coalitions.select("cod_dis", "pacto", F.col("won").alias("seats")), ["cod_dis", "pacto"])
    won = seats_won(lists, ["cod_dis", "pacto"], [F.asc("list_name"), F.asc("list_party")]).select("cod_dis", "pacto", "list_id", "won")
    order = Window.partitionBy("cod_dis", "pacto", "list_id").orderBy(F.desc("votes"), "nombre", "partido")
    placed = people.withColumn("place", F.row_number().over(order)).join(won, ["cod_dis", "pacto", "list_id"], "left")
    return placed.select(*person, "votes", "marked", (F.col("place") <= F.coalesce("won", F.lit(0))).alias("seated"))


def allocate_district_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deputies' seats of every district beside the elected marks that the site published."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    districts = territory(fetches, "pv", DEPUTIES).select(F.col("cod_com").alias("comunas_c"), "cod_dis").where("cod_dis is not null").distinct()
    return district_seats(coalition_results(fetches).where("pacto is not null").join(districts, "comunas_c"))
