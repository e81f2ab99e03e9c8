"""The territorial hierarchy: listing documents as edges, one-level expansion and full walks.

Each results site publishes, per election, a listing of the children of every node: regions,
senate constituencies, districts, municipalities, electoral precincts, polling places and
polling tables. A walk is a fixed chain of at most six equi-joins of a frontier with the next
level's edges, keyed by ``(site, election, parent code)``; no recursion, no driver loop over
nodes. Edges are de-duplicated once before the walk, so paths come out distinct without a
final shuffle over all path columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.jsontext import LISTING_SCHEMA, parsed_json
from tallyframe.functions.scalars import parse_code
from tallyframe.operators.documents import current_documents

LEVELS = ("regiones", "circ_senatorial", "distritos", "comunas", "circ_electoral", "locales", "mesas")

# The ten names of the stored territory table, for the levels regiones to circ_electoral.
TERRITORY_NAMES = {"regiones": ("cod_reg", "reg"), "circ_senatorial": ("cod_cs", "cs"),
                   "distritos": ("cod_dis", "dis"), "comunas": ("cod_com", "com"),
                   "circ_electoral": ("cod_circ", "circ")}

# Path segment naming the parent in a child listing's URL, by parent level.
PARENT_SEGMENT = {"regiones": "byregion", "circ_senatorial": "bycirc_senatorial", "distritos": "bydistrito",
                  "comunas": "bycomuna", "circ_electoral": "bycirc_electoral", "locales": "bylocales"}


def levels_between(start: str, stop: str) -> list[str]:
    i, j = LEVELS.index(start), LEVELS.index(stop)
    if j < i:
        raise ValueError(f"stop level {stop} is above start level {start}")
    return list(LEVELS[i:j + 1])


def next_level(level: str) -> str | None:
    i = LEVELS.index(level)
    return LEVELS[i + 1] if i + 1 < len(LEVELS) else None


def tally_level(election: str) -> str:
    """The lowest level of an election's listings, which holds its tallies."""
    return "locales" if election == "participacion" else "mesas"


def path_columns(start: str, stop: str) -> list[str]:
    return [f"{lvl}_{s}" for lvl in levels_between(start, stop) for s in ("c", "d")]


def current_listings(fetches: DataFrame, elections: list[str] | None = None,
                     sites: list[str] | None = None) -> DataFrame:
    """Current documents of child listings (kind 'filtro')."""
    return current_documents(fetches, kind="filtro", elections=elections, sites=sites)


def listing_edges(listings: DataFrame) -> DataFrame:
    """One row per entry of every current listing.

    Columns: site, election, level (the level listed), parent (the listing's code as text),
    parent_code (bigint or null), pos (0-based position in the listing), code (entry ``c`` as
    bigint, number or digit string), label (entry ``d`` as is) and extra (the entry's other keys).
    """
    entries = listings.select(
        "site", "election", "level", F.col("code").alias("parent"),
        F.posexplode(parsed_json("body", LISTING_SCHEMA)).alias("pos", "entry"))
    return entries.select(
        "site", "election", "level", "parent", parse_code("parent").alias("parent_code"),
        F.col("pos").cast("int").alias("pos"),
        parse_code(F.col("entry")["c"]).alias("code"),
        F.col("entry")["d"].alias("label"),
        F.map_filter("entry", lambda k, v: ~k.isin("c", "d")).alias("extra"))


WALK_COLUMNS = ["site", "election", "level", "parent", "parent_code", "code", "label"]


def walk_edges(edges: DataFrame) -> DataFrame:
    """The distinct (site, election, level, parent, code, label) edges a walk follows."""
    return edges.select(*WALK_COLUMNS).dropDuplicates()


def level_edges(edges: DataFrame, level: str) -> DataFrame:
    """(site, election, parent_code, code, label) edges of one level; pass :func:`walk_edges`
    output so they are already distinct."""
    return edges.where(F.col("level") == level).select("site", "election", "parent_code",
                                                      F.col("code").alias(f"{level}_c"),
                                                      F.col("label").alias(f"{level}_d"))


def reach(edges: DataFrame, start: str, stop: str, root_code: str = "all") -> dict[str, DataFrame]:
    """Paths to every node the walk visits, per level, from ``start``'s root listing to ``stop``.

    ``reach(...)[level]`` has site, election and the path columns from ``start`` to ``level``,
    one row per distinct path to a node listed at that level (whether or not the node has
    children). Each level is one equi-join of the previous level's paths with that level's
    distinct edges on ``(site, election, parent code)``.
    """
    if set(edges.columns) != set(WALK_COLUMNS):
        edges = walk_edges(edges)
    roots = (edges.where((F.col("level") == start) & (F.col("parent") == root_code))
             .select("site", "election", F.col("code").alias(f"{start}_c"), F.col("label").alias(f"{start}_d")))
    levels = levels_between(start, stop)
    out = {start: roots}
    frontier = roots
    for parent_level, level in zip(levels, levels[1:]):
        children = level_edges(edges, level).withColumnRenamed("parent_code", f"{parent_level}_c")
        frontier = frontier.join(children, ["site", "election", f"{parent_level}_c"], "inner").select(
            "site", "election", *path_columns(start, level))
        out[level] = frontier
    return out


def walk(edges: DataFrame, start: str, stop: str, root_code: str = "all", output_from: str | None = None) -> DataFrame:
    """Every path from the nodes of ``start``'s root listing (code ``root_code``) down to ``stop``.

    A node whose child listing is missing or empty ends no path above ``stop``; a node listed
    under two parents gives a path under each; identical paths appear once. Columns are site,
    election and ``<level>_c``/``<level>_d`` for the levels from ``output_from`` (default
    ``start``) to ``stop``.
    """
    frontier = reach(edges, start, stop, root_code)[stop]
    cols = ["site", "election"] + path_columns(output_from or start, stop)
    frontier = frontier.select(*cols)
    if output_from and output_from != start:
        frontier = frontier.dropDuplicates()
    return frontier


def reached_nodes(edges: DataFrame, start: str, stop: str, root_code: str = "all") -> DataFrame:
    """Distinct (site, election, level, code, label) of every node the walk visits.

    Follows nodes rather than paths: a level's nodes are its edges whose parent code is a
    reached node of the level above (a semi-join), so the work grows with the number of
    nodes, not with the number of paths to them. Pass stored edges: every level reads them, and
    the shuffles of the levels above are reused.
    """
    if set(edges.columns) != set(WALK_COLUMNS):
        edges = walk_edges(edges)
    nodes = (edges.where((F.col("level") == start) & (F.col("parent") == root_code))
             .select("site", "election", F.lit(start).alias("level"), "code", "label").dropDuplicates())
    parts = [nodes]
    for level in levels_between(start, stop)[1:]:
        parents = nodes.select("site", "election", F.col("code").alias("parent_code")).dropDuplicates()
        nodes = (edges.where(F.col("level") == level).join(parents, ["site", "election", "parent_code"], "left_semi")
                 .select("site", "election", F.lit(level).alias("level"), "code", "label").dropDuplicates())
        parts.append(nodes)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expand_level(edges: DataFrame, parent_level: str) -> DataFrame:
    """For each node listed at ``parent_level``, its entries in the next level's listing.

    Parents are the distinct codes of any current listing of ``parent_level``; a parent's
    children are the entries of the next level's listing whose code equals the parent's code.
    """
    child_level = next_level(parent_level)
    if child_level is None:
        raise ValueError(f"{parent_level} has no child level")
    parents = (edges.where(F.col("level") == parent_level)
               .select("site", "election", F.col("code").alias("parent_code"))
               .where(F.col("parent_code").isNotNull()).dropDuplicates())
    children = edges.where(F.col("level") == child_level)
    return children.join(parents, ["site", "election", "parent_code"], "left_semi")


def to_territory_table(paths: DataFrame) -> DataFrame:
    """Renames a regiones-to-circ_electoral walk to the ten-column territory table."""
    cols = []
    for level, (code_name, label_name) in TERRITORY_NAMES.items():
        cols += [F.col(f"{level}_c").alias(code_name), F.col(f"{level}_d").alias(label_name)]
    return paths.select(*cols)


def listing_request_path(election: F.Column | str, level: str, code: F.Column) -> F.Column:
    """URL path of the child listing of a node of ``level`` (None for polling tables)."""
    child = next_level(level)
    election = F.lit(election) if isinstance(election, str) else election
    return F.concat(F.lit("/data/"), election, F.lit(f"/filters/{child}/{PARENT_SEGMENT[level]}/"),
                    code.cast("string"), F.lit(".json"))


def tally_request_path(election: F.Column | str, level: str, code: F.Column) -> F.Column:
    """URL path of a node's tally: computomesas for polling tables, computo/<level> otherwise."""
    election = F.lit(election) if isinstance(election, str) else election
    if level == "mesas":
        return F.concat(F.lit("/data/"), election, F.lit("/computomesas/"), code.cast("string"), F.lit(".json"))
    return F.concat(F.lit("/data/"), election, F.lit(f"/computo/{level}/"), code.cast("string"), F.lit(".json"))
