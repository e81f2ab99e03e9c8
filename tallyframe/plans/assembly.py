"""Assembly records: committee, member and session lists, and committee vote and attendance pages.

Lists are small documents fetched at several times; the *current* list of a kind is the latest
fetch (by fetched_at, then list_id) that is well-formed and holds at least one record. Vote and
attendance pages grow with the data; they are parsed once per page on the executors and every
count, join and window after that is a Spark operator. The committee and member lists come
from one document each, small enough for Spark to broadcast them by itself.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from tallyframe.functions.scalars import member_full_name, parse_code, parse_count, strip_space
from tallyframe.operators.sampling import unit_key
from tallyframe.operators.storage import write_csv
from tallyframe.session import apply_job_settings, materialize, new_run_dir
from tallyframe.sources.tables import assembly_docs as read_docs, assembly_lists as read_lists
from tallyframe.sources.xmldoc import xml_child_rows, xml_leaf_rows, xml_nested_rows, xml_well_formed

VOTE_OPTIONS = {"a_favor": "A favor", "en_contra": "En contra", "abstencion": "Abstención"}
PRESENT_STATES = ("Presente", "Remoto")


def digits_bigint(c: Column) -> Column:
    """bigint when the text is all digits, else null."""
    return parse_count(c)


def list_records(lists: DataFrame) -> DataFrame:
    """Every well-formed list document's records: list_id, list_name, fetched_at, pos, tag, fields."""
    return xml_child_rows(lists.select("list_id", "list_name", "fetched_at", "body"))


def scan_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat XML list document as one row per child of its root."""
    apply_job_settings(spark)
    return list_records(read_lists(spark, data_dir)).select("list_id", "list_name", "pos", "tag", "fields")


def current_list(lists: DataFrame, name: str) -> DataFrame:
    """Records of the latest well-formed, non-empty list document named ``name``."""
    records = list_records(lists.where(F.col("list_name") == name))
    latest = records.groupBy("list_name").agg(F.max(F.struct("fetched_at", "list_id")).alias("latest"))
    return records.join(latest.select("list_name", F.col("latest.list_id").alias("list_id")),
                        ["list_name", "list_id"], "left_semi")


def committees_from(lists: DataFrame) -> DataFrame:
    recs = current_list(lists, "committees")
    return recs.select(parse_code(F.col("fields")["ComisionID"]).alias("ComisionID"),
                       F.col("fields")["Nombre"].alias("Nombre"))


def members_from(lists: DataFrame) -> DataFrame:
    return member_rows(current_list(lists, "members"))


def member_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    f = F.col("fields")
    return records.select(*(keep or []), parse_code(f["ConvencionalId"]).alias("ConvencionalId"),
                          f["Nombres"].alias("Nombres"), f["ApellidoPaterno"].alias("ApellidoPaterno"),
                          f["ApellidoMaterno"].alias("ApellidoMaterno"),
                          member_full_name(f["Nombres"], f["ApellidoPaterno"], f["ApellidoMaterno"]).alias("Nombre"))


def sessions_from(lists: DataFrame) -> DataFrame:
    f = F.col("fields")
    fecha = F.when(f["Fecha"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), f["Fecha"].try_cast("date"))
    return current_list(lists, "sessions").select(parse_code(f["SesionID"]).alias("SesionID"), fecha.alias("Fecha"),
                                                  f["Tipo"].alias("Tipo"), f["Nombre"].alias("Nombre"))


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as a CSV table with a header (no index column) and returns the same rows.

    The rows are checkpointed first, so the file and the returned table come from one
    computation.
    """
    kept = materialize(df)
    write_csv(kept, new_run_dir(spark, job) + "/csv")
    return kept


def convention_committees_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembly's committees (id, name) from the latest usable committee list."""
    apply_job_settings(spark)
    return _written(spark, committees_from(read_lists(spark, data_dir)), "committees")


def convention_members_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembly's members with the full name in the form vote records use."""
    apply_job_settings(spark)
    return _written(spark, members_from(read_lists(spark, data_dir)), "members")


def convention_sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembly's plenary sessions."""
    apply_job_settings(spark)
    return _written(spark, sessions_from(read_lists(spark, data_dir)), "sessions")


def usable_pages(docs: DataFrame, feed: str | None = None) -> DataFrame:
    out = docs.where((F.col("status") == "ok") & F.col("body").isNotNull())
    if feed is not None:
        out = out.where(F.col("feed") == feed)
    return out


def flattened_pages(docs: DataFrame) -> DataFrame:
    """doc_id, committee_id, pos, tag and fields of every leaf record of every usable page."""
    return xml_leaf_rows(usable_pages(docs).select("doc_id", "committee_id", "body"))


def flatten_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any nested XML page flattened to one row per leaf record with inherited fields."""
    apply_job_settings(spark)
    return flattened_pages(read_docs(spark, data_dir)).select("doc_id", "pos", "fields")


VOTE_COLUMNS = ("Id", "Fecha", "Materia", "Resultado", "ConvencionalId", "Nombre", "Opcion")
ATTENDANCE_COLUMNS = ("Id", "Fecha", "Tipo", "ConvencionalId", "Nombre", "Estado")


def committee_records(docs: DataFrame, committees: DataFrame, feed: str, columns: tuple[str, ...]) -> DataFrame:
    """Flattened pages of one feed for listed committees, one row per leaf record."""
    listed = committees.select(F.col("ComisionID").alias("committee_id")).dropDuplicates()
    pages = usable_pages(docs, feed).join(listed, "committee_id", "left_semi")
    rows = flattened_pages(pages)
    f = F.col("fields")
    cols = []
    for c in columns:
        v = f[c]
        cols.append((digits_bigint(v) if c in ("Id", "ConvencionalId") else v).alias(c))
    return rows.select("committee_id", *cols)


SERVICE_URL = "https://assembly.example/ws/Service.asmx"
PAGE_METHODS = {"votes": "getVotesByCommittee", "attendance": "getAttendanceByCommittee"}


def missing_pages(docs: DataFrame, committees: DataFrame, service_url: str = SERVICE_URL) -> DataFrame:
    """The pages to request for listed committees: committee_id, feed, url and reason.

    ``new`` is the first page of a committee and feed that no page was logged for; ``failed`` is a
    logged page whose url never gave a well-formed document. An empty document is an answer too.
    """
    listed = committees.select(F.col("ComisionID").alias("committee_id")).where("committee_id is not null").distinct()
    answered = (F.col("status") == "ok") & xml_well_formed("body")
    pages = docs.select("committee_id", "feed", "url", answered.alias("answered"))
    failed_urls = pages.groupBy("url").agg(F.max("answered").alias("answered")).where("not answered").select("url")
    logged = docs.select("committee_id", "feed", "url").distinct().join(listed, "committee_id", "left_semi")
    failed = logged.join(failed_urls, "url", "left_semi").select("committee_id", "feed", "url", F.lit("failed").alias("reason"))
    methods = F.create_map(*[F.lit(x) for pair in PAGE_METHODS.items() for x in pair])
    wanted = listed.withColumn("feed", F.explode(F.array(*[F.lit(f) for f in PAGE_METHODS])))
    first = F.concat(F.lit(f"{service_url}/"), methods[F.col("feed")], F.lit("?prmComisionID="), F.col("committee_id").cast("string"))
    new = wanted.join(logged, ["committee_id", "feed"], "left_anti").select(
        "committee_id", "feed", first.alias("url"), F.lit("new").alias("reason"))
    return new.unionByName(failed)


def committee_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote and attendance pages still to be requested for the listed committees."""
    apply_job_settings(spark)
    return missing_pages(read_docs(spark, data_dir), committees_from(read_lists(spark, data_dir)))


def committee_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed committee's vote pages as one row per member vote, written as CSV."""
    apply_job_settings(spark)
    out = committee_records(read_docs(spark, data_dir), committees_from(read_lists(spark, data_dir)), "votes",
                            VOTE_COLUMNS)
    return _written(spark, out, "committee_votes")


def committee_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed committee's attendance pages as one row per member and session, written as CSV."""
    apply_job_settings(spark)
    out = committee_records(read_docs(spark, data_dir), committees_from(read_lists(spark, data_dir)), "attendance",
                            ATTENDANCE_COLUMNS)
    return _written(spark, out, "committee_attendance")


def nested_rows(docs: DataFrame, feed: str | None, outer: str, inner: str, keep: tuple[str, ...]) -> DataFrame:
    """Each ``inner`` element (its fields in ``inner``) inside an ``outer`` one of the usable pages of
    ``feed`` (any feed when None).

    Only the fields named in ``keep`` are repeated from the outer element, so its long texts are not
    copied per row. An outer element without any inner one gives one row with null ``inner``.
    """
    return xml_nested_rows(usable_pages(docs, feed).select("doc_id", "committee_id", "body"), outer, inner, keep)


def ballots(docs: DataFrame, feed: str | None = "votes", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each Voto inside a Votacion, with the Votacion's fields named in ``keep``."""
    return nested_rows(docs, feed, "Votacion", "Voto", keep)


def vote_outcomes(docs: DataFrame) -> DataFrame:
    """Per committee and vote: the recorded result beside the counts of each option cast."""
    b = ballots(docs, keep=("Id", "Resultado")).withColumn("vote_id", digits_bigint(F.col("Id"))).where(
        F.col("vote_id").isNotNull())
    opcion = F.col("inner")["Opcion"]
    is_voto = F.col("inner").isNotNull()
    counts = [F.count(F.when(is_voto & (opcion == F.lit(text)), 1)).alias(name) for name, text in VOTE_OPTIONS.items()]
    known = opcion.isin(*VOTE_OPTIONS.values())
    return b.groupBy("committee_id", "vote_id").agg(
        F.min_by("Resultado", F.struct("doc_id", "outer_pos")).alias("Resultado"),
        *counts,
        F.count(F.when(is_voto & ~F.coalesce(known, F.lit(False)), 1)).alias("other"),
        F.count(F.when(is_voto, 1)).alias("voters"))


def committee_vote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options cast in every committee vote beside its recorded result."""
    apply_job_settings(spark)
    return vote_outcomes(read_docs(spark, data_dir))


def member_votes(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's committee votes counted by option, with the member's listed name."""
    b = ballots(docs).withColumn("member_id", digits_bigint(F.col("inner")["ConvencionalId"])).where(
        F.col("member_id").isNotNull())
    opcion = F.col("inner")["Opcion"]
    known = F.coalesce(opcion.isin(*VOTE_OPTIONS.values()), F.lit(False))
    per = b.groupBy("member_id").agg(
        *[F.count(F.when(opcion == F.lit(text), 1)).alias(name) for name, text in VOTE_OPTIONS.items()],
        F.count(F.when(~known, 1)).alias("other"), F.count(F.lit(1)).alias("total"),
        F.countDistinct("committee_id").alias("committees"))
    names = members.select(F.col("ConvencionalId").alias("member_id"), "Nombre").dropDuplicates(["member_id"])
    return per.join(names, "member_id", "left").select(
        "member_id", "Nombre", *VOTE_OPTIONS.keys(), "other", "total", "committees")


def member_vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's committee votes by option across all committees."""
    apply_job_settings(spark)
    return member_votes(read_docs(spark, data_dir), members_from(read_lists(spark, data_dir)))


def options_cast(docs: DataFrame) -> DataFrame:
    """The option of each member in each vote: committee_id, vote_id, member and option.

    It is the distinct stripped text; a member with none, or with two different ones, took no part.
    """
    cast = ballots(docs, keep=("Id",)).select(
        "committee_id", digits_bigint(F.col("Id")).alias("vote_id"),
        digits_bigint(F.col("inner")["ConvencionalId"]).alias("member"), strip_space(F.col("inner")["Opcion"]).alias("option"))
    return (cast.dropna().groupBy("committee_id", "vote_id", "member")
            .agg(F.min("option").alias("option"), F.max("option").alias("other")).where("option = other").drop("other"))


def member_agreement(docs: DataFrame) -> DataFrame:
    """For each pair of members with a common vote, how often they cast the same option.

    The pairs of a vote are bounded by the size of the assembly and counted before they are shuffled.
    """
    choices = materialize(options_cast(docs))
    a = choices.withColumnsRenamed({"member": "member_a", "option": "option_a"})
    b = choices.withColumnsRenamed({"member": "member_b", "option": "option_b"})
    pairs = a.join(b, ["committee_id", "vote_id"]).where("member_a < member_b")
    return pairs.groupBy("member_a", "member_b").agg(
        F.count(F.lit(1)).alias("common_votes"), F.count_if(F.col("option_a") == F.col("option_b")).alias("same_votes")
    ).withColumn("agreement", F.col("same_votes") / F.col("common_votes"))


def member_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of members cast the same option in the committee votes both took part in."""
    apply_job_settings(spark)
    return member_agreement(read_docs(spark, data_dir))


def attendance_records(docs: DataFrame, feed: str | None = "attendance", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each Asistente inside a Sesion, with the Sesion's fields named in ``keep``."""
    return nested_rows(docs, feed, "Sesion", "Asistente", keep).where(F.col("inner").isNotNull())


def attendance_rates(docs: DataFrame) -> DataFrame:
    """Sessions recorded, sessions present (or remote) and the rate, per member."""
    a = attendance_records(docs, keep=("Id",)).withColumn(
        "member_id", digits_bigint(F.col("inner")["ConvencionalId"])).where(F.col("member_id").isNotNull())
    session = F.struct("committee_id", "Id")
    present = strip_space(F.col("inner")["Estado"]).isin(*PRESENT_STATES)
    per = a.groupBy("member_id").agg(F.countDistinct(session).alias("sessions"),
                                     F.countDistinct(F.when(present, session)).alias("present"))
    return per.withColumn("rate", F.col("present") / F.col("sessions"))


def attendance_rate_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's committee attendance: sessions, present and rate."""
    apply_job_settings(spark)
    return attendance_rates(read_docs(spark, data_dir))


def _day(fecha: Column) -> Column:
    first10 = F.substring(fecha, 1, 10)
    return F.when(first10.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), first10.try_cast("date"))


def membership(docs: DataFrame) -> DataFrame:
    """Members seen in each committee's votes and attendance, with first and last dates."""
    votes = (ballots(docs, feed=None, keep=("Fecha",))
             .select("committee_id", digits_bigint(F.col("inner")["ConvencionalId"]).alias("member_id"),
                     _day(F.col("Fecha")).alias("day"), F.lit(1).alias("v"), F.lit(0).alias("a")))
    att = (attendance_records(docs, feed=None, keep=("Fecha",))
           .select("committee_id", digits_bigint(F.col("inner")["ConvencionalId"]).alias("member_id"),
                   _day(F.col("Fecha")).alias("day"), F.lit(0).alias("v"), F.lit(1).alias("a")))
    both = votes.unionByName(att).where(F.col("member_id").isNotNull())
    return both.groupBy("committee_id", "member_id").agg(
        F.sum("v").cast("bigint").alias("votes"), F.sum("a").cast("bigint").alias("attendances"),
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"))


def committee_membership_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which members take part in each committee, from votes and attendance."""
    apply_job_settings(spark)
    return membership(read_docs(spark, data_dir))


def list_changes(lists: DataFrame) -> DataFrame:
    """Members added, removed or edited between consecutive member-list snapshots."""
    records = list_records(lists.where(F.col("list_name") == "members"))
    snaps = records.select("list_id", "fetched_at").dropDuplicates()
    order = Window.partitionBy(F.lit(1)).orderBy("fetched_at", "list_id")
    pairs = snaps.withColumn("from_list_id", F.lag("list_id").over(order)).where(
        F.col("from_list_id").isNotNull()).select("from_list_id", F.col("list_id").alias("to_list_id"))
    rows = member_rows(records, keep=["list_id"])
    old = rows.select(F.col("list_id").alias("from_list_id"), F.col("ConvencionalId").alias("member_id"),
                      F.struct("Nombres", "ApellidoPaterno", "ApellidoMaterno").alias("o"), F.col("Nombre").alias("old_name"))
    new = rows.select(F.col("list_id").alias("to_list_id"), F.col("ConvencionalId").alias("member_id"),
                      F.struct("Nombres", "ApellidoPaterno", "ApellidoMaterno").alias("n"), F.col("Nombre").alias("new_name"))
    olds = pairs.join(old, "from_list_id")
    news = pairs.join(new, "to_list_id")
    both = olds.join(news, ["from_list_id", "to_list_id", "member_id"], "full_outer")
    change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
              .when(~F.col("o").eqNullSafe(F.col("n")), "changed"))
    return both.select("from_list_id", "to_list_id", "member_id", change.alias("change"), "old_name", "new_name").where(
        F.col("change").isNotNull())


def member_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the member list changed between consecutive snapshots."""
    apply_job_settings(spark)
    return list_changes(read_lists(spark, data_dir))


_SPACES = re.compile(r"\s+")
_BEFORE_COMMA = re.compile(r" ,")
_AFTER_COMMA = re.compile(r", ?")


def normalise_name(name):
    """NFC, case-folded, white space runs as one space, ', ' after commas, trimmed."""
    if name is None:
        return None
    s = unicodedata.normalize("NFC", name).casefold()
    s = _SPACES.sub(" ", s)
    s = _BEFORE_COMMA.sub(",", s)
    s = _AFTER_COMMA.sub(", ", s)
    return s.strip()


@pandas_udf(StringType())
def _normalise_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore").astype(object).where(names.notna(), None)


def name_key(c: Column | str) -> Column:
    return _normalise_name_udf(F.col(c) if isinstance(c, str) else c)


def votes_matched_to_members(votes: DataFrame, members: DataFrame) -> DataFrame:
    """Vote rows joined to members by normalised full name, with whether the ids agree."""
    v = votes.where(F.col("Nombre").isNotNull()).withColumn("_key", name_key("Nombre"))
    m = (members.where(F.col("Nombre").isNotNull())
         .select(F.col("ConvencionalId").alias("member_id"), name_key("Nombre").alias("_key")))
    joined = v.join(m, "_key", "left")
    agrees = F.when(F.col("member_id").isNotNull() & F.col("ConvencionalId").isNotNull(),
                    F.col("member_id") == F.col("ConvencionalId"))
    return joined.select("committee_id", "Id", "ConvencionalId", "Nombre", "member_id", agrees.alias("id_agrees"))


def votes_with_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee votes with member ids attached by full name, showing disagreements."""
    apply_job_settings(spark)
    lists = read_lists(spark, data_dir)
    votes = committee_records(read_docs(spark, data_dir), committees_from(lists), "votes", VOTE_COLUMNS)
    return votes_matched_to_members(votes, members_from(lists))


def _plain(c: Column) -> Column:
    """Accent-free, lower-case, letters of any script and spaces only; used to compare name spellings."""
    return F.trim(F.regexp_replace(F.lower(_strip_accents(c)), r"[^\p{L} ]+", " "))


@pandas_udf(StringType())
def _strip_accents_udf(names: pd.Series) -> pd.Series:
    def one(n):
        return "".join(ch for ch in unicodedata.normalize("NFKD", n) if not unicodedata.combining(ch))
    return names.map(one, na_action="ignore").astype(object).where(names.notna(), None)


def _strip_accents(c: Column) -> Column:
    return _strip_accents_udf(c)


def _tokens(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(c, " +"), lambda t: t != ""))


def _trigrams(c: Column) -> Column:
    padded = F.concat(F.lit("  "), F.regexp_replace(c, " ", ""), F.lit(" "))
    n = F.length(padded) - 2
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                        lambda i: F.substring(padded, i, 3)))


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


MATCH_FEATURES = ["token_jaccard", "trigram_jaccard", "edit_similarity", "same_tokens", "same_first_token"]


def name_pairs(voters: DataFrame, members: DataFrame) -> DataFrame:
    """Candidate (voter name, member) pairs sharing at least one name token, with features.

    Each voter name meets only the members that share one of its tokens, never the whole list.
    """
    v = voters.select("voter_name", "record_id", _plain(F.col("voter_name")).alias("v_plain")).withColumn(
        "v_tokens", _tokens(F.col("v_plain")))
    m = members.where(F.col("Nombre").isNotNull()).select(
        F.col("ConvencionalId").alias("member_id"), F.col("Nombre").alias("member_name"),
        _plain(F.col("Nombre")).alias("m_plain")).withColumn("m_tokens", _tokens(F.col("m_plain")))
    m_tok = m.select("member_id", F.explode("m_tokens").alias("token"))
    v_tok = v.select("voter_name", F.explode("v_tokens").alias("token"))
    cand = v_tok.join(m_tok, "token").select("voter_name", "member_id").dropDuplicates()
    pairs = cand.join(v.dropDuplicates(["voter_name"]), "voter_name").join(m, "member_id")
    longest = F.greatest(F.length("v_plain"), F.length("m_plain"))
    return pairs.select(
        "voter_name", "record_id", "member_id", "member_name",
        _jaccard(F.col("v_tokens"), F.col("m_tokens")).alias("token_jaccard"),
        _jaccard(_trigrams(F.col("v_plain")), _trigrams(F.col("m_plain"))).alias("trigram_jaccard"),
        F.when(longest > 0, 1 - F.levenshtein("v_plain", "m_plain") / longest).otherwise(F.lit(0.0)).alias(
            "edit_similarity"),
        (F.array_sort("v_tokens") == F.array_sort("m_tokens")).cast("double").alias("same_tokens"),
        (F.get(F.col("v_tokens"), 0) == F.get(F.col("m_tokens"), 0)).cast("double").alias("same_first_token"))


def fuzzy_matches(records: DataFrame, members: DataFrame, holdout_fraction: float = 0.3, seed: int = 20260530):
    """Best member for every distinct voter name under a similarity learned from the records.

    Records whose ConvencionalId is known label their candidate pairs (same id = match). A
    logistic regression on the pair features is fitted on the names outside a held-out share
    and scored everywhere; returns (matches, held-out top-1 accuracy DataFrame). A name that shares
    no word with a member, and every name when no record is labelled, has a null match.
    """
    # written once: the pages are read a single time, and only distinct names are prepared for comparison
    voters = materialize(records.where(F.col("Nombre").isNotNull())
                         .groupBy(F.col("Nombre").alias("voter_name"))
                         .agg(F.mode("ConvencionalId").alias("record_id")))
    # written once: the model's iterations and the scoring all read these pairs
    pairs = materialize(name_pairs(voters, members).withColumn(
        "label", (F.col("member_id") == F.col("record_id")).cast("double")).withColumn(
        "holdout", unit_key(["voter_name"], seed) < F.lit(holdout_fraction)))
    train = pairs.where(~F.col("holdout") & F.col("record_id").isNotNull())
    if train.isEmpty():
        scored = pairs.withColumn("score", F.lit(None).cast("double")).where(F.lit(False))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features"),
                                 LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
        scored = model.transform(pairs).withColumn("score", F.get(vector_to_array("probability"), 1))
    best = scored.groupBy("voter_name").agg(
        F.max_by(F.struct("member_id", "member_name", "score"), F.struct("score", -F.col("member_id"))).alias("b"))
    matches = voters.join(best, "voter_name", "left").select(
        "voter_name", F.col("record_id").alias("ConvencionalId"), "b.member_id", "b.member_name", "b.score",
        F.coalesce(F.col("b.score") >= 0.5, F.lit(False)).alias("matched"),
        (unit_key(["voter_name"], seed) < F.lit(holdout_fraction)).alias("held_out"))
    held = matches.where(F.col("held_out") & F.col("ConvencionalId").isNotNull())
    accuracy = held.agg(F.count(F.lit(1)).alias("names"),
                        F.avg((F.col("member_id") == F.col("ConvencionalId")).cast("double")).alias("top1_accuracy"))
    return matches, accuracy


def fuzzy_member_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter names in vote and attendance records matched to members by a learned similarity."""
    apply_job_settings(spark)
    docs = read_docs(spark, data_dir)
    lists = read_lists(spark, data_dir)
    committees = committees_from(lists)
    votes = committee_records(docs, committees, "votes", VOTE_COLUMNS).select("Nombre", "ConvencionalId")
    att = committee_records(docs, committees, "attendance", ATTENDANCE_COLUMNS).select("Nombre", "ConvencionalId")
    matches, _ = fuzzy_matches(votes.unionByName(att), members_from(lists))
    return matches
