"""Credentials in documents, told apart from examples by who else has them.

A credential that leaked belongs to one owner; one that a tutorial made up is
copied by many. The scan finds candidates in each text, counts for each
candidate value how many owners and repositories hold it, and calls it an
``example`` when at least ``example_owners`` different owners do, else ``live``.

Four kinds are looked for, each leftmost first and without overlaps:

* ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a
  value of 8 or more characters. The value is what is counted.
* ``access``: ``AKIA`` and capitals or digits, 16 or more characters in all.
* ``hex``: 32 or more of ``0-9a-f``.
* ``bare``: 20 or more letters, digits, ``_`` and ``-`` with a capital, a small
  letter and a digit among them. Such a string is reported only where the same
  value is assigned to a credential name somewhere and counts as live, so that
  it is the same leak without its name.

Only DataFrame functions run here: no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tables import keep, read_table, row_key

# Letters of the names match in either case.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is long enough is matched whole, so the lengths can stand in the patterns.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
BARE = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"

KINDS = ("assign", "access", "hex", "bare")
BASE_KINDS = KINDS[:3]
MIN_ASSIGNED = 8


def _matches(text: Column, kind: str, pattern: str, value_group: int) -> Column:
    """All matches of ``pattern`` as structs of kind, start, end and value.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions (in characters).
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).cast("int").alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["m"])
        value = F.regexp_extract(step["m"], pattern, value_group) if value_group else step["m"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda s: s["spans"])).otherwise(none)


def find_candidates(text: Column) -> Column:
    """Array of candidate spans of all four kinds; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, "assign", ASSIGN, 1), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    bare = F.filter(
        _matches(text, "bare", BARE, 0),
        lambda s: s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]") & s["value"].rlike("[0-9]"),
    )
    return F.concat(assigned, _matches(text, "access", ACCESS, 0), _matches(text, "hex", HEX, 0), bare)


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash: number of owners and of repositories, over all rows.

    ``candidates`` has ``value_hash, owner, repository, kind``. Rows are first
    reduced to one per value and repository, so a value copied into a third of
    all documents reaches the last step as a few rows.
    """
    per_repository = candidates.groupBy("value_hash", "owner", "repository").agg(
        F.max((F.col("kind") == "assign").cast("int")).alias("assigned")
    )
    per_owner = per_repository.groupBy("value_hash", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.max("assigned").alias("assigned")
    )
    return per_owner.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("repositories").alias("repositories"),
        F.max("assigned").alias("assigned"),
    )


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository: Column | None = None,
    owner: Column | None = None,
    example_owners: int = 3,
) -> DataFrame:
    """One row per input row: its id, ``row`` (its key, see ``row_key``) and
    ``spans``, an array of (start, kind_order, kind, end, value_hash, owners,
    repositories, verdict) in order of start and kind.

    ``repository`` defaults to the column ``source`` and ``owner`` to the part
    of the repository before the first ``/``; a NULL owner counts as one owner.
    NULL and empty texts have no spans. Rows that repeat, id included, all come
    back, with equal spans.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    found = keep(
        docs.select(
            F.col(id_column).alias("id"),
            row_key(id_column, text_column).alias("row"),
            repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"),
            F.transform(
                find_candidates(F.col(text_column)),
                lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("value_hash")),
            ).alias("candidates"),
        ),
        "secret-candidates",
    )
    single = found.select("id", "row", "owner", "repository", F.explode("candidates").alias("c")).select(
        "id", "row", "owner", "repository", "c.*"
    )
    # Stored first, so that adaptive execution can split the join partition of a value
    # that very many documents hold.
    counts = keep(ownership(single), "secret-owners")
    verdict = F.when(F.col("owners") >= example_owners, "example").otherwise("live")
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    judged = (
        single.join(counts, "value_hash")
        .withColumn("verdict", verdict)
        .where((F.col("kind") != "bare") | ((F.col("assigned") == 1) & (F.col("verdict") == "live")))
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_set(F.struct("start", order.alias("kind_order"), "kind", "end", "value_hash", "owners", "repositories", "verdict"))
            ).alias("spans")
        )
    )
    empty = F.array().cast(judged.schema["spans"].dataType)
    clean = found.where(F.size("candidates") == 0).select("id", "row", empty.alias("spans"))
    marked = found.where(F.size("candidates") > 0).select("id", "row").join(judged, "row", "left")
    return clean.unionByName(marked.select("id", "row", F.coalesce("spans", empty).alias("spans")))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts and a listing ``kind:start:end,...`` of each row's spans."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def n(field: str, value: str) -> Column:
        return F.size(F.filter("spans", lambda s: s[field] == value)).cast("long")

    return scanned.select(
        F.col("id").alias("doc_id"),
        *[n("kind", k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listing(base), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
        n("verdict", "live").alias("n_live"),
        n("verdict", "example").alias("n_example"),
    )


def redact_secrets(docs: DataFrame, mask: str = "<secret>", example_owners: int = 3) -> DataFrame:
    """``docs`` with the value of every live-looking credential replaced by ``mask``.

    Names that values are assigned to stay, and so do examples that several owners share
    and every other character.
    Overlapping spans become one mask. NULL texts stay NULL.
    """
    live = F.filter("spans", lambda s: s["verdict"] == "live")
    found = scan_secrets(docs, example_owners=example_owners).select(F.col("row").alias("__row"), live.alias("__live")).where(F.size("__live") > 0)
    found = found.groupBy("__row").agg(F.first("__live").alias("__live"))
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    text = F.col("text")

    def value_of(span: Column) -> Column:
        match = F.substr(text, span["start"] + 1, span["end"] - span["start"])
        assigned = span["end"] - F.length(F.regexp_extract(match, ASSIGN, 1))
        return F.struct(F.when(span["kind"] == "assign", assigned).otherwise(span["start"]).alias("start"), span["end"].alias("end"))

    values = F.array_sort(F.transform("__live", value_of))
    begin = F.struct(F.lit(0).cast("int").alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = apart | (state["at"] == 0)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    masked = F.aggregate(values, begin, cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
    columns = [F.coalesce(masked, text).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return keyed.join(found, "__row", "left").select(*columns)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with the verdict on who else holds them."""
    return secret_report(scan_secrets(read_table(spark, data_dir, "documents")))
