"""Code sets landed from web services: the diagnosis (ICD) hierarchy and the
provider registry (NPI).

Service responses are landed as rows of JSON text, then turned into tables
with set-based Spark jobs: the hierarchy is walked one level per join, and
registry numbers meet their detail responses in an equi-join, instead of one
HTTP call per node or number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.dates import date_lit
from revcycle.functions.json import map_field

# Root node of the 2019 ICD-10 release as the classification service names it.
ICD_ROOT = "http://id.icd.invalid/release/10/2019/root"
ICD_CODE_TYPE = "ICD-10"

ICD_NODE_SCHEMA = "code string, title struct<`@value`: string>, child array<string>"
NPI_SEARCH_SCHEMA = "result_count bigint, results array<struct<number: string, enumeration_type: string>>"
NPI_DETAIL_SCHEMA = ("results array<struct<number: string, enumeration_type: string, "
                     "basic: map<string,string>>>")


class HierarchyError(RuntimeError):
    """The hierarchy walk found a cycle (or exceeded its depth bound) or a missing node."""


def latest_per_key(df: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """For each key, the values of the row with the greatest ``order``."""
    return (df.groupBy(key)
              .agg(F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in value_cols])).alias("_m"))
              .select(key, *[F.col(f"_m.{c}").alias(c) for c in value_cols]))


def icd_nodes(landed: DataFrame) -> DataFrame:
    """One parsed node per url, from its latest fetch."""
    latest = latest_per_key(landed, "url", "fetched_at", ["body"])
    p = F.from_json("body", ICD_NODE_SCHEMA)
    return latest.select(
        "url",
        p["code"].alias("code"),
        p["title"].getField("@value").alias("title"),
        p["child"].alias("child"),
    )


def walk_icd_paths(landed: DataFrame, root: str = ICD_ROOT, max_depth: int = 64,
                   on_missing: str = "skip") -> DataFrame:
    """Every root-to-leaf path of the hierarchy, aggregated.

    Returns one row per (leaf url, chapter title, block code, depth) with
    ``paths``, the number of distinct paths that reach it. A node with a
    ``child`` key, even an empty list, is not a leaf; a leaf needs both a code
    and a title. The chapter is the depth-1 node of the path, the block the
    depth-2 node.

    The walk is breadth-first: each level joins the frontier with the nodes
    and explodes child lists. Frontier rows that reach the same node with the
    same chapter and block merge, adding their path counts, so the frontier
    never grows with the number of paths. Each level is checkpointed, which
    keeps the plan short. A frontier still alive after ``max_depth`` levels
    means a cycle and raises. Links to nodes that were never landed are
    skipped, or raise with ``on_missing='error'``.
    """
    spark = landed.sparkSession
    nodes = icd_nodes(landed)
    frontier = spark.range(1).select(
        F.lit(root).alias("url"), F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("chapter_title"),
        F.lit(None).cast("string").alias("block_code"),
        F.lit(1).cast("bigint").alias("paths"))
    found = []
    for level in range(max_depth + 2):
        if frontier.isEmpty():
            break
        if level > max_depth:
            raise HierarchyError(f"hierarchy deeper than {max_depth} levels; is there a cycle?")
        if on_missing == "error":
            missing = frontier.join(nodes, "url", "left_anti")
            if not missing.isEmpty():
                raise HierarchyError(f"linked nodes were never landed, e.g. {missing.first()['url']}")
        here = frontier.join(nodes, "url", "inner").select(
            "url", "depth", "paths", "code", "title", "child",
            F.when(F.col("depth") == 1, F.col("title")).otherwise(F.col("chapter_title")).alias("chapter_title"),
            F.when(F.col("depth") == 2, F.col("code")).otherwise(F.col("block_code")).alias("block_code"),
        ).checkpoint()
        found.append(here.filter(F.col("child").isNull() & F.col("code").isNotNull() & F.col("title").isNotNull())
                         .select(F.col("code").alias("icd_code"), F.col("title").alias("code_description"),
                                 "chapter_title", "block_code", "depth", "paths"))
        frontier = (here.filter(F.col("child").isNotNull())
                        .select(F.explode("child").alias("url"), (F.col("depth") + 1).alias("depth"),
                                "chapter_title", "block_code", "paths")
                        .groupBy("url", "depth", "chapter_title", "block_code")
                        .agg(F.sum("paths").alias("paths")))
    if not found:
        raise HierarchyError(f"root node {root} was never landed")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _repeat_per_path(df: DataFrame) -> DataFrame:
    return df.withColumn("_n", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("paths")))).drop("_n", "paths")


def icd_leaf_codes(landed: DataFrame, at, root: str = ICD_ROOT, max_depth: int = 64,
                   on_missing: str = "skip") -> DataFrame:
    """One code row per path to a leaf (a leaf reached twice appears twice),
    typed ICD-10 and flagged current, dated ``at``."""
    paths = walk_icd_paths(landed, root, max_depth, on_missing)
    d = date_lit(at)
    return _repeat_per_path(paths.select("icd_code", "code_description", "paths")).select(
        "icd_code", F.lit(ICD_CODE_TYPE).alias("icd_code_type"), "code_description",
        d.alias("inserted_date"), d.alias("updated_date"), F.lit(True).alias("is_current_flag"))


def icd_hierarchy_paths(landed: DataFrame, root: str = ICD_ROOT, max_depth: int = 64) -> DataFrame:
    """One row per path to a leaf: code, chapter title, block code and leaf depth."""
    paths = walk_icd_paths(landed, root, max_depth)
    return _repeat_per_path(paths.select("icd_code", "chapter_title", "block_code",
                                         F.col("depth").cast("int").alias("depth"), "paths"))


def searched_numbers(searches: DataFrame) -> DataFrame:
    """Distinct registry numbers listed in the results of all searches."""
    res = F.from_json("body", NPI_SEARCH_SCHEMA)["results"]
    return (searches.select(F.explode(res).alias("r"))
                    .select(F.col("r.number").alias("number"))
                    .filter(F.col("number").isNotNull()).distinct())


def _usable(status: Column, body: Column) -> Column:
    results = F.from_json(body, NPI_DETAIL_SCHEMA)["results"]
    return (status == 200) & F.coalesce(F.size(results) > 0, F.lit(False))


def npi_lookup(searches: DataFrame, details: DataFrame) -> DataFrame:
    """Each searched number with its number of detail calls, the status of its
    latest call and whether that call returned usable results."""
    calls = (details.groupBy("number")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.max(F.struct("fetched_at", "status", "body")).alias("_l")))
    return (searched_numbers(searches).join(calls, "number", "left")
            .select("number", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
                    F.col("_l.status").cast("int").alias("status"),
                    F.coalesce(_usable(F.col("_l.status"), F.col("_l.body")), F.lit(False)).alias("usable")))


def npi_flatten(details: DataFrame, at) -> DataFrame:
    """Flat provider rows from successful registry detail responses.

    One row per element of ``results``. Individuals (``NPI-1``) take their own
    names; any other type takes the authorized official's. A key absent from
    ``basic`` (or an absent ``basic``) gives ``''``; JSON ``null`` gives NULL.
    """
    parsed = details.filter(F.col("status") == 200).select(
        F.from_json("body", NPI_DETAIL_SCHEMA)["results"].alias("results"), "fetched_at")
    r = parsed.select(F.explode("results").alias("r"), "fetched_at")
    basic = F.col("r.basic")
    person = F.coalesce(F.col("r.enumeration_type") == "NPI-1", F.lit(False))
    return r.select(
        F.col("r.number").alias("npi_id"),
        F.when(person, map_field(basic, "first_name"))
         .otherwise(map_field(basic, "authorized_official_first_name")).alias("first_name"),
        F.when(person, map_field(basic, "last_name"))
         .otherwise(map_field(basic, "authorized_official_last_name")).alias("last_name"),
        map_field(basic, "authorized_official_title_or_position").alias("position"),
        map_field(basic, "organization_name").alias("organisation_name"),
        map_field(basic, "last_updated").alias("last_updated"),
        date_lit(at).alias("refreshed_at"),
        "fetched_at",
    )


def npi_extract(searches: DataFrame, details: DataFrame, at) -> DataFrame:
    """Registry extract: searched numbers, the latest detail call of each if it
    succeeded, flattened. Numbers never called or failing give no row."""
    latest = (details.groupBy("number")
              .agg(F.max(F.struct("fetched_at", "status", "body")).alias("_l"))
              .select("number", F.col("_l.fetched_at").alias("fetched_at"),
                      F.col("_l.status").alias("status"), F.col("_l.body").alias("body")))
    chosen = latest.join(searched_numbers(searches), "number", "left_semi")
    return npi_flatten(chosen, at).drop("fetched_at")
