"""Extract companies and people from a professional network's stored search and profile pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lendscope.functions.text import (
    contains_any,
    join_fields,
    normalize_whitespace,
    trim_whitespace,
)
from lendscope.operators.hot_keys import salted_join
from lendscope.operators.joins import join_first_match
from lendscope.operators.network import (
    ENTITY_KEYS,
    PROFILE_FIELDS,
    parse_company_searches,
    extract_embedded_json,
    filter_entities,
    look_up_people,
    parse_people_pages,
)
from lendscope.operators.records import explode_records
from lendscope.session import cached, run_concurrently
from lendscope.sources.outputs import JobOutput
from lendscope.sources.tables import load, load_repartitioned

MISSING = "NA"
PERSON_TYPE = "example.MiniProfile"


def company_people(
    spark: SparkSession, data_dir: str, *, person_type: str = PERSON_TYPE
) -> DataFrame:
    """Return the employees listed on each company's search page."""
    searches = salted_join(
        _load_companies(spark, data_dir),
        parse_company_searches(_load_pages(spark, data_dir)),
        "company",
    )
    people = filter_entities(
        explode_records(searches, "entities", ["term_id", "company"]), person_type
    )
    return people.select(
        "term_id", "pos", "company", "first_name", "last_name", "occupation"
    )


def company_leaders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roles: tuple[str, ...] = ("CEO", "President"),
    person_type: str = PERSON_TYPE,
) -> DataFrame:
    """Return the first employee on each company's search page whose occupation contains one of `roles`, or `NA`.

    Writes the `leaders` table. Companies whose page is missing or malformed are written to `retry_companies`.
    """
    out = JobOutput(spark, "company_leaders", out_dir)
    companies = _load_companies(spark, data_dir)
    with cached(parse_company_searches(_load_pages(spark, data_dir))) as searches:
        people = filter_entities(
            explode_records(searches, "entities", ["company"]), person_type
        )
        role_matches = people.filter(contains_any("occupation", roles)).dropna(
            subset=["first_name", "last_name"]
        )
        candidates = role_matches.select(
            "company",
            "pos",
            join_fields(["first_name", "last_name"], " ").alias("leader"),
        )
        leaders = (
            join_first_match(companies, candidates, "company", ["pos"])
            .drop("pos")
            .fillna({"leader": MISSING})
        )
        distinct_companies = (
            companies.filter(col("company") != "").select("company").distinct()
        )
        retries = distinct_companies.join(
            searches.filter(col("entities").isNotNull()), "company", "left_anti"
        )
        published_leaders, _ = run_concurrently(
            spark,
            partial(out.publish, "leaders", leaders),
            partial(out.publish, "retry_companies", retries),
        )
    return published_leaders


def embedded_entities_by_marker(
    spark: SparkSession, data_dir: str, *, marker: str = "MiniProfile"
) -> DataFrame:
    """Extract all entities from each page's first embedded JSON block containing `marker`, at any position."""
    blocks = extract_embedded_json(_load_pages(spark, data_dir), ["page_id"], marker)
    entities = explode_records(blocks, "entities", ["page_id", "block_no"])
    return entities.select("page_id", "pos", "block_no", *ENTITY_KEYS)


def profile_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the name, location, education and connections of each person whose search has an exact name match.

    People not yet exported are appended to the `profiles` table and to the headerless `profiles_csv`.
    All search terms in this run are written to `lookups`, and unmatched terms to `names_without_hit`.
    """
    out = JobOutput(spark, "profile_export", out_dir)
    person_terms = (
        load(spark, data_dir, "lookup_terms")
        .filter(col("kind") == "person")
        .drop("kind")
    )
    with cached(parse_people_pages(_load_pages(spark, data_dir))) as parsed_pages:
        lookups = out.publish("lookups", look_up_people(person_terms, parsed_pages))

    normalized_cols = (
        coalesce(normalize_whitespace(name), lit(MISSING)).alias(name)
        for name in PROFILE_FIELDS
    )
    matched_profiles = lookups.filter("has_hit").select(
        "term_id", "profile_url", *normalized_cols
    )
    profiles_table = out.table("profiles")
    run_concurrently(
        spark,
        partial(
            profiles_table.append, profiles_table.unseen(matched_profiles, "term_id")
        ),
        partial(
            out.publish,
            "names_without_hit",
            lookups.filter(~col("has_hit")).select("term_id", "term"),
        ),
    )
    out.export_appended("profiles_csv", profiles_table, list(PROFILE_FIELDS))
    return matched_profiles


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "network_pages")


def _load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = load(spark, data_dir, "lookup_terms").filter(col("kind") == "company")
    return terms.select("term_id", trim_whitespace("term").alias("company"))
