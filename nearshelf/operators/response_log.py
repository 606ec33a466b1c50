"""Parse and audit the JSON responses logged by the services.

A body is valid if it is a single complete JSON object whose ``results`` field is an array. The elements
of that array are its hits.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode_outer,
    expr,
    min_by,
    when,
)

from nearshelf.defaults import APPROXIMATE_SERVICE, EXACT_SERVICE, MIN_PRICE, TOP_K
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.ordering import (
    deduplicate_log,
    first_row_per_group,
    add_preceding_aggregates,
)
from nearshelf.operators.updates import IS_KNOWN_OP
from nearshelf.sources.storage import checkpoint

# Response schema: the names and types of the hit and metadata fields.
HIT_FIELDS = {
    "product_id": "string",
    "name": "string",
    "category": "string",
    "price": "double",
    "similarity": "double",
}
METADATA_FIELDS = {
    "query": "string",
    "total_time": "string",
    "num_results": "double",
    "optimization": "string",
}

_PRODUCT_IDS_SQL = "array_compact(hits.product_id)"


def _typed_field_expr(variant_col: str, path: str, data_type: str) -> str:
    """Build SQL that extracts a variant field, or null on a type mismatch. A plain cast would coerce between 7 and '7'."""
    actual_type_sql = f"schema_of_variant(variant_get({variant_col}, '{path}'))"
    type_check_sql = (
        f"{actual_type_sql} = 'STRING'"
        if data_type == "string"
        else f"{actual_type_sql} NOT IN ('STRING', 'BOOLEAN')"
    )
    return f"IF({type_check_sql}, try_variant_get({variant_col}, '{path}', '{data_type}'), NULL)"


def _deduplicate_json_keys(body: str | None) -> str | None:
    try:
        return body and json.dumps(json.loads(body), allow_nan=False)
    except (ValueError, RecursionError):
        return None


def _normalize_json_bodies(bodies: pa.Array) -> pa.Array:
    return pa.array(map(_deduplicate_json_keys, bodies.to_pylist()), pa.string())


def _parse_body_variant() -> Column:
    """Return an array of one variant: the JSON array ``[body, hash]``, or null if the body is not a single JSON value."""
    # Spark's parsers ignore trailing content after a JSON value. To detect it, wrap the body in an array
    # followed by its hash: the hash is the second element only if the body is exactly one value.
    parse_sql = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    is_single_value_sql = "try_variant_get(pair, '$[1]', 'bigint') = xxhash64(body)"
    return expr(
        f"transform(array({parse_sql}), pair -> IF({is_single_value_sql}, pair, NULL))"
    )


def parse_bodies(
    response_log: DataFrame,
    hit_fields: Sequence[str] = tuple(HIT_FIELDS),
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Parse ``body`` into the requested ``metadata`` fields and ``hits``, which is null for an invalid body.

    A missing or wrongly typed field becomes null without affecting other fields. For duplicate keys, the last value is used.
    """
    # Generators are evaluated once per row, whereas a projection would be re-evaluated in every downstream filter.
    first_pass = response_log.select(
        "*", explode_outer(_parse_body_variant()).alias("_json")
    )
    # Spark rejects duplicate keys unless the session allows them, so normalize the rejected bodies and retry.
    with_fallback = first_pass.withColumn(
        "_rewritten",
        arrow_udf(_normalize_json_bodies, "string")(
            expr("IF(_json IS NULL, body, NULL)")
        ),
    )
    hit_fields_sql = ", ".join(
        f"{_typed_field_expr('hit', f'$.{name}', HIT_FIELDS[name])} AS {name}"
        for name in hit_fields
    )
    field_exprs = [
        f"transform(try_variant_get(json, '$[0].results', 'array<variant>'), hit -> struct({hit_fields_sql})) AS hits"
    ]
    field_exprs += [
        f"{_typed_field_expr('json', f'$[0].metadata.{name}', METADATA_FIELDS[name])} AS {name}"
        for name in metadata
    ]
    variant_sql = "array(coalesce(_json, try_parse_json(concat('[', _rewritten, ']'))))"
    parsed = with_fallback.selectExpr(
        "*",
        f"inline_outer(transform({variant_sql}, json -> struct({', '.join(field_exprs)})))",
    )
    return parsed.drop("_json", "_rewritten")


def deduplicate_responses(response_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop responses with a null body and deduplicate the rest by ``response_id``."""
    return deduplicate_log(
        response_log.where("body IS NOT NULL"), ["response_id"], *extra_cols, "body"
    )


def explode_hits(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode parsed responses into one row per hit, with its 1-based ``rank``."""
    exploded = responses.selectExpr(
        "response_id", *extra_cols, "posexplode(hits) AS (place, hit)"
    )
    return exploded.selectExpr("response_id", "place + 1 AS rank", "hit.*", *extra_cols)


def parse_responses(response_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a flat table of served hits and a table of the bodies that could not be parsed."""
    seconds_sql = r"try_cast(regexp_extract(total_time, r'\A([-+]?([0-9]+\.?[0-9]*|\.[0-9]+))s\z') AS DOUBLE)"
    responses = checkpoint(
        parse_bodies(
            deduplicate_responses(response_log),
            metadata=("query", "optimization", "total_time"),
        ).withColumns(
            {
                "total_time_s": expr(seconds_sql),
                "body": expr("IF(hits IS NULL, body, NULL)"),
            }
        )
    )
    invalid_responses = responses.where("hits IS NULL").select("response_id", "body")
    return (
        explode_hits(responses, "query", "optimization", "total_time_s"),
        invalid_responses,
    )


def audit_responses(
    response_log: DataFrame, k: int = TOP_K, min_price: float = MIN_PRICE
) -> DataFrame:
    """Count, per service, the logged responses that violate each validation rule."""
    checks = {
        "bodies": "body IS NOT NULL",
        "unreadable": "body IS NOT NULL AND hits IS NULL",
        "empty_lists": "array_size(hits) = 0",
        "short_lists": f"array_size(hits) BETWEEN 1 AND {k - 1}",
        "long_lists": f"array_size(hits) > {k}",
        "miscounted": "array_size(hits) != coalesce(num_results, -1)",
        "underpriced": f"exists(hits, hit -> hit.price IS NULL OR hit.price <= double('{min_price}'))",
        "unordered": "array_contains(transform(hits, (hit, i) -> hit.similarity > get(hits, i - 1).similarity), true)",
        "repeating": f"array_size(array_distinct({_PRODUCT_IDS_SQL})) < array_size({_PRODUCT_IDS_SQL})",
    }
    responses = parse_bodies(
        deduplicate_log(response_log, ["response_id"], "service", "body"),
        ("product_id", "price", "similarity"),
        ("num_results",),
    )
    return responses.groupBy("service").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        )
    )


def mirrored_recall(
    requests: DataFrame,
    response_log: DataFrame,
    exact_service: str = EXACT_SERVICE,
    approximate_service: str = APPROXIMATE_SERVICE,
) -> DataFrame:
    """Compute the approximate service's daily recall against the exact service, over requests that both served."""

    def first_response_products(service: str) -> Column:
        return min_by("products", when(col("service") == service, col("response_id")))

    service_responses = response_log.where(
        col("service").isin(exact_service, approximate_service)
    )
    overlap_counts = (
        parse_bodies(
            deduplicate_responses(service_responses, "request_id", "service"),
            ("product_id",),
        )
        .where("hits IS NOT NULL")
        .withColumn("products", expr(f"array_distinct({_PRODUCT_IDS_SQL})"))
        .groupBy("request_id")
        .agg(
            first_response_products(exact_service).alias("exact"),
            first_response_products(approximate_service).alias("approximate"),
        )
        .dropna()
        .selectExpr(
            "request_id",
            "size(exact) AS wanted",
            "size(array_intersect(exact, approximate)) AS found",
        )
    )
    return (
        deduplicate_log(requests, ["request_id"], expr("date(requested_at) AS day"))
        .join(overlap_counts, "request_id")
        .groupBy("day")
        .agg(
            expr("count(*) AS mirrored"),
            expr("sum(wanted) AS wanted"),
            expr("sum(found) AS found"),
            expr("try_divide(sum(found), sum(wanted)) AS recall"),
            expr("count_if(found = wanted) AS perfect"),
        )
    )


def served_product_exposure(response_log: DataFrame, products: DataFrame) -> DataFrame:
    """Return each served product's impressions, response count and mean rank, with its latest listing details."""
    exposure = (
        explode_hits(parse_bodies(deduplicate_responses(response_log), ("product_id",)))
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS impressions"),
            expr("count(DISTINCT response_id) AS responses"),
            expr("avg(rank) AS mean_rank"),
        )
    )
    latest_listings = first_row_per_group(
        products.select("row_id", *DETAIL_COLUMNS), ["product_id"], [desc("row_id")]
    )
    return exposure.join(latest_listings, "product_id", "left")


def audit_stale_prices(response_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the hits served for an already deleted product or with a stale price.

    Performs an as-of join by unioning hits and updates into one timeline per product and forward-filling
    the latest update. A regular join would pair every hit of a popular product with all its updates.
    """
    valid_updates = deduplicate_log(
        updates.where(IS_KNOWN_OP),
        ["update_id"],
        "product_id",
        "changed_at",
        "op",
        "price",
    )
    changes = valid_updates.selectExpr(
        "product_id",
        "changed_at AS moment",
        "update_id",
        "(changed_at, update_id, op, price) AS change",
    )
    hits = explode_hits(
        parse_bodies(
            deduplicate_responses(response_log, "served_at"), ("product_id", "price")
        ),
        "served_at",
    )
    timeline = changes.unionByName(
        hits.where("product_id IS NOT NULL").withColumnRenamed("served_at", "moment"),
        allowMissingColumns=True,
    )
    # Updates have a null response_id, so they sort before hits with the same timestamp.
    sort_cols = ["moment", "response_id", "rank", "update_id"]
    reason_sql = """CASE WHEN latest.op = 'delete' THEN 'deleted'
                     WHEN latest.op = 'upsert' AND NOT latest.price <=> price THEN 'repriced' END"""
    return (
        add_preceding_aggregates(
            timeline, ["product_id"], sort_cols, latest=(F.max, "change")
        )
        .selectExpr(
            "response_id",
            "rank",
            "product_id",
            f"{reason_sql} AS reason",
            "price AS served_price",
            "IF(latest.op = 'upsert', latest.price, NULL) AS current_price",
            "latest.update_id",
        )
        .where("response_id IS NOT NULL AND reason IS NOT NULL")
    )
