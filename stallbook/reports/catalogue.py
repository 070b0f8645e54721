"""Catalogue cleanup reports: renamed SKUs and listings with a missing SKU."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from stallbook.functions.text import valid_product_sku, words
from stallbook.operators.components import connected_components
from stallbook.operators.joins import skew_aware_join, disable_broadcast
from stallbook.operators.similarity import jaccard_similarity_join
from stallbook.scratch import materialize
from stallbook.transforms.products import SKU_KEY
from stallbook.warehouse.store import TableReader
from stallbook.warehouse.tables import DIM_LISTING


def product_families(listings: DataFrame) -> DataFrame:
    """Group SKUs transitively connected by shared listings, using the minimum SKU as the family ID.

    `listings` has one row per observation of a listing with a SKU.
    """
    listing_skus = materialize(
        listings.select(*DIM_LISTING.key, valid_product_sku("sku").alias("sku"))
        .where("sku IS NOT NULL")
        .distinct()
    )
    # Linking each SKU to its listing's minimum SKU connects them all with only one edge per SKU.
    anchors = listing_skus.groupBy(*DIM_LISTING.key).agg(F.min("sku").alias("anchor"))
    edges = materialize(
        skew_aware_join(listing_skus, anchors, DIM_LISTING.key)
        .groupBy(*SKU_KEY, "anchor")
        .count()
    )
    components = connected_components(edges, ["tenant"], "sku", "anchor")

    anchored_listing_count = F.sum(when(col("sku") == col("anchor"), col("count")))
    members = (
        edges.groupBy(*SKU_KEY)
        .agg(anchored_listing_count.alias("listings"))
        .join(components.withColumnRenamed("node", "sku"), SKU_KEY, "left")
        .select(*SKU_KEY, coalesce("component", "sku").alias("family_id"), "listings")
    )
    family_key = ["tenant", "family_id"]
    family_sizes = members.groupBy(*family_key).agg(
        count("*").alias("family_skus"), F.sum("listings").alias("family_listings")
    )
    return skew_aware_join(members.drop("listings"), family_sizes, family_key, "inner")


def suggest_skus(tables: TableReader, threshold: Decimal = Decimal("0.6")) -> DataFrame:
    """Suggest SKUs for listings without one, based on similarly titled listings in the same store."""
    listings = materialize(
        tables.read(DIM_LISTING).select(
            *DIM_LISTING.key,
            valid_product_sku("sku").alias("sku"),
            words("title").alias("words")
        )
    )
    missing_sku = listings.where("sku IS NULL")
    candidates = listings.where("sku IS NOT NULL")
    similar_titles = jaccard_similarity_join(
        missing_sku, candidates, ["tenant"], threshold
    )
    left_listings = missing_sku.selectExpr(
        "tenant", "listing_id", "words AS left_words"
    )
    right_listings = candidates.selectExpr(
        "tenant",
        "listing_id AS match_listing_id",
        "sku AS suggested_sku",
        "words AS right_words",
    )
    matched = skew_aware_join(
        left_listings,
        disable_broadcast(similar_titles),
        ["tenant", "left_words"],
        "inner",
    )
    return skew_aware_join(
        matched, disable_broadcast(right_listings), ["tenant", "right_words"], "inner"
    ).select(*DIM_LISTING.key, "match_listing_id", "suggested_sku", "similarity")
