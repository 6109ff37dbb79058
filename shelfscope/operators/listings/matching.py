"""Entity resolution for products across URLs, titles and sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)

from shelfscope.functions.text import has_content, match_key
from shelfscope.operators.core.components import connected_components
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.operators.core.similarity import find_similarity_groups
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.listings.cleaning import (
    LISTING_ORDER,
    is_valid,
    name_key,
    url_key,
)
from shelfscope.sources.listing import LISTING_ID
from shelfscope.storage.scratch import materialize

TITLE_SIMILARITY_THRESHOLD = 0.85


def compute_price_gaps(listings: DataFrame) -> DataFrame:
    """Return the min and max of the latest per-source prices for names in multiple sources."""
    recency_key = struct("scraped_at", "origin_id", "item_no")
    latest_offers = (
        listings.filter(is_valid())
        .groupBy(match_key("product_name").alias("name_key"), "source")
        .agg(max_by("price_kzt", recency_key).alias("price_kzt"))
    )
    price = col("price_kzt")
    return (
        latest_offers.groupBy("name_key")
        .agg(
            count("*").cast("int").alias("n_sources"),
            F.min(price).alias("min_price_kzt"),
            F.max(price).alias("max_price_kzt"),
            min_by("source", struct(price, "source")).alias("cheapest_source"),
            min_by("source", struct(-price, "source")).alias("dearest_source"),
            (F.max(price) / F.min(price)).alias("price_ratio"),
        )
        .filter((col("n_sources") > 1) & (col("name_key") != ""))
    )


def find_identity_groups(listings: DataFrame) -> DataFrame:
    """Group valid listings into connected components by shared URL or name key.

    Each listing is returned with its group's first listing and size. There is no pairwise
    comparison: nodes are deduplication keys, and nodes that share a name key are linked to the
    smallest of them, so only actual relistings produce edges.
    """
    # Blank names create no edges, so a listing that also has no URL is an isolated node.
    nonblank_name_key = when(has_content("product_name"), name_key())
    row_key = concat_ws("|", lit("row"), *LISTING_ORDER)
    keyed_listings = (
        listings.filter(is_valid())
        .withColumn("name", nonblank_name_key)
        .withColumn("node", coalesce(url_key(), "name", row_key))
    )
    listing_nodes = materialize(
        keyed_listings.select("source", *LISTING_ORDER, "name", "node"),
        "keyed-listings",
    )
    labels = connected_components(_build_relisting_edges(listing_nodes))
    return _assign_listings_to_groups(
        listing_nodes, _aggregate_nodes(listing_nodes).join(labels, "node", "left")
    )


def group_similar_titles(
    listings: DataFrame, threshold: float = TITLE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Transitively group same-brand listings whose title token similarity meets `threshold`.

    Tokens are runs of letters and digits; case, order and repetition are ignored. A title with no
    tokens forms a singleton group. Each listing is returned with its group's first listing and
    size. Identical token sets are deduplicated before comparison.
    """
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{Nd}]+"), 0)
    # The node key is `<sorted tokens>|<brand>`, or `|<listing ID>` if there are no tokens.
    titles = with_computed_columns(
        listings, words=concat_ws(" ", sort_array(array_distinct(tokens)))
    )
    listing_id = concat_ws("|", "source", *LISTING_ORDER)
    blocking_key = when(col("words") != "", lower("brand")).otherwise(listing_id)
    node = concat_ws("|", "words", blocking_key).alias("node")
    listing_nodes = materialize(titles.select("source", *LISTING_ORDER, node), "titles")

    nodes_with_ids = _aggregate_nodes(listing_nodes).withColumn(
        "set_no", monotonically_increasing_id()
    )
    nodes = materialize(nodes_with_ids, "word-sets")
    key_parts = split("node", r"\|", 2)
    token_sets = nodes.filter(~col("node").startswith("|")).select(
        col("set_no").alias("node"),
        get(key_parts, 1).alias("block"),
        split(key_parts[0], " ").alias("tokens"),
    )
    labels = find_similarity_groups(token_sets, threshold).withColumnRenamed(
        "node", "set_no"
    )
    return _assign_listings_to_groups(
        listing_nodes, nodes.join(labels, "set_no", "left").drop("set_no")
    )


def _aggregate_nodes(listing_nodes: DataFrame) -> DataFrame:
    """Return each node's `first` listing and listing count (`size`)."""
    first_listing = struct(*LISTING_ORDER, "source")
    return listing_nodes.groupBy("node").agg(
        F.min(first_listing).alias("first"), count("*").alias("size")
    )


def _assign_listings_to_groups(
    listing_nodes: DataFrame, labelled_nodes: DataFrame
) -> DataFrame:
    node_groups = _with_group_stats(labelled_nodes)
    joined = salted_join(
        listing_nodes, node_groups, "node", LISTING_ORDER, key_count="size"
    )
    group_id_columns = [
        col("first")[name].alias(f"group_{name}") for name in LISTING_ID
    ]
    return joined.select(*LISTING_ID, *group_id_columns, "group_size")


def _with_group_stats(labelled_nodes: DataFrame) -> DataFrame:
    """Return each node with its own `size` and its group's `first` listing and `group_size`."""
    nodes = materialize(labelled_nodes, "nodes")
    isolated_nodes = nodes.filter("label IS NULL").withColumn("group_size", col("size"))
    connected_nodes = nodes.filter("label IS NOT NULL")
    group_stats = connected_nodes.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("size").alias("group_size")
    )
    connected_with_stats = salted_join(
        connected_nodes.drop("first"), group_stats, "label", spread_by=["node"]
    )
    return isolated_nodes.unionByName(connected_with_stats)


def _build_relisting_edges(listing_nodes: DataFrame) -> DataFrame:
    shared_names = (
        listing_nodes.groupBy("name")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter(col("lowest") != col("highest"))
    )
    return salted_join(listing_nodes, shared_names, "name", LISTING_ORDER).select(
        col("lowest").alias("a"), col("node").alias("b")
    )
