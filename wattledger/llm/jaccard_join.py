"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Scan all texts to find identical shingle sets, and sets with enough shared shingles to possibly
   match another set.
2. Sort the shared shingles of those candidate sets, rarest first.
3. Partition the sets into cells of bounded size (:mod:`wattledger.llm.set_cells`). Two cells form a
   tile if a common prefix token passes the positional filter. A large group of near-duplicates
   forms a clique instead, whose links are inferred from each member's distance to a pivot.
4. Join each tile using set-relation skipping (:mod:`wattledger.llm.skip_index`). A tile emits a
   link count per set and a spanning forest, never the individual pairs.
5. Merge the forests into connected components.

Identical sets and cliques have a cost linear in their row count. Only ``n`` variants too dissimilar
to form a clique need up to ``(n / cell_sets) ** 2 / 2`` tiles to count their links, and those tiles
are distributed across the cluster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import Ragged
from wattledger.llm.components import connected_components
from wattledger.llm.set_cells import replicate_to_tiles, with_cells
from wattledger.llm.shingle_counts import order_by_rarity, screen_texts
from wattledger.llm.skip_index import Sets, link_matrix, label_connected_components
from wattledger.llm.tasks import NODE_TYPE, salted_lookup, node_key
from wattledger.sources.scratch import materialize, stage


def _has_min_shared_shingles(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * F.col("size")


def _select_candidate_sets(screened_df: DataFrame, percent: int) -> DataFrame:
    """Return distinct sets with enough shared shingles, with their smallest node and row count."""
    is_candidate = (
        F.col("node.id").isNotNull()
        & (F.col("size") > 0)
        & _has_min_shared_shingles(percent)
    )
    by_set = screened_df.filter(is_candidate).groupBy("digest", "size")
    return by_set.agg(F.min("node").alias("node"), F.count("*").alias("copies"))


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's count of matching documents and its root node within the tile."""
    tile = tile.sort_by(
        [(pc.field("node", name), "ascending") for name in ("id", "text_hash")]
    )
    sets = Sets(Ragged.of_lists(tile["tokens"]), tile["size"].to_numpy())
    cells = tile["cell"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    left = np.flatnonzero(cells == cells.min())
    right = np.flatnonzero(cells == cells.max())
    if len(left) == len(cells):
        adjacency = np.triu(link_matrix(sets, sets, percent), 1)
    else:
        adjacency = link_matrix(sets.take(left), sets.take(right), percent)

    n_links = np.zeros(len(cells), np.int64)
    n_links[left] += adjacency @ doc_counts[right]
    n_links[right] += doc_counts[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    roots = tile["node"].take(
        label_connected_components(len(cells), left[src], right[dst])
    )
    return pa.table({"node": tile["node"], "root": roots, "links": n_links}).filter(
        n_links > 0
    )


def _clique_links(sets_df: DataFrame) -> DataFrame:
    """Return the same output as :func:`_join_tile` for clique members, which are all linked."""
    members_df = sets_df.filter("clique IS NOT NULL").select("clique", "node", "copies")
    cliques_df = members_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    joined_df = salted_lookup(members_df, materialize(cliques_df), "clique")
    return joined_df.selectExpr("node", "root", "n - copies AS links")


def _find_links(
    texts_df: DataFrame, shingle_words: int, percent: int, cell_sets: int
) -> DataFrame:
    """Return the union of all tile and clique results for texts with distinct shingle sets."""
    sets_df = order_by_rarity(texts_df, shingle_words).withColumn(
        "shared", F.size("tokens").cast("long")
    )
    sets_df = with_cells(
        sets_df.filter(_has_min_shared_shingles(percent)), percent, cell_sets
    )
    by_tile = replicate_to_tiles(sets_df, percent).groupBy("one", "other")
    schema = f"node {NODE_TYPE}, root {NODE_TYPE}, links bigint"
    tile_links_df = by_tile.applyInArrow(lambda tile: _join_tile(tile, percent), schema)
    return tile_links_df.unionByName(_clique_links(sets_df))


def _join_nodes(
    nodes_df: DataFrame, shingle_words: int, percent: int, cell_sets: int
) -> DataFrame:
    """Return ``node``, ``size``, ``root`` and ``links`` for each ``(node, text)`` row."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    screened_df = stage(screen_texts(nodes_df, shingle_words))
    candidates_df = materialize(_select_candidate_sets(screened_df, percent))
    texts_df = salted_lookup(
        nodes_df, candidates_df.drop("digest"), "node"
    ).dropDuplicates(["node"])
    links_df = materialize(
        _find_links(stage(texts_df), shingle_words, percent, cell_sets)
    )

    set_results_df = (
        candidates_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links_df.select("node", "root")), "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    digest = F.when(F.col("node.id").isNotNull(), F.col("digest")).alias("digest")
    members_df = screened_df.select(digest, "node", "size")
    return salted_lookup(
        members_df, materialize(set_results_df), "digest", "left"
    ).select(
        "node",
        "size",
        F.coalesce("root", "node").alias("root"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def jaccard_join(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_sets: int = 1024,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A document's shingle
    set is its distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if
    it has fewer. Two documents are linked if their intersection is at least ``percent`` of their
    union; shingles are compared by hash. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of other rows linked directly. ``cell_sets`` bounds the
    work per task and does not affect the result.

    Null or blank text has no shingles and no links. A row with a null id has no links and a null
    component. Rows with duplicate ids are treated as separate documents. Other columns are ignored.
    """
    nodes_df = docs_df.select(node_key(id_col, text_col), F.col(text_col).alias("text"))
    return _join_nodes(nodes_df, shingle_words, percent, cell_sets).select(
        F.col("node.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("root.id").alias("component_id"),
        F.col("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_sets: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per connected component of :func:`jaccard_join`, keeping all columns.

    The row with the smallest id is kept, and only once if it has duplicates. Rows without links are
    always kept, including those with a null id or no words.
    """
    node = node_key(id_col, text_col)
    nodes_df = docs_df.select(node, F.col(text_col).alias("text"))
    linked_df = _join_nodes(nodes_df, shingle_words, percent, cell_sets).filter(
        "links > 0"
    )
    duplicates_df = (
        linked_df.groupBy("node", (F.col("node") == F.col("root")).alias("is_root"))
        .count()
        .filter("count > 1 OR NOT is_root")
    )
    duplicates_df = materialize(duplicates_df.drop("count"))
    keyed_df = docs_df.select(node, F.struct("*").alias("row"))
    unique_df = salted_lookup(keyed_df, duplicates_df, "node", "left").filter(
        "is_root IS NULL"
    )
    duplicate_roots_df = salted_lookup(
        keyed_df, duplicates_df.filter("is_root"), "node"
    )
    deduped_roots_df = duplicate_roots_df.groupBy("node").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return (
        unique_df.select("row")
        .unionByName(deduped_roots_df.select("row"))
        .select("row.*")
    )
