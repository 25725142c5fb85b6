"""Partitioning for the Jaccard join: sets into bounded-size cells, and cell pairs into tiles.

The join result does not depend on the partitioning. This scheme co-locates similar sets to reduce
the number of cell pairs, and skips comparisons between the near-duplicates of a large family.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.shingle_counts import HASH_BITS
from wattledger.operators.joins import join_dimension, get_shuffle_partitions
from wattledger.sources.scratch import materialize, stage

_TOKENS_PER_CELL = 1_000_000
_RARE_TOKEN_RANK = 8
_CELLS_PER_BLOCK = 256


def _token_rank(token: Column) -> Column:
    return F.shiftright(token, HASH_BITS)


def _token_hash(token: Column) -> Column:
    return token % (1 << HASH_BITS)


def _family_key(tokens: Column) -> Column:
    """Return the minimum hash among tokens whose frequency rank is near the set's median.

    Small edits and common boilerplate lines are unlikely to change this key.
    """
    median_rank = _token_rank(F.get(tokens, (F.size(tokens) / 2).cast("int")))
    mid_rank_tokens = F.filter(
        tokens, lambda token: F.abs(_token_rank(token) - median_rank) <= 2
    )
    return F.array_min(F.transform(mid_rank_tokens, _token_hash))


def _find_large_families(sets: DataFrame, sets_per_cell: int) -> DataFrame:
    """Return the families that need multiple cells, with their ``members`` and ``parts`` counts."""
    cells_needed = F.greatest(
        F.count("*") / sets_per_cell, F.sum("shared") / _TOKENS_PER_CELL
    )
    family_sizes = sets.groupBy("family").agg(
        F.count("*").alias("members"), F.ceil(cells_needed).alias("parts")
    )
    return materialize(family_sizes.filter("parts > 1"))


def _with_cliques(
    sets: DataFrame, large_families: DataFrame, percent: int
) -> DataFrame:
    """Assign a ``clique`` to sets so close to a pivot that any two are guaranteed to match.

    A large family's pivot is the set of tokens found in most of its members. Each set is compared
    with the pivot of the largest family that contains its own family key token, because editing
    such a token moves a near-duplicate to another family. The overlap of two sets is at least the
    pivot size minus the pivot tokens missing from each, so they match if each uses at most half of
    the slack that the similarity threshold allows.
    """
    majority_tokens = materialize(
        join_dimension(sets, large_families, "family", salt_by="node")
        .select(
            F.col("family").alias("home"), "members", F.explode("tokens").alias("token")
        )
        .groupBy("home", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    largest_family = F.max(F.struct("members", "home"))["home"].alias("home")
    pivot_families = majority_tokens.groupBy(
        _token_hash(F.col("token")).alias("family")
    ).agg(largest_family)
    pivots = majority_tokens.groupBy("home").agg(F.collect_list("token").alias("pivot"))
    assigned_sets = join_dimension(
        sets, pivot_families, "family", "left", salt_by="node"
    )

    pivot_size = F.array_size("pivot").cast("long")
    overlap = F.array_size(F.array_intersect("tokens", "pivot"))
    distance = 100 * (pivot_size - overlap) + percent * (F.col("size") - overlap)
    return (
        join_dimension(assigned_sets, pivots, "home", "left", salt_by="node")
        .withColumn(
            "clique",
            F.when(2 * distance <= (100 - percent) * pivot_size, F.col("home")),
        )
        .withColumn("family", F.coalesce(F.bitwise_not("clique"), "family"))
        .select(*sets.columns)
    )


def with_cells(sets: DataFrame, percent: int, sets_per_cell: int) -> DataFrame:
    """Assign each set a ``cell`` and, where applicable, a ``clique``.

    A cell holds up to roughly ``sets_per_cell`` sets, which either all belong to the same clique or
    have no clique. The ``shared`` column is the length of a set's ``tokens``.
    """
    null_clique = F.lit(None).cast("long")
    rarest_token = F.col("tokens")[0]
    sets = stage(
        sets.withColumns(
            {"family": _family_key(F.col("tokens")), "clique": null_clique}
        )
    )
    large_families = _find_large_families(sets, sets_per_cell)
    if large_families.count():
        sets = stage(_with_cliques(sets, large_families, percent))
        large_families = _find_large_families(sets, sets_per_cell)

    # When splitting a family, co-locate the few sets that share the same rarest token.
    salt = F.when(
        _token_rank(rarest_token) <= _RARE_TOKEN_RANK, rarest_token
    ).otherwise(F.xxhash64("node"))
    cell = F.xxhash64("family", F.pmod(salt, F.col("parts"))).alias("cell")
    return join_dimension(
        sets, large_families, "family", "left", salt_by="node"
    ).select(cell, *sets.columns)


def _build_cell_blocks(sets: DataFrame, percent: int, block_cells: int) -> DataFrame:
    """Build an inverted index from prefix token to ``cells``, in numbered blocks of bounded size.

    A cell's ``party`` is its clique id, or its own id if it has no clique. A block's ``party`` is
    null unless all of its cells have the same one.
    """
    max_skipped = F.col("shared") - F.ceil(percent * F.col("size") / 100)
    prefix = F.posexplode(F.slice("tokens", 1, (max_skipped + 1).cast("int"))).alias(
        "skipped", "token"
    )
    suffix_length = F.col("shared") - F.col("skipped")
    row_number = F.row_number().over(
        Window.partitionBy("token").orderBy("party", "cell")
    )
    return (
        sets.select(
            F.coalesce("clique", "cell").alias("party"),
            "cell",
            "size",
            "shared",
            prefix,
        )
        .groupBy("token", "party", "cell")
        .agg(
            F.min(percent * F.col("size")).alias("demand"),
            F.max((100 + percent) * suffix_length - percent * F.col("size")).alias(
                "offer"
            ),
        )
        .withColumn("block", F.ceil(row_number / block_cells))
        .groupBy("token", "block")
        .agg(
            F.collect_list(F.struct("party", "cell", "demand", "offer")).alias("cells"),
            F.when(F.min("party") == F.max("party"), F.min("party")).alias("party"),
            F.min("demand").alias("demand"),
            F.max("offer").alias("offer"),
        )
        .filter((F.col("block") > 1) | (F.size("cells") >= min(2, block_cells)))
    )


def _may_link(left: Column, right: Column) -> Column:
    """Return whether two cells or blocks pass the positional filter and share no ``party``."""
    parties_differ = ~(left["party"] == right["party"]).eqNullSafe(True)
    return (
        parties_differ
        & (left["offer"] >= right["demand"])
        & (right["offer"] >= left["demand"])
    )


def find_candidate_cell_pairs(
    sets: DataFrame, percent: int, block_cells: int = _CELLS_PER_BLOCK
) -> DataFrame:
    """Return cell pairs ``(one, other)`` that may contain a match, once per qualifying token.

    The self-join on token only pairs blocks. Block pairs are repartitioned before being expanded
    into cell pairs, which spreads the work for a hot token across the cluster. Cells in the same
    clique are never paired.
    """
    blocks = _build_cell_blocks(sets, percent, block_cells)
    a, b = (
        blocks.select("token", F.struct(*blocks.columns[1:]).alias(side))
        for side in "ab"
    )
    block_pairs = a.join(b.hint("merge"), "token").filter("a.block <= b.block")
    candidate_block_pairs = block_pairs.filter(
        _may_link(F.col("a"), F.col("b"))
    ).repartition(
        get_shuffle_partitions(sets.sparkSession), "token", "a.block", "b.block"
    )

    def find_candidates(left: Column) -> Column:
        candidates = F.filter(
            "b.cells", lambda right: (left.party < right.party) & _may_link(left, right)
        )
        return F.struct(left["cell"].alias("one"), candidates["cell"].alias("others"))

    candidates_by_cell = candidate_block_pairs.select(
        F.inline_outer(F.transform("a.cells", find_candidates))
    )
    return candidates_by_cell.select("one", F.explode("others").alias("other"))


def replicate_to_tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Replicate each set to every tile ``(one, other)`` that includes its cell.

    Every matching pair that is not within a single clique appears in exactly one tile.
    """
    members = sets.select("cell", "clique", "node", "size", "copies", "tokens")
    diagonal_tiles = members.filter("clique IS NULL").selectExpr(
        "*", "cell AS one", "cell AS other"
    )
    cell_pairs = find_candidate_cell_pairs(sets, percent).distinct()
    tiles_by_cell = cell_pairs.withColumn("cell", F.explode(F.array("one", "other")))
    return diagonal_tiles.unionByName(members.join(tiles_by_cell, "cell")).drop(
        "clique"
    )
