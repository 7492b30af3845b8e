"""Cluster near-duplicate documents using an inverted-index join on MinHash signatures.

A node represents all documents with the same shingle set. A token is a (coordinate, value) pair
from a signature. A tile is a block, or a pair of blocks, joined in one task.

1. Prefix filtering: index each node by the rarest tokens in its signature. Matching signatures
   share a prefix token, while boilerplate rarely appears in a prefix. Most nodes share none and
   are pruned.
2. Partition the remaining nodes into bounded-size blocks, co-locating neighbours, and self-join
   each block. This connects nearly all of a large near-duplicate cluster in linear time.
3. Wherever a posting list still spans several components, join their blocks in a tile. This pass
   alone would find every edge; the previous pass only reduces its work.

Collision counting and verification run within each tile (see `minhash`), which returns one row per
merged component. Pairs are never materialised, and posting lists are never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farelake.llm.columns import (
    PassthroughColumns,
    annotate_texts,
    broadcast_if_small,
    column,
    map_groups,
)
from farelake.llm.components import connected_components, follow
from farelake.llm.minhash import MinHash
from farelake.llm.tasks import Tasks
from farelake.operators.joins import join_null_safe
from farelake.sources.scratch import materialize

# Rows with the same key get the same result.
_ROW_KEY = ["doc_id", "text_hash"]

# Nodes in a posting list longer than this get a second block, which connects their primary blocks.
_LONG_LIST = 256

_DOCUMENTS_PER_TASK = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_values: int = 300_000,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    component_id is the minimum ID in the row's connected component, and kept is true if that is
    the row's own ID. Every edge is verified against the full shingle sets. A block holds about
    `block_values` shingles and signature values, or one longer text; a task holds two blocks at a
    time.

    Null or blank text has no shingles and matches nothing. Each row is treated as a document, so
    duplicate rows get identical results. A null ID is the minimum only if its group has no other
    ID. Other columns are ignored, and empty input returns no rows.
    """
    groups, _ = _compute_duplicate_groups(
        _with_row_key(docs, id_col, text_col), minhash, block_values
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_values: int = 300_000,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from `find_near_duplicate_groups`.

    The row with the minimum ID is kept, with ties broken by text hash. Among rows with the same ID
    and text, an arbitrary one is kept.
    """
    passthrough = PassthroughColumns(docs, [])
    rows = _with_row_key(docs, id_col, text_col, *passthrough.hidden)
    groups, tasks = _compute_duplicate_groups(rows, minhash, block_values)
    key_counts = tasks.store(groups.groupBy("component", "kept", *_ROW_KEY).count())
    canonical_hash = expr("min(text_hash) FILTER (WHERE kept) AS winner")
    flagged_keys = tasks.with_totals(
        key_counts, "component", canonical_hash
    ).selectExpr(*_ROW_KEY, "kept AND text_hash = winner AS stays", "count")
    affected_keys = materialize(flagged_keys.filter("NOT stays OR count > 1"))
    duplicate_keys = affected_keys.filter("stays").select(*_ROW_KEY)
    deduped = join_null_safe(
        rows, broadcast_if_small(affected_keys.select(*_ROW_KEY)), _ROW_KEY, "anti"
    )
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_null_safe(
            rows, broadcast_if_small(duplicate_keys), _ROW_KEY, "semi"
        )
        deduped = deduped.unionByName(duplicate_rows.dropDuplicates(_ROW_KEY))
    return deduped.select(*passthrough.restored)


def _with_row_key(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    text = column(text_col)
    return docs.select(
        column(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def _compute_duplicate_groups(
    rows: DataFrame, minhash: MinHash, block_values: int
) -> tuple[DataFrame, Tasks]:
    texts = rows.select(*_ROW_KEY, "text")
    schema = "n_shingles long, digest binary, signature array<long>"
    sketches = annotate_texts(texts, "text", minhash.sketch, schema).drop("text")
    # Materialise to keep the generated row IDs stable. Results do not depend on their values.
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    tasks = Tasks.for_rows(sketches, _DOCUMENTS_PER_TASK)
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), first("signature").alias("signature"))
    )
    weight = (col("n_shingles") + minhash.coordinates).alias("weight")
    node_attrs = sketches.select(col("row").alias("node"), weight, *_ROW_KEY)
    candidates = tasks.store(
        _build_candidate_prefixes(nodes, minhash, tasks).join(node_attrs, "node")
    )
    shingle_sets = materialize(_build_shingle_sets(texts, candidates, minhash, tasks))

    def find_edges(tiles: DataFrame) -> DataFrame:
        by_tile = (
            tasks.run(tiles.join(shingle_sets, "node")).drop("node").groupBy("tile")
        )
        return tasks.store(
            map_groups(minhash.link_tile, "node long, root long", by_tile)
        )

    roots = connected_components(
        find_edges(_neighbour_tiles(candidates, block_values, tasks)), tasks
    )
    remaining_edges = find_edges(
        _build_remaining_tiles(candidates, roots, block_values, tasks)
    )
    roots = connected_components(roots.unionByName(remaining_edges), tasks)

    assignments = tasks.join(
        sketches, nodes.select("digest", "node"), "digest", "left"
    ).select(*_ROW_KEY, "n_shingles", coalesce("node", "row").alias("component"))
    assignments = materialize(follow(assignments, "component", roots, tasks))
    groups = tasks.with_totals(
        assignments, "component", F.min("doc_id").alias("component_id")
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id")), tasks


def _build_candidate_prefixes(
    nodes: DataFrame, minhash: MinHash, tasks: Tasks
) -> DataFrame:
    """Return candidate nodes, each with the shared `tokens` in its prefix.

    Tokens unique to one node sort first in a prefix and need not be indexed. Two blocking keys are
    added: `anchor`, the minimum node ID with any of the shared tokens, which neighbours usually
    have in common; and `crowd`, the token of one long posting list, which members of a large
    cluster often have in common.
    """
    postings = tasks.run(nodes).select("node", explode("signature").alias("token"))
    token_aggs = count("*").alias("length"), F.min("node").alias("head")
    candidates = (
        tasks.with_totals(postings, "token", *token_aggs, where="length > 1")
        .groupBy("node")
        .agg(collect_list(struct("length", "token", "head")).alias("lists"))
        .filter(size("lists") >= minhash.min_matches)
    )
    prefix = F.slice(sort_array("lists"), 1, size("lists") - minhash.min_matches + 1)
    long_lists = F.filter("prefix", lambda entry: entry["length"] > _LONG_LIST)
    return candidates.select("node", prefix.alias("prefix")).select(
        "node",
        col("prefix.token").alias("tokens"),
        array_min("prefix.head").alias("anchor"),
        array_min(long_lists["token"]).alias("crowd"),
    )


def _build_shingle_sets(
    texts: DataFrame, posted: DataFrame, minhash: MinHash, tasks: Tasks
) -> DataFrame:
    """Recompute shingle sets for candidate nodes, which is cheaper than storing every set."""
    candidate_keys = broadcast_if_small(posted.select("node", *_ROW_KEY))
    node_texts = (
        join_null_safe(texts, candidate_keys, _ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return annotate_texts(
        tasks.run(node_texts), "text", minhash.shingles, "shingles binary"
    ).drop("text")


def _neighbour_tiles(posted: DataFrame, block_values: int, tasks: Tasks) -> DataFrame:
    blocking_key = explode(array_compact(array("anchor", "crowd"))).alias("family")
    blocks = _split_into_blocks(
        posted.select("node", "weight", blocking_key), block_values, tasks
    )
    return blocks.filter("relatives > 1").selectExpr(
        "node", "node AS component", "block", "block AS tile"
    )


def _build_remaining_tiles(
    posted: DataFrame, roots: DataFrame, block_values: int, tasks: Tasks
) -> DataFrame:
    """Pair each node with every block where a node from another component may share a token.

    A large component gets its own blocking key (`family`) to avoid joining its blocks together.
    """
    nodes = follow(
        posted.withColumn("component", col("node")), "component", roots, tasks
    )
    is_large = (F.sum("weight") > block_values // 2).alias("is_large")
    nodes = tasks.with_totals(nodes, "component", is_large).selectExpr(
        "node",
        "component",
        "weight",
        "tokens",
        "IF(is_large, -1 - component, anchor) AS family",
    )
    nodes = materialize(_split_into_blocks(materialize(nodes), block_values, tasks))

    postings = nodes.withColumn("token", explode("tokens"))
    component_bounds = postings.groupBy("token", "family", "pieces").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    posting_lists = (
        tasks.run(component_bounds)
        .groupBy("token")
        .agg(
            collect_list(struct("family", "pieces", "least", "greatest")).alias(
                "families"
            ),
            (F.min("least") < F.max("greatest")).alias("is_mixed"),
        )
    )
    cross_component = "filter(families, other -> other.least != component OR other.greatest != component)"
    target_keys = expr(
        f"transform({cross_component}, other -> struct(other.family, other.pieces))"
    )
    node_block_pairs = (
        tasks.join(postings, posting_lists.filter("is_mixed"), "token")
        .groupBy("node", "component", "block")
        .agg(array_distinct(flatten(collect_set(target_keys))).alias("met"))
        .select("node", "component", "block", inline("met").alias("family", "pieces"))
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
    )
    target_block = xxhash64("family", "piece")
    tile = array(least("block", target_block), greatest("block", target_block))
    return tasks.run(node_block_pairs).select(
        "node", "component", "block", tile.alias("tile")
    )


def _split_into_blocks(nodes: DataFrame, block_values: int, tasks: Tasks) -> DataFrame:
    """Assign each node a `block`, adding per-key node (`relatives`) and block (`pieces`) counts."""
    size_aggs = count("*").alias("relatives"), ceil(
        F.sum("weight") / block_values
    ).alias("pieces")
    block = xxhash64("family", pmod(xxhash64("family", "node"), col("pieces")))
    return tasks.with_totals(nodes, "family", *size_aggs).withColumn("block", block)
