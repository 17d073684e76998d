"""Convert reply trees into conversations: the top-ranked root-to-leaf paths of each tree, one row per path.

The input has one row per message: ``tree_id, message_id, parent_id, role, text, score``. Paths are found by pointer
doubling, a repeated self-join that doubles the distance to each message's ancestor. A depth of d takes log d joins on
ids and scores. Texts are shuffled once, to their tree's selected paths; only texts of very large trees are first
distributed across all tasks. Tasks hold individual conversations in memory, never a whole tree.

A message whose parent is null or missing is a root. Messages with a null id are dropped, as are those in or below a
cycle. Rows are deduplicated by tree and id, keeping the greatest by score, parent, role and text. A null tree id is
a valid key. A null score is treated as 0, and a null role or text as empty. Other columns are ignored, and empty
input returns an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from stocktake.llm.chat_template import ChatTemplate
from stocktake.operators.ranking import get_top_k_rows, with_position
from stocktake.operators.skew import deterministic_salt, salted_join, collect_used_salts
from stocktake.sources.scratch import materialize

# Up to this limit, Spark shuffles only each task's top leaves per tree. Above it, leaves are ranked in slices.
_MOST_BRANCHES_PER_TASK = 1000
# A tree is large if its message and path-step rows exceed both this count and 1 / _MOST_LARGE_TREES of the total.
LARGE_TREE_ROWS = 10_000
_MOST_LARGE_TREES = 100_000


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top ``max_branches`` paths of each tree (all, if None) as one conversation each.

    Paths are ranked by mean message score; ties are broken by the longer path, then by the lower leaf id. The output
    columns are ``tree_id, leaf_id, branch_rank, branch_score, n_turns, text`` and ``loss_spans``, the ranges of
    ``text`` to train on.
    """
    node = struct("tree_id", col("message_id").alias("id"))
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    messages = messages.filter(isnotnull("message_id")).select(
        node.alias("node"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        when(parent_id.isNotNull(), node.withField("id", parent_id)).alias("up"),
        _turn_struct(),
    )
    links = _build_parent_links(messages)
    if links.groupBy("node").count().filter(col("count") > 1).count():
        deduplicated_df = messages.groupBy("node").agg(
            F.max(struct(*messages.columns[1:])).alias("message")
        )
        messages = materialize(deduplicated_df.select("node", "message.*"), "messages")
        links = _build_parent_links(messages)
    return _format_top_paths(
        links, messages.select("node", "turn"), max_branches, template
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear conversations, given as rows of ``conv_id, turn, role, text``, like ``format_reply_trees``.

    All rows are kept, including duplicates. Null turns sort last, and rows with the same turn are ordered by role and
    text. The ``leaf_id`` is the last turn.
    """
    node = struct(col("conv_id").alias("tree_id"), col("turn").alias("id"))
    messages = turns.select(node.alias("node"), _turn_struct())
    previous_node = lag("node").over(
        Window.partitionBy("node.tree_id").orderBy(asc_nulls_last("node.id"))
    )
    chains = (
        messages.select("node")
        .distinct()
        .withColumns({"up": previous_node, "score": lit(0.0)})
    )
    return _format_top_paths(_build_parent_links(chains), messages, 1, template)


def _format_top_paths(
    links: DataFrame,
    messages: DataFrame,
    max_branches: int | None,
    template: ChatTemplate,
) -> DataFrame:
    ancestor_tables, path_totals = _build_ancestor_tables(links)
    steps = materialize(
        _expand_paths(
            _select_top_leaves(links, path_totals, max_branches), ancestor_tables
        ),
        "paths",
    )
    return _join_path_turns(steps, messages).select(
        "branch.*",
        size("turns").cast("bigint").alias("n_turns"),
        template.render(col("turns")).alias("text"),
        template.loss_spans(col("turns")).alias("loss_spans"),
    )


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Return ``node, up, turns, total``: the message count and total score from a node up to, but excluding, ``up``."""
    links = messages.select(
        "node", "up", lit(1).cast("bigint").alias("turns"), col("score").alias("total")
    )
    return materialize(links, "replies")


def _build_ancestor_tables(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return tables of each node's 1st, 2nd, 4th, ... ancestor, and the path totals of all nodes that reach a root.

    In a forest, every iteration resolves at least one node to its root. If none is resolved, only cycles remain.
    """
    ancestor_tables = []
    resolved_dfs = []
    level_df = links
    previous_count = None
    while True:
        unresolved_df = level_df.filter(isnotnull("up"))
        resolved_dfs.append(level_df.filter(isnull("up")))
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_count):
            return ancestor_tables, reduce(DataFrame.union, resolved_dfs)
        ancestor_tables.append(unresolved_df.select("node", "up"))
        ancestors = reduce(DataFrame.union, resolved_dfs, unresolved_df).toDF(
            "up", "further", "more_turns", "more_total"
        )
        next_level_df = unresolved_df.join(ancestors, "up", "left").select(
            "node",
            col("further").alias("up"),
            (col("turns") + zeroifnull("more_turns")).alias("turns"),
            (col("total") + zeroifnull("more_total")).alias("total"),
        )
        level_df = materialize(next_level_df, "ancestors")
        previous_count = unresolved_count


def _select_top_leaves(
    links: DataFrame, path_totals: DataFrame, max_branches: int | None
) -> DataFrame:
    leaves = path_totals.join(
        links.select(col("up").alias("node")).distinct(), "node", "left_anti"
    ).select("node", "turns", _tree_key(), (col("total") / col("turns")).alias("mean"))
    order = [desc("mean"), desc("turns"), col("node.id")]
    if max_branches is not None and max_branches <= _MOST_BRANCHES_PER_TASK:
        ranked_df = get_top_k_rows(leaves, order, max_branches, ["tree"])
    else:
        ranked_df = with_position(leaves, order, ["tree"]).filter(
            col("position") <= (max_branches or float("inf"))
        )
    branch = struct(
        col("node.tree_id").alias("tree_id"),
        col("node.id").alias("leaf_id"),
        col("position").cast("bigint").alias("branch_rank"),
        col("mean").alias("branch_score"),
    )
    return ranked_df.select("node", branch.alias("branch"))


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into a ``branch, node, height`` row per path node, joining the farthest ancestors first."""
    steps = leaves.withColumn("height", lit(0).cast("bigint"))
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        node_and_ancestor = stack(
            lit(2), "node", "height", "up", col("height") + 2**level
        ).alias("node", "height")
        steps = (
            steps.join(ancestors, "node", "left")
            .select("branch", node_and_ancestor)
            .filter(isnotnull("node"))
        )
    return steps


def _join_path_turns(steps: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``branch, turns``: the roles and texts along each path, ordered from root to leaf.

    A single shuffle by tree serves both to match messages to steps and to aggregate the paths. Messages of large
    trees are joined by node instead, with salting, since a root lies on all its tree's paths and is a hot key.
    """
    nodes = messages.select("node").union(steps.select("node"))
    max_rows = max(LARGE_TREE_ROWS, nodes.count() // _MOST_LARGE_TREES)
    large_trees = materialize(
        nodes.groupBy(_tree_key())
        .count()
        .filter(col("count") > max_rows)
        .select("tree"),
        "large-trees",
    )

    def join_large_trees(df: DataFrame, how: str) -> DataFrame:
        return df.select("*", _tree_key()).join(broadcast(large_trees), "tree", how)

    small_tree_rows = join_large_trees(
        messages.unionByName(steps, allowMissingColumns=True), "left_anti"
    ).repartition("tree")
    step = when(isnotnull("branch"), struct("branch", "height"))
    matched_df = small_tree_rows.withColumn(
        "steps", collect_list(step).over(Window.partitionBy("tree", "node"))
    )
    paths = _collect_ordered_turns(
        matched_df.filter(isnotnull("turn")).select("tree", "turn", inline("steps"))
    )
    if large_trees.isEmpty():
        return paths
    steps = join_large_trees(steps, "left_semi").drop("tree")
    salt = deterministic_salt("branch")
    path_messages = join_large_trees(messages, "left_semi").join(
        steps.groupBy("node").agg(collect_used_salts(salt)), "node"
    )
    return paths.union(
        _collect_ordered_turns(salted_join(steps, path_messages, ["node"], salt))
    )


def _collect_ordered_turns(path_turns: DataFrame) -> DataFrame:
    ordered_turns = sort_array(collect_list(struct(-col("height"), "turn")))["turn"]
    return (
        path_turns.groupBy("tree", "branch")
        .agg(ordered_turns.alias("turns"))
        .drop("tree")
    )


def _turn_struct() -> Column:
    return struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    ).alias("turn")


def _tree_key() -> Column:
    """Wrap a node's tree id in a struct to get a null-safe join key."""
    return struct("node.tree_id").alias("tree")
