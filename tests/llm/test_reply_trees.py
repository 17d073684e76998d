"""Test reply tree formatting against a Python reference traversal. All chat turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr

from stocktake.llm import reply_trees
from stocktake.llm.chat_template import ChatTemplate
from stocktake.llm.reply_trees import format_conversations, format_reply_trees
from tests.comparing import collect_sorted_rows

SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def collect_parsed_turns(formatted_df) -> dict[tuple, list[tuple]]:
    rows = formatted_df.withColumn("turns", TEMPLATE.parse(col("text"))).collect()
    assert all(row.n_turns == len(row.turns) for row in rows)
    return {(row.tree_id, row.branch_rank): list(map(tuple, row.turns)) for row in rows}


def compute_ranked_paths(messages: list[tuple]) -> dict[tuple, list[tuple]]:
    paths = {}
    for tree_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == tree_id}
        branches = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            branches.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        paths |= {
            (tree_id, rank): [m[3:5] for m in branch[3]]
            for rank, branch in enumerate(sorted(branches), 1)
        }
    return paths


@pytest.mark.parametrize(
    "branches, large_tree_rows", [(2, 10_000), (None, 10_000), (None, 40)]
)
def test_top_ranked_paths_match_reference_on_random_trees(
    spark, monkeypatch, branches, large_tree_rows
):
    monkeypatch.setattr(reply_trees, "LARGE_TREE_ROWS", large_tree_rows)
    rng = Random(11)
    messages = [
        (
            tree_id,
            n,
            rng.randrange(max(n - max_parent_offset, 0), n) if n else None,
            ("user", "assistant")[n % 2],
            f"{tree_id}/{n}",
            float(rng.randint(0, 2)),
        )
        for tree_id, size, max_parent_offset in [
            (None, 9, 3),
            (1, 1, 1),
            (2, 17, 1),
            (3, 60, 60),
            (4, 40, 4),
        ]
        for n in range(size)
    ]
    expected = {
        key: path
        for key, path in compute_ranked_paths(messages).items()
        if key[1] <= (branches or 99)
    }
    assert (
        collect_parsed_turns(
            format_reply_trees(spark.createDataFrame(messages, SCHEMA), branches)
        )
        == expected
    )


def test_handles_orphans_cycles_nulls_duplicates_and_column_collisions(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, None, 1.0),
        (1, 2, 1, None, None, 1.0),
        (1, 2, None, "user", "outscored", 0.0),
        (1, None, 2, "user", "no id", 9.0),
        *(
            (2, n, parent, "user", "cycle", 1.0)
            for n, parent in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
        ),
    ]
    df = spark.createDataFrame(messages, SCHEMA).selectExpr(
        "*", "1 AS node", "1 AS height"
    )
    assert collect_parsed_turns(format_reply_trees(df, None)) == {
        (1, 1): [("user", "orphan"), ("", "")]
    }
    assert collect_parsed_turns(format_reply_trees(df.limit(0))) == {}


@pytest.mark.parametrize("large_tree_rows", [10_000, 2])
def test_linear_conversations_keep_every_row_in_turn_order(
    spark, monkeypatch, large_tree_rows
):
    monkeypatch.setattr(reply_trees, "LARGE_TREE_ROWS", large_tree_rows)
    turns = [
        (7, None, "user", "last"),
        (7, 5, "user", "b"),
        (7, 5, "user", "b"),
        (7, 5, None, "a"),
        (7, -1, "system", None),
        (None, 0, "user", "x"),
    ]
    df = spark.createDataFrame(turns, TURN_SCHEMA).selectExpr(
        "*", "1 AS node", "1 AS tree"
    )
    assert collect_parsed_turns(format_conversations(df)) == {
        (7, 1): [
            ("system", ""),
            ("", "a"),
            ("user", "b"),
            ("user", "b"),
            ("user", "last"),
        ],
        (None, 1): [("user", "x")],
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_parsed_turns(
            format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        )
        == {}
    )


def test_texts_are_shuffled_once_without_broadcasting_paths(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    formatted_df = format_conversations(
        spark.createDataFrame(
            [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURN_SCHEMA
        )
    )
    assert (
        formatted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )


def test_template_prevents_turn_injection_and_loss_mask_matches_assistant_text(spark):
    rng = Random(12)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "<\\/s>",
        "$1",
        "\n",
        " ",
        "🧪",
        "ok",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(
                    ["user", "assistant", "system", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(length)
        ]
        for length in [*rng.choices(range(6), k=200), 700]
    ] + [[("assistant", "long " * 200_000)]]
    turns = col("turns")
    rendered_df = spark.createDataFrame(
        zip(conversations), "turns array<struct<role: string, text: string>>"
    ).select(
        TEMPLATE.render(turns).alias("text"), TEMPLATE.loss_spans(turns).alias("spans")
    )
    rows = rendered_df.select(
        TEMPLATE.parse(col("text")), TEMPLATE.trained_text(col("text"), col("spans"))
    ).collect()
    for (parsed_turns, trained_text), conversation in zip(
        rows, conversations, strict=True
    ):
        assert list(map(tuple, parsed_turns)) == conversation
        assert trained_text == "".join(
            text for role, text in conversation if role == "assistant"
        )


def test_template_renders_expected_format_and_rejects_invalid_control_tokens(spark):
    turns = expr(
        "array(named_struct('role', 'user', 'text', 'a</s>'), named_struct('role', 'assistant', 'text', 'b'))"
    )
    assert collect_sorted_rows(spark.range(1).select(TEMPLATE.render(turns))) == [
        (r"<s>[INST]a<\/s>[/INST][REPLY]b</s>",)
    ]
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate(start="<<s>>")
