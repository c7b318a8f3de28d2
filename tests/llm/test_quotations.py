"""Tests for quote parsing and reply threading. All messages are synthetic."""

import random
import re
import unicodedata

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.llm.quotations import (
    build_conversations,
    hash_passages,
    link_replies,
    parse_messages,
    split_quote_levels,
)
from tests.llm.corpus import generate_text, collect_sorted_tuples

MESSAGE_SCHEMA = "message_id bigint, sent_at int, role string, text string"

MESSAGES = [
    (
        1,
        10,
        "user",
        "How do I prune a pear tree? It has grown far too tall.\n\nThanks.",
    ),
    (2, 11, "user", "Which glue holds on glass?\n\nThanks."),
    (
        3,
        20,
        "assistant",
        "Today, Kim wrote:\r\n> HOW do I prune\r\n> a pear tree?\r\n\r\nCut it back in late winter.",
    ),
    (
        4,
        21,
        "assistant",
        "Try a clear epoxy.\n> Which glue holds on glass?\n>\n> Thanks.",
    ),
    (
        5,
        30,
        "user",
        ">> How do I prune a pear tree?\n> Cut it back in late winter.\nBy how much?",
    ),
    (6, 40, None, "> It has grown far too tall.\nMine too."),
    (
        7,
        50,
        "user",
        "> > Try a clear epoxy.\n> This reply is missing from the archive.\nEpoxy did it.",
    ),
    (8, 60, "user", "> Nobody here ever said any of this.\n>\n> Thanks.\nWho did?"),
    (9, 5, "user", "> Mine too.\nI can't quote the future."),
    (10, 70, "user", "> An echo.\nAn echo."),
]


def hashed(level, text):
    _, (passage_hash,), _ = hash_passages([text])
    return {
        "level": level,
        "passage": passage_hash.view("int64"),
        "size": len(text.replace(" ", "").encode()),
    }


def test_parses_quote_levels_and_passages():
    text = "Hi!\nSam wrote:\n> Kim wrote:\n> > One,\n>> two. Three\n>\n> FOUR\nJo said: five"
    (parsed,) = parse_messages(pa.array([text])).to_pylist()
    assert parsed["content"] == "Hi!\nJo said: five"
    expected = [
        (0, "hi"),
        (2, "one two"),
        (2, "three"),
        (1, "four"),
        (0, "jo said five"),
    ]
    assert parsed["passages"] == [hashed(*passage) for passage in expected]


def test_passage_hash_depends_on_word_order_and_boundaries():
    passages = ["one two", "two one", "onetwo", "one two two", "one", "on etwo"]
    assert len(set(hash_passages(passages)[1])) == len(passages)


TEXT_FRAGMENTS = [
    "ka",
    "LO",
    "é",
    "e\u0301",
    "ß",
    "東",
    "7",
    " ",
    ",",
    ".",
    "!",
    "。",
    "\n",
    "\r\n",
    "\n> ",
    ">",
    " wrote:",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_parsing_matches_per_message_reference(texts):
    def extract_passages(text):
        for level, block in split_quote_levels(text):
            for passage in re.split(
                r"[.!?]\s|[。！？]|\n[ \t]*\n",
                unicodedata.normalize("NFC", block).casefold(),
            ):
                if words := re.findall(r"\w+", passage):
                    yield level, " ".join(words)

    expected = [
        [hashed(*passage) for passage in dict.fromkeys(extract_passages(text))]
        for text in texts
    ]
    assert parse_messages(pa.array(texts)).field("passages").to_pylist() == expected


def test_links_replies_to_parents(spark):
    linked_df = link_replies(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA))
    assert {
        row.message_id: (row.parent_id, row.depth, row.turn)
        for row in linked_df.collect()
    } == {
        1: (None, 0, 0),
        3: (1, 1, 1),
        6: (1, 1, 2),
        5: (3, 2, 3),
        2: (None, 0, 0),
        4: (2, 1, 1),
        7: (4, 2, 2),
        8: (None, 0, 0),
        9: (None, 0, 0),
        10: (None, 0, 0),
    }


def test_parent_is_preferred_over_later_partial_duplicates(spark):
    long_passage, short_passage, *equal_length_passages = (
        f"{generate_text(seed, n_words)}."
        for seed, n_words in enumerate([40, 8, 20, 20, 20, 20])
    )
    texts = [
        f"{long_passage} {short_passage}",
        long_passage,
        f"> {long_passage} {short_passage}\nYes.",
    ]
    texts += [
        " ".join(equal_length_passages),
        *equal_length_passages,
        f"> {' '.join(equal_length_passages)}\nNo.",
    ]
    linked_df = link_replies(
        spark.createDataFrame(
            [(n, n, "user", text) for n, text in enumerate(texts)], MESSAGE_SCHEMA
        )
    )
    assert collect_sorted_tuples(
        linked_df.where("parent_id is not null"), "message_id", "parent_id"
    ) == [(2, 0), (8, 3)]


def test_parents_match_brute_force(spark, either_way):
    rng = random.Random(0)
    common_passages = [generate_text(seed, 2 + seed % 5) for seed in range(12)]
    messages = []
    for message_id in range(200):
        unquoted = {
            *rng.sample(common_passages, rng.randint(1, 4)),
            *[generate_text(f"own {message_id}", 3)] * (message_id % 2),
        }
        quote_pool = [
            *common_passages,
            *(generate_text(f"own {rng.randrange(200)}", 3) for _ in range(8)),
        ]
        messages.append(
            [
                unquoted,
                *(set(rng.sample(quote_pool, rng.randint(0, 7))) for _ in range(2)),
            ]
        )

    def count_chars(passages):
        return sum(len(passage.replace(" ", "")) for passage in passages)

    def find_parent(message_id):
        for quoted in filter(None, messages[message_id][1:]):
            max_overlap, candidate_id = max(
                ((count_chars(quoted & messages[n][0]), n) for n in range(message_id)),
                default=(0, None),
            )
            if max_overlap / count_chars(quoted) >= 0.3:
                return candidate_id

    def render_message(levels):
        return "\n".join(
            f"{'>' * level}{passage}."
            for level, passages in enumerate(levels)
            for passage in sorted(passages)
        )

    messages_df = spark.createDataFrame(
        [(n, n, "user", render_message(levels)) for n, levels in enumerate(messages)],
        MESSAGE_SCHEMA,
    )
    assert dict(
        collect_sorted_tuples(link_replies(messages_df), "message_id", "parent_id")
    ) == {n: find_parent(n) for n in range(200)}


def test_conversations_strip_quotes_and_keep_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    edge_case_rows = [
        (None, None, None, None),
        (20, 1, "user", ""),
        (21, 1, "user", long_text),
        *[(22, 2, None, f"> {long_text}\nYes")] * 2,
    ]
    messages_df = spark.createDataFrame(
        [*MESSAGES, *edge_case_rows], MESSAGE_SCHEMA
    ).selectExpr("*", "0 node", "0 content", "0 turn")
    chats = dict(
        collect_sorted_tuples(build_conversations(messages_df), "first_id", "chat")
    )
    assert chats[2] == (
        "<|im_start|>user\nWhich glue holds on glass?\n\nThanks.<|im_end|>\n"
        "<|im_start|>assistant\nTry a clear epoxy.<|im_end|>\n"
        "<|im_start|>user\nEpoxy did it.<|im_end|>\n"
    )
    assert chats[None] == chats[20] == "<|im_start|>user\n<|im_end|>\n"
    assert chats[21] == "".join(
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in (long_text, "Yes", "Yes")
    )


def test_splits_deep_and_wide_threads_with_shared_passage(spark, everything_is_large):
    def make_body(message_id):
        return f"{generate_text(message_id, 12)}. Best wishes."

    parent_ids = {
        message_id: 0 if message_id >= 40 else message_id - 1
        for message_id in range(1, 400)
    }
    rows = [
        (
            message_id,
            message_id,
            "user",
            f"> {make_body(parent_id)}\n{make_body(message_id)}",
        )
        for message_id, parent_id in parent_ids.items()
    ]
    messages_df = spark.createDataFrame(
        [(0, 0, "user", make_body(0)), *rows], MESSAGE_SCHEMA
    )
    parts = build_conversations(messages_df, max_messages=150).orderBy("part").collect()
    assert [part.n_messages for part in parts] == [150, 150, 100]
    messages = [message for part in parts for message in part.messages]
    assert [message.message_id for message in messages] == [
        0,
        1,
        *range(40, 400),
        *range(2, 40),
    ]
    assert {message.message_id: message.parent_id for message in messages} == {
        0: None,
        **parent_ids,
    }


def test_empty_table(spark):
    assert (
        build_conversations(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
    )
