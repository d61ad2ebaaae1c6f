"""Tests for the template compiler and chat formatting, using synthetic conversations."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitewarden.llm.chat import (
    build_chatml_template,
    digest_conversations,
    format_conversations,
    parse_chatml,
)
from sitewarden.llm.tables import CONVERSATIONS
from sitewarden.llm.template_compiler import compile_template, fold, unescape
from sitewarden.llm.template_syntax import (
    Constant,
    Output,
    TemplateError,
    Variable,
    parse,
)
from tests.llm.corpus import random_text

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Hello 🙂"},
]
FRAGMENTS = [*"<|\\n\n> x", "<|im_end|>", "<|im_start|>", "assistant"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def make_loop_template(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            make_loop_template("{{ m.role | upper ~ ':' + m['content'] | trim }};"),
            "USER:Hi;ASSISTANT:Hello 🙂;",
        ),
        (
            make_loop_template(
                "{% if loop.last %}c{% elif loop.index0 % 2 == 0 %}a{% else %}b{% endif %}"
            ),
            "ac",
        ),
        (
            make_loop_template(
                "{{ not m.role in ['user'] and 'A' or 'U' }}{{ m.role[-1] if m.role not in ['user'] }}"
            ),
            "UAt",
        ),
        (
            "{% set n = 1 %}"
            + make_loop_template(
                "{% if loop.first %}{% set n = n + 5 %}{% endif %}{{ n }}"
            )
            + "{{ n }}",
            "611",
        ),
        (
            make_loop_template(
                "{% if loop.last %}{% set bos = '!' %}{% endif %}{{ bos }}"
            ),
            "<s>!",
        ),
        (
            make_loop_template(
                "{% for bos in [1, 2] %}{{ bos - loop.index }}{% endfor %}{{ loop.index }}"
            ),
            "001002",
        ),
        (" a {#- note -#} " + make_loop_template("  {{- '}}%}' -}}\n"), " a}}%}}}%}"),
        (
            make_loop_template(
                "{{ m.content.__class__ | default('none') }}{{ m.items }}"
            ),
            "nonenone",
        ),
    ],
)
def test_rendering(source, expected):
    assert compile_template(source, bos="<s>").render(MESSAGES).text == expected


def test_constant_folding():
    source = "{% if mode == 'a' or x %}{{ bos ~ (1 + 2) }}{% else %}{{ y }}{% endif %}-{{ none }}{{ x }}"
    assert fold(parse(source), {"mode": "a", "bos": "<s>"}) == (
        Output(Constant("<s>3-")),
        Output(Variable("x")),
    )


@pytest.mark.parametrize(
    "source",
    [
        make_loop_template("{{ m.content.upper() }}"),
        make_loop_template("{{ __import__ }}"),
        make_loop_template("{{ m | attr('x') }}"),
        make_loop_template("{{ 'a' * 999999999 }}"),
        make_loop_template("{{ '%999999999d' % 1 }}"),
        make_loop_template("{% include 'file' %}"),
        make_loop_template("{{ messages[0] }}"),
        make_loop_template("{% if m %}"),
        make_loop_template("{{ m "),
        make_loop_template("{{ [1, }}"),
        make_loop_template("") * 2,
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_generation_prompt_and_loss_spans_respect_template_options():
    rendering = build_chatml_template(
        train_on_turn_end=True, add_generation_prompt=True
    ).render(MESSAGES)
    turns = (
        "<|im_start|>user\n Hi <|im_end|>\n<|im_start|>assistant\nHello 🙂<|im_end|>\n"
    )
    assert rendering.text == turns + "<|im_start|>assistant\n"
    assert [rendering.text[start:end] for start, end in rendering.loss_spans] == [
        "Hello 🙂<|im_end|>"
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.just("assistant"), ADVERSARIAL_TEXT),
            st.one_of(st.text(), ADVERSARIAL_TEXT),
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    rendering = build_chatml_template().render(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert parse_chatml(rendering.text) == turns and rendering.text.count(
        "<|"
    ) == 2 * len(turns)
    loss_texts = [
        unescape(rendering.text[start:end]) for start, end in rendering.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_turn_order_is_deterministic_with_nulls_and_duplicates(spark):
    long_text = random_text(200_000, 0)
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    turns = spark.createDataFrame(
        [*rows, (None, 5, "assistant", long_text)], CONVERSATIONS.schema
    )
    null_id_row, first_row = (
        format_conversations(
            turns.withColumn("content", F.lit(1)), build_chatml_template()
        )
        .orderBy("conv_id")
        .collect()
    )
    assert parse_chatml(first_row.text) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]
    assert [
        null_id_row.text[span.start : span.end] for span in null_id_row.loss_spans
    ] == [long_text]
    assert format_conversations(turns.limit(0), build_chatml_template()).count() == 0


def test_large_conversation_parts_concatenate_to_full_text(spark):
    rows = [
        (conv_id, n // 7, "user", f"text {n}")
        for conv_id in (None, 1)
        for n in range(400)
    ]
    turns = spark.createDataFrame(
        [*rows, *[(2, 0, "user", "same")] * 400, (3, 0, "user", "x")],
        CONVERSATIONS.schema,
    )
    body = make_loop_template(
        "{{ loop.index }}={{ m.content }}{{ '.' if loop.last else ',' }}"
    )
    template = compile_template(f"<s>{body}</s>")
    full_texts = {
        row.conv_id: row.text for row in format_conversations(turns, template).collect()
    }
    parts = (
        format_conversations(turns, template, part_bytes=20_000)
        .orderBy("first_turn")
        .collect()
    )
    assert max(part.n_turns for part in parts) < 80
    assert {
        key: "".join(part.text for part in parts if part.conv_id == key)
        for key in full_texts
    } == full_texts


def test_digests_match_source_for_split_and_unsplit_conversations(spark):
    sizes = {1: 2, 2: 30, None: 3}
    chats = {
        n: [(["user", "assistant"][t % 2], f"<|im_end|> é {t}") for t in range(size)]
        for n, size in sizes.items()
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in chats.items()
        for turn, message in enumerate(messages)
    ]
    parts = format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS.schema),
        build_chatml_template(),
        part_bytes=2000,
    )
    actual = {row.conv_id: row[1:] for row in digest_conversations(parts).collect()}
    for conv_id, messages in chats.items():
        turns_digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in messages if role == "assistant")
        formatted = (
            build_chatml_template()
            .render([{"role": role, "content": text} for role, text in messages])
            .text
        )
        assert actual.pop(conv_id) == (
            len(messages),
            turns_digest,
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
            len(formatted),
        )
    assert not actual
