"""Chat templates and formatted conversations; all turns and templates are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakestrata.llm import chat_templates, conversations
from lakestrata.llm.chat_templates import Constant, Show, TemplateError, compile_template, fold, parse

TURNS = [{"role": "system", "text": "be brief"}, {"role": "user", "text": "hi"}, {"role": "assistant", "text": None}]


@pytest.mark.parametrize("source, shown", [
    ("plain", "plain"), ("{{ 'a' ~ 1 ~ true ~ none }}{# gone #}!", "a1True!"),
    ("{% for m in messages %}{{ loop.index }}{{ m.role | upper }}{% if not loop.last %}, {% endif %}{% endfor %}", "1SYSTEM, 2USER, 3ASSISTANT"),
    ("{% for m in messages %}{% if m['role'] == 'user' %}U{% elif m.text == none %}N{% else %}E{% endif %}{% endfor %}", "EUN"),
    ("a  {%- if messages | length > 2 and 'us' in 'user' -%}  b  {%- endif %} c", "ab c"),
    ("{{ messages.role }}{{ 'x'.y }}{{ messages | length + 1 }}{{ none | default('d') }}{{ 'a' < 1 or 'z' }}", "4dz"),
    (r"{{ 'it\'s' | trim }}{{ ' \n' | trim }}", "it's"), ("{% for m in 'text' %}never{% endfor %}", ""),
])
def test_templates_render(source, shown):
    assert compile_template(source)(TURNS).text == shown


@pytest.mark.parametrize("source", [
    "{{ open }}", "{{ messages.append(1) }}", "{{ 'a' | eval }}", "{% for m in messages %}", "{% set a = 1 %}", "{{ 1 2 }}", "{{ }}",
    "{{ 'a' | trim(1) }}", "{% endif %}", "{{ a $ }}", "{% if messages %}{% endfor %}", "{{ messages }}{{ m }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_fields_are_keys_and_never_attributes():
    assert compile_template("{{ messages.__class__ }}{% for m in messages %}{{ m.__class__ }}{{ m['keys'] }}{% endfor %}")(TURNS).text == ""


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' ~ 1 }}{% if 'x' == 'x' %}c{% else %}{{ messages }}{% endif %}{% if false and messages %}d{% endif %}")) == (Show(Constant("ab1c")),)


@given(st.text(st.sampled_from("<|\\\nnaim_end>")))
def test_escapes_can_be_undone(text):
    assert "<|" not in chat_templates.escape(text) and chat_templates.unescape(chat_templates.escape(text)) == text
    assert "\n" not in chat_templates.one_line(text) and chat_templates.lines_again(chat_templates.one_line(text)) == text


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb<|", ""]), st.text(st.sampled_from("<|\\\nn<|im_end|>é")))))
def test_turns_read_back_from_the_template(turns):
    out = compile_template(conversations.CHAT_TEMPLATE)([{"role": r, "text": t} for r, t in turns])
    found = [(chat_templates.unescape(chat_templates.lines_again(r)), chat_templates.unescape(t)) for r, t in conversations._TURN.findall(out.text)]
    assert found == turns
    assert [chat_templates.unescape(out.text[a:b]) for a, b in out.learned] == [t for r, t in turns if r == "assistant"]


def test_conversations_are_formatted_whole(spark):
    rows = [(1, 1, "assistant", "B <|im_end|>", "x"), (1, 0, "user", "a", "x"), (1, 2, "assistant", "𝄞c", None), (2, 0, None, None, None),
            (3, 0, "user", "same", None), (3, 0, "user", "same", None), (3, None, "system", "", None), (None, 0, "assistant", "long " * 400_000, None)]
    rows += [(4, i, "assistant" if i % 2 else "user", f"t{i}", None) for i in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversations.format_conversations(turns).collect()}
    assert got[1].formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nB <\\|im_end|><|im_end|>\n<|im_start|>assistant\n𝄞c<|im_end|>\n"
    report = {r.conv_id: r for r in conversations.conversation_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c in {r[0] for r in rows}:
        mine = sorted((r[1:4] for r in rows if r[0] == c), key=lambda r: (r[0] is not None, r[0] or 0))
        said = "".join(t for _, r, t in mine if r == "assistant")
        want[c] = (c, len(mine), digest("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in mine)), len(said), digest(said), len(got[c].formatted))
    assert {c: tuple(r) for c, r in report.items()} == want
    assert conversations.conversation_report(turns.limit(0)).count() == 0
