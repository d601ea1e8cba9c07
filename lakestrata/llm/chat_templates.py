"""Templates for conversations: a small language, compiled to Python closures.

Text stands for itself. ``{{ value }}`` shows a value, ``{% for x in list %}…{% endfor %}`` repeats, ``{% if … %}…{% elif … %}
…{% else %}…{% endif %}`` chooses, ``{% generation %}…{% endgeneration %}`` marks what a model should learn to write, and
``{# … #}`` is a comment. ``-`` inside a tag removes the white space beside it. Values are literals, names, ``a.b``, ``a['b']``,
comparisons, ``in``, ``and``, ``or``, ``not``, ``+`` for numbers, ``~`` for texts, and filters such as ``x | escape``.

A template can reach nothing but the data it is given: fields are keys of dictionaries, there are no calls, attributes or
assignments, and loops only run over given lists.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """A template that cannot be compiled."""


# control marks -----------------------------------------------------------------------------

# Control marks begin with "<|". A text may hold the same characters, so a backslash is put between them, and one more
# where there are some already. Taking one away restores the text.
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text without anything that could be read as a control mark."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def one_line(text: str) -> str:
    r"""The text with its line feeds written as ``\n``, for headers that end with their line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def lines_again(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS: dict[str, Callable] = {
    "escape": lambda v: escape(_shown(v)),
    "one_line": lambda v: one_line(_shown(v)),
    "trim": lambda v: _shown(v).strip(),
    "upper": lambda v: _shown(v).upper(),
    "lower": lambda v: _shown(v).lower(),
    "length": lambda v: len(v) if isinstance(v, (str, list, dict)) else 0,
    "default": lambda v, other: other if v is None else v,
}


def _ordered(compare: Callable) -> Callable:
    """Comparison of two numbers or two texts; anything else is not ordered."""
    same = lambda a, b: (isinstance(a, int) and isinstance(b, int)) or (isinstance(a, str) and isinstance(b, str))
    return lambda a, b: same(a, b) and compare(a, b)


OPERATORS: dict[str, Callable] = {
    "==": operator.eq, "!=": operator.ne,
    "<": _ordered(operator.lt), "<=": _ordered(operator.le), ">": _ordered(operator.gt), ">=": _ordered(operator.ge),
    "in": lambda a, b: (isinstance(b, list) or (isinstance(b, (str, dict)) and isinstance(a, str))) and a in b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else None,
    "~": lambda a, b: _shown(a) + _shown(b),
    "not": operator.not_,
    "field": lambda a, key: a.get(key) if isinstance(a, dict) and isinstance(key, str) else None,
}

# syntax tree -------------------------------------------------------------------------------


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Either:
    """``and`` or ``or``: the second value is computed only where it counts."""

    both: bool
    first: Any
    second: Any


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    condition: Any
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_TAG = re.compile(r"(\{#-?.*?-?#\}|\{\{-?.*?-?\}\}|\{%-?.*?-?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:([0-9]+)|([A-Za-z_][A-Za-z0-9_]*)|('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(==|!=|<=|>=|[<>+~|.()\[\]]))""", re.S)
_WORDS = {"true": True, "false": False, "none": None}


class _Values:
    """Reads the value inside a tag; ``known`` are the names it may use."""

    def __init__(self, source: str, known: frozenset[str]):
        self.source, self.known, self.tokens, at = source, known, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``."""
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
        if kind in (2, 4) and text in wanted:
            self.at += 1
            return text
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def name(self) -> str:
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
        if kind != 2:
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return text

    def whole(self) -> Any:
        value = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"{self.tokens[self.at][1]!r} is too much in {self.source!r}")
        return value

    def either(self) -> Any:
        value = self.both()
        while self.take("or"):
            value = Either(False, value, self.both())
        return value

    def both(self) -> Any:
        value = self.negated()
        while self.take("and"):
            value = Either(True, value, self.negated())
        return value

    def negated(self) -> Any:
        return Apply(OPERATORS["not"], (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        value = self.joined()
        while sign := self.take("==", "!=", "<", "<=", ">", ">=", "in"):
            value = Apply(OPERATORS[sign], (value, self.joined()))
        return value

    def joined(self) -> Any:
        value = self.filtered()
        while sign := self.take("+", "~"):
            value = Apply(OPERATORS[sign], (value, self.filtered()))
        return value

    def filtered(self) -> Any:
        value = self.single()
        while self.take("|"):
            name, arguments = self.name(), [value]
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            if self.take("("):
                arguments.append(self.either())
                self.need(")")
            if len(arguments) != 1 + (name == "default"):
                raise TemplateError(f"wrong number of arguments for {name!r}")
            value = Apply(FILTERS[name], tuple(arguments))
        return value

    def single(self) -> Any:
        if self.take("("):
            value = self.either()
            self.need(")")
        else:
            kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
            self.at += 1
            if kind == 1:
                value = Constant(int(text))
            elif kind == 3:
                value = Constant(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1], flags=re.S))
            elif kind == 2 and text in _WORDS:
                value = Constant(_WORDS[text])
            elif kind == 2 and text in self.known:
                value = Name(text)
            else:
                raise TemplateError(f"unknown name {text!r}" if kind == 2 else f"a value is missing in {self.source!r}")
        while sign := self.take(".", "["):
            key = Constant(self.name()) if sign == "." else self.either()
            if sign == "[":
                self.need("]")
            value = Apply(OPERATORS["field"], (value, key))
        return value


def parse(source: str, names: frozenset[str] = frozenset({"messages"})) -> tuple:
    """The syntax tree of a template that may use ``names``."""
    parts = _TAG.split(source)
    for i in range(1, len(parts), 2):
        if parts[i][2] == "-":
            parts[i - 1] = parts[i - 1].rstrip()
        if parts[i][-3] == "-":
            parts[i + 1] = parts[i + 1].lstrip()
    at = 0

    def body(known: frozenset[str], *ends: str) -> tuple[tuple, str, str]:
        """The nodes up to a tag named in ``ends``, that tag's name and the rest of it."""
        nonlocal at
        nodes = []
        while at < len(parts):
            part, tag = parts[at], at % 2
            at += 1
            if not tag:
                nodes.append(Show(Constant(part)))
            elif part.startswith("{{"):
                nodes.append(Show(_Values(part[2:-2].strip("-"), known).whole()))
            elif part.startswith("{%"):
                name, _, rest = part[2:-2].strip("-").strip().partition(" ")
                if name in ends:
                    return tuple(nodes), name, rest
                if name == "for":
                    values = _Values(rest, known)
                    item = values.name()
                    values.need("in")
                    nodes.append(Loop(item, values.whole(), body(known | {item, "loop"}, "endfor")[0]))
                elif name == "if":
                    nodes.append(choice(rest, known))
                elif name == "generation":
                    nodes.append(Generation(body(known, "endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected tag {part!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), "", ""

    def choice(condition: str, known: frozenset[str]) -> Choice:
        value = _Values(condition, known).whole()
        nodes, end, rest = body(known, "elif", "else", "endif")
        other = (choice(rest, known),) if end == "elif" else body(known, "endif")[0] if end == "else" else ()
        return Choice(value, nodes, other)

    return body(names)[0]


# constants ---------------------------------------------------------------------------------


def _fold_value(value: Any) -> Any:
    if isinstance(value, Apply):
        arguments = tuple(map(_fold_value, value.arguments))
        if all(isinstance(a, Constant) for a in arguments):
            return Constant(value.function(*(a.value for a in arguments)))
        return Apply(value.function, arguments)
    if isinstance(value, Either):
        first, second = _fold_value(value.first), _fold_value(value.second)
        if isinstance(first, Constant):
            return second if bool(first.value) == value.both else first
        return Either(value.both, first, second)
    return value


def fold(nodes: tuple) -> tuple:
    """The same tree with constant values computed, constant choices made and neighbouring texts joined."""
    out: list = []
    for node in nodes:
        if isinstance(node, Choice):
            condition = _fold_value(node.condition)
            if isinstance(condition, Constant):
                new = fold(node.body if condition.value else node.other)
            else:
                new = (Choice(condition, fold(node.body), fold(node.other)),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, _fold_value(node.items), fold(node.body)),)
        elif isinstance(node, Generation):
            new = (Generation(fold(node.body)),)
        else:
            value = _fold_value(node.value)
            new = (Show(Constant(_shown(value.value)) if isinstance(value, Constant) else value),)
        for n in new:
            texts = isinstance(n, Show) and isinstance(n.value, Constant)
            if texts and out and isinstance(out[-1], Show) and isinstance(out[-1].value, Constant):
                out[-1] = Show(Constant(out[-1].value.value + n.value.value))
            elif not texts or n.value.value:
                out.append(n)
    return tuple(out)


# closures ----------------------------------------------------------------------------------


@dataclass
class Rendered:
    """A text in pieces, its length, and the spans of it that a model should learn to write (code points)."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return operator.itemgetter(node.name)
    if isinstance(node, Either):
        first, second, both = _value(node.first), _value(node.second), node.both

        def either(scope):
            value = first(scope)
            return second(scope) if bool(value) == both else value
        return either
    function, arguments = node.function, [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        only = arguments[0]
        return lambda scope: function(only(scope))
    left, right = arguments
    return lambda scope: function(left(scope), right(scope))


def _writer(node: Any) -> Callable[[dict, Rendered], None]:
    if isinstance(node, Show):
        if isinstance(node.value, Constant):
            return lambda scope, out, text=node.value.value: out.write(text)
        shown = _value(node.value)
        return lambda scope, out: out.write(_shown(shown(scope)))
    body = _writers(node.body)
    if isinstance(node, Choice):
        condition, other = _value(node.condition), _writers(node.other)
        return lambda scope, out: (body if condition(scope) else other)(scope, out)
    if isinstance(node, Generation):
        def generation(scope, out):
            start = out.length
            body(scope, out)
            out.learned.append((start, out.length))
        return generation
    items, name = _value(node.items), node.name

    def loop(scope, out):
        found = items(scope)
        found = found if isinstance(found, list) else []
        for i, item in enumerate(found):
            place = {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(found) - 1}
            body({**scope, name: item, "loop": place}, out)
    return loop


def _writers(nodes: tuple) -> Callable[[dict, Rendered], None]:
    writers = [_writer(n) for n in nodes]
    if len(writers) == 1:
        return writers[0]

    def write(scope, out):
        for w in writers:
            w(scope, out)
    return write


def compile_template(source: str) -> Callable[[list[dict]], Rendered]:
    """A function that renders a list of messages, each a dictionary of texts."""
    write = _writers(fold(parse(source)))

    def render(messages: list[dict]) -> Rendered:
        out = Rendered()
        write({"messages": messages}, out)
        return out
    return render
