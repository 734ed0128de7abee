"""A small, sandboxed template language for rendering conversations.

::

    {% for message in messages %}<turn>{{ message.role | escape }}
    {% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}{% endif %}{% endfor %}

``{{ expression }}`` prints a value; ``{% for x in list %}``, ``{% if %} / {% elif %} / {% else %}``
and ``{% generation %}`` (text the model learns to write) nest.  Expressions have strings,
whole numbers, ``true``, ``false``, ``none``, names, ``x.key`` and ``x['key']`` on mappings,
``== != in + and or not``, parentheses and filters ``value | name``.  There are no calls and no
access to Python attributes, so a template reads only the values it is given.

``compile_template`` parses a template into a syntax tree, folds what is constant and turns
the rest into nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()\[\]]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t"}
_WORDS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"and", "or", "not", "in"}
_OPERATIONS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: b is not None and a in b, "+": lambda a, b: a + b}

Node = tuple    # (kind, parts...)
Filters = Mapping[str, Callable[[Any], Any]]


class TemplateError(ValueError):
    """A template that cannot be parsed, or that asks for what the sandbox does not give."""


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str, filters: Filters):
        self.source, self.filters, self.items, at = source, filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.items.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.at = 0

    def peek(self) -> str | None:
        kind, text = self.items[self.at] if self.at < len(self.items) else (0, None)
        return text if kind in (3, 4) else None

    def accept(self, *texts: str) -> str | None:
        found = self.peek()
        if found not in texts:
            return None
        self.at += 1
        return found

    def expect(self, text: str) -> None:
        if not self.accept(text):
            raise TemplateError(f"{text!r} is missing in {self.source!r}")

    def name(self) -> str:
        name = self.peek()
        if not name or not name.isidentifier() or name in _KEYWORDS:
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return name

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.items):
            raise TemplateError(f"unexpected {self.items[self.at][1]!r} in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.accept("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negation()
        while self.accept("and"):
            node = ("and", node, self.negation())
        return node

    def negation(self) -> Node:
        return ("not", self.negation()) if self.accept("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.total()
        while op := self.accept("==", "!=", "in"):
            node = ("operation", op, node, self.total())
        return node

    def total(self) -> Node:
        node = self.value()
        while self.accept("+"):
            node = ("operation", "+", node, self.value())
        return node

    def value(self) -> Node:
        kind, text = self.items[self.at] if self.at < len(self.items) else (0, "")
        if self.accept("("):
            node = self.either()
            self.expect(")")
        elif kind == 1:
            self.at += 1
            node = ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        elif kind == 2:
            self.at += 1
            node = ("constant", int(text))
        else:
            name = self.name()
            node = ("constant", _WORDS[name]) if name in _WORDS else ("name", name)
        while op := self.accept(".", "[", "|"):
            if op == ".":
                node = ("item", node, ("constant", self.name()))
            elif op == "[":
                node = ("item", node, self.either())
                self.expect("]")
            else:
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"unknown filter {name!r}")
                node = ("filter", name, node)
        return node


def parse(source: str, filters: Filters) -> list[Node]:
    """The syntax tree of a template: a list of statements."""
    root: list[Node] = []
    open_blocks: list[tuple[str, Any, list[Node]]] = [("", None, root)]
    at = 0
    for m in _TAG.finditer(source):
        body = open_blocks[-1][2]
        if m.start() > at:
            body.append(("print", ("constant", source[at:m.start()])))
        at = m.end()
        if m[1] is not None:
            body.append(("print", _Expression(m[1], filters).whole()))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            var, found, values = (x.strip() for x in rest.partition(" in "))
            if not found or not var.isidentifier():
                raise TemplateError(f"cannot read {m[0]!r}")
            inner: list[Node] = []
            body.append(("for", var, _Expression(values, filters).whole(), inner))
            open_blocks.append(("for", None, inner))
        elif word == "if":
            inner = []
            branches = [(_Expression(rest, filters).whole(), inner)]
            body.append(("if", branches))
            open_blocks.append(("if", branches, inner))
        elif word in ("elif", "else") and open_blocks[-1][0] == "if":
            branches = open_blocks.pop()[1]
            inner = []
            branches.append((_Expression(rest, filters).whole() if word == "elif" else ("constant", True), inner))
            open_blocks.append(("if", branches, inner))
        elif word == "generation":
            inner = []
            body.append(("generation", inner))
            open_blocks.append(("generation", None, inner))
        elif word == "end" + open_blocks[-1][0] and len(open_blocks) > 1:
            open_blocks.pop()
        else:
            raise TemplateError(f"unexpected {m[0]!r}")
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]!r} is not closed")
    if at < len(source):
        root.append(("print", ("constant", source[at:])))
    return root


def _fold(node: Node, filters: Filters) -> Node:
    """The expression with every part that needs no variable worked out."""
    kind, *parts = node
    parts = [_fold(p, filters) if isinstance(p, tuple) else p for p in parts]
    inner = [p for p in parts if isinstance(p, tuple)]
    if kind not in ("constant", "name") and all(p[0] == "constant" for p in inner):
        return ("constant", _expression((kind, *parts), filters)({}))
    return (kind, *parts)


def fold(body: list[Node], filters: Filters) -> list[Node]:
    """The statements with constants worked out, neighbouring texts joined and branches that
    can never be taken left out."""
    out: list[Node] = []

    def add(node: Node) -> None:
        if node[0] == "print" and node[1][0] == "constant":
            text = _text(node[1][1])
            if out and out[-1][0] == "print" and out[-1][1][0] == "constant":
                text = out.pop()[1][1] + text
            node = ("print", ("constant", text))
        out.append(node)

    for node in body:
        if node[0] == "print":
            add(("print", _fold(node[1], filters)))
        elif node[0] == "for":
            add(("for", node[1], _fold(node[2], filters), fold(node[3], filters)))
        elif node[0] == "generation":
            add(("generation", fold(node[1], filters)))
        else:
            branches = []
            for condition, inner in node[1]:
                condition = _fold(condition, filters)
                if condition[0] == "constant" and not condition[1]:
                    continue
                branches.append((condition, fold(inner, filters)))
                if condition[0] == "constant":
                    break
            if branches and branches[0][0][0] == "constant":
                for x in branches[0][1]:
                    add(x)
            elif branches:
                add(("if", branches))
    return out


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(value: Any, key: Any) -> Any:
    if value is None:
        return None
    if not isinstance(value, Mapping):
        raise TemplateError("only mappings have items")
    return value.get(key)


def _expression(node: Node, filters: Filters) -> Callable[[Mapping[str, Any]], Any]:
    kind = node[0]
    if kind == "constant":
        return lambda env, v=node[1]: v
    if kind == "name":
        return lambda env, n=node[1]: env.get(n)
    if kind == "filter":
        a = _expression(node[2], filters)
        return lambda env, f=filters[node[1]]: f(a(env))
    if kind == "operation":
        a, b = (_expression(x, filters) for x in node[2:])
        return lambda env, f=_OPERATIONS[node[1]]: f(a(env), b(env))
    a = _expression(node[1], filters)
    if kind == "not":
        return lambda env: not a(env)
    b = _expression(node[2], filters)
    return {"item": lambda env: _item(a(env), b(env)), "and": lambda env: a(env) and b(env), "or": lambda env: a(env) or b(env)}[kind]


class Rendering:
    """Text as it grows, with the spans (in characters) of generated text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Step = Callable[[dict[str, Any], Rendering], None]


def _statements(body: list[Node], filters: Filters) -> Step:
    steps = [_statement(node, filters) for node in body]

    def run(env: dict[str, Any], out: Rendering) -> None:
        for step in steps:
            step(env, out)
    return run


def _statement(node: Node, filters: Filters) -> Step:
    kind = node[0]
    if kind == "print":
        value = _expression(node[1], filters)
        return lambda env, out: out.write(_text(value(env)))
    if kind == "for":
        values, inner = _expression(node[2], filters), _statements(node[3], filters)

        def loop(env: dict[str, Any], out: Rendering) -> None:
            for x in values(env) or ():
                inner({**env, node[1]: x}, out)
        return loop
    if kind == "generation":
        inner = _statements(node[1], filters)

        def generation(env: dict[str, Any], out: Rendering) -> None:
            start = out.length
            inner(env, out)
            out.spans.append((start, out.length))
        return generation
    branches = [(_expression(c, filters), _statements(b, filters)) for c, b in node[1]]

    def choose(env: dict[str, Any], out: Rendering) -> None:
        for condition, inner in branches:
            if condition(env):
                inner(env, out)
                return
    return choose


def compile_template(source: str, filters: Filters) -> Callable[[dict[str, Any]], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to (text, spans of generated text)."""
    run = _statements(fold(parse(source, filters), filters), filters)

    def render(env: dict[str, Any]) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        run(env, out)
        return "".join(out.parts), out.spans
    return render
