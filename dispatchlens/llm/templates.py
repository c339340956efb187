"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value, ``{% for x in xs %}`` repeats, ``{% if %}``, ``{% elif %}`` and ``{% else %}`` choose, and
``{% generation %}`` marks what a model is to learn. A dash inside a tag removes the white space on that side.

Values are literals, names, fields (``message.role``, ``message["role"]``), comparisons, ``and``, ``or``, ``not``, ``+`` and filters
(``text | trim``). A template can read what it is given and nothing else: there are no calls, and fields are looked up in mappings only.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

Scope = dict[str, Any]
#: Output comes in pieces: a text, and whether it lies between generation marks.
Piece = tuple[str, bool]

TAG = re.compile(r"(\{\{|\{%)(-?)\s*((?:\"[^\"]*\"|'[^']*'|(?!-?[%}]\}).)*?)\s*(-?)(\}\}|%\})", re.DOTALL)
TOKEN = re.compile(r"\s*(?:(\"[^\"]*\"|'[^']*'|\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()\[\]]))")
LITERALS = {"true": True, "false": False, "none": None}
WORDS = {"and", "or", "not", "in", *LITERALS}
FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """A template that can't be read, or that asks for something it wasn't given."""


@dataclass(frozen=True)
class Node:
    """A part of the syntax tree. Constants have their value in ``name``."""

    kind: str
    name: Any = None
    parts: tuple = field(default=())


class _Expression:
    """Reads one expression, weakest operators first."""

    def __init__(self, source: str) -> None:
        self.source, self.tokens, at = source, [], 0
        while at < len(source.rstrip()):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def next_is(self, *marks: str) -> str | None:
        """Step over the next token if it is one of ``marks``."""
        if self.tokens and (mark := self.tokens[0][2] or self.tokens[0][1]) in marks:
            self.tokens.pop(0)
            return mark
        return None

    def name(self) -> str:
        if not self.tokens or not self.tokens[0][1] or self.tokens[0][1] in WORDS:
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"too much in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.next_is("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.next_is("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.next_is("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while mark := self.next_is("==", "!=", "in"):
            node = Node(mark, None, (node, self.added()))
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.next_is("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.next_is("|"):
            node = Node("filter", self.name(), (node,))
        return node

    def value(self) -> Node:
        if self.next_is("("):
            node = self.either()
            self.close(")")
        elif self.tokens and self.tokens[0][0]:
            node = Node("constant", ast.literal_eval(self.tokens.pop(0)[0]))
        elif literal := self.next_is(*LITERALS):
            node = Node("constant", LITERALS[literal])
        else:
            node = Node("name", self.name())
        while mark := self.next_is(".", "["):
            key = Node("constant", self.name()) if mark == "." else self.either()
            if mark == "[":
                self.close("]")
            node = Node("field", None, (node, key))
        return node

    def close(self, mark: str) -> None:
        if not self.next_is(mark):
            raise TemplateError(f"{mark} is missing in {self.source!r}")


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    items: list[tuple[str, str]] = []
    at, strip = 0, False
    for found in TAG.finditer(source):
        kind, left, body, right, _ = found.groups()
        text = source[at : found.start()]
        text = text.lstrip() if strip else text
        items += [("text", text.rstrip() if left else text), ("value" if kind == "{{" else "tag", body)]
        at, strip = found.end(), bool(right)
    items.append(("text", source[at:].lstrip() if strip else source[at:]))
    if any(kind == "text" and re.search(r"\{\{|\{%", text) for kind, text in items):
        raise TemplateError("a tag isn't closed")
    node, end = _block(items, ())
    return node


def _block(items: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Node, str]:
    """Everything up to one of the tags ``ends``, which is returned as well."""
    parts = []
    while items:
        kind, body = items.pop(0)
        word, _, rest = body.partition(" ")
        if kind == "text":
            parts.append(Node("constant", body))
        elif kind == "value":
            parts.append(_Expression(body).whole())
        elif word in ends:
            return Node("block", None, tuple(parts)), body
        elif word == "for":
            head = _Expression(rest)
            name = head.name()
            if not head.next_is("in"):
                raise TemplateError(f"in is missing in {body!r}")
            items_of = head.whole()
            parts.append(Node("for", name, (items_of, _block(items, ("endfor",))[0])))
        elif word == "if":
            parts.append(_choice(items, rest))
        elif body == "generation":
            parts.append(Node("generation", None, (_block(items, ("endgeneration",))[0],)))
        else:
            raise TemplateError(f"unknown tag {body!r}")
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return Node("block", None, tuple(parts)), ""


def _choice(items: list[tuple[str, str]], condition: str) -> Node:
    then, end = _block(items, ("elif", "else", "endif"))
    otherwise = Node("block")
    if end.startswith("elif "):
        otherwise = _choice(items, end.removeprefix("elif "))
    elif end == "else":
        otherwise = _block(items, ("endif",))[0]
    return Node("if", None, (_Expression(condition).whole(), then, otherwise))


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """Work out what doesn't depend on the input: constant values, choices between blocks, and texts side by side."""
    parts = tuple(fold(part, filters) for part in node.parts)
    node = Node(node.kind, node.name, parts)
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].name else parts[2]
    if node.kind == "block":
        flat: list[Node] = []
        for part in (p for part in parts for p in (part.parts if part.kind == "block" else (part,))):
            if part.kind == flat[-1].kind == "constant" if flat else False:
                flat[-1] = Node("constant", _text(flat[-1].name) + _text(part.name))
            elif part != Node("constant", ""):
                flat.append(part)
        return Node("block", None, tuple(flat))
    if node.kind not in ("constant", "name", "for", "if", "generation") and all(p.kind == "constant" for p in parts):
        return Node("constant", _value(node, filters)({}))
    return node


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Any]:
    """A closure that works out an expression."""
    name = node.name
    if node.kind == "constant":
        return lambda scope: name
    if node.kind == "name":

        def look_up(scope: Scope) -> Any:
            if name not in scope:
                raise TemplateError(f"{name} isn't given")
            return scope[name]

        return look_up
    of = [_value(part, filters) for part in node.parts]
    first, last = of[0], of[-1]
    if node.kind == "filter":
        if name not in filters:
            raise TemplateError(f"unknown filter {name}")
        change = filters[name]
        return lambda scope: change(_text(first(scope)))
    if node.kind == "field":

        def read(scope: Scope) -> Any:
            found = first(scope)
            if not isinstance(found, Mapping):
                raise TemplateError(f"no fields in a {type(found).__name__}")
            return found.get(last(scope))

        return read
    return {
        "or": lambda scope: first(scope) or last(scope),
        "and": lambda scope: first(scope) and last(scope),
        "not": lambda scope: not first(scope),
        "==": lambda scope: first(scope) == last(scope),
        "!=": lambda scope: first(scope) != last(scope),
        "in": lambda scope: first(scope) in (last(scope) or ()),
        "+": lambda scope: _text(first(scope)) + _text(last(scope)),
    }[node.kind]


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]], learnt: bool = False) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that writes a part of the template."""
    if node.kind == "block":
        writers = [_writer(part, filters, learnt) for part in node.parts]

        def write_all(scope: Scope) -> Iterator[Piece]:
            for write in writers:
                yield from write(scope)

        return write_all
    if node.kind == "generation":
        return _writer(node.parts[0], filters, True)
    if node.kind == "if":
        condition, (then, otherwise) = _value(node.parts[0], filters), (_writer(part, filters, learnt) for part in node.parts[1:])
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    if node.kind == "for":
        items_of, write, name = _value(node.parts[0], filters), _writer(node.parts[1], filters, learnt), node.name

        def repeat(scope: Scope) -> Iterator[Piece]:
            items, missing = iter(items_of(scope) or ()), object()
            item, index = next(items, missing), 0
            while item is not missing:
                following = next(items, missing)
                yield from write(scope | {name: item, "loop": {"index": index + 1, "index0": index, "first": not index, "last": following is missing}})
                item, index = following, index + 1

        return repeat
    value = _value(node, filters)
    return lambda scope: iter([(_text(value(scope)), learnt)])


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that writes the template for the values given to it by name, piece by piece.

    Sequences may be iterators: a loop reads them one item ahead, so that long ones needn't fit in memory.
    """
    known = FILTERS | dict(filters or {})
    write = _writer(fold(parse(source), known), known)
    return lambda **given: write(given)


def render(write: Callable[..., Iterator[Piece]], **given: Iterable) -> tuple[str, list[tuple[int, int]]]:
    """The whole text of a compiled template, and where the parts between generation marks start and end."""
    pieces, marks, at = [], [], 0
    for text, learnt in write(**given):
        pieces.append(text)
        if learnt and text:
            marks.append((at, at + len(text)))
        at += len(text)
    return "".join(pieces), marks
