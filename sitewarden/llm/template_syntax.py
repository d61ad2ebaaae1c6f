"""Parser and AST for chat templates, which use a small, restricted subset of Jinja syntax.

Statements are ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``, ``{% for name in list %}``,
``{% set name = value %}``, ``{% generation %}`` and ``{# comments #}``. A dash inside a tag delimiter strips whitespace
on that side. Expressions are literals, lists, variables, ``a.b``, ``a[b]``, ``a | filter(...)``, ``+ - % ~``,
comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. Calls, imports and macros are not supported.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{STRING}|[^'\"])*?\}}\}}|\{{%(?:{STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)
TOKEN_PATTERN = re.compile(rf"{STRING}|\w+|[=!<>]=|\S")

LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not in")
BINDING_POWER = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(COMPARISONS, 3),
    "+": 4,
    "-": 4,
    "~": 5,
    "%": 6,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter application. Filter names are prefixed with ``|``."""

    operation: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression, also used to represent ``and`` and ``or``."""

    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Block


@dataclass(frozen=True)
class Generation:
    """A block whose output the model is trained to produce."""

    body: Block


Expression = Constant | Variable | Apply | Conditional
Statement = Output | Assign | If | For | Generation
Block = tuple[Statement, ...]


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    block, _, _ = _block(_split_segments(source), ())
    return block


def _split_segments(source: str) -> Iterator[tuple[str, str]]:
    """Yield (opening delimiter, content) pairs. The delimiter is "" for plain text."""
    position, trim_next = 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        content = tag[0][2:-2] if tag else ""
        text = text.lstrip() if trim_next else text
        yield "", text.rstrip() if content.startswith("-") else text
        if tag:
            yield tag[0][:2], content.removeprefix("-").removesuffix("-")
            position = tag.end()
            trim_next = content.endswith("-")


def _block(
    segments: Iterator[tuple[str, str]], end_keywords: tuple[str, ...]
) -> tuple[Block, str, _TagParser | None]:
    """Parse up to one of ``end_keywords``. Return the statements, that keyword and the parser for its tag."""
    statements: list[Statement] = []
    for delimiter, content in segments:
        if not delimiter:
            statements.append(Output(Constant(content)))
        elif delimiter == "{{":
            statements.append(Output(_TagParser(content).last_expression()))
        elif delimiter == "{%":
            parser = _TagParser(content)
            keyword = parser.name()
            if keyword in end_keywords:
                if keyword != "elif":
                    parser.expect("")
                return tuple(statements), keyword, parser
            statements.append(_parse_statement(keyword, parser, segments))
    if end_keywords:
        raise TemplateError(f"missing {end_keywords[-1]}")
    return tuple(statements), "", None


def _parse_statement(
    keyword: str, parser: _TagParser, segments: Iterator[tuple[str, str]]
) -> Statement:
    match keyword:
        case "set":
            name = parser.name()
            parser.expect("=")
            return Assign(name, parser.last_expression())
        case "for":
            name = parser.name()
            parser.expect("in")
            return For(name, parser.last_expression(), _block(segments, ("endfor",))[0])
        case "generation":
            parser.expect("")
            return Generation(_block(segments, ("endgeneration",))[0])
        case "if":
            test = parser.last_expression()
            then, end_keyword, end_tag_parser = _block(
                segments, ("elif", "else", "endif")
            )
            if end_keyword == "elif":
                return If(
                    test, then, (_parse_statement("if", end_tag_parser, segments),)
                )
            return If(
                test,
                then,
                _block(segments, ("endif",))[0] if end_keyword == "else" else (),
            )
    raise TemplateError(f"unexpected {keyword!r}")


class _TagParser:
    """Precedence-climbing parser for the content of one tag. An empty token marks the end of input."""

    def __init__(self, content: str) -> None:
        self._content = content
        self._tokens = deque([*TOKEN_PATTERN.findall(content), ""])

    def accept(self, token: str) -> bool:
        matched = self._tokens[0] == token
        if matched:
            self._tokens.popleft()
        return matched

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self._error(repr(token) if token else "the end of the tag")

    def name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise self._error("a name")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect("")
        return value

    def _error(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected} but found {self._tokens[0]!r} in {self._content!r}"
        )

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        test = self._binary(0)
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _binary(self, min_power: int) -> Expression:
        left = (
            Apply("not", (self._binary(BINDING_POWER["and"]),))
            if self.accept("not")
            else self._postfix()
        )
        while (
            BINDING_POWER.get(
                operator := "not in" if self._tokens[0] == "not" else self._tokens[0], 0
            )
            > min_power
        ):
            for token in operator.split():
                self.expect(token)
            right = self._binary(BINDING_POWER[operator])
            if operator in ("and", "or"):
                left = (
                    Conditional(left, right, left)
                    if operator == "and"
                    else Conditional(left, left, right)
                )
            else:
                left = Apply(operator, (left, right))
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while True:
            if self.accept("."):
                value = Apply("item", (value, Constant(self.name())))
            elif self.accept("["):
                value = Apply("item", (value, self._expression()))
                self.expect("]")
            elif self.accept("|"):
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._list(")") if self.accept("(") else ())),
                )
            else:
                return value

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._list("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._atom()))
        if re.fullmatch(f"{STRING}|0|[1-9][0-9]*", self._tokens[0]):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self.name()
        return Constant(LITERALS[name]) if name in LITERALS else Variable(name)

    def _list(self, end_token: str) -> tuple[Expression, ...]:
        items: list[Expression] = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
