"""Compile chat templates by folding constants and converting the remaining AST to nested Python closures.

Templates are sandboxed by the ``OPERATIONS`` allowlist. They only see strings, numbers, lists and dicts, and ``a.b``
is a dict lookup, so they cannot access attributes of Python objects.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from sitewarden.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

MESSAGES = Variable("messages")


def escape(text: str) -> str:
    r"""Escape the control string prefix ``<|`` as ``<\|``. Already escaped prefixes gain one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Escape newlines and backslashes so that the text fits on a single line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(text: str) -> str:
    """Reverse ``one_line``."""
    return re.sub(r"\\([\\n])", lambda match: match[1].replace("n", "\n"), text)


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, (str, tuple, list))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, modulus: operator.index(number) % modulus,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "item": _get_item,
    "list": lambda *items: items,
    "|default": lambda value, fallback: fallback if value is None else value,
    "|escape": lambda value: escape(_to_text(value)),
    "|join": lambda items, separator="": _to_text(separator).join(map(_to_text, items)),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|one_line": lambda value: one_line(_to_text(value)),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|title": lambda value: _to_text(value).title(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the (start, end) code point offsets of generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.parts)


Scope = dict[str, object]
RenderStep = Callable[[Scope, RenderBuffer], None]


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template, split into the steps that run before, inside and after the message loop."""

    head: RenderStep
    message_name: str
    body: RenderStep
    tail: RenderStep

    def render(
        self, messages: Sequence[dict], first_index: int = 0, is_end: bool = True
    ) -> RenderBuffer:
        """Render a conversation, or the chunk starting at ``first_index``. Chunks concatenate to the full output."""
        scope, output = {}, RenderBuffer()
        self.head(scope, RenderBuffer() if first_index else output)
        for i, message in enumerate(messages):
            loop = _make_loop_context(
                first_index + i, is_end and i == len(messages) - 1
            )
            self.body({**scope, self.message_name: message, "loop": loop}, output)
        if is_end:
            self.tail(scope, output)
        return output


def compile_template(source: str, **constants: object) -> ChatTemplate:
    """Compile a template with the given ``constants``, such as control strings and flags.

    ``messages`` must be referenced exactly once, by a top-level loop, so that a very long conversation can be rendered
    across several tasks. Unknown variables and filters raise at compile time rather than while rendering a row.
    """
    block = fold(parse(source), constants)
    loop_indices = [
        i
        for i, statement in enumerate(block)
        if isinstance(statement, For) and statement.items == MESSAGES
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a chat template needs exactly one top-level loop over messages"
        )
    loop = block[loop_indices[0]]
    defined_names = set()
    head = _compile_block(block[: loop_indices[0]], defined_names)
    body = _compile_block(loop.body, defined_names | {loop.name, "loop"})
    return ChatTemplate(
        head,
        loop.name,
        body,
        _compile_block(block[loop_indices[0] + 1 :], defined_names),
    )


def fold(block: Block, constants: Mapping[str, object]) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal output."""
    folded: list[Statement] = []
    for statement in _fold_statements(block, dict(constants)):
        match statement, folded[-1:]:
            case Output(Constant(None | "")), _:
                pass
            case Output(Constant(value)), [Output(Constant(previous))]:
                folded[-1] = Output(Constant(_to_text(previous) + _to_text(value)))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statements(block: Block, constants: Scope) -> Iterator[Statement]:
    """Yield folded statements. Assignments update ``constants`` in place; a non-constant value removes the name."""
    for statement in block:
        match statement:
            case Output(value):
                yield Output(_fold_expression(value, constants))
            case Assign(name, value):
                value = _fold_expression(value, constants)
                constants.pop(name, None)
                if isinstance(value, Constant):
                    constants[name] = value.value
                yield Assign(name, value)
            case If(test, then, otherwise) if isinstance(
                folded_test := _fold_expression(test, constants), Constant
            ):
                yield from _fold_statements(
                    then if folded_test.value else otherwise, constants
                )
            case If(test, then, otherwise):
                yield from _unbind_constants(then + otherwise, constants)
                yield If(
                    _fold_expression(test, constants),
                    fold(then, constants),
                    fold(otherwise, constants),
                )
            case Generation(body):
                yield from _unbind_constants(body, constants)
                yield Generation(fold(body, constants))
            case For(name, items, body):
                outer_constants = {
                    key: value
                    for key, value in constants.items()
                    if key not in (name, "loop")
                }
                yield For(
                    name,
                    _fold_expression(items, constants),
                    fold(body, outer_constants),
                )


def _unbind_constants(block: Block, constants: Scope) -> Iterator[Assign]:
    """Remove names that ``block`` may reassign from ``constants``, yielding a runtime assignment for each."""
    for statement in block:
        match statement:
            case Assign(name, _) if name in constants:
                yield Assign(name, Constant(constants.pop(name)))
            case If(_, then, otherwise):
                yield from _unbind_constants(then + otherwise, constants)
            case Generation(body):
                yield from _unbind_constants(body, constants)


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
        case Apply(operation, arguments):
            folded = Apply(
                operation,
                tuple(_fold_expression(argument, constants) for argument in arguments),
            )
            if not all(isinstance(argument, Constant) for argument in folded.arguments):
                return folded
            try:
                return Constant(_compile_expression(folded, set())({}))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"cannot apply {operation}: {error}") from error
    return expression


def _compile_expression(
    expression: Expression, defined_names: set[str]
) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name) if name in defined_names:
            return lambda scope: scope.get(name)
        case Conditional():
            test, then, otherwise = (
                _compile_expression(child, defined_names)
                for child in vars(expression).values()
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Apply(operation, arguments) if operation in OPERATIONS:
            function = OPERATIONS[operation]
            getters = [_compile_expression(arg, defined_names) for arg in arguments]
            return lambda scope: function(*[getter(scope) for getter in getters])
        case Variable(name) | Apply(name, _):
            raise TemplateError(f"{name} is not available here")


def _compile_block(block: Block, defined_names: set[str]) -> RenderStep:
    steps = [_compile_statement(statement, defined_names) for statement in block]

    def render_block(scope: Scope, output: RenderBuffer) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(statement: Statement, defined_names: set[str]) -> RenderStep:
    match statement:
        case Output(value):
            return _make_output_step(_compile_expression(value, defined_names))
        case Assign(name, value):
            get_value = _compile_expression(value, defined_names)
            defined_names.add(name)
            return lambda scope, output: scope.update({name: get_value(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test, defined_names)
            then_step = _compile_block(then, defined_names)
            else_step = _compile_block(otherwise, defined_names)
            return lambda scope, output: (then_step if condition(scope) else else_step)(
                scope, output
            )
        case For(name, items, body):
            return _make_loop_step(
                name,
                _compile_expression(items, defined_names),
                _compile_block(body, defined_names | {name, "loop"}),
            )
        case Generation(body):
            return _make_generation_step(_compile_block(body, defined_names))


def _make_output_step(get_value: Callable[[Scope], object]) -> RenderStep:
    def render_output(scope: Scope, output: RenderBuffer) -> None:
        text = _to_text(get_value(scope))
        output.parts.append(text)
        output.length += len(text)

    return render_output


def _make_loop_step(
    name: str, get_items: Callable[[Scope], object], body: RenderStep
) -> RenderStep:
    def render_loop(scope: Scope, output: RenderBuffer) -> None:
        items = get_items(scope) or ()
        for index, item in enumerate(items):
            body(
                {
                    **scope,
                    name: item,
                    "loop": _make_loop_context(index, index == len(items) - 1),
                },
                output,
            )

    return render_loop


def _make_generation_step(body: RenderStep) -> RenderStep:
    def render_generation(scope: Scope, output: RenderBuffer) -> None:
        start = output.length
        n_spans = len(output.loss_spans)
        body(scope, output)
        output.loss_spans[n_spans:] = [(start, output.length)]

    return render_generation


def _make_loop_context(index: int, is_last: bool) -> Scope:
    return {"index0": index, "index": index + 1, "first": index == 0, "last": is_last}
