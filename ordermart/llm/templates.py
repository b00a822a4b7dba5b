"""A compiler for chat templates, in a sandboxed subset of the Jinja syntax.

A template has one top-level ``{% for message in messages %}`` loop, with optional text before and
after it. The supported tags are ``{{ value }}``, ``if``, ``elif``, ``else`` and ``generation``,
which marks the text a model is trained on. ``{# comments #}`` are ignored. A ``-`` just inside a
tag delimiter strips the whitespace on that side of the tag.

Expressions are strings, integers, the given constants and the ``VARIABLES``, with ``+``, ``-``,
``%``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if b else c`` and ``value | filter``. As
in Jinja, a filter binds more tightly than any operator. All other syntax is rejected, so a template
cannot access arbitrary attributes, call functions or define additional loops.

Compilation parses the source into a syntax tree, applies constant folding, and converts the result
into closures.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

VARIABLES = frozenset(
    {"message.role", "message.content"}
    | {"loop.index", "loop.index0", "loop.first", "loop.last", "loop.length"}
)
FILTERS = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}

Scope = Mapping[str, Any]
Output = list[tuple[str, bool]]
"""Rendered text segments, each with a flag that is true inside a generation block."""
Renderer = Callable[[Scope, Output], None]

_STRING_PATTERN = r"'(?:\\.|[^'\\])*'" + r'|"(?:\\.|[^"\\])*"'
_TAG_PATTERN = re.compile(
    r"\{(?P<kind>[{%]|(?P<comment>#))(?P<strip_before>-?)"
    rf"""(?P<content>(?(comment).|(?:{_STRING_PATTERN}|[^'"]))*?)"""
    r"(?P<strip_after>-?)(?(comment)#|[%}])\}",
    re.DOTALL,
)
_STRING_OR_FILTER_PATTERN = re.compile(rf"{_STRING_PATTERN}|\|\s*(?P<filter>\w+)")


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time, including literal text."""

    value: Any


@dataclass(frozen=True)
class Variable:
    """A reference to one of the ``VARIABLES``."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: Callable[..., Any]
    operands: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional branch between two expressions or blocks."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order. ``generated`` marks a generation block."""

    parts: tuple[Node, ...] = ()
    generated: bool = False


Node = Constant | Variable | Apply | Conditional | Block


class Template(NamedTuple):
    """Compiled renderers for the text before the loop, each message, and the text after it."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


def compile_template(
    source: str, constants: Scope | None = None, filters: Scope | None = None
) -> Template:
    """Compile ``source`` with named ``constants`` and extra ``filters``, which must be pure."""
    return Template(
        *(_compile_renderer(fold(tree)) for tree in parse(source, constants, filters))
    )


def parse(
    source: str, constants: Scope | None = None, filters: Scope | None = None
) -> tuple[Block, Block, Block]:
    """Parse ``source`` into syntax trees for the opening, the loop body and the closing."""
    all_constants = {"true": True, "false": False, **(constants or {})}
    parser = _Parser(_tokenize(source), all_constants, {**FILTERS, **(filters or {})})
    opening, loop = parser.block(frozenset(), "for")
    if loop.split() != ["for", "message", "in", "messages"]:
        raise TemplateError("The only loop is 'for message in messages'.")
    return opening, parser.block(VARIABLES, "endfor")[0], parser.block(frozenset())[0]


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Apply(function, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"A constant expression fails: {error}") from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts, generated):
            merged: list[Node] = []
            for part in map(fold, parts):
                is_plain_block = isinstance(part, Block) and not part.generated
                for item in part.parts if is_plain_block else [part]:
                    if (
                        merged
                        and isinstance(item, Constant)
                        and isinstance(merged[-1], Constant)
                    ):
                        item = Constant(f"{merged.pop().value}{item.value}")
                    merged.append(item)
            return Block(tuple(merged), generated)
    return node


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` tokens of kind ``text``, ``{`` (value) or ``%`` (statement)."""
    position, strip_next = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if any(delimiter in text for delimiter in ("{{", "{%", "{#")):
            raise TemplateError("A tag is not closed.")
        text = text.lstrip() if strip_next else text
        if text := text.rstrip() if tag and tag["strip_before"] else text:
            yield "text", text
        if tag:
            if not tag["comment"]:
                yield tag["kind"], tag["content"].strip()
            position = tag.end()
            strip_next = bool(tag["strip_after"])


def _to_python_syntax(expression: str) -> str:
    """Rewrite ``value | name`` as ``value[::name]`` to give filters the correct precedence."""
    return _STRING_OR_FILTER_PATTERN.sub(
        lambda match: f"[::{match['filter']}]" if match["filter"] else match[0],
        f"({expression})",
    )


def _integer_mod(left: int, right: int) -> int:
    """Apply ``%`` to integers only, since string formatting could produce unbounded output."""
    return operator.index(left) % right


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: _integer_mod,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


@dataclass(frozen=True)
class _Parser:
    tokens: Iterator[tuple[str, str]]
    constants: Scope
    filters: Scope

    def block(self, variables: frozenset[str], *end_keywords: str) -> tuple[Block, str]:
        """Parse up to one of ``end_keywords``; return the block and its terminating statement."""
        parts: list[Node] = []
        for kind, content in self.tokens:
            keyword = re.match(r"\w*", content)[0]
            if kind == "text":
                parts.append(Constant(content))
            elif kind == "{":
                parts.append(self._expression(content, variables))
            elif keyword in end_keywords:
                return Block(tuple(parts)), content
            elif keyword == "if":
                parts.append(self._branches(content.removeprefix("if"), variables))
            elif content == "generation":
                parts.append(
                    Block(
                        self.block(variables, "endgeneration")[0].parts, generated=True
                    )
                )
            else:
                raise TemplateError(f"'{content}' is not allowed here.")
        if end_keywords:
            raise TemplateError(f"'{end_keywords[-1]}' is missing.")
        return Block(tuple(parts)), ""

    def _branches(self, condition: str, variables: frozenset[str]) -> Conditional:
        test = self._expression(condition, variables)
        then, end_tag = self.block(variables, "elif", "else", "endif")
        if end_tag.startswith("elif"):
            return Conditional(
                test, then, self._branches(end_tag.removeprefix("elif"), variables)
            )
        return Conditional(
            test,
            then,
            self.block(variables, "endif")[0] if end_tag == "else" else Block(),
        )

    def _expression(self, text: str, variables: frozenset[str]) -> Node:
        def convert(node: ast.expr) -> Node:
            match node:
                case ast.Constant(str() | int() as value):
                    return Constant(value)
                case ast.Name(name) if name in self.constants:
                    return Constant(self.constants[name])
                case ast.Attribute(ast.Name(obj), field) | ast.Subscript(
                    ast.Name(obj), ast.Constant(field)
                ) if (f"{obj}.{field}" in variables):
                    return Variable(f"{obj}.{field}")
                case ast.Subscript(value, ast.Slice(None, None, ast.Name(name))):
                    if name not in self.filters:
                        raise TemplateError(f"There is no filter '{name}'.")
                    return Apply(self.filters[name], (convert(value),))
                case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                    type(op) in _OPERATORS
                ):
                    return Apply(_OPERATORS[type(op)], (convert(left), convert(right)))
                case ast.UnaryOp(ast.Not(), value):
                    return Apply(operator.not_, (convert(value),))
                case ast.BoolOp(_, [last]):
                    return convert(last)
                case ast.BoolOp(ast.And() as op, [first, *rest]):
                    return Conditional(
                        convert(first), convert(ast.BoolOp(op, rest)), convert(first)
                    )
                case ast.BoolOp(ast.Or() as op, [first, *rest]):
                    return Conditional(
                        convert(first), convert(first), convert(ast.BoolOp(op, rest))
                    )
                case ast.IfExp(test, then, otherwise):
                    return Conditional(convert(test), convert(then), convert(otherwise))
                case ast.List(items) | ast.Tuple(items):
                    return Apply(lambda *values: values, tuple(map(convert, items)))
            raise TemplateError(f"'{ast.unparse(node)}' is not allowed here.")

        try:
            return convert(ast.parse(_to_python_syntax(text), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"'{text}' is not an expression.") from error


def _compile_evaluator(node: Node) -> Callable[[Scope], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Apply(function, operands):
            evaluators = [_compile_evaluator(operand) for operand in operands]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
    test, then, otherwise = map(
        _compile_evaluator, (node.test, node.then, node.otherwise)
    )
    return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _compile_renderer(node: Node, generated: bool = False) -> Renderer:
    if isinstance(node, Block):
        renderers = [
            _compile_renderer(part, generated or node.generated) for part in node.parts
        ]

        def render_block(scope: Scope, output: Output) -> None:
            for render in renderers:
                render(scope, output)

        return render_block
    if isinstance(node, Conditional):
        test = _compile_evaluator(node.test)
        then = _compile_renderer(node.then, generated)
        otherwise = _compile_renderer(node.otherwise, generated)
        return lambda scope, output: (then if test(scope) else otherwise)(scope, output)
    evaluate = _compile_evaluator(node)
    return lambda scope, output: output.append((str(evaluate(scope)), generated))
