"""Chat formatting with a compiled template.

A small sandboxed template language is parsed into a syntax tree, constants
are folded, and the tree becomes nested Python closures that render a
conversation.  Templates see only the variables they are given: there are no
calls, imports or attribute access beyond keys of mappings.

    {{ expression }}                 insert a value
    {% for m in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that a model learns to write

Expressions know strings, integers, names, ``a.key``, ``==``, ``!=``, ``+``,
``not``, ``and``, ``or`` and the filters ``trim``, ``upper``, ``lower`` and
``escape``.  ``escape`` makes control strings inside a text harmless and can
be undone, so the conversation can be read back from the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings of the template below and of other chat formats in use; a
# text must never contain one unescaped.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)

_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(\\*){re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string.

    Control strings that already carry backslashes get one more, so
    :func:`unescape` restores every text exactly.
    """
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape}


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Output:
    """Rendered pieces and the ranges (start, end) of learned text."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_BLOCK = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))")


def _tokens(source: str) -> list[tuple[str, object]]:
    out: list[tuple[str, object]] = []
    at = 0
    source = source.strip()
    while at < len(source):
        m = _TOKEN.match(source, at)
        if not m:
            raise TemplateError(f"unexpected {source[at:at + 20]!r}")
        text, number, name, sign = m.groups()
        if text is not None:
            out.append(("value", re.sub(r"\\(.)", lambda x: {"n": "\n", "t": "\t"}.get(x[1], x[1]), text[1:-1])))
        elif number is not None:
            out.append(("value", int(number)))
        else:
            out.append(("name", name) if name else ("sign", sign))
        at = m.end()
    return out


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens = _tokens(source)

    def parse(self) -> tuple:
        tree = self.any_of()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def accept(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "value" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def any_of(self) -> tuple:
        left = self.all_of()
        while self.accept("or"):
            left = ("or", left, self.all_of())
        return left

    def all_of(self) -> tuple:
        left = self.negated()
        while self.accept("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.accept("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        while sign := self.accept("==", "!="):
            left = (sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.accept("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        tree = self.atom()
        while True:
            if self.accept("."):
                tree = ("key", tree, self.word())
            elif self.accept("|"):
                name = self.word()
                if name not in FILTERS:
                    raise TemplateError(f"unknown filter {name!r}")
                tree = ("filter", tree, name)
            else:
                return tree

    def word(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def atom(self) -> tuple:
        if self.accept("("):
            tree = self.any_of()
            if not self.accept(")"):
                raise TemplateError("')' is missing")
            return tree
        if not self.tokens or self.tokens[0][0] == "sign":
            raise TemplateError("an expression is missing")
        kind, value = self.tokens.pop(0)
        return ("const", value) if kind == "value" else ("var", value)


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _BLOCK.finditer(source):
        parts.append(("text", source[at:m.start()]))
        parts.append(("insert", m[1]) if m[1] is not None else ("tag", m[2].strip()))
        at = m.end()
    parts.append(("text", source[at:]))
    tree, stop = _body(parts, ())
    if stop:
        raise TemplateError(f"unexpected {stop!r}")
    return tree


def _body(parts: list[tuple[str, str]], ends: Sequence[str]) -> tuple[tuple, str]:
    """The nodes up to one of the tags in ``ends``, and that tag."""
    nodes: list[tuple] = []
    while parts:
        kind, value = parts.pop(0)
        if kind == "text":
            nodes.append(("insert", ("const", value)))
        elif kind == "insert":
            nodes.append(("insert", _Expression(value).parse()))
        else:
            word = value.split(None, 1)[0] if value else ""
            if word in ends:
                return ("body", nodes), value
            if word == "for":
                m = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", value, re.S)
                if not m:
                    raise TemplateError(f"malformed {value!r}")
                body, _ = _body(parts, ("endfor",))
                nodes.append(("for", m[1], _Expression(m[2]).parse(), body))
            elif word == "if":
                nodes.append(_branches(parts, value[2:]))
            elif word == "generation":
                body, _ = _body(parts, ("endgeneration",))
                nodes.append(("generation", body))
            else:
                raise TemplateError(f"unexpected {value!r}")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return ("body", nodes), ""


def _branches(parts: list[tuple[str, str]], condition: str) -> tuple:
    body, stop = _body(parts, ("elif", "else", "endif"))
    if stop.startswith("elif"):
        other = _branches(parts, stop[4:])
    elif stop.startswith("else"):
        other, _ = _body(parts, ("endif",))
    else:
        other = ("body", [])
    return ("if", _Expression(condition).parse(), body, other)


_BINARY: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def fold(node: tuple) -> tuple:
    """Compute constant expressions, choose constant branches and join neighbouring constant texts."""
    kind = node[0]
    if kind in _BINARY:
        a, b = fold(node[1]), fold(node[2])
        return ("const", _BINARY[kind](a[1], b[1])) if a[0] == b[0] == "const" else (kind, a, b)
    if kind in ("not", "filter"):
        a = fold(node[1])
        if a[0] != "const":
            return (kind, a, *node[2:])
        return ("const", not a[1] if kind == "not" else FILTERS[node[2]](str(a[1])))
    if kind == "key":
        return ("key", fold(node[1]), node[2])
    if kind == "insert":
        return ("insert", fold(node[1]))
    if kind == "generation":
        return ("generation", fold(node[1]))
    if kind == "for":
        return ("for", node[1], fold(node[2]), fold(node[3]))
    if kind == "if":
        test, yes, no = map(fold, node[1:])
        return (yes if test[1] else no) if test[0] == "const" else ("if", test, yes, no)
    if kind == "body":
        out: list[tuple] = []
        for child in map(fold, node[1]):
            for x in child[1] if child[0] == "body" else [child]:
                if x[0] == "insert" and x[1][0] == "const":
                    text = "" if x[1][1] is None else str(x[1][1])
                    if out and out[-1][0] == "insert" and out[-1][1][0] == "const":
                        text = out.pop()[1][1] + text
                    x = ("insert", ("const", text))
                out.append(x)
        return ("body", [x for x in out if x != ("insert", ("const", ""))])
    return node


def _value(node: tuple) -> Callable[[dict], object]:
    """A closure that computes an expression from the variables in scope."""
    kind = node[0]
    if kind == "const":
        return lambda scope: node[1]
    if kind == "var":
        return lambda scope: scope.get(node[1])
    a = _value(node[1])
    if kind == "key":
        return lambda scope: v.get(node[2]) if isinstance(v := a(scope), dict) else None
    if kind == "filter":
        apply = FILTERS[node[2]]
        return lambda scope: apply("" if (v := a(scope)) is None else str(v))
    if kind == "not":
        return lambda scope: not a(scope)
    b = _value(node[2])
    if kind == "and":
        return lambda scope: a(scope) and b(scope)
    if kind == "or":
        return lambda scope: a(scope) or b(scope)
    apply = _BINARY[kind]
    return lambda scope: apply(a(scope), b(scope))


def _writer(node: tuple) -> Callable[[dict, Output], None]:
    """A closure that renders a node."""
    kind = node[0]
    if kind == "insert":
        value = _value(node[1])
        return lambda scope, out: out.add("" if (v := value(scope)) is None else str(v))
    if kind == "body":
        steps = [_writer(x) for x in node[1]]

        def body(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)
        return body
    if kind == "for":
        items, inner = _value(node[2]), _writer(node[3])

        def loop(scope: dict, out: Output) -> None:
            for item in items(scope) or ():
                inner({**scope, node[1]: item}, out)
        return loop
    if kind == "if":
        test, yes, no = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda scope, out: (yes if test(scope) else no)(scope, out)
    inner = _writer(node[1])

    def generation(scope: dict, out: Output) -> None:
        start = out.length
        inner(scope, out)
        out.learned.append((start, out.length))
    return generation


def compile_template(source: str) -> Callable[..., Output]:
    """A function that renders the template with the variables it is called with."""
    write = _writer(fold(parse(source)))

    def render(**variables: object) -> Output:
        out = Output()
        write(variables, out)
        return out
    return render


FORMATTED = "conv_id bigint, n_turns bigint, formatted string, learned array<struct<start:bigint,end:bigint>>"


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Turns follow their number, then role and text; NULL numbers come first,
    NULL roles and texts count as empty.  Repeated rows are repeated turns.
    ``learned`` holds the ranges of ``formatted``, in code points, that a
    model is trained to write.
    """
    part = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", part("role"), part("text")))).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = compile_template(template)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                done = [fill(messages=x) for x in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([len(x) for x in rows.column(1)], pa.int64()),
                    pa.array(["".join(x.pieces) for x in done]),
                    pa.array([[{"start": a, "end": b} for a, b in x.learned] for x in done],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["conv_id", "n_turns", "formatted", "learned"])

    return grouped.mapInArrow(render, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that the standard template rendered."""
    turns = [x.split("<|im_sep|>", 1) for x in formatted.replace("<|im_start|>", "").split("<|im_end|>")[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]
