"""Compile chat templates to closures and format conversations with them.

The language has text, ``{{ expression }}``, ``{% for x in messages %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, which marks
what a model learns to say.  Expressions have strings, numbers, names,
``x.field``, ``+ == != and or not``, parentheses and the filters in
:data:`FILTERS`.  A template can reach nothing but the conversation: there are no
calls, no other attributes and no assignments.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
SIGNS = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+.|()]))""")


def escape(text: str) -> str:
    """Put a backslash before every backslash, ``<`` and ``"``, so that no text can look like a control string."""
    return re.sub(r'([\\<"])', r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[object], object]] = {
    "escape": lambda x: escape(str(x)), "trim": lambda x: str(x).strip(), "upper": lambda x: str(x).upper(),
    "lower": lambda x: str(x).lower(), "length": lambda x: len(str(x)),
}


@dataclass(frozen=True)
class Value:
    """A literal; folding turns every expression without names into one."""
    value: object


@dataclass(frozen=True)
class Name:
    name: str
    field: str | None = None


@dataclass(frozen=True)
class Operation:
    sign: str
    parts: tuple


@dataclass(frozen=True)
class Output:
    expression: object


@dataclass(frozen=True)
class Branch:
    condition: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATIONS: dict[str, Callable[..., object]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}",
    **{f"|{name}": f for name, f in FILTERS.items()},
}


class Parser:
    """Recursive descent over the template's marks and, inside each, over its signs."""

    def __init__(self, source: str) -> None:
        self.pieces: list[tuple[str, str]] = []
        at = 0
        for m in MARKS.finditer(source):
            self.pieces += [("text", source[at:m.start()])] * (m.start() > at)
            self.pieces.append(("output", m[1]) if m[1] is not None else ("tag", m[2].strip()))
            at = m.end()
        self.pieces += [("text", source[at:])] * (at < len(source))
        self.pieces.reverse()

    def template(self) -> tuple:
        body, end = self.block(())
        return body

    def block(self, ends: tuple[str, ...]) -> tuple[tuple, str]:
        body = []
        while self.pieces:
            kind, content = self.pieces.pop()
            if kind == "text":
                body.append(Output(Value(content)))
            elif kind == "output":
                body.append(Output(self.expression(content)))
            elif (word := content.split(None, 1)[0] if content else "") in ends:
                return tuple(body), content
            elif word == "for" and (m := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+messages", content)):
                body.append(Loop(m[1], self.block(("endfor",))[0]))
            elif word == "generation":
                body.append(Generation(self.block(("endgeneration",))[0]))
            elif word == "if":
                body.append(self.branch(content[2:]))
            else:
                raise ValueError(f"unknown or misplaced tag: {content!r}")
        if ends:
            raise ValueError(f"the template ends before {ends[-1]}")
        return tuple(body), ""

    def branch(self, condition: str) -> Branch:
        then, end = self.block(("elif", "else", "endif"))
        other: tuple = ()
        if end.startswith("elif"):
            other = (self.branch(end[4:]),)
        elif end == "else":
            other = self.block(("endif",))[0]
        return Branch(self.expression(condition), then, other)

    def expression(self, source: str) -> object:
        signs, at, source = [], 0, source.strip()
        while at < len(source):
            if not (m := SIGNS.match(source, at)):
                raise ValueError(f"can't read {source[at:]!r}")
            signs.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.signs = signs[::-1]
        found = self.binary(0)
        if self.signs:
            raise ValueError(f"unexpected {self.signs[-1][1]!r} in {source!r}")
        return found

    def next_is(self, *signs: str) -> str | None:
        if self.signs and self.signs[-1][0] != "string" and self.signs[-1][1] in signs:
            return self.signs.pop()[1]
        return None

    def binary(self, level: int) -> object:
        """``or`` binds loosest, then ``and``, comparisons and ``+``."""
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.single()
        left = self.binary(level + 1)
        while sign := self.next_is(*levels[level]):
            left = Operation(sign, (left, self.binary(level + 1)))
        return left

    def single(self) -> object:
        if self.next_is("not"):
            return Operation("not", (self.single(),))
        if self.next_is("("):
            found = self.binary(0)
            if not self.next_is(")"):
                raise ValueError("a parenthesis is not closed")
        elif not self.signs:
            raise ValueError("an expression ends too early")
        else:
            kind, text = self.signs.pop()
            if kind == "sign":
                raise ValueError(f"unexpected {text!r}")
            found = Name(text) if kind == "name" else Value(text[1:-1] if kind == "string" else int(text))
            if kind == "name" and self.next_is("."):
                found = Name(text, self.signs.pop()[1] if self.signs else "")
        while self.next_is("|"):
            name = self.signs.pop()[1] if self.signs else ""
            if name not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            found = Operation(f"|{name}", (found,))
        return found


def fold(node: object) -> object:
    """Compute what doesn't depend on the conversation."""
    if not isinstance(node, Operation):
        return node
    parts = tuple(map(fold, node.parts))
    if node.sign in ("and", "or"):
        if isinstance(parts[0], Value):
            return parts[1] if bool(parts[0].value) == (node.sign == "and") else parts[0]
    elif all(isinstance(p, Value) for p in parts):
        return Value(OPERATIONS[node.sign](*(p.value for p in parts)))
    return Operation(node.sign, parts)


def fold_body(body: tuple) -> tuple:
    """Fold all expressions, take decided branches and merge neighbouring literal texts."""
    out: list = []
    for node in body:
        if isinstance(node, Output):
            node = Output(fold(node.expression))
            if out and all(isinstance(n, Output) and isinstance(n.expression, Value) for n in (node, out[-1])):
                node = Output(Value(f"{out.pop().expression.value}{node.expression.value}"))
            out.append(node)
        elif isinstance(node, Branch):
            condition = fold(node.condition)
            if isinstance(condition, Value):
                out += fold_body(node.then if condition.value else node.other)
            else:
                out.append(Branch(condition, fold_body(node.then), fold_body(node.other)))
        elif isinstance(node, Loop):
            out.append(Loop(node.name, fold_body(node.body)))
        else:
            out.append(Generation(fold_body(node.body)))
    return tuple(out)


Scope = dict[str, object]


def closure(node: object) -> Callable[[Scope], object]:
    """A function from the names in scope to the expression's value; unknown names and fields are empty."""
    if isinstance(node, Value):
        return lambda scope: node.value
    if isinstance(node, Name):
        if node.field is None:
            return lambda scope: scope.get(node.name, "")
        return lambda scope: found.get(node.field, "") if isinstance(found := scope.get(node.name), dict) else ""
    parts = [closure(p) for p in node.parts]
    if node.sign == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if node.sign == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    work = OPERATIONS[node.sign]
    return lambda scope: work(*[p(scope) for p in parts])


Render = Callable[[Scope, bool], Iterator[tuple[str, bool]]]


def renderer(body: tuple) -> Render:
    """A generator function of (text, whether a model learns it) pieces."""
    steps = [step(node) for node in body]

    def run(scope: Scope, learned: bool) -> Iterator[tuple[str, bool]]:
        for s in steps:
            yield from s(scope, learned)
    return run


def step(node: object) -> Render:
    if isinstance(node, Output):
        value = closure(node.expression)
        return lambda scope, learned: iter([(str(value(scope)), learned)])
    if isinstance(node, Branch):
        condition, then, other = closure(node.condition), renderer(node.then), renderer(node.other)
        return lambda scope, learned: (then if condition(scope) else other)(scope, learned)
    body = renderer(node.body)
    if isinstance(node, Generation):
        return lambda scope, learned: body(scope, True)

    def loop(scope: Scope, learned: bool) -> Iterator[tuple[str, bool]]:
        for message in scope["messages"]:
            yield from body({**scope, node.name: message}, learned)
    return loop


def loops(body: tuple) -> int:
    return sum(1 if isinstance(n, Loop) else loops(n.then) + loops(n.other) if isinstance(n, Branch) else
               loops(n.body) if isinstance(n, Generation) else 0 for n in body)


def compile_template(source: str) -> Callable[[Iterable[dict[str, str]]], Iterator[tuple[str, bool]]]:
    """Compile a template; the result renders messages (dicts of ``role`` and ``text``) piece by piece.

    With a single loop the messages are read as they come, so a conversation never has to fit in memory.
    """
    body = fold_body(Parser(source).template())
    run, once = renderer(body), loops(body) <= 1
    return lambda messages: run({"messages": messages if once else list(messages)}, False)


#: Every turn between control strings, assistant texts marked to be learned.
TURNS = ("{% for m in messages %}<turn role=\"{{ m.role | escape }}\">"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
         "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}")
#: A turn as :data:`TURNS` writes it; texts hold ``<`` and ``"`` only after a backslash.
TURN = re.compile(r'<turn role="((?:[^\\"<]|\\.)*+)">((?:[^\\"<]|\\.)*+)</turn>\n', re.S)

FORMATTED = "id long, part long, text string, learned array<struct<start:long,end:long>>"


def format_conversations(rows: DataFrame, template: str = TURNS, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", part_chars: int = 1 << 20) -> DataFrame:
    """Render every conversation: ``id``, ``part``, ``text`` and ``learned``, the spans of ``text`` a model learns.

    Turns are read in the order of ``turn_col`` (null first), equal ones by role
    and text; null roles and texts are empty, and rows without an id form one
    conversation.  A conversation is one row, or several parts in order
    when it is longer than ``part_chars``.  The rows of a conversation stay together and in order.
    """
    compile_template(template)  # a faulty template fails here, not in a task

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        turns = (row for b in batches for i in range(0, b.num_rows, 256) for row in zip(*(c.to_pylist() for c in b.slice(i, 256).columns)))
        done: list[tuple] = []
        size = 0
        for conversation, own in groupby(turns, key=lambda row: row[0]):
            part, texts, spans, length = 0, [], [], 0
            for text, learned in render({"role": role or "", "text": text or ""} for _, role, text in own):
                if learned and text:
                    if spans and spans[-1]["end"] == length:
                        spans[-1]["end"] += len(text)
                    else:
                        spans.append({"start": length, "end": length + len(text)})
                texts.append(text)
                length += len(text)
                if length >= part_chars:
                    done.append((conversation, part, "".join(texts), spans))
                    part, size, texts, spans, length = part + 1, size + length, [], [], 0
                    yield _batch(done)
                    done, size = [], 0
            if texts or not part:
                done.append((conversation, part, "".join(texts), spans))
                size += length
            if size >= part_chars:
                yield _batch(done)
                done, size = [], 0
        yield _batch(done)

    ordered = rows.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    return (ordered.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
                   .mapInArrow(run, FORMATTED))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), span))],
                                      ["id", "part", "text", "learned"])
