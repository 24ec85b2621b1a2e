"""Chat templates, compiled to Python closures that render conversations and mark generated text.

A template is text with ``{{ expression }}`` and these blocks:

    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}     (loop.index from 1, loop.first, loop.last)
    {% generation %} ... {% endgeneration %}           (text that a model learns to write)

Expressions have text, whole numbers, names, fields (``message.role``), ``+``, comparisons, ``in``,
``and``, ``or``, ``not``, ``a if b else c`` and the functions in FUNCTIONS. Templates can't reach
Python objects, so one from an unknown source can at worst fail. The messages are read once, in
order, and never held together.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from supplylens.llm.texts import SLICE, ready_for_texts

#: Strings that tokenizers of chat models read as control tokens.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: Marks each turn's role and text, and the assistant's texts as generated.
TURNS = (
    "{% for message in messages %}<|im_start|>{{ escape(message.role) }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% endgeneration %}"
    "{% else %}{{ escape(message.text) }}{% endif %}<|im_end|>{% endfor %}"
)
FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
#: Characters of formatted text from which a new part begins.
_PART = 1 << 20

#: Text, whether it was generated.
Piece = tuple[str, bool]
Render = Callable[[dict], Iterator[Piece]]

_COMPARISONS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}
_TAG = re.compile(r"""\{\{((?:'[^']*'|"[^"]*"|[^'"])*?)\}\}|\{%((?:'[^']*'|"[^"]*"|[^'"])*?)%\}""")


class TemplateError(ValueError):
    """A template that doesn't follow the language."""


class Escape:
    """Makes control strings in a text harmless with a backslash after their first character, and undoes it.

    Where a text already has backslashes there, it gets one more, so every text comes back as it was.
    """

    def __init__(self, controls: Iterable[str]) -> None:
        heads = sorted({c[:1] for c in controls})
        if any(len(c) < 2 or "\\" in c or set(heads) & set(c[1:]) for c in controls):
            raise ValueError("control strings need two characters or more, no backslash, and a first character that none has later on")
        rests = {h: "|".join(re.escape(c[1:]) for c in controls if c[0] == h) for h in heads}
        self._bare, self._escaped = (re.compile("|".join(f"{re.escape(h)}{slashes}(?={rest})" for h, rest in rests.items()) or "(?!)") for slashes in (r"\\*", r"\\+"))

    def __call__(self, text: str) -> str:
        return self._bare.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def undo(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)


# The syntax tree: expressions are Python's own nodes, blocks are tuples of a kind and its parts.


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except (SyntaxError, ValueError) as e:
        raise TemplateError(f"bad expression: {source.strip()}") from e


def parse(template: str) -> list[tuple]:
    """The template's syntax tree."""
    tags, at = [], 0
    for tag in _TAG.finditer(template):
        if tag.start() > at:
            tags.append(("text", template[at : tag.start()]))
        tags.append(("value", _expression(tag[1])) if tag[1] is not None else ("block", tag[2].strip()))
        at = tag.end()
    if at < len(template):
        tags.append(("text", template[at:]))
    tags.reverse()

    def body(*ends: str) -> tuple[list[tuple], str]:
        """Nodes up to a block that starts with one of ``ends``, and that block."""
        nodes: list[tuple] = []
        while tags:
            kind, value = tags.pop()
            if kind != "block":
                nodes.append((kind, value))
                continue
            word = value.split(None, 1)[0] if value else ""
            if word in ends:
                return nodes, value
            if word == "if":
                branches, last = [], value
                while not last.startswith("end"):
                    test = ast.Constant(True) if last == "else" else _expression(last.removeprefix("el").removeprefix("if"))
                    inner, after = body(*(("endif",) if last == "else" else ("elif", "else", "endif")))
                    branches.append((test, inner))
                    last = after
                nodes.append(("if", branches))
            elif word == "generation":
                nodes.append(("generation", body("endgeneration")[0]))
            elif loop := re.fullmatch(r"for\s+([a-z_]\w*)\s+in\s+messages", value):
                nodes.append(("for", loop[1], body("endfor")[0]))
            else:
                raise TemplateError(f"unexpected block: {value}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return body()[0]


class _Compiler:
    """Folds what doesn't depend on the conversation, and turns the rest into closures."""

    def __init__(self, functions: dict[str, Callable[[str], str]]) -> None:
        self.functions = functions

    def value(self, node: ast.expr, names: frozenset[str]) -> tuple[bool, object]:
        """(True, the constant) or (False, a function of the variables)."""
        match node:
            case ast.Constant(value=str() | int() | None as constant):
                return True, constant
            case ast.Name(id=name) if name in names:
                return False, lambda env: env[name]
            case ast.Attribute(value=owner, attr=field) | ast.Subscript(value=owner, slice=ast.Constant(value=str() as field)):
                return self._apply(lambda fields: fields.get(field) if isinstance(fields, dict) else None, [owner], names)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self._apply(operator.add, [left, right], names)
            case ast.Compare(left=left, ops=[test], comparators=[right]) if type(test) in _COMPARISONS:
                return self._apply(_COMPARISONS[type(test)], [left, right], names)
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return self._apply(operator.not_, [operand], names)
            case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if name in self.functions:
                function = self.functions[name]
                return self._apply(lambda text: function(_text(text)), [argument], names)
            case ast.BoolOp(op=kind, values=[first, *others]):
                rest = others[0] if len(others) == 1 else ast.BoolOp(kind, others)
                return self._choice(first, *((first, rest) if isinstance(kind, ast.Or) else (rest, first)), names)
            case ast.IfExp(test=test, body=yes, orelse=no):
                return self._choice(test, yes, no, names)
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def _apply(self, function: Callable, nodes: list[ast.expr], names: frozenset[str]) -> tuple[bool, object]:
        parts = [self.value(n, names) for n in nodes]
        if all(constant for constant, _ in parts):
            try:
                return True, function(*(x for _, x in parts))
            except TypeError as e:
                raise TemplateError(f"these don't go together: {', '.join(map(ast.unparse, nodes))}") from e
        getters = [_getter(p) for p in parts]
        if len(getters) == 1:
            only = getters[0]
            return False, lambda env: function(only(env))
        left, right = getters
        return False, lambda env: function(left(env), right(env))

    def _choice(self, test: ast.expr, yes: ast.expr, no: ast.expr, names: frozenset[str]) -> tuple[bool, object]:
        constant, value = self.value(test, names)
        if constant:
            return self.value(yes if value else no, names)
        then, other = _getter(self.value(yes, names)), _getter(self.value(no, names))
        return False, lambda env: then(env) if value(env) else other(env)

    def body(self, nodes: list[tuple], names: frozenset[str], generated: bool = False) -> Render:
        """A function that renders ``nodes``; neighbouring constant text becomes one piece."""
        steps: list[str | Render] = []
        for step in self._steps(nodes, names, generated):
            if isinstance(step, str) and steps and isinstance(steps[-1], str):
                steps[-1] += step
            elif step != "":
                steps.append(step)

        def render(env: dict) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, str):
                    yield step, generated
                else:
                    yield from step(env)

        return render

    def _steps(self, nodes: list[tuple], names: frozenset[str], generated: bool) -> Iterator[str | Render]:
        for kind, *parts in nodes:
            if kind == "text":
                yield parts[0]
            elif kind == "value":
                constant, value = self.value(parts[0], names)
                yield _text(value) if constant else lambda env, value=value: iter([(_text(value(env)), generated)])
            elif kind == "generation":
                yield self.body(parts[0], names, True)
            elif kind == "for":
                yield self._loop(parts[0], self.body(parts[1], names | {parts[0], "loop"}, generated))
            else:
                yield from self._branches(parts[0], names, generated)

    def _branches(self, branches: list[tuple], names: frozenset[str], generated: bool) -> Iterator[str | Render]:
        open_: list[tuple[Callable, Render]] = []
        for test, inner in branches:
            constant, value = self.value(test, names)
            if constant and not value:
                continue
            if constant and not open_:
                yield from self._steps(inner, names, generated)
                return
            open_.append(((lambda env: True) if constant else value, self.body(inner, names, generated)))
            if constant:
                break
        if not open_:
            return

        def render(env: dict) -> Iterator[Piece]:
            return next((inner(env) for test, inner in open_ if test(env)), iter(()))

        yield render

    @staticmethod
    def _loop(name: str, inner: Render) -> Render:
        def render(env: dict) -> Iterator[Piece]:
            messages, number = iter(env["messages"]), 0
            message = next(messages, None)
            while message is not None:
                number, following = number + 1, next(messages, None)
                yield from inner(env | {name: message, "loop": {"index": number, "first": number == 1, "last": following is None}})
                message = following

        return render


def _getter(part: tuple[bool, object]) -> Callable[[dict], object]:
    constant, value = part
    return (lambda env: value) if constant else value


def _text(value: object) -> str:
    return "" if value is None else str(value)


@cache
def compile_template(template: str, controls: tuple[str, ...] = CONTROLS) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages (dicts of role and text) to pieces of text, each with whether it is generated.

    ``escape(text)`` in the template makes ``controls`` in a text harmless. Raises TemplateError
    where the template doesn't follow the language or uses an unknown name.
    """
    render = _Compiler(FUNCTIONS | {"escape": Escape(controls)}).body(parse(template), frozenset())
    return lambda messages: render({"messages": messages})


def in_parts(pieces: Iterable[Piece], size: int = _PART) -> Iterator[tuple[str, list[dict]]]:
    """The pieces as texts of about ``size`` characters at most, each with its generated spans."""
    texts: list[str] = []
    loss: list[dict] = []
    at, parts = 0, 0
    for text, generated in pieces:
        if texts and at + len(text) > size:
            yield "".join(texts), loss
            texts, loss, at, parts = [], [], 0, parts + 1
        if generated and text:
            if loss and loss[-1]["end"] == at:
                loss[-1]["end"] += len(text)
            else:
                loss.append({"start": at, "end": at + len(text)})
        texts.append(text)
        at += len(text)
    if texts or not parts:
        yield "".join(texts), loss


def _batches(rows: Iterable[tuple], sizes: Callable[[tuple], int], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches that stay small however long single rows are."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += 100 + sizes(row)
        if weight >= _PART:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for at in range(0, batch.num_rows, SLICE) for row in zip(*(c.to_pylist() for c in batch.slice(at, SLICE).columns)))


def format_conversations(conversations: DataFrame, template: str = TURNS, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Formats each conversation (conv_id, turn, role, text): conv_id, part, text and loss.

    ``loss`` lists the generated spans of the text (first and end character). A conversation over about
    a million characters goes on in further parts, numbered from 0; each part has whole texts only.
    Turns go by ``turn``, missing ones first, and ties by role and text. Null roles and texts count as
    empty, repeated rows are turns of their own, and rows without a conv_id make one conversation.

    A conversation's turns pass through one task one by one, so memory doesn't grow with their number.
    """
    compile_template(template, controls)
    ready_for_texts(conversations.sparkSession)
    target = pa.schema([("conv_id", to_arrow_type(conversations.schema["conv_id"].dataType)), ("part", pa.int32()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        formatted = (
            (conv_id, part, text, loss)
            for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0])
            for part, (text, loss) in enumerate(in_parts(render({"role": role or "", "text": text or ""} for _, role, text in turns)))
        )
        return _batches(formatted, lambda row: len(row[2]), target)

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, from_arrow_schema(target))


def read_turns(texts: Iterable[str], controls: tuple[str, ...] = CONTROLS) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in the parts of a conversation that the template TURNS formatted."""
    undo, marks = Escape(controls).undo, re.compile("|".join(map(re.escape, CONTROLS[:3])))
    fields, rest = [], ""
    for text in texts:
        text, at = rest + text, 0
        for mark in marks.finditer(text):
            fields.append(text[at : mark.start()])
            at = mark.end()
            if mark[0] == CONTROLS[2]:
                yield undo(fields[-2]), undo(fields[-1])
                fields = []
        rest = text[at:]


def digest_conversations(formatted: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Digests of what formatted conversations hold, to compare them with their source.

    Takes rows as ``format_conversations`` returns them with the template TURNS, where a conversation's
    parts follow each other. Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (of the generated texts) and formatted_chars.
    """
    kinds = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    target = pa.schema([("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)), *kinds])

    def digest(conv_id: object, parts: Iterator[tuple]) -> tuple:
        undo, said, learnt = Escape(controls).undo, hashlib.sha256(), hashlib.sha256()
        sizes = {"turns": 0, "loss": 0, "all": 0}

        def texts() -> Iterator[str]:
            for _, text, loss in parts:
                sizes["all"] += len(text)
                for span in loss:
                    own = undo(text[span["start"] : span["end"]])
                    learnt.update(own.encode())
                    sizes["loss"] += len(own)
                yield text

        for role, text in read_turns(texts(), controls):
            said.update(f"{role}\n{text}\n".encode())
            sizes["turns"] += 1
        return conv_id, sizes["turns"], said.hexdigest(), sizes["loss"], learnt.hexdigest(), sizes["all"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(*group) for group in groupby(_rows(batches), key=lambda row: row[0])), lambda row: 0, target)

    return formatted.select("conv_id", "text", "loss").mapInArrow(run, from_arrow_schema(target))
