"""Extract constant assignments from source code and configuration snippets anywhere in a document.

Corpus documents mix prose with snippets in any language, so the lexer restarts at each assignment target. An
apostrophe in the prose or a truncated snippet therefore cannot break later matches. String literals are lexed
recursively because they may contain a connection string, a header or an entire file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Prefilter: every assignment contains one of these, so text with no match can skip lexing.
ASSIGNMENT_SIGNS = "[=:>(]|--|#define|ENV|setenv"

_ASSIGNMENT_TARGET = re.compile(
    r"""
      < (?P<element> [\w.:-]++ ) >                                   # <name>value
    | \( [ \t]*+ ["'] (?P<argument> [\w.-]++ ) ["'] [ \t]*+ ,        # define("NAME", value
    | (?<! [\w-] ) (?: -- | (?: \#define | ENV | setenv ) [ \t]++ )  # --name value, #define NAME value
      (?P<declared> \w [\w-]*+ ) [ \t]++ (?! [-=:] )
    | (?<! [\w$.-] ) (?P<name> [\w$.-]++ ) (?:
          (?P<call> \( ) (?= ["'] [^"'\n]*+ ["'] \) )                # setName("value")
        | ["'\]]{0,2} [ \t]*+ (?:
              (?: : [ \t]*+ [&\w.\[\]<>?]{1,40}+ [ \t]++ )?          # name: Type = value
              (?: (?P<append> \+= ) | := | => | =(?!=) )
            | : (?! // | : )                                         # "name": value
        )
    )
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [ \t]*+ (?:
        [rbfuRBFU@]{0,2} (?:
              (?P<fence> "{3} | '{3} ) (?P<block> (?: (?!(?P=fence)) [\s\S] )*+ ) (?P=fence)
            | (?P<quote> ["'`] ) (?P<quoted> (?: \\. | (?!(?P=quote)) [^\\\n] )*+ ) (?P=quote)
        )
        | (?P<bare> (?: \$\{\w++\} | [^\s"'`,;&(){}\[\]<>] )++ )
    )
    """,
    re.VERBOSE,
)
_AUTH_SCHEME = re.compile(r"(?:[ \t]*+(?:Bearer|Basic)[ \t]++)?")
_URL_PASSWORD_PATTERN = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_YAML_BLOCK = re.compile(
    r"""
    (?<! [\w.-] ) (?P<name> [\w.-]++ ) : [ \t]++ [|>] [+-]? [ \t\r]*+ \n
    (?P<indent> [ ]++ ) (?P<lines> [^\r\n]++ (?: \r?\n (?P=indent) [^\r\n]*+ )*+ )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+\+\s*+|[ \t]++\.[ \t]++|(?<=["'])[ \t]*+(?=["'])"""
)
_INTERPOLATION = re.compile(r"\$?\{(\w++)\}|\$([A-Za-z_]\w*+)")
# Treat ``name: API_KEY`` followed by ``value: ...`` as one assignment, in both YAML lists and XML attributes.
_NAMING_TARGETS = {"name", "key"}
_VALUE_TARGETS = {"value", "default"}
# Cap lengths during constant folding so that repeated self-concatenation cannot produce huge integers.
_LENGTH_CAP = 1 << 20


class Term(NamedTuple):
    """The span of a quoted string's contents or of an unquoted token."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A parsed ``name = terms[0] + terms[1] + ...``, or ``name += ...`` when ``appends`` is set.

    Assignments ``embedded`` in a string, URL or text block are data, so code cannot reference their names.
    """

    name: str
    terms: list[Term]
    appends: bool = False
    embedded: bool = False


@dataclass(frozen=True, eq=False)
class Constant:
    """A source ``literal`` or a concatenation of ``parts``. Constant folding tracks only length and character set."""

    length: int
    alphabet: frozenset[str]
    literal: Term | None = None
    parts: tuple[Constant, ...] = ()

    @classmethod
    def joining(cls, parts: list[Constant]) -> Constant:
        length = min(sum(part.length for part in parts), _LENGTH_CAP)
        return cls(
            length,
            frozenset().union(*(part.alphabet for part in parts)),
            parts=tuple(parts),
        )


def lex_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text``, sorted by the start offset of their values."""
    assignments = list(_lex(text, 0, len(text), embedded=False))
    for url in _URL_PASSWORD_PATTERN.finditer(text):
        assignments.append(
            Assignment("password", [Term(*url.span(1), quoted=False)], embedded=True)
        )
    for block in _YAML_BLOCK.finditer(text):
        if not any(_lex(text, *block.span("lines"), embedded=True)):
            assignments.append(
                Assignment(
                    block["name"],
                    [Term(*block.span("lines"), quoted=True)],
                    embedded=True,
                )
            )
    return sorted(assignments, key=lambda assignment: assignment.terms[0].start)


def _lex(text: str, pos: int, end: int, embedded: bool) -> Iterator[Assignment]:
    """Yield the assignments in ``text[pos:end]``. A call or subscript ends a value, as its result is not constant.

    A string cannot contain its own delimiter, so recursion stays shallow. Each nesting level is scanned once.
    """
    previous = None
    while target := _ASSIGNMENT_TARGET.search(text, pos, end):
        name = (
            target["name"]
            or target["element"]
            or target["argument"]
            or target["declared"]
        )
        terms = []
        pos = _AUTH_SCHEME.match(text, target.end(), end).end()
        while term_match := _TERM.match(text, pos, end):
            group_name = (
                "bare"
                if term_match["bare"]
                else "quoted" if term_match["quote"] else "block"
            )
            if group_name == "bare" and text.startswith(
                ("(", "["), term_match.end(), end
            ):
                pos = term_match.end()
                break
            terms.append(
                Term(*term_match.span(group_name), quoted=group_name != "bare")
            )
            concat_match = _CONCAT_OPERATOR.match(text, term_match.end(), end)
            pos = (concat_match or term_match).end()
            if not concat_match:
                break
        if terms and (
            not target["call"]
            or name.rpartition(".")[2].lower().startswith(("set", "with"))
        ):
            if (
                previous
                and previous.name.lower() in _NAMING_TARGETS
                and name.lower() in _VALUE_TARGETS
            ):
                name = text[previous.terms[0].start : previous.terms[0].end]
            yield (
                previous := Assignment(
                    name.lstrip("$-"), terms, bool(target["append"]), embedded
                )
            )
        for term in terms:
            if term.quoted or target["declared"]:
                yield from _lex(text, term.start, term.end, embedded=True)


def propagate_constants(text: str, assignments: list[Assignment]) -> list[Constant]:
    """Return the value of each assignment, with variable references resolved.

    A reference resolves to the most recent preceding assignment. A forward reference, such as in a function defined
    above the constants it uses, resolves to the last assignment in the text, which is found in the first pass.
    """
    symbol_table: dict[str, Constant] = {}
    for _ in range(2):
        values, assigned_names = [], set()
        for name, terms, appends, embedded in assignments:
            if not embedded and name not in assigned_names:
                symbol_table.pop(name, None)
            parts = [symbol_table[name]] if appends and name in symbol_table else []
            values.append(
                Constant.joining(
                    parts
                    + [p for term in terms for p in _resolve(text, term, symbol_table)]
                )
            )
            if not embedded:
                symbol_table[name] = values[-1]
                assigned_names.add(name)
    return values


def _resolve(
    text: str, term: Term, symbol_table: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield the literals and resolved constants in a term. An unresolved ``${NAME}`` is skipped."""

    def make_literal(start: int, end: int) -> Constant:
        return Constant(
            end - start, frozenset(text[start:end]), Term(start, end, term.quoted)
        )

    names = [name.lstrip("$") for name in text[term.start : term.end].split("+")]
    if not term.quoted and all(name in symbol_table for name in names):
        yield from (symbol_table[name] for name in names)
        return
    pos = term.start
    for reference in _INTERPOLATION.finditer(text, term.start, term.end):
        name = reference[1] or reference[2]
        if name in symbol_table or reference[1] or reference.span() == term[:2]:
            if pos < reference.start():
                yield make_literal(pos, reference.start())
            if name in symbol_table:
                yield symbol_table[name]
            pos = reference.end()
    if pos < term.end:
        yield make_literal(pos, term.end)
