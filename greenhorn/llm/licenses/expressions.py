"""Evaluate SPDX license expressions, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from greenhorn.llm.licenses.catalogue import Policy

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?)")
UNPARSEABLE = "unreadable"


class LicenseTerms(NamedTuple):
    """The ``licenses`` that apply after choosing the least restrictive alternatives, and their ``restriction``."""

    restriction: float
    licenses: tuple[str, ...]


def read_tokens(text: bytes, start: int, stop: int) -> tuple[list[str], int]:
    """Tokenize the expression at ``start`` and return its lowercase tokens and end offset.

    Tokenizing stops before the first input that cannot continue the expression.
    """
    tokens, depth = [], 0
    while match := TOKEN.match(text, start, stop):
        token = match[1].decode().lower()
        follows_operand = tokens and tokens[-1] != "(" and tokens[-1] not in PRECEDENCE
        if follows_operand and token not in PRECEDENCE and not (token == ")" and depth):
            break
        tokens.append(token)
        start = match.end()
        depth = depth + (token == "(") - (token == ")")
    return tokens, start


def evaluate(tokens: Iterable[str], policy: Policy) -> LicenseTerms:
    """Evaluate a tokenized license expression under ``policy``.

    ``OR`` picks the less restrictive operand (the left one on ties), ``AND`` requires both, and ``WITH`` relaxes a
    license with an exception. ``WITH`` has the highest precedence and ``OR`` the lowest. A malformed expression
    evaluates to the license ``UNPARSEABLE``.
    """
    stack: list[LicenseTerms] = []
    try:
        for token in to_postfix(tokens):
            if token in PRECEDENCE:
                right, left = stack.pop(), stack.pop()
                stack.append(_combined(token, left, right, policy))
            else:
                stack.append(LicenseTerms(policy.restriction(token), (token,)))
    except SyntaxError:
        return LicenseTerms(policy.unknown, (UNPARSEABLE,))
    return stack.pop()


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    expects_operand = True
    previous = None
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")") or (
            previous,
            token,
        ) == ("with", "("):
            raise SyntaxError(f"{token!r} cannot follow {previous!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in PRECEDENCE:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(token, 0)
            ):
                yield operator_stack.pop()
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise SyntaxError("a bracket is closed that was never opened")
        else:
            yield token
        expects_operand = token == "(" or token in PRECEDENCE
        previous = token
    if expects_operand or "(" in operator_stack:
        raise SyntaxError("the expression is not finished")
    yield from reversed(operator_stack)


def _combined(
    operator: str, left: LicenseTerms, right: LicenseTerms, policy: Policy
) -> LicenseTerms:
    if operator == "with":
        return left._replace(
            restriction=policy.relaxed(left.restriction, *right.licenses)
        )
    if operator == "and":
        return LicenseTerms(
            max(left.restriction, right.restriction),
            tuple(dict.fromkeys(left.licenses + right.licenses)),
        )
    return right if right.restriction < left.restriction else left
