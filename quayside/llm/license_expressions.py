"""Parse and score SPDX expressions, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

# How much each license family restricts reuse, from 0 (unrestricted) to 1 (no permission).
RESTRICTION_SCORES = {
    **dict.fromkeys(("0bsd", "cc0", "mit-0", "public-domain", "unlicense"), 0.0),
    **dict.fromkeys(("apache", "bsd", "bsl-1.0", "cc-by", "isc", "mit", "zlib"), 0.2),
    **dict.fromkeys(("cddl", "epl", "lgpl", "mpl"), 0.4),
    **dict.fromkeys(("cc-by-sa", "eupl", "gfdl", "gpl", "odbl"), 0.6),
    **dict.fromkeys(("agpl", "sspl"), 0.7),
    **dict.fromkeys(("busl", "cc-by-nc", "cc-by-nd"), 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8
# License exceptions, such as a copyleft linking exception, only ever grant extra permissions.
EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"with": 3, "and": 2, "or": 1}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """The result of evaluating a license expression."""

    licenses: frozenset[str]
    """All license identifiers in the expression."""
    restriction: float
    """The restriction score when every ``or`` resolves to its most permissive option."""


def get_restriction_score(spdx_id: str) -> float:
    """Return the restriction score of the license family with the longest matching prefix."""
    families = (
        name
        for name in RESTRICTION_SCORES
        if f"{spdx_id.rstrip('+')}-".startswith(f"{name}-")
    )
    return RESTRICTION_SCORES.get(
        max(families, key=len, default=None), UNKNOWN_RESTRICTION_SCORE
    )


def tokenize_expression(text: str, start: int = 0) -> list[str]:
    """Tokenize the expression at offset ``start`` in lowercase ``text``.

    Stops at the end of the line, at an invalid character such as a comment terminator, or where
    prose follows without an operator.
    """
    tokens: list[str] = []
    after_operand, depth = False, 0
    while match := _TOKEN.match(text, start):
        token, start = match[1], match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or (after_operand and token != ")" and token not in _PRECEDENCE):
            break
        tokens.append(token)
        after_operand = token != "(" and token not in _PRECEDENCE
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm.

    Operator precedence is ``with`` > ``and`` > ``or``.

    Raises ``ValueError`` if the tokens do not form a valid expression.
    """
    output: list[str] = []
    operators: list[str] = []
    expects_operand = True
    for token in tokens:
        follows_operand = token == ")" or token in _PRECEDENCE
        if follows_operand == expects_operand:
            raise ValueError(f"Unexpected {token!r}")
        if follows_operand:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
        expects_operand = token == "(" or token in _PRECEDENCE
        if expects_operand:
            operators.append(token)
        elif token != ")":
            output.append(token)
        elif not operators or operators.pop() != "(":
            raise ValueError("A bracket is closed that was not opened")
    if expects_operand or "(" in operators:
        raise ValueError("The expression is not complete")
    return output + operators[::-1]


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Return the licenses and restriction score of a tokenized expression.

    ``and`` takes the higher score, ``or`` the lower, and ``with`` applies ``EXCEPTION_FACTOR``.

    Raises ``ValueError`` if the tokens do not form a valid expression.
    """
    licenses: list[str] = []
    stack: list[tuple[float, bool]] = (
        []
    )  # (restriction score, operand is a bare identifier)
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            licenses.append(token)
            stack.append((get_restriction_score(token), True))
            continue
        (right, right_is_identifier), (left, left_is_identifier) = (
            stack.pop(),
            stack.pop(),
        )
        if token != "with":
            stack.append(
                (max(left, right) if token == "and" else min(left, right), False)
            )
        elif left_is_identifier and right_is_identifier:
            licenses.pop()
            stack.append((left * EXCEPTION_FACTOR, False))
        else:
            raise ValueError("'with' joins one license and one exception")
    return LicenseTerms(frozenset(licenses), stack[0][0])
