"""Parse SPDX licence expressions with the shunting-yard algorithm and score their restrictions."""

import re
from collections.abc import Iterable, Iterator

# Restriction level of each licence family, from 0 (unrestricted) to 1 (reuse forbidden).
RESTRICTION_LEVELS = {
    0.0: ("0bsd", "cc0", "public-domain", "unlicense"),
    0.1: ("apache", "bsd", "bsl", "isc", "mit", "zlib"),
    0.2: ("cc-by",),
    0.4: ("cddl", "epl", "lgpl", "mpl"),
    0.6: ("cc-by-sa", "eupl", "gfdl", "gpl"),
    0.7: ("agpl", "sspl"),
    0.9: ("busl", "cc-by-nc", "cc-by-nd"),
    1.0: ("proprietary", "reserved"),
}
UNKNOWN_RESTRICTION = 0.8
# Exceptions that permit linking to the licensed work, reducing its licence to weak copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "llvm-exception",
)
WEAK_COPYLEFT = 0.4
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?)")
_RESTRICTION_BY_FAMILY = {
    family: level
    for level, families in RESTRICTION_LEVELS.items()
    for family in families
}


class MalformedExpressionError(ValueError):
    """Raised when the tokens do not form a valid licence expression."""


def tokenize_expression(text: bytes, start: int = 0) -> Iterator[str]:
    """Tokenise lowercase text until the line ends or an operand directly follows another."""
    after_operand = False
    while match := _TOKEN.match(text, start):
        token, start = match[1].decode(), match.end()
        if after_operand and token not in PRECEDENCE and token != ")":
            return
        after_operand = token not in PRECEDENCE and token != "("
        yield token


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix. ``with`` binds tightest, then ``and``, then ``or``."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")"):
            raise MalformedExpressionError(f"Unexpected {token}")
        expects_operand = token in PRECEDENCE or token == "("
        if token == "(":
            operator_stack.append(token)
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpressionError("A bracket is never opened")
            operator_stack.pop()
        else:
            output.append(token)
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("The expression ends early")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> float:
    """Return the lowest restriction a user can choose: ``or`` takes the min, ``and`` the max."""
    levels: list[float] = []
    for prev_token, token in zip([None, *postfix], postfix):
        if token not in PRECEDENCE:
            levels.append(restriction(token))
            continue
        right, left = levels.pop(), levels.pop()
        if token != "with":
            levels.append(min(left, right) if token == "or" else max(left, right))
        elif prev_token in PRECEDENCE:
            raise MalformedExpressionError("An exception must be a single name")
        else:
            allows_linking = (
                prev_token.startswith(LINKING_EXCEPTIONS) and left < UNKNOWN_RESTRICTION
            )
            levels.append(min(left, WEAK_COPYLEFT) if allows_linking else left)
    return levels[0]


def restriction(identifier: str) -> float:
    """Return the restriction level of ``identifier`` by longest prefix match on family names."""
    name = identifier.rstrip("+") + "-"
    family = max(
        (prefix for prefix in _RESTRICTION_BY_FAMILY if name.startswith(f"{prefix}-")),
        key=len,
        default="",
    )
    return _RESTRICTION_BY_FAMILY.get(family, UNKNOWN_RESTRICTION)


def extract_license_ids(tokens: list[str]) -> set[str]:
    """Return the licence identifiers in ``tokens``, excluding ``with`` exceptions."""
    names = {
        token
        for prev_token, token in zip([None, *tokens], tokens)
        if prev_token != "with"
    }
    return names - {"(", ")", *PRECEDENCE}
