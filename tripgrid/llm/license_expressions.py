"""Parse and evaluate license expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND BSD-3-Clause)`.

The shunting-yard algorithm converts the tokens to postfix order, and the result is evaluated with a stack. Neither
step is recursive, so parentheses can nest to any depth. Parsing is case-insensitive.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class Expression(NamedTuple):
    """A parsed license expression: its tokens in postfix order and its end byte offset."""

    postfix: list[str]
    end: int
    is_well_formed: bool

    def licenses(self) -> Iterator[str]:
        """Yield the license identifiers, excluding exception identifiers."""
        for token, next_token in zip(self.postfix, [*self.postfix[1:], None]):
            if token not in _PRECEDENCE and not (
                next_token == "with" and self.is_well_formed
            ):
                yield token

    def evaluate(
        self,
        score_license: Callable[[str], float],
        apply_exception: Callable[[float, str], float],
    ) -> float:
        """Score a well-formed expression. OR takes the maximum of its operands and AND takes the minimum."""

        def resolve_score(operand: str | float) -> float:
            return score_license(operand) if isinstance(operand, str) else operand

        stack = []
        for token in self.postfix:
            if token in _PRECEDENCE:
                right = stack.pop()
                left = resolve_score(stack.pop())
                if token == "with":
                    stack.append(apply_exception(left, right))
                else:
                    stack.append(
                        (max if token == "or" else min)(left, resolve_score(right))
                    )
            else:
                stack.append(token)
        return resolve_score(stack.pop())


def parse_expression(text: bytes, start: int = 0) -> Expression:
    """Parse from `start` to the end of the line or the first token that cannot continue the expression.

    Closing comment delimiters and prose after a complete expression are therefore not consumed. An expression is
    malformed if it ends while an operand or closing parenthesis is expected. WITH joins one license to one exception.
    """
    postfix = []
    operator_stack = []
    previous_kind = "("
    depth = 0
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].decode().lower()
        kind = (
            token
            if token in _PRECEDENCE or token in "()"
            else "exception" if previous_kind == "with" else "license"
        )
        if not _is_valid_transition(previous_kind, kind, depth):
            break
        if kind == "(":
            operator_stack.append(token)
            depth += 1
        elif kind == ")":
            while (operator := operator_stack.pop()) != "(":
                postfix.append(operator)
            depth -= 1
        elif kind in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            postfix.append(token)
        previous_kind, start = kind, match.end()
    postfix += [operator for operator in reversed(operator_stack) if operator != "("]
    return Expression(postfix, start, not depth and not _needs_operand(previous_kind))


def _needs_operand(kind: str) -> bool:
    return kind == "(" or kind in _PRECEDENCE


def _is_valid_transition(previous_kind: str, kind: str, depth: int) -> bool:
    if _needs_operand(previous_kind):
        return (
            kind in ("license", "exception") or kind == "(" and previous_kind != "with"
        )
    return (
        kind in ("and", "or")
        or kind == "with"
        and previous_kind == "license"
        or kind == ")"
        and depth > 0
    )
