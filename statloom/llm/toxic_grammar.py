"""A weighted finite-state grammar for detecting abusive clauses.

Six small deterministic transducers each apply one rule. They read and rewrite a stream of tokens, and their
arcs carry named weights. The composed transducer reads a text's token kinds, and the weight names along its
path through a clause form that clause's pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from typing import Any, NamedTuple

NEGATION_WINDOW = 4
INTENT_WINDOW = 4
SUBJECT_WINDOW = 2
DIRECT = "direct"
REPORTED = "reported"
NEGATED = "negated"
NO_MATCH = "no_match"
# Each weight's contribution to a clause's log-odds of being toxic, before training.
PRIOR_WEIGHTS = {
    NO_MATCH: -3.0,
    "insult": 1.0,
    "more_insults": 1.0,
    "threat": -0.5,
    "targeted": 2.0,
    REPORTED: -1.0,
    NEGATED: -2.0,
}

_NO_THREAT = (0, True, False, False)
_NO_TARGET = (False,) * 4

Pattern = tuple[str, ...]


class TokenKind(IntEnum):
    """The category of a word or punctuation mark in the grammar."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATOR = 5
    REPORTING = 6
    SPEAKER = 7
    PASSIVE = 8
    URGING = 9
    QUOTE = 10
    PAUSE = 11
    STOP = 12
    LINE_END = 13


class Token(NamedTuple):
    """A token with the annotations added by upstream transducers."""

    kind: int
    voice: str = DIRECT
    matched: bool = False

    @property
    def ends_clause(self) -> bool:
        return self.kind >= TokenKind.STOP


Arc = tuple[Any, Token, Pattern]


class Transducer(NamedTuple):
    """A start state and a transition function from (state, token) to (next state, output token, arc weights)."""

    start: Hashable
    step: Callable[[Any, Token], Arc]

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other`` and emits the weights of both."""

        def step(state: tuple, token: Token) -> Arc:
            first_state, intermediate_token, first_weights = self.step(state[0], token)
            second_state, output_token, second_weights = other.step(
                state[1], intermediate_token
            )
            return (
                (first_state, second_state),
                output_token,
                first_weights + second_weights,
            )

        return Transducer((self.start, other.start), step)


def _negation_transition(state: tuple[int, bool], token: Token) -> Arc:
    """Negate the tokens in the window after a negator, stopping at a pause or at a target after a negated insult."""
    remaining, seen_insult = state
    if token.kind == TokenKind.NEGATOR:
        return (NEGATION_WINDOW, False), token, ()
    if (
        not remaining
        or token.kind == TokenKind.PAUSE
        or token.ends_clause
        or (seen_insult and token.kind == TokenKind.TARGET)
    ):
        return (0, False), token, ()
    return (
        (remaining - 1, seen_insult or token.kind == TokenKind.INSULT),
        token._replace(voice=NEGATED),
        (),
    )


def _reported_speech_transition(state: tuple[bool, bool, int], token: Token) -> Arc:
    """Mark tokens as reported speech inside quotes, and from a reporting verb to the end of the clause.

    The verb is ignored if the speaker is its subject ("I told you"), unless it is passive ("I was told").
    """
    in_quote, in_report, subject_window = state
    in_quote = in_quote != (token.kind == TokenKind.QUOTE)
    in_report = not token.ends_clause and (
        in_report or (token.kind == TokenKind.REPORTING and not subject_window)
    )
    if token.kind == TokenKind.SPEAKER:
        subject_window = SUBJECT_WINDOW
    else:
        subject_window = (
            max(subject_window - 1, 0)
            if token.kind in (TokenKind.OTHER, TokenKind.URGING)
            else 0
        )
    is_reported = (in_quote or in_report) and token.voice == DIRECT
    return (
        (in_quote, in_report, subject_window),
        token._replace(voice=REPORTED) if is_reported else token,
        (),
    )


def _insult_transition(n_direct: int, token: Token) -> Arc:
    """Match every insult, and emit weights for the first two direct insults in a clause."""
    if token.kind != TokenKind.INSULT:
        return 0 if token.ends_clause else n_direct, token, ()
    weights = (
        ("insult", "more_insults")[n_direct : n_direct + 1]
        if token.voice == DIRECT
        else ()
    )
    return n_direct + len(weights), token._replace(matched=True), weights


def _threat_transition(state: tuple[int, bool, bool, bool], token: Token) -> Arc:
    """Match a violent verb shortly after an intent word, or the object of a violent verb used as an imperative.

    Only the first direct threat in a clause emits a weight.
    """
    intent_window, at_phrase_start, is_imperative, seen_threat = state
    if token.ends_clause:
        return _NO_THREAT, token, ()
    matched = (token.kind == TokenKind.VIOLENCE and intent_window > 0) or (
        token.kind == TokenKind.TARGET and is_imperative
    )
    emit_weight = matched and token.voice == DIRECT and not seen_threat
    intent_window = (
        0
        if matched
        else (
            INTENT_WINDOW
            if token.kind == TokenKind.INTENT
            else max(intent_window - 1, 0)
        )
    )
    is_imperative = token.kind == TokenKind.VIOLENCE and at_phrase_start and not matched
    at_phrase_start = token.kind in (TokenKind.PAUSE, TokenKind.QUOTE) or (
        at_phrase_start and token.kind == TokenKind.URGING
    )
    output_token = token._replace(matched=token.matched or matched)
    return (
        (intent_window, at_phrase_start, is_imperative, seen_threat or emit_weight),
        output_token,
        ("threat",) * emit_weight,
    )


def _target_transition(state: tuple[bool, bool, bool, bool], token: Token) -> Arc:
    """Emit ``targeted`` for a clause with a direct insult and a target, or a direct threat whose object is a target."""
    has_target, has_insult, expects_object, has_object = state
    if token.ends_clause:
        return (
            _NO_TARGET,
            token,
            ("targeted",) * ((has_target and has_insult) or has_object),
        )
    is_direct = token.matched and token.voice == DIRECT
    is_target = token.kind == TokenKind.TARGET
    has_object = has_object or (is_target and (expects_object or is_direct))
    has_insult = has_insult or (is_direct and token.kind == TokenKind.INSULT)
    return (
        (
            has_target or is_target,
            has_insult,
            is_direct and token.kind == TokenKind.VIOLENCE,
            has_object,
        ),
        token,
        (),
    )


def _mention_transition(strongest: str | None, token: Token) -> Arc:
    """Emit only the strongest voice's weight for a clause whose matches are all reported or negated."""
    if token.ends_clause:
        return None, token, () if strongest in (None, DIRECT) else (strongest,)
    if token.matched:
        strongest = min(
            strongest, token.voice, key=(DIRECT, REPORTED, NEGATED, None).index
        )
    return strongest, token, ()


CASCADE = (
    Transducer((0, False), _negation_transition),
    Transducer((False, False, 0), _reported_speech_transition),
    Transducer(0, _insult_transition),
    Transducer(_NO_THREAT, _threat_transition),
    Transducer(_NO_TARGET, _target_transition),
    Transducer(None, _mention_transition),
)


class Grammar:
    """The composed transducers as a lazily built transition table over integer state ids."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        self._composed = reduce(Transducer.compose, cascade)
        self._states, self._numbers = [self._composed.start], {self._composed.start: 0}
        self._arcs: dict[tuple[int, int], tuple[int, Pattern, bool]] = {}

    def patterns(self, kinds: Iterable[int]) -> Iterator[Pattern]:
        """Yield the pattern of each matched clause. ``kinds`` must end with ``LINE_END`` and have balanced quotes."""
        state, path = 0, ()
        for kind in kinds:
            state, weights, ends_clause = self._arcs.get(
                (state, kind)
            ) or self._add_arc(state, kind)
            path += weights
            if ends_clause and path:
                yield path
                path = ()

    def _add_arc(self, state: int, kind: int) -> tuple[int, Pattern, bool]:
        next_state, token, weights = self._composed.step(
            self._states[state], Token(kind)
        )
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._arcs.setdefault(
            (state, kind), (self._numbers[next_state], weights, token.ends_clause)
        )
