"""A weighted finite-state grammar for detecting verbal attacks (insults and threats).

The input is a sequence of word classes. Five small transducers handle reported speech, negation,
target detection, threats and insults. They are composed into a single transition table, with their
weights multiplied on each arc. A clause's score is the sum of its attack strengths, each scaled by
its arc weight, multiplied by the weight of the clause's final arc.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

INPUT_SYMBOLS = (
    OTHER,
    INSULT,
    THREAT,
    TARGET,
    INTENT,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
) = range(10)
# End-of-clause symbols for clauses with and without a target.
AIMED_END, PLAIN_END = 10, 11

# English cue words for each class. Apostrophes are part of a word.
CUES = {
    INSULT: """idiot idiots moron morons imbecile cretin stupid dumb dumbass loser losers scum scumbag
        worthless pathetic disgusting jerk asshole bastard bitch""",
    THREAT: "kill murder stab shoot strangle hurt beat punch smash destroy burn",
    TARGET: "you your yours yourself you're you'll u he she him her they them he's she's they're",
    INTENT: "will i'll we'll gonna going should must hope deserve deserves go",
    NEGATION: """not never nobody neither nor hardly isn't aren't wasn't weren't don't doesn't didn't
        won't wouldn't ain't""",
    REPORT: "said says wrote writes called calls claimed claims shouted tweeted quoted reported",
    QUOTE: '" “ ” « »',
    PAUSE: ", ; : but",
    STOP: ". ! ?",
}

REPORTED_WEIGHT = 0.15
NEGATED_WEIGHT = 0.05
NEGATION_SCOPE = 3
TARGETED_WEIGHT = 2.0
# Weight of a violent verb that has a target but no stated intent.
NO_INTENT_THREAT_WEIGHT = 0.05


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``step`` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output."""

        def step(states: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, symbol, first_weight = self.step(states[0], symbol)
            second_state, symbol, second_weight = other.step(states[1], symbol)
            return (first_state, second_state), symbol, first_weight * second_weight

        return Transducer((self.start, other.start), step)


def _reported_speech_transition(state: str, symbol: int) -> tuple[str, int, float]:
    """Down-weight attacks inside quotes or after a reporting verb, since they are not the author's."""
    weight = (
        REPORTED_WEIGHT if state != "direct" and symbol in (INSULT, THREAT) else 1.0
    )
    if symbol == QUOTE:
        state = "direct" if state == "quoted" else "quoted"
    elif state != "quoted" and symbol in (REPORT, STOP):
        state = "reported" if symbol == REPORT else "direct"
    return state, symbol, weight


def _negation_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Down-weight attacks within a few words after a negation in the same clause."""
    if symbol in (NEGATION, PAUSE, STOP):
        return NEGATION_SCOPE * (symbol == NEGATION), symbol, 1.0
    if scope and symbol in (INSULT, THREAT):
        return scope, symbol, NEGATED_WEIGHT
    return max(0, scope - 1), symbol, 1.0


def _target_transition(aimed: bool, symbol: int) -> tuple[bool, int, float]:
    """Emit an end-of-clause symbol indicating whether the clause targets a person."""
    if symbol in (PAUSE, STOP):
        return (False, AIMED_END, TARGETED_WEIGHT) if aimed else (False, PLAIN_END, 1.0)
    return aimed or symbol == TARGET, symbol, 1.0


def _threat_transition(intended: bool, symbol: int) -> tuple[bool, int, float]:
    """Down-weight a violent verb unless it follows an intent cue in the same clause."""
    weight = NO_INTENT_THREAT_WEIGHT if symbol == THREAT and not intended else 1.0
    return (
        symbol == INTENT or intended and symbol not in (AIMED_END, PLAIN_END),
        symbol,
        weight,
    )


def _insult_transition(insulting: bool, symbol: int) -> tuple[bool, int, float]:
    """Zero out clauses with neither an insult nor a target. Untargeted insults still count."""
    if symbol in (AIMED_END, PLAIN_END):
        return False, symbol, float(insulting or symbol == AIMED_END)
    return insulting or symbol == INSULT, symbol, 1.0


TRANSDUCERS = (
    Transducer("direct", _reported_speech_transition),
    Transducer(0, _negation_transition),
    Transducer(False, _target_transition),
    Transducer(False, _threat_transition),
    Transducer(False, _insult_transition),
)


class Clause(NamedTuple):
    first: int
    end: int
    weight: float


class Grammar:
    """The composition of ``transducers``, compiled to a transition table over its reachable states."""

    def __init__(self, transducers: Sequence[Transducer] = TRANSDUCERS) -> None:
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        self.arcs: list[list[tuple[int, bool, float]]] = []
        for state in states:
            self.arcs.append([])
            for symbol in INPUT_SYMBOLS:
                next_state, output, weight = composed.step(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                self.arcs[-1].append(
                    (states.index(next_state), output in (AIMED_END, PLAIN_END), weight)
                )

    def clauses(self, tokens: Sequence[tuple[int, float]]) -> Iterator[Clause]:
        """Yield the attack clauses in (symbol, strength) tokens. Only attack tokens have nonzero strength."""
        state, start, score = 0, 0, 0.0
        for index, (symbol, strength) in enumerate([*tokens, (STOP, 0.0)]):
            state, ends_clause, weight = self.arcs[state][symbol]
            score += strength * weight
            if ends_clause:
                if score * weight:
                    yield Clause(start, index, score * weight)
                start, score = index + 1, 0.0
