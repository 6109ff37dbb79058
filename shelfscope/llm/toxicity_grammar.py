"""A weighted finite-state grammar for scoring abusive clauses.

The input is a clause encoded as word classes and punctuation. The insult and threat transducers
each rewrite one word to a match symbol. The target, negation and reported-speech transducers pass
the clause through and reweight that match based on its context. Weights multiply along a path, and
the clause score is the sum over all accepting paths, one per match.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, reduce
from math import inf
from typing import NamedTuple

OTHER, INSULT, VIOLENCE, INTENT, TARGET, SPEAKER, NEGATOR, REPORTER, CONTRAST = range(9)
# Single-word first-person intent, a reflexive target, an imperative cue, a labelling verb like
# "call" in "call you stupid", and a conjunction that may introduce a new subject.
PLEDGE, REFLEXIVE, URGING, DEEMING, CONNECTIVE = range(9, 14)
# A comma or colon, opening and closing quotation marks, and the output-only match symbols.
PAUSE, QUOTE, UNQUOTE, _INSULTING, _THREATENING = range(14, 19)
_MATCHES = (_INSULTING, _THREATENING)
_MARKS = (PAUSE, QUOTE, UNQUOTE)

# Weight multipliers for a match with no stated intent, an intent that is not the speaker's, no
# target, negation, and reported speech.
_UNINTENDED = 0.1
_IMPERSONAL = 0.3
_UNAIMED = 0.5
_NEGATED = 0.1
_REPORTED = 0.15
# Scope, in following words, of an intent, unquoted reported speech, and all other contexts.
_INTENT_REACH, _REPORT_REACH, _REACH = 4, 8, 3

Arc = tuple[int, float, Hashable]
# A word class or punctuation mark, paired with its strength.
Symbol = tuple[int, float]


class Transducer(NamedTuple):
    """`arcs(state, symbol)` yields (output, weight, next state); `final(state)` is 0 to reject."""

    starts: Sequence[Hashable]
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float]


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer containing the paths of all the given transducers."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        index, inner_state = state
        for output, weight, next_state in transducers[index].arcs(inner_state, symbol):
            yield output, weight, (index, next_state)

    starts = [
        (index, start) for index, fst in enumerate(transducers) for start in fst.starts
    ]
    return Transducer(starts, arcs, lambda state: transducers[state[0]].final(state[1]))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second`."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for intermediate, first_weight, first_state in first.arcs(state[0], symbol):
            for output, second_weight, second_state in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_state, second_state)

    starts = [(left, right) for left in first.starts for right in second.starts]
    return Transducer(
        starts, arcs, lambda state: first.final(state[0]) * second.final(state[1])
    )


def build_insult_transducer() -> Transducer:
    """Build a transducer that matches one insult. The state records whether it has matched."""

    def arcs(matched: bool, symbol: int) -> Iterator[Arc]:
        yield symbol, 1.0, matched
        if symbol == INSULT and not matched:
            yield _INSULTING, 1.0, True

    return Transducer([False], arcs, float)


def build_threat_transducer() -> Transducer:
    """Build a transducer that matches one violent verb.

    Only first-person intent or incitement to self-harm gets full weight. Before the match, the
    state holds the speaker scope, the intent scope and weight, and whether an imperative could
    follow. After it, the state is a pending discount, skipped if the next word is reflexive.
    """

    def arcs(state: tuple[int, int, float, bool] | float, symbol: int) -> Iterator[Arc]:
        if not isinstance(state, tuple):
            yield symbol, 1.0 if symbol == REFLEXIVE else state, 1.0
            return
        speaker_scope, scope, weight, allows_imperative = state
        if symbol == VIOLENCE:
            yield (
                (_THREATENING, 1.0, weight)
                if allows_imperative
                else (_THREATENING, weight, 1.0)
            )
        scope = (
            _INTENT_REACH
            if symbol in (INTENT, PLEDGE)
            else _remaining_scope(symbol, scope)
        )
        if symbol in (INTENT, PLEDGE):
            weight = (
                1.0 if speaker_scope or symbol == PLEDGE else max(weight, _IMPERSONAL)
            )
        speaker_scope = {SPEAKER: _REACH - 1, PAUSE: 0}.get(
            symbol, _remaining_scope(symbol, speaker_scope)
        )
        allows_imperative = symbol in (URGING, PAUSE, QUOTE) or (
            allows_imperative and symbol == CONNECTIVE
        )
        yield symbol, 1.0, (
            speaker_scope,
            scope,
            weight if scope else _UNINTENDED,
            allows_imperative,
        )

    start = 0, 0, _UNINTENDED, True
    return Transducer(
        [start], arcs, lambda state: 0.0 if isinstance(state, tuple) else state
    )


def build_target_transducer() -> Transducer:
    """Build a transducer that discounts a match with no target.

    A target counts if it appears shortly after the match, or anywhere before it unless a
    first-person word closely precedes the match, as in "thank you for fixing my stupid mistake".
    The state tracks the speaker's scope before the match, and the match's scope after it.
    """

    def arcs(state: tuple[bool, bool, int], symbol: int) -> Iterator[Arc]:
        matched, has_target, scope = state
        is_target = symbol in (TARGET, REFLEXIVE)
        if matched:
            next_state = (
                True,
                has_target or (is_target and scope > 0),
                _remaining_scope(symbol, scope),
            )
        elif symbol in _MATCHES:
            next_state = True, has_target and not scope, _REACH
        elif is_target or symbol == PAUSE:
            next_state = False, has_target or is_target, 0
        else:
            next_state = (
                False,
                has_target,
                _REACH if symbol == SPEAKER else _remaining_scope(symbol, scope),
            )
        yield symbol, 1.0, next_state

    return Transducer(
        [(False, False, 0)], arcs, lambda state: 1.0 if state[1] else _UNAIMED
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that discounts a match shortly after a negator.

    Negation does not cross a pause ("no, you idiot") or apply to direct address ("you idiot"). The
    state therefore holds the previous symbol as well as the negation scope, unless that symbol was
    a target used as the object of a verb, as in "never called you stupid".
    """

    def arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
        scope, prev_symbol = state
        is_negated = (
            symbol in _MATCHES
            and scope
            and (prev_symbol, symbol) != (TARGET, _INSULTING)
        )
        is_object = symbol == TARGET and prev_symbol in (REPORTER, DEEMING)
        scope = {NEGATOR: _REACH, PAUSE: 0}.get(symbol, _remaining_scope(symbol, scope))
        yield symbol, _NEGATED if is_negated else 1.0, (
            scope,
            OTHER if is_object else symbol,
        )

    return Transducer([(0, OTHER)], arcs, lambda _: 1.0)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that discounts a match attributed to someone else."""
    return reduce(
        compose,
        (
            _build_self_quote_transducer(),
            _build_leading_attribution_transducer(),
            _build_trailing_attribution_transducer(),
        ),
    )


def _build_self_quote_transducer() -> Transducer:
    """Build a transducer that maps the verb in "I said" to `OTHER`, so self-quotes count fully."""

    def arcs(after_speaker: bool, symbol: int) -> Iterator[Arc]:
        yield (
            OTHER if after_speaker and symbol == REPORTER else symbol
        ), 1.0, symbol == SPEAKER

    return Transducer([False], arcs, lambda _: 1.0)


def _build_leading_attribution_transducer() -> Transducer:
    """Build a transducer that discounts a match after a reporting verb.

    Quoted speech extends to the closing quotation mark. Unquoted speech ends after a few words, or
    where a conjunction introduces the speaker or the target as a new subject.
    """

    def arcs(state: tuple[float, bool], symbol: int) -> Iterator[Arc]:
        scope, after_connective = state
        weight = _REPORTED if symbol in _MATCHES and scope else 1.0
        is_new_subject = (
            after_connective and symbol in (SPEAKER, PLEDGE, TARGET) and scope < inf
        )
        if symbol == UNQUOTE or is_new_subject:
            scope = 0
        elif symbol == QUOTE and scope:
            scope = inf
        else:
            scope = max(
                _remaining_scope(symbol, scope), _REPORT_REACH * (symbol == REPORTER)
            )
        yield symbol, weight, (scope, symbol == CONNECTIVE)

    return Transducer([(0, False)], arcs, lambda _: 1.0)


def _build_trailing_attribution_transducer() -> Transducer:
    """Build a transducer that discounts a match in a quote closely followed by a reporting verb."""

    def arcs(scope: int | None, symbol: int) -> Iterator[Arc]:
        if scope is None:
            yield symbol, 1.0, 0 if symbol in _MATCHES else None
        elif scope and symbol == REPORTER:
            yield symbol, _REPORTED, None
        else:
            yield symbol, 1.0, (
                _REACH if symbol == UNQUOTE else _remaining_scope(symbol, scope)
            )

    return Transducer([None], arcs, lambda _: 1.0)


def _remaining_scope(symbol: int, scope: int) -> int:
    """Return the scope left after `symbol`. Words decrement it; punctuation does not."""
    return scope if symbol in _MARKS else max(scope - 1, 0)


def build_cascade() -> tuple[Transducer, ...]:
    """Return the transducers in the order they are applied to a clause."""
    return (
        union(build_insult_transducer(), build_threat_transducer()),
        build_target_transducer(),
        build_negation_transducer(),
        build_reported_speech_transducer(),
    )


class Grammar:
    """The composed transducer cascade. Arcs are computed lazily and cached."""

    def __init__(self) -> None:
        self._machine = transducer = reduce(compose, build_cascade())
        self._arcs = cache(lambda state, symbol: list(transducer.arcs(state, symbol)))

    def weigh(self, clause: Iterable[Symbol]) -> float:
        """Return the total weight of a clause, scaling each match by the strength of its word."""
        state_weights = dict.fromkeys(self._machine.starts, 1.0)
        for symbol, strength in clause:
            next_weights = defaultdict(float)
            for state, path_weight in state_weights.items():
                for output, weight, next_state in self._arcs(state, symbol):
                    next_weights[next_state] += (
                        path_weight * weight * (strength if output in _MATCHES else 1)
                    )
            state_weights = next_weights
        return sum(
            weight * self._machine.final(state)
            for state, weight in state_weights.items()
        )
