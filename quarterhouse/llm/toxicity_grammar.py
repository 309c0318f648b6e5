"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers rewrite and weight a clause's word classes: insult, threat, negation,
reported speech and target. Their composition accepts every parse of a clause that contains exactly
one attack (an insult or threat). Weights multiply along a path, and a clause's score is the sum
over its paths. For example, "you are an idiot" scores higher than "an idiot", while "he said you
are no idiot" scores close to zero.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

# Common words of each class in English, German, French and Spanish.
WORDS_BY_CLASS = {
    "violence": "beat choke destroy hang hurt kill murder punch shoot stab strangle "
    "erschießen schlagen töten umbringen frapper tuer golpear matar",
    "intent": "'ll going gonna shall should will werde werden allons vais vamos voy",
    "intensifier": "absolute complete damn such total utter völlig espèce sale maldito",
    "negation": "'t never no nobody nor not kein keine nicht nie jamais pas nunca",
    "contrast": "but however yet aber sondern mais pero sino",
    "report": "called claimed quoted reported said says wrote nannte sagte schrieb "
    "disait dit écrit dice dijo escribió",
    "target": "you your yourself dich dir du euch toi tu vous eres tú usted",
    "quote": '" “ ” „ « »',
}
# Common insults that seed the lexicon before any training.
KNOWN_INSULTS = (
    "bastard dumb fool idiot idiots imbecile jerk loser moron scum stupid "
    "dummkopf trottel connard crétin imbécile estúpido idiota imbécil"
).split()

_CLASS_BY_WORD = {
    word: name for name, words in WORDS_BY_CLASS.items() for word in words.split()
}
_SYMBOLS = (*WORDS_BY_CLASS, "word", "slur", "insult", "threat")
_ATTACK_SYMBOLS = ("insult", "threat")
_SCOPE_WORDS = 3  # Number of words in the scope of a negation, intent or target.
_CLAUSE_END = re.compile(r'[.!?;]+["”»]?|\n')
_WORD = re.compile(r"""[^\W\d_]+|'(?:t|ll)\b|["“”„«»]""")

Arc = tuple[Hashable, str, float]


class Transducer(NamedTuple):
    """A weighted transducer whose ``step`` returns (next state, output symbol, weight) or None."""

    start: Hashable
    step: Callable[[Hashable, str], Arc | None]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: str) -> Arc | None:
        if (first_arc := first.step(state[0], symbol)) and (
            second_arc := second.step(state[1], first_arc[1])
        ):
            return (
                (first_arc[0], second_arc[0]),
                second_arc[1],
                first_arc[2] * second_arc[2],
            )
        return None

    def final(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), step, final)


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    if symbol == "slur":
        return False, "insult", 1.5 if intensified else 1.0
    return symbol == "intensifier", symbol, 1.0


def _threat_transition(intent: int, symbol: str) -> Arc:
    if symbol == "violence":
        return 0, "threat", 1.0 if intent else 0.3
    return _advance_scope(intent, symbol == "intent"), symbol, 1.0


def _negation_transition(negated: int, symbol: str) -> Arc:
    weight = 0.1 if negated and symbol in _ATTACK_SYMBOLS else 1.0
    return (
        0 if symbol == "contrast" else _advance_scope(negated, symbol == "negation"),
        symbol,
        weight,
    )


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    if symbol == "quote":
        voice = "own" if voice == "quoted" else "quoted"
    elif voice != "quoted":
        voice = {"report": "reported", "contrast": "own"}.get(symbol, voice)
    return voice, symbol, 0.1 if voice != "own" and symbol in _ATTACK_SYMBOLS else 1.0


def _target_transition(state: tuple[str | None, int], symbol: str) -> Arc | None:
    """Allow at most one attack, and upweight it if a person is addressed just before or after it."""
    attack, remaining_scope = state
    if symbol in _ATTACK_SYMBOLS:
        if attack:
            return None
        return (
            (("aimed", 0), symbol, 2.0)
            if remaining_scope
            else ((symbol, _SCOPE_WORDS), symbol, 1.0)
        )
    if attack and remaining_scope and symbol == "target":
        return ("aimed", 0), symbol, 2.0
    return (
        (attack, _advance_scope(remaining_scope, symbol == "target" and not attack)),
        symbol,
        1.0,
    )


def _target_final_weight(state: tuple[str | None, int]) -> float:
    """Return the state's final weight, downweighting untargeted threats like "kill the process"."""
    return {None: 0.0, "threat": 0.05, "insult": 1.0, "aimed": 1.0}[state[0]]


def _advance_scope(remaining_scope: int, reset: bool) -> int:
    return _SCOPE_WORDS if reset else max(remaining_scope - 1, 0)


class ClauseGrammar:
    """The composed transducer, compiled into a transition table over its reachable states."""

    def __init__(self):
        cascade = [
            Transducer(False, _insult_transition),
            Transducer(0, _threat_transition),
            Transducer(0, _negation_transition),
            Transducer("own", _reported_speech_transition),
            Transducer((None, 0), _target_transition, _target_final_weight),
        ]
        composed = reduce(compose, cascade)
        states, self._arcs = [composed.start], {}
        for state_id, state in enumerate(states):
            for symbol in _SYMBOLS:
                if arc := composed.step(state, symbol):
                    if arc[0] not in states:
                        states.append(arc[0])
                    self._arcs[state_id, symbol] = states.index(arc[0]), arc[2]
        self._finals = [composed.final(state) for state in states]

    def score(
        self, words: Iterable[str], get_insult_weight: Callable[[str], float]
    ) -> float:
        """Sum the weights of all paths. Potential attack words are also parsed as neutral."""
        state_weights = {0: 1.0}
        for word in words:
            symbol = _CLASS_BY_WORD.get(word, "word")
            candidates = (
                [(symbol, 1.0), ("word", 1.0)]
                if symbol == "violence"
                else [(symbol, 1.0)]
            )
            if weight := get_insult_weight(word):
                candidates.append(("slur", weight))
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, weight in candidates:
                    if arc := self._arcs.get((state, symbol)):
                        next_weights[arc[0]] += state_weight * weight * arc[1]
            state_weights = next_weights
        return sum(
            weight * self._finals[state] for state, weight in state_weights.items()
        )


def tokenize_clauses(text: str) -> Iterator[list[str]]:
    """Split text into clauses, each a list of lowercase words and quotation marks."""
    return map(_WORD.findall, _CLAUSE_END.split(text.lower().replace("’", "'")))
