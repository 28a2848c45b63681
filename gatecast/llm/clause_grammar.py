"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps each word to a symbol. Five small transducers, composed into a single state machine,
process the symbols in sequence, and each may rewrite or weight a symbol. A clause's score is the sum
of its hit weights times the weight of its final arc. For example, "you idiot" scores higher than
"idiot", while "not an idiot" and "she said he is an idiot" score lower, and "kill" counts only when
preceded by an intent cue and followed by a target.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from gatecast.llm.batches import BoundedCache, iter_text_blocks

SYMBOLS = (
    OTHER,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORTING,
    QUOTE,
    PAUSE,
    STOP,
) = range(10)

# Transducer output symbols: a standalone hit, and a hit emitted at the target of a threat.
HIT, AIMED_HIT = HITS = range(10, 12)

# English cue words and punctuation. Insults in other languages are learned from labelled texts.
CUE_WORDS = {
    INSULT: "bastard cretin dumbass halfwit idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid",
    HARM: "beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle torture",
    INTENT: "going gonna i'd i'll let's shall should wanna want we'll will",
    TARGET: "he her him she them they u ur ya you you're your yours yourself yourselves",
    NEGATION: "ain't aren't can't don't hardly isn't never no nobody nor not wasn't weren't won't wouldn't",
    REPORTING: "according called claimed claims quoted reported said says shouted tweeted wrote yelled",
    QUOTE: '" « » “ ” „',
    PAUSE: ", : ;",
    STOP: "\n ! . ?",
}
TOKEN_PATTERN = re.compile(r"\w[\w']*(?<!')|[\n!\",.:;?«»“”„]")

# Multiplier that each pattern applies to a hit.
THREAT_WEIGHT = 4.0
TARGETED_WEIGHT = 2.5
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2

# Number of following words that a cue applies to.
INTENT_WINDOW = 4
VICTIM_WINDOW = 3
NEGATION_WINDOW = 4

# The lexicon may contain prefixes as well as whole words, so that it covers inflected forms.
STEM_LENGTHS = (7, 6, 5, 4)
STEM_MARK = "*"

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer. ``step(state, symbol)`` returns ``(next_state, output, weight)``."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, passing it this transducer's output and multiplying their weights."""

        def step(states: tuple, symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def to_table(self) -> list[list[Arc]]:
        """Build the transition table of reachable states, indexed by state and symbol. The start state is 0."""
        states, table = [self.start], []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in SYMBOLS]
            states += dict.fromkeys(
                next_state for next_state, _, _ in arcs if next_state not in states
            )
            table.append(
                [
                    (states.index(next_state), output, weight)
                    for next_state, output, weight in arcs
                ]
            )
        return table


def _insult_transition(state: None, symbol: int) -> Arc:
    return state, HIT if symbol == INSULT else symbol, 1.0


def _threat_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Match an intent, harm, target sequence. The state holds the expected symbol and the tokens left to find it."""
    expected, remaining = state
    if symbol == expected == TARGET:
        return (INTENT, 0), AIMED_HIT, THREAT_WEIGHT / TARGETED_WEIGHT
    if symbol == expected == HARM:
        return (TARGET, VICTIM_WINDOW), symbol, 1.0
    if symbol == INTENT:
        return (HARM, INTENT_WINDOW), symbol, 1.0
    return (
        (
            (INTENT, 0)
            if remaining <= 1 or symbol in (PAUSE, STOP)
            else (expected, remaining - 1)
        ),
        symbol,
        1.0,
    )


def _target_transition(seen: bool, symbol: int) -> Arc:
    """Apply ``TARGETED_WEIGHT`` at the end of a clause that mentions a person before or after its hits."""
    if symbol in (PAUSE, STOP):
        return False, symbol, TARGETED_WEIGHT if seen else 1.0
    return seen or symbol in (TARGET, AIMED_HIT), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Down-weight the first hit within ``NEGATION_WINDOW`` tokens after a negation in the same clause."""
    if symbol == NEGATION:
        return NEGATION_WINDOW, symbol, 1.0
    if symbol in HITS:
        return 0, symbol, NEGATED_WEIGHT if reach else 1.0
    return 0 if symbol in (PAUSE, STOP) else max(0, reach - 1), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Down-weight hits inside quotation marks or after a reporting verb, until the sentence ends."""
    is_quoted, is_reported = state
    if symbol == STOP:
        return (False, False), symbol, 1.0
    weight = REPORTED_WEIGHT if symbol in HITS and (is_quoted or is_reported) else 1.0
    return (
        (is_quoted != (symbol == QUOTE), is_reported or symbol == REPORTING),
        symbol,
        weight,
    )


GRAMMAR = (
    Transducer(None, _insult_transition),
    Transducer((INTENT, 0), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


class ClauseAnalysis(NamedTuple):
    """The result of scoring one text with the grammar."""

    n_tokens: int
    n_clauses: int
    weight: float
    worst_clause: str | None


class ClauseAnalyzer:
    """Scores text with the composed grammar, using the cue words and a lexicon of weighted insults or stems."""

    def __init__(self, insult_weights: Mapping[str, float]):
        self._insults = insult_weights
        self._cues = {
            word: symbol
            for symbol, words in CUE_WORDS.items()
            for word in words.split(" ")
        }
        self._symbols = BoundedCache(self._symbol_of, max_entries=2**18)
        self._arcs = reduce(Transducer.then, GRAMMAR).to_table()

    def read(self, text: bytes) -> ClauseAnalysis:
        """Run the transducer over a text and aggregate the clause scores."""
        n_tokens = n_clauses = 0
        total, worst = 0.0, (0.0, None)
        for tokens in iter_sentence_blocks(text):
            n_tokens += len(tokens)
            for weight, clause in self._matched_clauses(tokens):
                n_clauses = n_clauses + 1
                total = total + weight
                worst = max(worst, (weight, clause))
        return ClauseAnalysis(n_tokens, n_clauses, total, worst[1])

    def _matched_clauses(self, tokens: list[str]) -> Iterator[tuple[float, str]]:
        # STOP always resets to the start state, so sentences with no INSULT or HARM symbol can be skipped.
        end = 0
        for sentence in bytes(map(self._symbols.__getitem__, tokens)).split(
            bytes([STOP])
        ):
            start, end = end, end + len(sentence) + 1
            if INSULT not in sentence and HARM not in sentence:
                continue
            state, clause_score = 0, 0.0
            for position, symbol in enumerate([*sentence, STOP], start):
                state, output, weight = self._arcs[state][symbol]
                if output in HITS:
                    clause_score += weight * (
                        self._insult_weight(tokens[position])
                        if symbol == INSULT
                        else 1.0
                    )
                elif output in (PAUSE, STOP):
                    if clause_score:
                        yield clause_score * weight, " ".join(tokens[start:position])
                    start, clause_score = position + 1, 0.0

    def _symbol_of(self, token: str) -> int:
        return self._cues.get(token) or (
            INSULT if self._insult_weight(token) else OTHER
        )

    def _insult_weight(self, word: str) -> float:
        return (
            1.0
            if word in self._cues
            else max(self._insults.get(form, 0.0) for form in forms_of(word))
        )


def forms_of(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word itself and its stems."""
    return [
        word,
        *(word[:length] + STEM_MARK for length in STEM_LENGTHS if length <= len(word)),
    ]


def iter_sentence_blocks(text: bytes) -> Iterator[list[str]]:
    """Yield lowercase word and punctuation tokens in blocks of complete sentences."""
    tokens = []
    for block in iter_text_blocks(text):
        if end := next(
            (i for i in range(len(tokens), 0, -1) if tokens[i - 1] in CUE_WORDS[STOP]),
            0,
        ):
            yield tokens[:end]
        tokens = tokens[end:] + TOKEN_PATTERN.findall(
            block.decode(errors="replace").lower().replace("’", "'")
        )
    yield tokens
