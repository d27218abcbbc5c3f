"""Abusive-clause grammar, built by composing five weighted finite-state transducers over word classes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick

from chalkline.llm.transducers import Arc, Transducer

# Harsh insults are nearly always abusive; mild insults are abusive when aimed at someone.
HARSH_INSULTS = """
    asshole assholes bastard bastards bitch cretin dumbass halfwit idiot idiots imbecile jackass lowlife moron
    morons nitwit scum scumbag
""".split()
MILD_INSULTS = """
    clown clowns coward creep disgusting dumb filth fool fools freak garbage ignorant jerk liar loser losers
    parasite pathetic pig stupid trash ugly useless vermin vile worthless
""".split()

# Context cues, keyed by word class.
CUE_WORDS = {
    "intensifier": "absolute bloody complete damn fucking such total totally utter utterly".split(),
    "intent": "going gonna i'll shall we'll will".split(),
    "violence": "beat burn choke destroy hurt kill murder punch shoot stab strangle".split(),
    "target": "he's she's they're u y'all you you're your yourself yourselves".split(),
    "negator": "ain't aren't didn't doesn't don't hardly isn't never no nobody nor not wasn't weren't wouldn't".split(),
    "reporter": "alleged called calling claimed quoted reported said says shouted tweeted wrote yelled".split(),
    "quote": ['"', "“", "”", "„", "«", "»"],
    "pause": [",", ":", "but"],
}

# Default log-odds, used until weights are fitted to labels. A clause scores "<clause>" plus the weights on its path.
RULE_WEIGHTS = {
    "<clause>": -3.0,
    "<insult>": 2.5,
    "<intensified>": 1.0,
    "<threat>": 2.5,
    "<negated>": -4.0,
    "<reported>": -3.5,
    "<targeted>": 2.0,
}
HARSH_INSULT_WEIGHT = 2.0

# A term is either a whole word or a stem: a word prefix followed by this wildcard.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 9)

WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")

_ALPHABET = ["word", "insult", "abuse", *CUE_WORDS]
_TOKEN_PATTERN = re.compile(rf'{WORD_PATTERN.pattern}|["“”„«»,:]')
_CLAUSE_DELIMITERS = ".!?;\n"
_CLAUSE_END_PATTERN = re.compile(rf"[{_CLAUSE_DELIMITERS}]|\Z")

# Number of tokens for which a cue stays in scope.
_CUE_SCOPE = 4

_SHORT_TEXT_LENGTH = 256


def _insult_transition(stressed: bool, symbol: str) -> Arc:
    if symbol == "insult":
        return (
            False,
            "abuse",
            ("<insult>", "<intensified>") if stressed else ("<insult>",),
        )
    return symbol == "intensifier", symbol, ()


def _threat_transition(reach: int, symbol: str) -> Arc:
    if symbol == "violence" and reach:
        return 0, "abuse", ("<threat>",)
    return _update_scope(reach, symbol, "intent"), symbol, ()


def _negation_transition(reach: int, symbol: str) -> Arc:
    return (
        _update_scope(reach, symbol, "negator"),
        symbol,
        ("<negated>",) if symbol == "abuse" and reach else (),
    )


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    if symbol == "quote":
        return "own" if voice == "quoted" else "quoted", symbol, ()
    if symbol == "reporter" and voice == "own":
        return "reported", symbol, ()
    return (
        voice,
        symbol,
        ("<reported>",) if symbol == "abuse" and voice != "own" else (),
    )


def _target_transition(state: tuple[str, int], symbol: str) -> Arc:
    seen, reach = state
    if symbol not in ("target", "abuse"):
        return (seen, reach - 1) if reach > 1 else ("", 0), symbol, ()
    return (
        (("", 0), symbol, ("<targeted>",))
        if reach and seen != symbol
        else ((symbol, _CUE_SCOPE + 1), symbol, ())
    )


def _update_scope(reach: int, symbol: str, cue: str) -> int:
    return (
        _CUE_SCOPE if symbol == cue else 0 if symbol == "pause" else max(reach - 1, 0)
    )


def build_clause_transducer() -> Transducer:
    """Build the transducer that tags insults and threats as abuse and flags negation, reported speech and targets."""
    stages = [
        (False, _insult_transition),
        (0, _threat_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        (("", 0), _target_transition),
    ]
    return reduce(
        Transducer.compose,
        (
            Transducer.build(_ALPHABET, start, transition)
            for start, transition in stages
        ),
    )


def normalised(data: bytes) -> str:
    """Decode and lowercase UTF-8 text, replace curly apostrophes and expand "won't"."""
    return (
        data.decode(errors="replace")
        .lower()
        .replace("’", "'")
        .replace("won't", "will not")
    )


def get_candidate_terms(word: str) -> list[str]:
    """Return the word and its wildcard stems, most specific first."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        ),
    ]


class AbuseGrammar:
    """The composed transducer and its lexicon. ``extra_insults`` extends the built-in English insults."""

    def __init__(self, extra_insults: Iterable[str] = ()):
        insults = [*HARSH_INSULTS, *MILD_INSULTS, *extra_insults]
        self._machine = build_clause_transducer()
        self._classes = dict.fromkeys(insults, "insult") | {
            word: name for name in CUE_WORDS for word in CUE_WORDS[name]
        }
        self._stem_starts = {
            term[: STEM_LENGTHS[0]] for term in insults if term.endswith(STEM_WILDCARD)
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in [*insults, *CUE_WORDS["violence"]]:
            self._triggers.add_word(term.removesuffix(STEM_WILDCARD))
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, Counter]]:
        """Yield each abusive clause of a normalised text with counts of the rules, terms and words on its path.

        Stems also match harmless words, and such false positives are more likely in long texts. The
        ``<stem in long text>`` feature therefore holds the text length on a log2 scale.
        """
        for clause in self._suspect_clauses(text):
            tokens = _TOKEN_PATTERN.findall(clause)
            terms = list(map(self._term, tokens))
            path = self._machine.run(self._classes.get(term, "word") for term in terms)
            counts = Counter()
            for token, term, (output, rules) in zip(tokens, terms, path):
                if rules:
                    counts.update(
                        sorted({*rules, term, token}) if output == "abuse" else rules
                    )
                if term != token:
                    counts["<stem in long text>"] = (
                        len(text) // _SHORT_TEXT_LENGTH
                    ).bit_length()
            if counts:
                counts["<clause>"] = 1
                yield clause, counts

    def _term(self, token: str) -> str:
        if token[: STEM_LENGTHS[0]] in self._stem_starts:
            return next(
                (term for term in get_candidate_terms(token) if term in self._classes),
                token,
            )
        return token

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        """Yield the clauses that contain an insult or violent verb as a substring. No other clause can fire a rule."""
        end = 0
        for position, _ in self._triggers.iter(text):
            if position >= end:
                start = (
                    max(
                        text.rfind(delimiter, end, position)
                        for delimiter in _CLAUSE_DELIMITERS
                    )
                    + 1
                )
                end = _CLAUSE_END_PATTERN.search(text, position).start()
                yield text[start:end].strip()
