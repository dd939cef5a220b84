"""A weighted finite-state grammar for detecting abusive clauses, composed of five transducers.

A transducer maps a state and an input symbol to the next state, an output symbol and a weight.
It starts in state None and resets at the end of each line. When composed, each transducer
consumes the previous one's output and the weights multiply, so later transducers rescale earlier
findings: "you are an idiot" scores 2.5, while "you are not an idiot" scores a tenth of that.
"""

from collections.abc import Callable, Hashable

# The input alphabet, and the two output symbols that mark findings.
SYMBOLS = "word pause stop line quote rude boost intent harm person not says".split()
WORD, PAUSE, STOP, LINE, QUOTE, RUDE, BOOST, INTENT, HARM, PERSON, NOT, SAYS = SYMBOLS
INSULT, THREAT = FINDINGS = ("insult", "threat")
CLAUSE_TERMINATORS = (STOP, LINE)

# Fixed word classes for English, German, French and Spanish. Offensive words are learned from data.
_WORDS_BY_CLASS = {
    PAUSE: ", but aber mais pero",
    STOP: ". ! ? ;",
    QUOTE: '" “ ” „ « »',
    BOOST: "absolute bloody complete damn fucking such total totally utter utterly",
    INTENT: "going gonna i'll shall should we'll will werde werden vais allons voy vamos",
    HARM: """
        beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture
        töte töten umbringen frapper tuer matar mataré
    """,
    PERSON: "you you're your yourself yourselves him her them bist dich dir euch toi vous eres tú",
    NOT: """
        ain't aren't can't cannot didn't doesn't don't isn't never nobody not wasn't weren't won't
        wouldn't kein keine nicht niemals jamais pas nunca no
    """,
    SAYS: """
        according alleged called claimed claims quoted replied reported said says shouted told
        tweeted writes wrote yelled nannte sagte schrieb déclaré dit écrit dijo escribió llamó
    """,
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}

BOOSTED = 1.5
AIMED = 2.5
NEGATED = 0.1
REPORTED = 0.1
PLAIN_THREAT, DECLARED_THREAT = 1.5, 4.0
# Window sizes, in words, within which a cue stays active.
_REACH, _OBJECT_REACH = 4, 2

Arc = tuple[Hashable, str, float]
Transducer = Callable[[Hashable, str], Arc]


def insult(boosted: bool | None, symbol: str) -> Arc:
    """Emit an insult for an offensive word, weighted higher after an intensifier."""
    if symbol == RUDE:
        return None, INSULT, BOOSTED if boosted else 1.0
    return symbol == BOOST or None, symbol, 1.0


def threat(state: tuple[str, int] | None, symbol: str) -> Arc:
    """Emit a threat for a harm verb with a person as object, weighted higher with stated intent."""
    cue, remaining = state or (None, 0)
    if symbol == INTENT:
        return ("intent", _REACH), symbol, 1.0
    if (cue, symbol) in (("intent, harm", PERSON), ("intent, person", HARM)):
        return None, THREAT, DECLARED_THREAT
    if (cue, symbol) == ("harm", PERSON):
        return None, THREAT, PLAIN_THREAT
    if (cue, symbol) == ("intent", PERSON):
        return ("intent, person", _OBJECT_REACH), symbol, 1.0
    if symbol == HARM:
        return (
            ("intent, harm" if cue == "intent" else "harm", _OBJECT_REACH),
            symbol,
            1.0,
        )
    return _decay_state(cue, remaining, symbol), symbol, 1.0


def target(state: tuple[str, int] | None, symbol: str) -> Arc:
    """Upweight insults that target a person.

    An insult shortly after a person gets the `AIMED` weight. If the person follows the insult,
    a second finding is emitted with the remaining weight, `AIMED - 1`.
    """
    cue, remaining = state or (None, 0)
    if (cue, symbol) == (PERSON, INSULT):
        return (PERSON, _REACH), INSULT, AIMED
    if (cue, symbol) == (INSULT, PERSON):
        return (PERSON, _REACH), INSULT, AIMED - 1
    if symbol in (PERSON, INSULT):
        return (symbol, _REACH if symbol == PERSON else _OBJECT_REACH), symbol, 1.0
    return _decay_state(cue, remaining, symbol), symbol, 1.0


def negation(state: tuple[str, int] | None, symbol: str) -> Arc:
    """Downweight findings shortly after a negation, up to a pause. Double negations cancel out."""
    if symbol == NOT:
        return None if state else (NOT, _REACH), symbol, 1.0
    if not state or symbol == PAUSE:
        return None, symbol, 1.0
    if symbol in FINDINGS:
        return (NOT, _OBJECT_REACH), symbol, NEGATED
    return _decay_state(*state, symbol), symbol, 1.0


def reported_speech(state: str | None, symbol: str) -> Arc:
    """Downweight findings after a reporting verb, to the end of its sentence or quotation."""
    if symbol in FINDINGS:
        return state, symbol, REPORTED if state else 1.0
    if symbol == LINE or (state, symbol) in ((SAYS, STOP), (QUOTE, QUOTE)):
        return None, symbol, 1.0
    return (
        symbol if (state, symbol) in ((None, SAYS), (SAYS, QUOTE)) else state,
        symbol,
        1.0,
    )


CASCADE = (insult, threat, target, negation, reported_speech)


def compose(*transducers: Transducer) -> list[dict[str, Arc]]:
    """Compose transducers into a single transition table.

    The table holds the arcs of each reachable state, keyed by symbol. State 0 is the start state.
    """
    states = [(None,) * len(transducers)]
    state_ids, transitions = {states[0]: 0}, []
    for state in states:
        transitions.append({})
        for symbol in SYMBOLS:
            next_state, output, weight = (), symbol, 1.0
            for transducer, substate in zip(transducers, state):
                substate, output, factor = transducer(substate, output)
                next_state = (*next_state, substate)
                weight = weight * factor
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[-1][symbol] = state_ids[next_state], output, weight
    return transitions


def _decay_state(
    cue: str | None, remaining: int, symbol: str
) -> tuple[str, int] | None:
    return (
        (cue, remaining - 1)
        if remaining > 1 and symbol not in CLAUSE_TERMINATORS
        else None
    )
