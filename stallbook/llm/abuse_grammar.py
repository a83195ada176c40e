"""Abusive language grammar built from five small weighted transducers over word classes.

The first two detect insults and threats; the others reweight those matches for second-person
targets, negation and reported speech. All five reset to their initial state at the end of a clause.
"""

from enum import IntEnum

from stallbook.llm.transducers import Arc, Transducer, compose


class Symbol(IntEnum):
    """Input word classes, followed by the two match symbols that the grammar emits."""

    WORD = 0
    END = 1
    QUOTE = 2
    SLUR = 3
    INTENSIFIER = 4
    VIOLENCE = 5
    INTENT = 6
    TARGET = 7
    NEGATION = 8
    REPORT = 9
    INSULT = 10
    THREAT = 11


# Seed lexicon of common English, German, French and Spanish words. Training extends the slur list.
WORDS_BY_SYMBOL = {
    Symbol.SLUR: "idiot idiots moron morons imbecile cretin stupid loser scumbag bastard asshole "
    "bitch dummkopf trottel arschloch crétin imbécile connard abruti idiota imbécil estúpido",
    Symbol.INTENSIFIER: "fucking bloody damn utter total complete verdammter sale espèce maldito",
    Symbol.VIOLENCE: "kill murder stab shoot strangle hurt töten umbringen erschießen tuer frapper "
    "étrangler matar golpear",
    Symbol.INTENT: "will gonna i'll we'll shall werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself du dich dir euch tu te toi vous tú ti eres usted",
    Symbol.NEGATION: "not no never isn't aren't wasn't don't doesn't didn't won't wouldn't nicht "
    "kein keine nie pas jamais nunca",
    Symbol.REPORT: "said says wrote writes called calls claimed quoted reported sagte schrieb "
    "nannte dit écrit traité dijo escribió llamó",
}

# Number of words after a target or negation that fall within its scope.
_TRIGGER_WINDOW = 4


def insult(primed: int, symbol: int) -> Arc:
    """Emit INSULT for a slur, weighted higher directly after an intensifier or another slur."""
    if symbol == Symbol.SLUR:
        return Arc(1, Symbol.INSULT, 1.5 if primed else 1.0)
    return Arc(int(symbol == Symbol.INTENSIFIER), symbol)


# Weights of the symbol sequences that form a threat. Examples, in order: "kill you",
# "will kill you", "vais te tuer" and "te voy a matar".
_THREAT_WEIGHTS = {
    (Symbol.VIOLENCE, Symbol.TARGET): 1.5,
    (Symbol.INTENT, Symbol.VIOLENCE, Symbol.TARGET): 4.0,
    (Symbol.INTENT, Symbol.TARGET, Symbol.VIOLENCE): 4.0,
    (Symbol.TARGET, Symbol.INTENT, Symbol.VIOLENCE): 1.5,
}


def threat(state: tuple | int, symbol: int) -> Arc:
    """Emit THREAT when a threat pattern matches, allowing a one-word gap between its symbols."""
    prefix, gap_used = state or ((), False)
    if (
        prefix
        and not gap_used
        and symbol in (Symbol.WORD, Symbol.INTENSIFIER, Symbol.NEGATION)
    ):
        return Arc((prefix, True), symbol)
    sequence = (*prefix, symbol)
    for start in range(len(sequence)):
        suffix = sequence[start:]
        if suffix in _THREAT_WEIGHTS:
            return Arc(0, Symbol.THREAT, _THREAT_WEIGHTS[suffix])
        if any(pattern[: len(suffix)] == suffix for pattern in _THREAT_WEIGHTS):
            return Arc((suffix, False), symbol)
    return Arc(0, symbol)


def target(reach: int, symbol: int) -> Arc:
    """Double the weight of an insult within the scope of a target word such as "you"."""
    is_targeted = reach and symbol == Symbol.INSULT
    return Arc(
        _next_window_state(reach, symbol, Symbol.TARGET),
        symbol,
        2.0 if is_targeted else 1.0,
    )


def negation(reach: int, symbol: int) -> Arc:
    """Downweight an insult or threat within the scope of a negation."""
    is_negated = reach and symbol in (Symbol.INSULT, Symbol.THREAT)
    return Arc(
        _next_window_state(reach, symbol, Symbol.NEGATION),
        symbol,
        0.1 if is_negated else 1.0,
    )


_DIRECT, _QUOTED, _INDIRECT = range(3)


def reported_speech(voice: int, symbol: int) -> Arc:
    """Downweight an insult or threat that is quoted or follows a reporting verb such as "said"."""
    if symbol == Symbol.END or (symbol == Symbol.QUOTE and voice == _QUOTED):
        return Arc(_DIRECT, symbol)
    if symbol == Symbol.QUOTE:
        return Arc(_QUOTED, symbol)
    if symbol == Symbol.REPORT and voice == _DIRECT:
        return Arc(_INDIRECT, symbol)
    is_reported = voice != _DIRECT and symbol in (Symbol.INSULT, Symbol.THREAT)
    return Arc(voice, symbol, 0.2 if is_reported else 1.0)


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return compose([insult, threat, target, negation, reported_speech], len(Symbol))


def _next_window_state(reach: int, symbol: int, trigger: Symbol) -> int:
    if symbol == trigger:
        return _TRIGGER_WINDOW
    return 0 if symbol == Symbol.END else max(reach - 1, 0)
