"""Grammar for detecting abusive clauses, composed of five finite-state transducers over word roles.

The first two detect matches and emit ``ABUSE`` and ``MENACE``. The others weight those matches by
context. A clause ends at a ``PAUSE``, ``STOP``, ``LINE`` or ``QUOTE``, and the weight on that final
arc applies to the whole clause.
"""

from __future__ import annotations

from functools import reduce

from platmark.llm.transducers import Arc, Transducer

NUM_SYMBOLS = 17
WORD, INSULT, BOOSTER, HARM, FINAL_HARM, INTENT, TARGET, OBJECT, POINTER = range(9)
NEGATOR, REPORT, PAUSE, STOP, LINE, QUOTE, ABUSE, MENACE = range(9, NUM_SYMBOLS)
BOUNDARY_SYMBOLS = frozenset({PAUSE, STOP, LINE, QUOTE})
MATCH_SYMBOLS = frozenset({ABUSE, MENACE})
# The grammar can only emit a match if the input contains a word with one of these roles.
TRIGGER_SYMBOLS = (INSULT, HARM, FINAL_HARM)

# English, German, French and Spanish lexicon for each role. Training learns additional insults.
ROLE_WORDS = {
    INSULT: "asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons "
    "scumbag stupid arschloch dummkopf trottel vollidiot abruti connard crétin imbécile "
    "estúpido gilipollas idiota imbécil",
    BOOSTER: "absolute complete damn damned filthy fucking such total utter verdammter espèce "
    "maldito",
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle töte erschieße",
    FINAL_HARM: "erschießen erstechen töten umbringen verprügeln frapper poignarder tuer "
    "apuñalar matar mataré",
    INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    TARGET: "her him them you your yourself dich dir euch toi vous usted",
    OBJECT: "te",
    POINTER: "he he's she she's they they're you're bist seid tu êtes eres tú",
    NEGATOR: "ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't "
    "weren't won't wouldn't kein keine nicht nie niemals jamais pas nunca",
    REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote "
    "nannte sagte schrieb dit écrit selon dijo escribió según",
    PAUSE: ", ; : ( ) but however aber mais pero",
    STOP: ". ! ?",
    QUOTE: '"',
}

BOOSTED_WEIGHT = 1.25
NO_INTENT_WEIGHT = 0.2
TARGETED_WEIGHT = 1.5
NEGATED_WEIGHT = 0.1
QUOTED_WEIGHT = 0.6
REPORTED_WEIGHT = 0.05
CONTEXT_WINDOW = 3


def insult(boosted: bool, symbol: int) -> Arc:
    """Emit ``ABUSE`` for an insult, upweighted directly after a booster or another insult."""
    if symbol == INSULT:
        return True, ABUSE, BOOSTED_WEIGHT if boosted else 1.0
    return symbol == BOOSTER, symbol, 1.0


def threat(state: tuple[int, int, float], symbol: int) -> Arc:
    """Emit ``MENACE`` for a harm verb with a target, downweighted without a recent intent word.

    The target follows the verb. For a ``FINAL_HARM`` it may also precede the verb, as in German,
    French and Spanish, so a target between the intent word and the verb is emitted as ``OBJECT``.
    """
    intent_window, target_window, pending_weight = state
    weight = 1.0 if intent_window else NO_INTENT_WEIGHT
    if symbol == TARGET and pending_weight:
        return (0, 0, 0.0), MENACE, pending_weight
    if symbol == FINAL_HARM and target_window:
        return (0, 0, 0.0), MENACE, weight
    if symbol in (HARM, FINAL_HARM):
        return (0, 0, weight), symbol, 1.0
    if symbol in BOUNDARY_SYMBOLS:
        return (0, 0, 0.0), symbol, 1.0
    output = OBJECT if symbol == TARGET and intent_window else symbol
    intent_window = CONTEXT_WINDOW if symbol == INTENT else max(intent_window - 1, 0)
    target_window = (
        CONTEXT_WINDOW if symbol in (TARGET, OBJECT) else max(target_window - 1, 0)
    )
    return (intent_window, target_window, 0.0), output, 1.0


def target(aimed: bool, symbol: int) -> Arc:
    """Upweight a clause if any of its words targets a person."""
    if symbol in BOUNDARY_SYMBOLS:
        return False, symbol, TARGETED_WEIGHT if aimed else 1.0
    return aimed or symbol in (TARGET, OBJECT, POINTER, MENACE), symbol, 1.0


def negation(state: tuple[int, bool], symbol: int) -> Arc:
    """Downweight matches within a few plain words after a negator in the same clause.

    A reference to a person ends the negation scope, except for a threat with that person as its
    object.
    """
    window, seen_object = state
    if symbol in MATCH_SYMBOLS:
        return (
            state,
            symbol,
            NEGATED_WEIGHT if window and (symbol == MENACE or not seen_object) else 1.0,
        )
    if symbol == NEGATOR:
        return (CONTEXT_WINDOW, False), symbol, 1.0
    window -= symbol == WORD
    if window <= 0 or symbol in BOUNDARY_SYMBOLS or symbol in (TARGET, POINTER):
        return (0, False), symbol, 1.0
    return (window, seen_object or symbol == OBJECT), symbol, 1.0


def reported_speech(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight matches after a reporting verb, up to the end of the sentence or quotation.

    Quotation marks alone reduce the weight less. An unclosed quotation ends at the line break.
    """
    reported, quoted = state
    if symbol in MATCH_SYMBOLS:
        return (
            state,
            symbol,
            REPORTED_WEIGHT if reported else QUOTED_WEIGHT if quoted else 1.0,
        )
    if symbol == QUOTE:
        return (reported and not quoted, not quoted), symbol, 1.0
    if symbol == LINE or (symbol == STOP and not quoted):
        return (False, False), symbol, 1.0
    return (reported or symbol == REPORT, quoted), symbol, 1.0


def build_stages() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        Transducer.build(False, NUM_SYMBOLS, insult),
        Transducer.build((0, 0, 0.0), NUM_SYMBOLS, threat),
        Transducer.build(False, NUM_SYMBOLS, target),
        Transducer.build((0, False), NUM_SYMBOLS, negation),
        Transducer.build((False, False), NUM_SYMBOLS, reported_speech),
    ]


def build_grammar() -> Transducer:
    """Compose all stages into a single transducer that needs one table lookup per word."""
    return reduce(Transducer.compose, build_stages())


def get_word_roles() -> dict[str, int]:
    """Return a mapping from each lexicon word to its role."""
    word_roles = {
        word: role for role, words in ROLE_WORDS.items() for word in words.split()
    }
    return word_roles | {"\n": LINE}
