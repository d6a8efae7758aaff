"""Weight an abusive term by whether it is quoted, discussed or directed at someone."""

from __future__ import annotations

import re

CONTEXT_CHARACTERS = 80
# Score multipliers for a match in each context.
QUOTED, DISCUSSED, ADDRESSED = 0.1, 0.3, 1.5

_QUOTE = "[\"'`‘’‚“”„«»]"
_OPENS = rf"(?<![^\s(\[:]){_QUOTE}(?=\S)"
_CLOSES = rf"(?<=\S){_QUOTE}(?!\w)"
_QUOTE_MARK = re.compile(rf"(?P<opens>{_OPENS}|«\s)|{_CLOSES}|\s»")
# Cues for reported speech, mentions and direct address in English, German, French and Spanish.
_MENTION_PATTERN = re.compile(
    r"\b(said|says|wrote|called|quote[ds]?|words?|terms?|slurs?|insults?"
    r"|sagte|schrieb|nannte|zitat|wort|begriff|écrit|traité|citation|mot|terme"
    r"|dijo|escribió|llamó|palabra|término):?( \w+){0,3} $",
    re.IGNORECASE,
)
_SECOND_PERSON_PATTERN = re.compile(
    r"\b(you|your|yourself|bist|dich|euch|tu|toi|vous|tú|eres)\b", re.IGNORECASE
)


def context_weight(text: str, start: int, stop: int) -> float:
    """Return the weight of the match `text[start:stop]`, based on nearby text on the same line."""
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[stop : stop + CONTEXT_CHARACTERS].partition("\n")[0]
    window = f"{before}_{after}"
    quotes = list(_QUOTE_MARK.finditer(window))
    quotes_before = [quote for quote in quotes if quote.start() < len(before)]
    quotes_after = quotes[len(quotes_before) :]
    if (
        quotes_before
        and quotes_after
        and quotes_before[-1]["opens"]
        and not quotes_after[0]["opens"]
    ):
        return QUOTED
    if _SECOND_PERSON_PATTERN.search(window):
        return ADDRESSED
    return DISCUSSED if _MENTION_PATTERN.search(before) else 1.0
