"""The search for personal data in plain Python. It shares only patterns and word lists."""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

from tritally.llm import entities, people

LOWERCASE_GIVEN_NAMES = {
    name.lower() for names in entities.GIVEN_NAMES.values() for name in names
}


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def normalize_entity(kind: str, spelling: str) -> str:
    if kind in entities.NUMERIC_KINDS:
        return "".join(filter(str.isdigit, spelling))
    return spelling if kind in entities.CASE_SENSITIVE_KINDS else spelling.lower()


def find_mentions(texts: list[str]) -> list[list[Mention]]:
    """What has to be replaced in each text of a corpus."""
    spelled = Counter(word for text in texts for word in regex.findall(r"\p{L}+", text))
    runs = [list(_find_name_candidates(text)) for text in texts]
    in_runs = Counter(
        word.lower() for own in runs for _, words in own for word in words
    )

    def score(words: list[str]) -> int:
        points = [
            1 if spelled[word.lower()] < in_runs[word.lower()] else -1 for word in words
        ]
        points[-1] = max(points[-1], 0)
        return sum(points[1:]) + (
            2 if words[0].lower() in LOWERCASE_GIVEN_NAMES else points[0]
        )

    found = []
    for text, own in zip(texts, runs):
        names = {
            word
            for titled, words in own
            if titled or score(words) > 0
            for word in words
        }
        found.append(
            list(_find_mentions_in_text(text, names | set(map(str.upper, names))))
        )
    return found


def _find_name_candidates(text: str) -> Iterator[tuple[bool, list[str]]]:
    for run in set(regex.findall(people.NAME_CANDIDATE_PATTERN, text)):
        words = [
            word for word in run.split() if word.removesuffix(".") not in people.TITLES
        ]
        titled = len(words) < len(run.split())
        short = len(set(words)) == len(words) <= people.MAX_NAME_WORDS
        impersonal = set(words) & set(people.NON_PERSON_WORDS) or regex.search(
            r"\p{Lu}{2}", run
        )
        if titled or (short and not impersonal):
            yield titled, words


def _find_mentions_in_text(text: str, names: set[str]) -> Iterator[Mention]:
    anything = f"{entities.ENTITY_PATTERN}|{entities.WORD_START}{people.CAPITALIZED_WORD_PATTERN}"
    for match in regex.finditer(anything, text):
        kinds = (
            k
            for k, layout in entities.PATTERNS.items()
            if regex.fullmatch(layout, match[0])
        )
        kind = next(
            kinds, "given" if match[0].lower() in LOWERCASE_GIVEN_NAMES else "name"
        )
        lead = regex.match(f"{entities.PREFIX_PATTERNS.get(kind, '')}|", match[0]).end()
        value = normalize_entity(kind, match[0][lead:])
        if kind == "card":
            counts = lead or (
                passes_luhn(value) and not regex.match(entities.TIMESTAMP, value)
            )
        else:
            counts = kind in entities.PATTERNS or match[0] in names
        if counts:
            yield Mention(match.start() + lead, match.end(), kind, value)
