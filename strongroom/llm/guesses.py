"""Password strength estimation: the number of guesses needed by an attacker who knows common password patterns.

Follows Wheeler, "Low-Budget Password Strength Estimation" (2016): find every substring that matches a pattern,
then cover the password with the minimum-cost sequence of matches and brute-force spans. Costs are log10 of the
guess count, so they are additive over a sequence.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import comb, inf, log10
from typing import NamedTuple

import numpy as np

# Words commonly used in passwords and placeholders, in roughly descending order of likelihood.
COMMON_WORDS = tuple("""
    password secret admin test example changeme token key api your here my the pass root user login default none
    null true false sample dummy placeholder redacted hidden required optional string value insert enter replace
    change me this new old access private auth bearer demo guest temp todo unknown empty invalid expired missing
    incorrect wrong correct reset welcome letmein iloveyou love monkey dragon master hello shadow sunshine princess
    football baseball soccer hockey superman batman trustno freedom whatever computer internet server database
    summer winter spring autumn flower orange banana cookie cheese coffee pepper ginger silver golden purple black
    blue green red star moon angel tiger horse battery staple hunter ranger killer michael jordan jennifer thomas
    robert daniel jessica charlie ashley andrew george john james david maria anna foo bar
    """.split())

# US keyboard rows, as (unshifted keys, shifted keys, row indent in key widths).
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (*levels, indent) in enumerate(_KEYBOARD)
    for keys in levels
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD))
_KEY_NEIGHBOURS = 5

# Leetspeak substitutions of digits and symbols for letters. "1" can mean either "i" or "l".
_LEET_TRANSLATIONS = [
    str.maketrans("4@31!05$7", f"aae{letter}iosst") for letter in "il"
]
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
# Date formats, each with its number of possible values.
_DATE_PATTERNS = [
    (re.compile(pattern, re.ASCII), count)
    for pattern, count in (
        (_YEAR, 200),
        (rf"{_DAY}([-/._]?){_MONTH}\1(?:{_YEAR}|\d\d)", 365 * 100),
        (rf"{_MONTH}([-/._]?){_DAY}\1(?:{_YEAR}|\d\d)", 365 * 100),
        (rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}", 365 * 100),
    )
]
_MAX_REPEAT_UNIT_LENGTH = 32

BRUTE_FORCE_COST = 1.0
# Penalty per additional segment, since the attacker must also guess which pattern type comes next.
JOIN_COST = log10(5)


class PatternMatch(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Pattern-based guess estimator using a ranked list of lowercase `words`. Runtime is linear in password length."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word: rank for rank, word in enumerate(dict.fromkeys(words), start=2)
        }
        self._prefixes = {
            word[:end] for word in words for end in range(1, len(word) + 1)
        }

    def cost(self, password: str) -> float:
        """Return log10 of the estimated guess count, or 0 for an empty password."""
        segments = self.segment(password)
        return sum(segment.cost for segment in segments) + JOIN_COST * max(
            len(segments) - 1, 0
        )

    def segment(self, password: str) -> list[PatternMatch]:
        """Return the minimum-cost sequence of matches that covers the password."""
        matches_by_end = defaultdict(list)
        for match in self.matches(password):
            matches_by_end[match.end].append(match)
        min_costs, backpointers = [0.0], [None]
        # Brute force has a constant cost per character, so only the best start so far needs to be tracked.
        brute_force_start, min_base_cost = 0, inf
        for end in range(1, len(password) + 1):
            if (
                base_cost := min_costs[end - 1] - BRUTE_FORCE_COST * (end - 1)
            ) < min_base_cost:
                brute_force_start = end - 1
                min_base_cost = base_cost
            brute_force_match = PatternMatch(
                "brute_force",
                brute_force_start,
                end,
                BRUTE_FORCE_COST * (end - brute_force_start),
            )
            best_match = min(
                [*matches_by_end.pop(end, ()), brute_force_match],
                key=lambda match: min_costs[match.start] + match.cost,
            )
            min_costs.append(min_costs[best_match.start] + best_match.cost + JOIN_COST)
            backpointers.append(best_match)
        segments, end = [], len(password)
        while end:
            segments.append(backpointers[end])
            end = segments[-1].start
        return segments[::-1]

    def matches(self, password: str) -> Iterator[PatternMatch]:
        """Yield every pattern match in the password. Matches may overlap."""
        for matcher in (
            self._words,
            self._repeats,
            _match_dates,
            _match_keyboard_walks,
            _match_sequences,
        ):
            yield from matcher(password)

    def _words(self, password: str) -> Iterator[PatternMatch]:
        lowercased = password.translate(_ASCII_LOWER)
        for variant in dict.fromkeys(
            [lowercased, *(lowercased.translate(table) for table in _LEET_TRANSLATIONS)]
        ):
            for start in range(len(variant)):
                end = start + 1
                while (
                    end <= len(variant)
                    and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._ranks:
                        num_substitutions = sum(
                            original != translated
                            for original, translated in zip(lowercased[start:end], word)
                        )
                        guesses = (
                            self._ranks[word]
                            * _count_case_variations(password[start:end])
                            * 2**num_substitutions
                        )
                        yield PatternMatch("word", start, end, log10(guesses))
                    end += 1

    def _repeats(self, password: str) -> Iterator[PatternMatch]:
        code_points = np.array([ord(char) for char in password])
        for period in range(1, min(len(password) // 2, _MAX_REPEAT_UNIT_LENGTH) + 1):
            for run in re.finditer(
                rb"\x01{%d,}" % period,
                (code_points[period:] == code_points[:-period]).tobytes(),
            ):
                start = run.start()
                repeat_count = len(run[0]) // period + 1
                unit = password[start : start + period]
                if unit not in (unit + unit)[1:-1]:
                    yield PatternMatch(
                        "repeat",
                        start,
                        start + repeat_count * period,
                        self.cost(unit) + log10(repeat_count),
                    )


def _count_case_variations(word: str) -> int:
    """Count the capitalization variants an attacker must try. Title case and all caps are tried early."""
    num_upper = sum(map(str.isupper, word))
    num_lower = sum(map(str.islower, word))
    if num_upper and (not num_lower or num_upper == 1 and word[0].isupper()):
        return 2
    return sum(
        comb(num_upper + num_lower, k) for k in range(min(num_upper, num_lower) + 1)
    )


def _match_dates(password: str) -> Iterator[PatternMatch]:
    for match in re.finditer(r"(?=(\d[-/._\d]{3,9}))", password, re.ASCII):
        for length in range(4, len(match[1]) + 1):
            candidate = match[1][:length]
            if count := next(
                (
                    count
                    for pattern, count in _DATE_PATTERNS
                    if pattern.fullmatch(candidate)
                ),
                None,
            ):
                yield PatternMatch(
                    "date",
                    match.start(),
                    match.start() + length,
                    log10(count * (1 if candidate.isdigit() else 4)),
                )


def _match_keyboard_walks(password: str) -> Iterator[PatternMatch]:
    """Match runs of three or more adjacent keys. Each change of direction multiplies the guess count."""
    steps = [_adjacent_key_offset(*keys) for keys in zip(password, password[1:])]
    for run in re.finditer(rb"\x01{2,}", bytes(step is not None for step in steps)):
        walk_steps, keys = (
            steps[run.start() : run.end()],
            password[run.start() : run.end() + 1],
        )
        num_directions = 1 + sum(
            step != next_step for step, next_step in zip(walk_steps, walk_steps[1:])
        )
        num_start_keys = len(_SHIFTED_KEYS) * (
            1 if _SHIFTED_KEYS.isdisjoint(keys) else 2
        )
        cost = log10(num_start_keys * len(walk_steps)) + num_directions * log10(
            _KEY_NEIGHBOURS
        )
        yield PatternMatch("keyboard_walk", run.start(), run.end() + 1, cost)


def _adjacent_key_offset(key: str, next_key: str) -> tuple[int, float] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    dy, dx = (
        end - start for start, end in zip(_KEY_POSITIONS[key], _KEY_POSITIONS[next_key])
    )
    return (dy, dx) if (dy or dx) and abs(dy) <= 1 and abs(dx) <= 1 else None


def _match_sequences(password: str) -> Iterator[PatternMatch]:
    """Match ascending or descending sequences of three or more characters, such as abc or 987."""
    steps = "".join(
        {1: "+", -1: "-"}.get(ord(next_char) - ord(char), " ")
        for char, next_char in zip(password, password[1:])
    )
    for run in re.finditer(r"\+{2,}|-{2,}", steps):
        num_start_chars = 4 if password[run.start()] in "aAzZ019" else 26
        yield PatternMatch(
            "sequence",
            run.start(),
            run.end() + 1,
            log10(2 * num_start_chars * (len(run[0]) + 1)),
        )
