"""A generalised suffix automaton over several word sequences.

It accepts every run of words that stands in one of the sequences. Reading a text word by
word gives, at each word, the longest run ending there that some sequence contains.
"""

from __future__ import annotations


class SuffixAutomaton:
    """Built from ``items``: sequences of word numbers. ``window`` is the run to report.

    A sequence of at least ``window`` words is found through any run of that many words;
    a shorter one only as a whole.
    """

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.length, self.link, self.step = [0], [-1], {}
        ends: dict[int, set[int]] = {}
        self._own: list[dict[int, int]] = [{}]
        for number, item in enumerate(items):
            state = 0
            for word in item:
                state = self._extend(state, word)
                ends.setdefault(state, set()).add(number)
        self._spread(items, ends)
        del self._own

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self._own.append(moves)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the shorter runs of ``target`` that end after ``state``."""
        clone = self._new(self.length[state] + 1, self.link[target], dict(self._own[target]))
        self.link[target] = clone
        while state >= 0 and self._own[state].get(word) == target:
            self._own[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self._own[last].get(word)
        if known is not None:  # an earlier sequence began alike
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self._own[state]:
            self._own[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self._own[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _spread(self, items: list[list[int]], ends: dict[int, set[int]]) -> None:
        """Which sequences each reportable state stands for."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.step = {(state << 32) | word: to for state, moves in enumerate(self._own) for word, to in moves.items()}
        # The ancestor that holds a state's last `window` words, and the sequences with them.
        self.at_window = [-1] * len(self.length)
        for state in order:
            if self.length[state] >= self.window:
                above = self.link[state]
                self.at_window[state] = self.at_window[above] if self.length[above] >= self.window else state
        self.found_in: dict[int, set[int]] = {}
        for state, numbers in ends.items():
            if self.at_window[state] >= 0:
                self.found_in.setdefault(self.at_window[state], set()).update(numbers)
        # Short sequences that end wherever a state's runs end.
        whole: dict[int, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            if 0 < len(item) < self.window:
                state = 0
                for word in item:
                    state = self.step[(state << 32) | word]
                whole.setdefault(state, []).append((len(item), number))
        self.short: dict[int, list[tuple[int, int]]] = {}
        for state in order if whole else ():
            found = whole.get(state, []) + self.short.get(self.link[state], [])
            if found:
                self.short[state] = found

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs found in ``words`` as ``(begin, end)``, by end, and the sequences they are in."""
        step, link, length, window = self.step, self.link, self.length, self.window
        state = size = 0
        spans, numbers = [], set()
        for at, word in enumerate(words, 1):
            to = step.get((state << 32) | word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = step.get((state << 32) | word)
            if to is None:
                continue
            state, size = to, size + 1
            if size >= window:
                spans.append((at - window, at))
                # The state may hold longer runs than the one matched so far.
                numbers |= self.found_in.get(self.at_window[state], set())
            for short, number in self.short.get(state, ()):
                if short <= size:
                    spans.append((at - short, at))
                    numbers.add(number)
        return spans, numbers
