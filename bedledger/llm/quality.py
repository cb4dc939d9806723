"""Quality rules as a short-circuit cascade.

Counts that describe every text are always computed. A text that passes the
base conditions then meets the rejection rules one after another and leaves at
the first that rejects it. Which rule comes first is decided by measurement:
each task runs all rules on its first texts, notes the time and the share of
rejections of each, and orders the rest of its work by rejections per second.
The verdict does not depend on that order, only the time does.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from bedledger.llm.common import text_column

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Texts on which a task measures every rule before it orders them.
SAMPLE_TEXTS = 200

FIELDS = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,kept:boolean>"
)


def _count_of(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return covered.count(1)


@dataclass
class Text:
    """A text with what the rules look at, each part computed when first asked for."""

    text: str

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.translate(None, WHITE_SPACE)]

    @cached_property
    def n_symbols(self) -> int:
        return _count_of(self.raw, SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    def share(self, condition: Callable[[bytes], bool]) -> float:
        """Share of the words that meet ``condition``."""
        return sum(map(condition, self.words)) / max(1, len(self.words))


#: Each rule tells whether it rejects a text.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols_for_words": lambda t: t.n_symbols > 0.1 * len(t.words),
    "repeated_lines": lambda t: len(t.lines) >= 4 and t.n_dup_lines > 0.5 * len(t.lines),
    "capitals": lambda t: t.share(bytes.isupper) > 0.5,
    "exclamations": lambda t: t.share(lambda w: w.endswith(b"!")) > 0.3,
    "endless_words": lambda t: len(t.raw) > 60 * len(t.words),
}


class Cascade:
    """Applies rules to texts, cheapest rejection first once enough texts were measured."""

    def __init__(self, rules: dict[str, Callable[[Text], bool]], sample_texts: int = SAMPLE_TEXTS):
        self.order = list(rules.values())
        self.sample_texts = sample_texts
        self.seen = 0
        self.seconds = [0.0] * len(self.order)
        self.rejections = [0] * len(self.order)

    def rejects(self, text: Text) -> bool:
        if self.seen >= self.sample_texts:
            return any(rule(text) for rule in self.order)
        self.seen += 1
        found = False
        for k, rule in enumerate(self.order):
            start = time.perf_counter()
            hit = rule(text)
            self.seconds[k] += time.perf_counter() - start
            self.rejections[k] += hit
            found |= hit
        if self.seen == self.sample_texts:
            gain = [(r + 0.5) / (s + 1e-9) for r, s in zip(self.rejections, self.seconds)]
            self.order = [self.order[k] for k in sorted(range(len(gain)), key=lambda k: -gain[k])]
        return found


def describe(text: str | None, cascade: Cascade) -> dict:
    """The counts of one text and whether it is kept; NULL counts as a text without words."""
    t = Text(text or "")
    n, repeats = len(t.words), repeated_words(t.words)
    failed = n < MIN_WORDS or 100 * repeats > 50 * n
    return {
        "n_words": n,
        "word_chars": len(t.text) - _count_of(t.raw, WHITE_SPACE),
        "n_symbols": t.n_symbols,
        "n_dup_lines": t.n_dup_lines,
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and not cascade.rejects(t),
    }


def with_quality(
    docs: DataFrame, rules: dict[str, Callable[[Text], bool]] | None = None, text: str = "text", to: str = "quality"
) -> DataFrame:
    """``docs`` with a struct column ``to`` (see ``FIELDS``); it replaces a column of that name.

    Words are runs of anything but ASCII white space. A text fails the base
    conditions with fewer than 50 words or when more than half of its words
    lie in repeated three-word windows. NULL and empty texts have zero counts
    and are not kept."""
    cascade = Cascade(RULES if rules is None else rules)
    return docs.withColumn(to, text_column(lambda texts: [describe(t, cascade) for t in texts], FIELDS)(text))
