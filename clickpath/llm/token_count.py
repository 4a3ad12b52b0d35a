"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a stretch of text,
and a Viterbi pass carries only the best score and the number of pieces on that path.
Ties follow the tokenizer's own rule: of paths with equal scores, the one whose last
piece starts first wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Stretches of text whose counts a task remembers.
MEMORY = 200_000
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


@dataclass
class UnigramVocabulary:
    """Pieces with their scores; ``byte_fallback`` turns an unknown character into its UTF-8 bytes."""

    pieces: dict[str, float]
    byte_fallback: bool = True
    _automaton: object = field(default=None, repr=False, compare=False)
    _known: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """Read the text pieces and scores of a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain}, any(model.is_byte(i) for i in ids))

    def __getstate__(self):
        return {"pieces": self.pieces, "byte_fallback": self.byte_fallback, "_automaton": None, "_known": {}}

    def _prepare(self):
        self._automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            if piece:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(self.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        # No piece or unknown run may reach over the places at which texts are cut into stretches.
        self._whole = not self.byte_fallback or any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p, re.S) for p in self.pieces)

    def _count_stretch(self, text: str) -> int:
        n = len(text)
        best: list[float | None] = [None] * (n + 1)
        counts = [0] * (n + 1)
        unknown = [False] * (n + 1)
        best[0] = 0.0
        matches: list[list] = [[] for _ in range(n)]
        for last, match in self._automaton.iter(text):
            matches[last].append(match)
        for last in range(n):
            top, count, single = None, 0, False
            for length, score in sorted(matches[last], reverse=True):  # longest piece first
                start = last + 1 - length
                single |= length == 1
                option = best[start] + score
                if top is None or option > top:
                    top, count = option, counts[start] + 1
            if not single:
                option = best[last] + self._unknown
                if top is None or option > top:
                    top, unknown[last + 1] = option, True
                    # Without bytes to fall back to, a run of unknown characters is one token.
                    new = len(text[last].encode("utf-8", "replace")) if self.byte_fallback else not unknown[last]
                    count = counts[last] + new
            best[last + 1], counts[last + 1] = top, count
        return counts[n]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        if self._automaton is None:
            self._prepare()
        text = SPACE + text.replace(" ", SPACE)
        if self._whole:
            return self._count_stretch(text)
        known, total = self._known, 0
        for stretch in _STRETCH.findall(text):
            n = known.get(stretch)
            if n is None:
                n = self._count_stretch(stretch)
                if len(stretch) <= 32:
                    if len(known) >= MEMORY:
                        known.clear()
                    known[stretch] = n
            total += n
        return total


def token_count(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Number of tokens in each text; null and empty texts have 0."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([vocabulary.count(t.as_py()) for t in texts], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
