"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Rolling hashes of several run lengths are compared inside each text. The rules look at
the share of word characters covered by repeats, so one long repeated passage and many
short ones count alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\f"
MIN_WORDS = 50
#: Largest allowed share of word characters inside repeated runs of so many words, later copies only.
MAX_COVERED = {5: 0.30, 7: 0.26, 10: 0.22}
#: Largest allowed share of word characters inside repeated lines, later copies only.
MAX_LINE_COVERED = 0.30
#: Largest allowed number of symbols for each word.
MAX_SYMBOLS_PER_WORD = 0.1

SIGNALS = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "run_coverage:double,line_coverage:double,base_failed:boolean,kept:boolean>"
)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(ids: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values for small whole numbers."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which of ``words`` positions lie in a run of ``length`` that begins at one of ``starts``."""
    edge = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: does its value occur again anywhere, and did it occur before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def signals_of(text: bytes | None) -> dict:
    """Repetition figures and verdict of one UTF-8 text; null counts as a text without words."""
    raw = text or b""
    words = raw.split()
    n = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    chars = np.fromiter((len(w) for w in words), np.int64, n)
    out = {
        "n_words": n,
        "word_chars": len(raw.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_repeat_words": 0,
        "run_coverage": 0.0,
    }
    total = max(int(chars.sum()), 1)
    excess = False
    values = _mixed(ids)
    rolling, length = values, 1
    while length < min(n, max(MAX_COVERED)):
        rolling = rolling[:-1] * _STEP + values[length:]
        length += 1
        if length != 3 and length not in MAX_COVERED:
            continue
        again, later = _repeats(rolling)
        if not later.any():
            break  # longer runs do not repeat either
        if length == 3:
            out["n_repeat_words"] = int(_covered(np.flatnonzero(again), 3, n).sum())
        else:
            share = float(chars[_covered(np.flatnonzero(later), length, n)].sum()) / total
            out["run_coverage"] = max(out["run_coverage"], share)
            excess |= share > MAX_COVERED[length]
    seen: set[bytes] = set()
    doubled = doubled_chars = 0
    for line in raw.split(b"\n"):
        if line in seen:
            doubled += 1
            doubled_chars += len(line.translate(None, WHITE_SPACE))
        elif line.strip():
            seen.add(line)
    out["n_dup_lines"] = doubled
    out["line_coverage"] = doubled_chars / total
    out["base_failed"] = n < MIN_WORDS or 100 * out["n_repeat_words"] > 50 * n
    out["kept"] = not (
        out["base_failed"] or excess or out["line_coverage"] > MAX_LINE_COVERED or out["n_symbols"] > MAX_SYMBOLS_PER_WORD * n
    )
    return out


def repetition_signals(text: Column | str) -> Column:
    """Struct column of repetition figures and the verdict ``kept`` for a text column.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their characters;
    - ``n_symbols``: characters typical of markup debris;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside three-word runs that occur twice or more;
    - ``run_coverage``, ``line_coverage``: share of word characters (in bytes) inside
      later copies of longer runs, and of lines;
    - ``base_failed``: fewer than 50 words, or over half of them in repeated runs;
    - ``kept``: false if ``base_failed`` or any coverage is above its limit.

    A null or empty text has zero for every figure and is not kept. The whole text is
    read, in memory in proportion to its length.
    """

    @F.arrow_udf(SIGNALS)
    def signals(texts: pa.Array) -> pa.Array:
        return pa.array([signals_of(t.as_py()) for t in texts], type=_SIGNALS_ARROW)

    return signals((F.col(text) if isinstance(text, str) else text).cast("binary"))


_SIGNALS_ARROW = pa.struct(
    [(k, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[t]) for k, t in (f.split(":") for f in SIGNALS[7:-1].split(","))]
)
