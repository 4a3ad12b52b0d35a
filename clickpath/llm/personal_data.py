"""Find personal data in texts with patterns and a semi-Markov random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
usual form. A semi-Markov conditional random field adds those in other forms, such as a
phone number without its country or an address written with "(at)". It scores whole
spans, so it can use how a number is grouped or whether its check digit fits, and a
dynamic program over possible spans picks boundaries and types together.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn_ok(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, in one pass even where a very long word has none."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            yield start, host.end()
            end = host.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in its usual form as (kind, start, end), by kind and then start.

    Matches of a kind do not overlap. IP parts are at most 255, cards have 16 to 19
    digits with a fitting check digit, and phone numbers have 8 to 15 digits after a +.
    """
    out = [("email", a, b) for a, b in _emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(d := _digits(m[0])) <= 19 and luhn_ok(d):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


# The random field.

#: Every form below holds one of these.
_CLUE = re.compile(r"[0-9]{2}|[(\[](?:at|dot)[)\]]|[0-9] ?[.] ?[0-9] ?[.] ?[0-9]", re.I)
#: Characters read before and after a clue. A name before an (at) is read in full, however long.
_AROUND = 66
_NAME = re.compile(r"[\w.%+-]")
_AT, _SITE = r"[(\[]at[)\]]", r" ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+"
_AT_SITE = re.compile(_AT + _SITE, re.I)
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_+")
_CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|write|contact)\W*(?:\w+\W+)?$", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address)\W*(?:\w+\W+)?$", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit)\W*(?:\w+\W+)?$", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|telephone)\W*(?:\w+\W+)?$", re.I),
}
#: Forms of whole spans, but for phone numbers, whose digits can be grouped in any way.
_SHAPES = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?" + _AT + _SITE, re.I),
    "ip": re.compile(r"[0-9]{1,3}(?: ?[.] ?[0-9]{1,3}| ?[(\[]dot[)\]] ?[0-9]{1,3}){3}", re.I),
    "card": re.compile(r"[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){3}|[0-9]{16}"),
}
#: The grouping of American numbers, with or without a country code.
_THREE_THREE_FOUR = re.compile(r"(?:00[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}")
_DATE = re.compile(r"\b[0-3]?[0-9]([ ./-])[0-3]?[0-9]\1(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}([ ./-])[01]?[0-9]\2")
PHONE_DIGITS, PHONE_TOKENS = range(9, 15), 20
_FEATURES = 12


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    """What speaks for the whole span being of a kind."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 2]
    digits = _digits(span)
    joined = bool(re.search(r"[\w.+/=#-]$", before)) or bool(re.match(r"\w|[-/=.,:][0-9A-Za-z]", after))
    valid = {
        "card": lambda: luhn_ok(digits),
        "ip": lambda: all(int(d) < 256 for d in re.findall("[0-9]+", span)),
    }.get(kind, lambda: True)()
    return [
        1.0,
        float(bool(_CUES[kind].search(before))),
        float(joined),
        float(valid),
        float(len(set(digits)) <= 2 and kind != "email"),
        float("(" in span or "[" in span),
        float(any(c.search(before) for k, c in _CUES.items() if k != kind)),
        *(_grouping(span, digits, before, after) if kind == "phone" else [0.0] * 5),
    ]


def _grouping(span: str, digits: str, before: str, after: str) -> list[float]:
    """What speaks for a row of digit groups being a whole phone number."""
    between = set(re.findall(r"(?<=[0-9])[^0-9()]+(?=[0-9])", span))
    return [
        float(bool(_THREE_THREE_FOUR.fullmatch(span))),
        float(bool(re.match(r"\(?0[1-9]", span)) and len(digits) in (10, 11)),
        float(bool(re.search(r"[0-9][ ./-]?$", before)) or bool(re.match(r"[ ./-]?[0-9]", after))),
        float(len(between) > 1 or bool(_DATE.search(span))),
        float(min(map(len, re.findall("[0-9]+", span))) < 2),
    ]


def _phone_ends(text: str, tokens: list[tuple[int, int]], first: int) -> Iterator[int]:
    """Ends of all runs of digit groups from a token on with as many digits as a phone number."""
    digits, groups, previous = 0, 0, tokens[first][0]
    for start, end in tokens[first : first + PHONE_TOKENS]:
        token = text[start:end]
        if start - previous > 1 or not (token.isdecimal() and token.isascii() or token in "()./-"):
            return
        previous = end
        if token.isdecimal():
            digits, groups = digits + len(token), groups + 1
            if digits >= PHONE_DIGITS.stop:
                return
            if digits in PHONE_DIGITS and groups > 1:
                yield end


def _candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int, list[float]]]:
    """Spans with a possible form: first, last + 1, kind, features."""
    at_end = {end: j for j, (_, end) in enumerate(tokens)}
    out = []
    for i, (start, _) in enumerate(tokens):
        for k, kind in enumerate(KINDS):
            if kind == "phone":
                ends = _phone_ends(text, tokens, i) if text[start] in "(0123456789" else ()
            else:
                ends = [m.end()] if (m := _SHAPES[kind].match(text, start)) else []
            out += [(i, at_end[end] + 1, k, _features(text, start, end, kind)) for end in ends if end in at_end]
    return out


def _forward(n: int, spans: list, scores: np.ndarray) -> np.ndarray:
    """Log of the summed weight of all ways to cut the first 0..n tokens; a token outside spans weighs 1."""
    total = np.zeros(n + 1)
    ending: dict[int, list[int]] = {}
    for s, span in enumerate(spans):
        ending.setdefault(span[1], []).append(s)
    for j in range(1, n + 1):
        total[j] = np.logaddexp.reduce([total[j - 1], *(total[spans[s][0]] + scores[s] for s in ending.get(j, ()))])
    return total


def _best(n: int, spans: list, scores: np.ndarray) -> list[int]:
    """Spans of the highest-scoring way to cut ``n`` tokens."""
    top, back = [0.0] * (n + 1), [-1] * (n + 1)
    ending: dict[int, list[int]] = {}
    for s, span in enumerate(spans):
        ending.setdefault(span[1], []).append(s)
    for j in range(1, n + 1):
        top[j] = top[j - 1]
        for s in ending.get(j, ()):
            if top[spans[s][0]] + scores[s] > top[j]:
                top[j], back[j] = top[spans[s][0]] + scores[s], s
    chosen, j = [], n
    while j:
        if back[j] < 0:
            j -= 1
        else:
            chosen.append(back[j])
            j = spans[back[j]][0]
    return chosen[::-1]


#: Made-up training sentences: # is a random digit, and {kind:..} marks personal data.
_SENTENCES = """
call {phone:(###) ###-####} after six|my phone is {phone:###-###-####}, thanks|tel. {phone:### ### ####} or fax {phone:(###) ###-####}
reach us at {phone:(###) ###-####}.|mobile {phone:###.###.####} at any time|and then {phone:(###) ###-####} was there|she left {phone:###-###-####} on the note
phone {phone:0049 (###) ###-####} now|ring {phone:(###)###-####}|ask for {phone:### ###-####} there
call {phone:020 7### ####} or {phone:01 4# ## ## ##} today|phone {phone:030 1#######} after nine|so {phone:01 6# ## ## ##} it was|tel. {phone:0171 2######}.|fax {phone:(0201) 8######}
and {phone:020 8### ####} there|mobile {phone:07### ######}|she wrote {phone:0171 3######} down|ring {phone:02#-3###-####}, please|a {phone:01.4#.##.##.##} again
write to {email:anna.b (at) mail#.example.com} today|contact {email:office[at]example[dot]org}|it is {email:j.doe (at) example (dot) com}
mail {email:info(at)shop.example.net}, please|or {email:max## (at) example.org}
server {ip:1#.2#.1.# . 7#}|the host {ip:10 . 1# . # . 4#} is down|address {ip:1#(dot)2#(dot)1#(dot)#}|from {ip:1#[dot]2#[dot]1#[dot]#} again
card {card:@@@@.@@@@.@@@@.@@@@} expires soon|pay with visa {card:@@@@/@@@@/@@@@/@@@@}|it was {card:@@@@ - @@@@ - @@@@ - @@@@} then|credit card {card:@@@@_@@@@_@@@@_@@@@}
order ################ has shipped|the number ################ is in stock|item ################ of the list|part ####.####.####.#### of the set|batch ####/####/####/####
part no. X-###-###-####|build 1###-###-###-####-##|code ###-###-####-### here|serial A###-###-####|see #/###-###-####|ratio 000-000-0000|id=###-###-####
rows 1## 2## 3## 4## 5##|on 01-02-2024 10 of them|since 03 04 2021 12 more|at 07.08.2019 11 left|by 05/06/2022 10 came|from 09-10-2020 13 on|sold 12 345 678 901 pieces|values 12 45 30 22 11 48|between 1990 2000 2010 2020|in 05/06/2023 11/12 were left
table 3#.# 4#.# 5#.# 6#.#|scores 1#-2# 3#-4# 1#-0#|numbers 1### 2### 3###|from 2024-05-1# 10.30 on|line 4### 5### 6### 7###|was 9 8 7 6 5 4 3 2 1 0
version 3## . 4## . 5## . 6## is out|sum 3##.4##.5##.6##|look (at) the 12 houses|in 2024 they met (at) 10 places|from 1990 to 2005|pages 120-145, 300 in all
"""


def _examples(copies: int, seed: int) -> Iterator[tuple[str, set[tuple[str, int, int]]]]:
    """Training texts with their marked spans, digits filled in at random."""
    pick = random.Random(seed)
    for sentence in re.split(r"[|\n]", _SENTENCES.strip()) * copies:
        text, marked = "", set()
        for plain, kind, form in re.findall(r"([^{]+)|\{(\w+):([^}]*)\}", sentence):
            body = re.sub("#", lambda _: str(pick.randrange(10)), plain or form)
            if "@" in body:
                digits = [pick.randrange(10) for _ in range(15)]
                digits.append(next(d for d in range(10) if luhn_ok("".join(map(str, [*digits, d])))))
                body = re.sub("@", lambda _, d=iter(digits): str(next(d)), body)
            if kind:
                marked.add((kind, len(text), len(text) + len(body)))
            text += body
        yield text, marked


@lru_cache(maxsize=1)
def span_weights(copies: int = 6, steps: int = 150, rate: float = 0.5, decay: float = 0.01, seed: int = 7) -> np.ndarray:
    """Feature weights per kind that maximise the likelihood of the training texts."""
    data = []
    for text, marked in _examples(copies, seed):
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        spans = _candidates(text, tokens)
        if spans:
            gold = np.array([(KINDS[k], tokens[i][0], tokens[j - 1][1]) in marked for i, j, k, _ in spans], float)
            data.append((len(tokens), spans, np.array([k for _, _, k, _ in spans]), np.array([f for *_, f in spans]), gold))
    weights = np.zeros((len(KINDS), _FEATURES))
    for _ in range(steps):
        slope = -decay * weights
        for n, spans, kinds, features, gold in data:
            scores = (weights[kinds] * features).sum(axis=1)
            ahead = _forward(n, spans, scores)
            behind = _forward(n, [(n - j, n - i) for i, j, *_ in spans], scores)
            chance = np.exp([ahead[i] + s + behind[n - j] - ahead[n] for (i, j, *_), s in zip(spans, scores)])
            np.add.at(slope, kinds, (gold - chance)[:, None] * features / len(data))
        weights += rate * 4 * slope
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans that the random field finds in a text.

    Only stretches around digits or a written-out "(at)" or "(dot)" can hold any; each is
    decoded by itself, and reaches to the end of every address that begins in it.
    """
    out, done = [], 0
    clue = _CLUE.search(text)
    while clue:
        start, end = max(done, clue.start() - _AROUND), 0
        following = clue
        while following is not None:
            clue = following
            site = _AT_SITE.match(text, clue.start())
            end = max(end, clue.end() + _AROUND, site.end() if site else 0)
            if clue[0][1] in "aA":
                name = clue.start() - (text[clue.start() - 1 : clue.start()] == " ")
                while name > done and _NAME.match(text, name - 1):
                    name -= 1
                start = min(start, name)
            following = _CLUE.search(text, clue.end(), end)
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        if spans := _candidates(text, tokens):
            scores = np.array([float(weights[k] @ f) for _, _, k, f in spans])
            out += [(KINDS[spans[s][2]], tokens[spans[s][0]][0], tokens[spans[s][1] - 1][1]) for s in _best(len(tokens), spans, scores)]
        done = out[-1][2] if out else 0
        clue = _CLUE.search(text, max(clue.end(), done))
    return out


def personal_spans(text: Column | str) -> Column:
    """Struct column with the personal data of each text.

    ``known`` has the spans found by pattern and ``added`` those that only the random
    field finds, both arrays of (kind, start, end) by kind and then start, in code
    points with the end exclusive. An added span never overlaps a known one. Null and
    empty texts have none.
    """
    weights = span_weights()

    def spans(value: str | None) -> dict:
        known = pattern_spans(value or "")
        starts = sorted(start for _, start, _ in known)
        reached = [0, *accumulate((end for _, _, end in sorted(known, key=itemgetter(1))), max)]  # by the spans up to each start
        added = [s for s in model_spans(value or "", weights) if reached[bisect_left(starts, s[2])] <= s[1]]
        added.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        named = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in found]
        return {"known": named(known), "added": named(added)}

    @F.arrow_udf(f"struct<known:{SPANS},added:{SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([spans(t.as_py()) for t in texts], pa.struct([("known", _SPANS_ARROW), ("added", _SPANS_ARROW)]))

    return find(F.col(text) if isinstance(text, str) else text)
