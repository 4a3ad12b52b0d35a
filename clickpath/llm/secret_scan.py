"""Find credentials in texts with DataFrame functions only.

Known formats are found by pattern. Other long tokens are tested for randomness. Each
token's encoding is inferred from its characters, and against a uniform draw from that
alphabet run a chi-squared test of the character counts, a runs test and a test of
serial correlation; a token that fails one is not random. Passing them is no proof, as
short words pass too. So the token's likelihood as a uniform draw is compared with that
as ordinary text, by its characters and by how often it changes between lower case,
upper case and digits. The ratio bounds the probability that ordinary text looks like
it. Those probabilities are controlled for false discoveries by length class over all
documents, since long tokens are rarer and easier to tell.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.tables import stored

#: Pattern of each known format, in the order in which equal starts are listed.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_VALUE = 6
#: Tokens tested for randomness.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Inferred encodings, first match first: pattern of the characters, alphabet.
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "^[0-9a-f]+$": _DIGITS + _LOWER[:6],
    "^[0-9A-F]+$": _DIGITS + _LOWER[:6].upper(),
    "^[A-Z2-7]+$": _LOWER.upper() + "234567",
    "^[a-z0-9]+$": _DIGITS + _LOWER,
    "^[A-Za-z0-9]+$": _DIGITS + _LOWER.upper() + _LOWER,
    "": _DIGITS + _LOWER.upper() + _LOWER + "+/_-",
}
#: A token stays a candidate if no randomness test deviates by more standard deviations.
MAX_DEVIATION = 3.3
#: Share of neighbouring characters of different classes in ordinary tokens, at most.
ORDINARY_CHANGES = 0.2
#: Letters a to z in 1000 letters of ordinary text: the mean of English, French, German and
#: Spanish, with a tenth dealt out evenly for names and other languages.
ORDINARY_LETTERS = (82, 19, 33, 45, 132, 17, 21, 32, 67, 7, 9, 45, 29, 73, 60, 21, 9, 65, 72, 66, 41, 15, 14, 6, 11, 8)
FALSE_DISCOVERIES = 0.01
MASK = "[SECRET]"

#: A piece of a text: 4096 characters and on to a character that no secret or token reaches over.
#: A space counts as one unless it may stand between a key and its value.
PIECE = r"""(?s).{1,4096}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![:=\x20])|\z)"""

_OPEN, _CLOSE = "\u0001", "\u0002"


def _pieces(text: Column) -> Column:
    """A text cut where no match is cut, so that the work on a long text grows with its length only."""
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) for every match, in code points with the end exclusive."""
    plain = F.translate(text, _OPEN + _CLOSE, "\u0003\u0003")  # no pattern matches either character
    parts = F.split(F.regexp_replace(plain, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN)
    start = F.struct(
        F.length(parts[0]).alias("at"),
        F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"),
    )

    def step(so_far: Column, part: Column) -> Column:
        value = F.substring_index(part, _CLOSE, 1)
        at = so_far["at"]
        match = F.struct(at.alias("start"), (at + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((at + F.length(part) - 1).alias("at"), F.concat(so_far["found"], F.array(match)).alias("found"))

    found = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), start, step, lambda x: x["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def known_secrets(text: Column) -> Column:
    """Array of (start, end, kind) for the known formats, by start and then as the formats are listed."""
    def listed(order: int, kind: str) -> Column:
        spans = _matches(text, PATTERNS[kind])
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], PATTERNS[kind], 2)) >= MIN_VALUE)
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = F.concat(*[listed(order, kind) for order, kind in enumerate(PATTERNS)])
    return F.transform(F.array_sort(found), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _alphabet(body: Column) -> Column:
    """All characters of the encoding inferred for a token without its padding."""
    alphabet = F.lit(ENCODINGS[""])
    for pattern, letters in reversed(ENCODINGS.items()):
        if pattern:
            alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return alphabet


def randomness(token: Column) -> Column:
    """Largest of the three test statistics of a token, each near standard normal for a uniform draw."""
    body = F.rtrim(token, F.lit("="))
    alphabet, chars = _alphabet(body), F.split(body, "")

    def tests(x: Column) -> Column:
        body, alphabet, chars = x["body"], x["alphabet"], x["chars"]
        n, k = F.length(body).cast("double"), F.length(alphabet).cast("double")
        squares = F.aggregate(
            F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))
        )
        chi, free = k / n * squares - n, k - 1
        uniform = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

        def neighbours(at: Column) -> Column:
            both = F.transform(at, lambda v, i: F.struct(v.alias("v"), F.when(i > 0, F.get(at, i - 1)).alias("before")))
            turns = F.size(F.filter(both, lambda b: (b["v"] > 0) != (b["before"] > 0)))
            products = F.aggregate(both, F.lit(0.0), lambda s, b: s + F.coalesce(b["v"] * b["before"], F.lit(0.0)))
            runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = products / ((k * k - 1) / 12 * F.sqrt(n - 1))
            return F.greatest(F.abs(runs), F.abs(serial))

        return F.greatest(F.abs(uniform), _let(F.transform(chars, lambda c: F.position(c, alphabet) - (k + 1) / 2), neighbours))

    return _let(F.struct(body.alias("body"), alphabet.alias("alphabet"), chars.alias("chars")), tests)


def surprise(token: Column) -> Column:
    """Minus the log of a bound on the chance that ordinary text looks as random as a token.

    The bound is the token's likelihood as ordinary text over that as a uniform draw from
    its encoding: on average over ordinary text the inverse is at most 1, so it exceeds x
    with a chance of at most 1/x.
    """
    letters = [math.log(1000 / n) for n in ORDINARY_LETTERS]
    rarity = F.array(*map(F.lit, [math.log(10)] * 10 + letters * 2 + [math.log(4)] * 4))  # as in the last encoding

    def ratio(body: Column) -> Column:
        classes = F.translate(body, _DIGITS + _LOWER + _LOWER.upper(), "0" * 10 + "a" * 26 + "A" * 26)
        changes = F.length(F.regexp_replace(classes, "0+|a+|A+|[^0aA]+", "x")) - 1
        stays = F.length(body) - 1 - changes
        rare = F.aggregate(F.split(body, ""), F.lit(0.0), lambda s, c: s + F.coalesce(F.get(rarity, F.position(c, F.lit(ENCODINGS[""])) - 1), F.lit(0.0)))
        ordinary = rare - stays * math.log(1 - ORDINARY_CHANGES) - changes * math.log(ORDINARY_CHANGES / 3)
        return ordinary - F.length(body) * F.log(F.length(_alphabet(body)).cast("double"))

    # Rounded down to 0.01 and between 0 and 700, so that the values to rank stay few.
    return F.greatest(F.least(F.floor(_let(F.rtrim(token, F.lit("=")), ratio) * 100) / 100, F.lit(700.0)), F.lit(0.0))


def tested_tokens(text: Column) -> Column:
    """Array of (start, end, size_class, surprise, deviation) for the long tokens of a text."""
    return F.transform(
        _matches(text, TOKEN),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.floor(F.log2(s["end"] - s["start"])).cast("int").alias("size_class"),
            surprise(s["value"]).alias("surprise"),
            randomness(s["value"]).alias("deviation"),
        ),
    )


def discovery_limits(tokens: DataFrame) -> dict[int, float]:
    """Per length class the surprise from which a token counts, by the step-up rule of false-discovery control.

    ``tokens`` has the columns ``size_class`` and ``surprise``. Classes without a
    discovery are left out. There are at most 31 classes.
    """
    ranked = Window.partitionBy("size_class").orderBy(F.desc("surprise"))
    counts = tokens.groupBy("size_class", "surprise").agg(F.count("*").alias("n"))
    counts = counts.withColumn("rank", F.sum("n").over(ranked)).withColumn("all", F.sum("n").over(Window.partitionBy("size_class")))
    passed = counts.filter(F.exp(-F.col("surprise")) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    return {r.size_class: r.least for r in passed.groupBy("size_class").agg(F.min("surprise").alias("least")).collect()}


def _random_secrets(tokens: Column, known: Column, limits: Mapping[int, float]) -> Column:
    """The tested tokens that look random, outside the known secrets, as (start, end, kind)."""
    limit = F.lit(float("inf"))
    picked = F.filter(
        tokens,
        lambda t: (t["deviation"] <= MAX_DEVIATION)
        & (t["surprise"] >= _by_class(t["size_class"], limits, limit))
        & ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    return F.transform(picked, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("random").alias("kind")))


def _by_class(size_class: Column, limits: Mapping[int, float], other: Column) -> Column:
    for number, least in limits.items():
        other = F.when(size_class == number, F.lit(least)).otherwise(other)
    return other


def secret_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document.

    Returns one row per input row: the id, ``known`` (spans of known formats) and
    ``random`` (further tokens that look random), both arrays of (start, end, kind) in
    code points with the end exclusive. Null and empty texts have none. Other columns
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = F.transform(_pieces(text), lambda p: F.struct(F.length(p).alias("size"), known_secrets(p).alias("known"), tested_tokens(p).alias("tokens")))
    scanned = stored(docs.select(F.col(id_col), pieces.alias("pieces")), "secret-tokens")
    limits = discovery_limits(scanned.select(F.explode(F.flatten("pieces.tokens")).alias("t")).select("t.*"))
    random = F.transform("pieces", lambda p: _random_secrets(p["tokens"], p["known"], limits))
    return scanned.select(id_col, _joined(F.col("pieces.known")).alias("known"), _joined(random).alias("random"))


def _joined(spans: Column) -> Column:
    """The spans of all pieces as one array, counted from the start of the text."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    starts = F.aggregate("pieces.size", none, lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"])

    def moved(own: Column, at: Column) -> Column:
        return F.transform(own, lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["kind"].alias("kind")))

    return F.flatten(F.zip_with(spans, starts, moved))


def mask_secrets(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by ``[SECRET]``.

    All other columns and all rows stay; null texts stay null. Overlapping secrets are
    replaced together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = F.flatten(F.transform(_pieces(text), tested_tokens))
    limits = discovery_limits(docs.select(F.explode(tokens).alias("t")).select("t.size_class", "t.surprise"))

    def masked(piece: Column) -> Column:
        spans = _let(known_secrets(piece), lambda k: F.concat(k, _random_secrets(tested_tokens(piece), k, limits)))
        return _let(F.array_sort(spans), lambda s: _masked(piece, s))

    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.array_join(F.transform(_pieces(text), masked), "")))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the sorted ``spans`` replaced."""
    pair = "array<struct<start:int,end:int>>"

    def merge(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last["end"] > s["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        )

    def cut(found: Column) -> Column:
        rest = F.transform(
            found,
            lambda s, i: F.concat(F.lit(MASK), F.substring(text, s["end"] + 1, F.coalesce(F.get(found, i + 1)["start"], F.length(text)) - s["end"])),
        )
        return F.concat(F.substring(text, F.lit(1), found[0]["start"]), F.array_join(rest, ""))

    return F.when(F.size(spans) == 0, text).otherwise(_let(F.aggregate(spans, F.array().cast(pair), merge), cut))
