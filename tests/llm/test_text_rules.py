"""Per-text operators against plain versions. All personal data and credentials are made up for the tests."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from clickpath.llm import personal_data
from clickpath.llm.decontamination import contained_items, without_contained_items
from clickpath.llm.personal_data import luhn_ok, model_spans, pattern_spans, personal_spans, span_weights
from clickpath.llm.repetition import repetition_signals, signals_of
from clickpath.llm.secret_scan import mask_secrets, secret_spans

WORD = r"[^\x20\x09-\x0D]+"


def joined_pieces(pieces, count, length, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice(pieces) for _ in range(pick.randrange(length))) for _ in range(count)]


def plain_personal(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    digits = lambda s: re.sub("[^0-9]", "", s)
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and luhn_ok(digits(m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


def test_personal_data_patterns_equal_plain_expressions():
    pieces = ["a", "b@", "@", ".", "c.d", "-", "+", "1", "23", "255", "256.", " ", "4111 1111 1111 1111", "+1 (555) ", "é", "(", "0.0.0.1", "_", "%"]
    for text in joined_pieces(pieces, 20_000, 14, 1):
        assert pattern_spans(text) == plain_personal(text), text


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("please call (212) 555-0143 after six", ["phone (212) 555-0143"]),
        ("write to jane.roe (at) mail.example.com today", ["email jane.roe (at) mail.example.com"]),
        ("the host 8[dot]8[dot]8[dot]8 is down", ["ip 8[dot]8[dot]8[dot]8"]),
        ("server 1 . 2 . 3 . 4 is down", ["ip 1 . 2 . 3 . 4"]),
        ("write to jroe (at) cs (dot) ox (dot) ac (dot) uk today", ["email jroe (at) cs (dot) ox (dot) ac (dot) uk"]),
        (f"mail jroe (at) {'long-name.' * 12}example.org today", [f"email jroe (at) {'long-name.' * 12}example.org"]),
        ("ring 020 7946 0958 or 01 42 68 53 00 now", ["phone 020 7946 0958", "phone 01 42 68 53 00"]),
        ("since 01-02-2024 10 of 12 345 678 901 came", []),
        (f"mail {'j-' * 90}k (at) example.org today", [f"email {'j-' * 90}k (at) example.org"]),
        (f"mail {'j' * 64} (at) example.org today", [f"email {'j' * 64} (at) example.org"]),
        ("order 1234567890123456 has shipped in 2024", []),
        ("serial A212-555-0143-77 of the set", []),
        ("no digits or clues at all", []),
    ],
)
def test_random_field_adds_other_forms(text, found):
    assert [f"{k} {text[a:b]}" for k, a, b in model_spans(text, span_weights())] == found


def test_personal_data_of_odd_texts(spark):
    texts = [None, "", "é a@b.example c", "x" * 300_000 + "@"]
    rows = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(personal_spans("text")).collect()]
    assert [[tuple(s) for s in r.known] for r in rows] == [[], [], [("email", 2, 13)], []]
    assert all(not r.added for r in rows)


def plain_repetition(text):
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_repetition_figures_equal_plain_counts():
    for text in joined_pieces(["a", "é", "b c", " ", "\n", "a b c", "#", "|", "\t", " ", "\n\n"], 5000, 40, 2):
        got = signals_of(text.encode())
        assert tuple(got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_repetition(text)


def test_repetition_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = {"clean": clean, "short": "a b c", "looped": " ".join([passage] * 2 + [f"x{i}" for i in range(70)]), "symbols": " ".join(f"w{i}%%%" for i in range(90)), "null": None, "empty": ""}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", repetition_signals("text").alias("s")).collect()
    assert {r.name: (r.s.base_failed, r.s.kept) for r in rows} == {
        "clean": (False, True), "short": (True, False), "looped": (True, False), "symbols": (False, False), "null": (True, False), "empty": (True, False)
    }


def plain_secrets(text):
    out = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[1]) >= 6
    ]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def test_known_secrets_equal_plain_expressions(spark):
    pieces = ["token", "Secret", "=", ": ", '"', "abc", "AKIA", "ABCDEF12", "0123456789ab", "é", " ", "\u0001", "\u0002", "$1", "\\", "x", "api_key", "\n"]
    texts = [*joined_pieces(pieces, 4000, 16, 3), None, ""]
    found = secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.known] == plain_secrets(texts[r.doc_id] or ""), texts[r.doc_id]


def test_random_tokens_are_found_and_masked(spark):
    pick = random.Random(5)
    key = "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    texts = [f"use {key} now", "an internationalization-of-everything page", "/usr/share/applications/default/list", "token: abcdef123 and 1111111111111111111111111", None]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    found = {r.doc_id: [(s.start, s.end) for s in r.random] for r in secret_spans(docs).collect()}
    assert found == {0: [(4, 52)], 1: [], 2: [], 3: [], 4: []}
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["use [SECRET] now", texts[1], texts[2], "[SECRET] and [SECRET]", None]


def test_rare_random_tokens_are_found_in_every_encoding(spark):
    """One token in a hundred is a made-up key; the others are words run together, paths and names."""
    pick = random.Random(8)
    words = "the and number international werden zwischen maison toujours ciudad nuestro user settings page value default of share list".split()
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"HEX": digits + upper[:6], "base32": upper + "234567", "lower": digits + lower, "mixed": digits + upper + lower, "base64": digits + upper + lower + "+/"}
    forms = ["".join, "-".join, "/".join, lambda w: "".join(w).upper(), lambda w: "".join(x.title() for x in w), lambda w: "_".join(w) + "_2024"]

    def ordinary():
        return pick.choice(forms)(pick.choices(words, k=pick.randrange(5, 9)))

    texts = [(f"{name} {size}", "".join(pick.choices(letters, k=size))) for name, letters in alphabets.items() for size in (20, 24, 32, 48) for _ in range(100)]
    texts += [("ordinary", " ".join(ordinary() for _ in range(99))) for _ in texts]
    docs = spark.createDataFrame([(f"{name} #{i}", text) for i, (name, text) in enumerate(texts)], "doc_id string, text string")
    found = Counter()
    for r in secret_spans(docs).collect():
        found[r.doc_id.split(" #")[0]] += len(r.random)
    assert found.pop("ordinary") <= 0.02 * sum(found.values())
    assert {name: n for name, n in found.items() if n < (80 if name.endswith("20") else 90)} == {}


def test_random_field_takes_the_best_of_all_cuts():
    weights = span_weights()
    for text in joined_pieces(["020 ", "7946 ", "0958", "(212) ", "555-", "0143 ", "8.8.8.8", " call ", "a (at) b.org ", "01 42 "], 300, 7, 4):
        tokens = [m.span() for m in personal_data._TOKEN.finditer(text)]
        spans = personal_data._candidates(text, tokens)
        scores = np.array([float(weights[k] @ f) for _, _, k, f in spans])

        def best(at):
            if at >= len(tokens):
                return 0.0
            return max([best(at + 1), *(scores[s] + best(span[1]) for s, span in enumerate(spans) if span[0] == at)])

        chosen = personal_data._best(len(tokens), spans, scores)
        assert all(spans[a][1] <= spans[b][0] for a, b in zip(chosen, chosen[1:], strict=False))
        assert np.isclose(sum(scores[s] for s in chosen), best(0))


def test_contained_items_equal_plain_containment(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate([1, 3, 5, 9, 14, 30, 60])] + [(90, None), (91, ""), (None, "a b c d e")]
    docs = [(99, None), (98, "")]
    for d in range(60):
        item = (pick.choice(items[:7])[1]).split()
        for _ in range(pick.randrange(3)):
            item[pick.randrange(len(item))] = "changed"
        docs.append((d, " ".join(pick.choices(words, k=pick.choice([0, 50, 4000])) + ["A,"] + [w.upper() for w in item] + ["end."])))
    shingles = lambda t, n: {tuple(t[i : i + n]) for i in range(len(t) - n + 1)}
    expected = set()
    for i, text in items[:7]:
        own = text.split()
        n = min(5, len(own))
        for d, body in docs[2:]:
            share = len(shingles(own, n) & shingles(re.findall(r"\w+", body.lower()), n)) / len(shingles(own, n))
            if share >= 0.8:
                expected.add((d, i))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(table, tests).collect()} == expected
    kept = {r.doc_id for r in without_contained_items(table, tests).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in expected}
    assert contained_items(table, tests.limit(0)).count() == 0


def test_repeated_and_ambiguous_items(spark):
    words = [f"w{i}" for i in range(40)]
    tests = spark.createDataFrame([(1, " ".join(words[:20]))] * 3 + [(1, " ".join(words[20:])), (2, " ".join(words[20:]))], "item_id long, text string")
    half, whole = " ".join(words[:12]), " ".join(["so", *words[20:], "on"])
    docs = spark.createDataFrame([(7, half, "x"), (8, whole, "y"), (8, whole, "y"), (None, whole, None)], "doc_id long, text string, doc string")
    found = sorted((r.doc_id or 0, r.item_id, r.n_found, r.n_shingles) for r in contained_items(docs, tests).collect())
    assert found == [(d, i, 16, 16) for d, i in [(0, 1), (0, 2), (8, 1), (8, 1), (8, 2), (8, 2)]]
    assert without_contained_items(docs, tests).collect() == docs.limit(1).collect()


def test_secrets_of_a_long_text_count_from_its_start(spark):
    # Made-up credentials, far apart and next to every kind of place at which a long text is cut.
    parts = [f"{'x' * (i % 97)} é{sep}token = 'abc{i:05d}'{sep}" for i, sep in enumerate([" ", "  ", "\n", ", ", "\U0001f600"] * 600)]
    text = "".join(parts)
    found = secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in found.known] == [f"token = 'abc{i:05d}" for i in range(len(parts))]
    masked = mask_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert masked == re.sub(r"token = 'abc[0-9]{5}", "[SECRET]", text)


def test_a_long_dotted_number_is_read_quickly():
    start = time.process_time()
    assert model_spans("12." * 30_000, span_weights()) == []
    assert time.process_time() - start < 30  # with work that grows as the square it takes minutes
