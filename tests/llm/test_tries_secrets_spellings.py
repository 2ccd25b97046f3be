"""The conversation trie, the secret scan and spelling variants against plain versions, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from eventlens.llm import conversation_trie as tries
from eventlens.llm import secrets
from eventlens.llm.boilerplate import remove_shared_lines
from eventlens.llm.spelling_variants import near_pairs, spelling_variants

TURNS = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns() -> list[tuple]:
    """Conversations that share openings, copies of one, a long one, one with equal turn numbers and NULLs."""
    chosen = random.Random(11)
    rows = []
    for conv_id in range(60):
        length = 0 if conv_id == 9 else 40 if conv_id in (7, 8) else chosen.randrange(1, 6)
        for turn in range(length):
            text = "same" if conv_id > 40 else chosen.choice(["hello", "héllo", "", None, "ja"]) if turn < 3 else f"t{turn}"
            rows.append((conv_id, turn or None, "user" if turn % 2 else None, text, "x"))
    return rows + [(3, 1, "user", "again", "x"), (3, 1, "user", "again", "x"), (None, 1, "user", "nobody's", "x")]


def plain_trie(rows: list[tuple], ids: list[int]) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(row[2:] for row in sorted(turns[c])) for c in sorted({*turns, *ids})}
    members = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = set()
    for path, found in members.items():
        ends = ",".join(str(c) for c in found if paths[c] == path)
        parent = members[path[:-1]][0] if path else None
        counts = (len(found), children[path], leaves[path], saved[path])
        nodes.add((found[0], len(path), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("together", [2, 7, 50_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, together):
    monkeypatch.setattr(tries, "PATHS", together)
    monkeypatch.setattr(tries, "COPIES", min(together, 1024))
    rows = made_up_turns()
    # Turns with equal numbers follow each other by content, which the plain version orders otherwise; here they are equal.
    frame = spark.createDataFrame([row for row in rows if row[:2] != (3, 1) or row[3] == "again"], TURNS)
    ids = spark.createDataFrame([(9,), (9,), (500,)], "conv_id long")
    got = tries.conversation_trie(frame, ids).collect()
    want = plain_trie([row for row in rows if row[:2] != (3, 1) or row[3] == "again"], [9, 500])
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversations_give_no_nodes(spark):
    assert tries.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def made_up_key(symbols: str, length: int, seed: int) -> str:
    """A random string in place of a real credential."""
    return "".join(random.Random(seed).choices(symbols, k=length))


def test_secrets(spark):
    base64 = secrets.ENCODINGS["base64"][1]
    keys = [made_up_key(base64, 44, i) for i in range(30)]
    prose = "the quick brown fox jumps over the lazy dog while Seven old men drink 12 cups of coffee near the river bank " * 4
    texts = [f"{prose}\nünder {key} end" for key in keys]
    texts += ["", None, 'Password = "abcdef"', "token=abc secret:token:abcdefgh", "x" * 5000, "A" * 40, "AKIA" + "Q7" * 8 + " " + "0f" * 12]
    texts += ["thisisaverylongwordwithoutanyblanksinit " * 3, "pwd token=" + "ab12" * 2 + " " + " ".join(["0a" * 12] * 600)]
    rows = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)] + [(2, texts[2], None)], "doc_id long, text string, spans string")
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in secrets.find_secrets(rows).collect()]
    assert len(got) == len(texts) + 1
    found_keys = 0
    for doc_id, spans in got:
        text = texts[doc_id] or ""
        written = [("assign", m.start(), m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 6]
        written += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        written += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in spans if s[0] != "random"] == sorted(written, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
        random_spans = [text[a:b] for kind, a, b in spans if kind == "random"]
        if doc_id < len(keys):
            found_keys += random_spans == [keys[doc_id]]
        else:
            assert not random_spans
    assert found_keys >= 27


def test_texts_are_searched_once_for_secrets(spark):
    key, word = made_up_key("0123456789abcdef", 40, 1), "anordinarywordwithoutblanks"
    texts = [(None, f"é{word} {key}, {word}"), (7, "short words only"), (7, "short words only"), (None, None)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert "regexp_extract_all" not in found._jdf.queryExecution().executedPlan().toString()
    got = [(r.doc_id, [s.start for s in r.spans if s.kind == "hex"]) for r in found.collect()]
    assert sorted(got, key=str) == [(7, []), (7, []), (None, [29]), (None, [])]


def test_no_texts_hold_no_secrets(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    chosen = random.Random(2)
    words = {"".join(chosen.choices("abé", k=chosen.randrange(6, 10))): chosen.choice([1, 2, 3, 30, 400]) for _ in range(300)}
    words |= {"aaaaaaaa": 5, "aaaaaaa": 60, "aaaaaaaaa": 2, "ÄRGERNISSE": 2, "ÄRGERNISS": 40}
    rows = [(word, n) for word, count in words.items() for n in range(count)] + [(None, 1)] * 3 + [("", 1)] * 2
    frame = spark.createDataFrame(rows, "word string, n long")
    known = {word: n for word, n in words.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in known if one_edit_apart(word, other)] for word in known}
    form = {word: min(others, key=lambda other: (-known[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if known[other] >= 10 * known[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), known[form[w]] if w in form else None) for w, n in known.items()}
    for cell_words in (20, 50_000):
        assert set(map(tuple, spelling_variants(frame, cell_words=cell_words).collect())) == want
    assert spelling_variants(frame.where("false")).collect() == []


def test_words_with_equal_letters_are_told_apart():
    assert near_pairs(["abcabcab"], ["abcabcba", "abcabcab", "abcabcaa"], longer=False) == [(0, 2)]


def test_shared_lines_equal_a_plain_count(spark):
    chosen = random.Random(4)
    rows = [(i, "\n".join(chosen.choices(["a", " b ", "c", "", "dd", f"own {i}"], k=6)), chosen.choice(["x", "y", "z", "w", None])) for i in range(40)]
    rows += [(40, None, "x"), (41, "", "y"), (42, "a\na", "x"), (None, "a", "y")]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for line in {line.strip(" ") for line in (text or "").split("\n")} - {""}:
            if i is not None:
                sites[line].add(site)
                first[line] = min(first.get(line, i), i)
    want = set()
    for i, text, site in rows:
        lines = None if text is None else text.split("\n")
        kept = [line for line in lines or [] if len(sites[line.strip(" ")]) < 3 or i in (None, first[line.strip(" ")])]
        want.add((i, text if lines is None else "\n".join(kept), len(lines or []) - len(kept)))
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert set(map(tuple, got.collect())) == want
