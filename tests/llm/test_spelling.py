import random
import re
import zlib
from collections import Counter

from tripyard.llm.spelling import near_words, one_edit_pairs, spelling_groups, word_counts


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words(seed, letters, count, lengths):
    draw = random.Random(seed)
    return {"".join(draw.choices(letters, k=draw.randint(*lengths))): draw.randint(1, 60) for _ in range(count)}


def by_hand(words):
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w in words:
        best = min(((-words[x], x) for x in near[w]), default=None)
        if best and -best[0] >= 5 * words[w]:
            form[w] = best[1]
    out = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return sorted(out, key=lambda r: r[0])


def test_composition_accepts_just_the_pairs_one_edit_apart():
    for seed in range(30):
        words = sorted(made_words(seed, "ab" if seed % 2 else "abcé", 60, (1, 6)))
        left = [w for w in words if len(w) <= 4]
        got = [(left[i], words[j]) for i, j in one_edit_pairs(left, words)]
        want = {(a, b) for a in left for b in words if one_apart(a, b) and (len(a) < len(b) or len(a) == len(b) and a < b)}
        assert len(got) == len(set(got)) and set(got) == want


def test_groups_match_a_direct_computation(spark):
    words = made_words(1, "ab", 150, (1, 9)) | made_words(2, "xyzÿ", 300, (5, 8)) | {"k" * 40_000: 9, "k" * 40_001: 50}
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    assert sorted(map(tuple, spelling_groups(df).collect())) == by_hand(words)
    assert near_words(df.limit(0)).count() == 0 and spelling_groups(df.limit(0)).count() == 0


def test_words_are_counted_with_planted_misspellings(spark):
    # Texts made up for the test; the checksum takes a letter from one run in seven here.
    texts = ["Straße Éclair ÉCLAIR éclair, walking-Walking walKing", None, "", "x" * 50_000 + " short Abcdef1abcdefg", "naïveté " * 9]
    rows = [(i if i % 5 else None, texts[i % 5], "x") for i in range(400)]
    want = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 7 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            want[run] += 1
    df = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.word: r.n for r in word_counts(df, every=7).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
