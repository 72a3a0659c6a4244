"""Periodic runs, spelling variants and token counts against plain Python versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from pitwall.llm import periodic_runs, spelling_variants, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_texts():
    chance = random.Random(3)
    texts = [None, "", " \t\n ", "la " * 500, "one two", "x y " * 5 + "x", "ab " * 11, "é 漢字\x0b! " * 9, "a b c d e f " * 2]
    for _ in range(60):
        words = [chance.randrange(chance.choice((2, 3, 50))) for _ in range(chance.randint(1, 400))]
        for _ in range(chance.randint(0, 3)):
            start, period = chance.randrange(len(words)), chance.randint(1, 90)
            for i in range(start + period, min(len(words), start + 4 * period)):
                words[i] = words[i - period]
        texts.append(" ".join(map(str, words)))
    return texts


@pytest.mark.parametrize("tile_words", [1 << 18, 64, 32])
def test_periodic_runs_match_brute_force(spark, tile_words):
    # Ids that are missing or shared by different texts, and an extra column with a name that the operator uses.
    rows = [(i if i % 9 else 0 if i % 2 else None, text, "x") for i, text in enumerate(repetitive_texts())] * 2
    expected = []
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, tile_words=tile_words).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.kept_text) for r in found), key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(docs.where("false")).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts, factor):
    rows = {}
    for word, n in counts.items():
        mates = sorted((-m, w) for w, m in counts.items() if near(word, w))
        wins = mates and -mates[0][0] >= factor * n
        rows[word] = (mates[0][1] if wins else None, n, len(mates), -mates[0][0] if wins else None)
    result = []
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result.append((word, form, root, n, n_near, form_n))
    return result


@pytest.mark.parametrize("cell_words", [20_000, 30])
def test_spelling_variants_match_brute_force(spark, cell_words):
    chance = random.Random(4)
    letters = "abcdeéÿ×"
    stems = ["".join(chance.choice(letters) for _ in range(chance.randint(6, 9))) for _ in range(60)]
    words = Counter({stem: chance.choice((5, 30, 400)) for stem in stems})
    for _ in range(300):
        word = list(chance.choice(list(words)))
        place = chance.randrange(len(word))
        word[place:place + chance.randint(0, 1)] = [chance.choice(letters)] * chance.randint(0, 1)
        words["".join(word)] += chance.choice((1, 5, 6, 30))
    words["x" * 3000] = words["x" * 3001] = 5
    tokens = [w if chance.random() < 0.7 else w.replace("a", "A") for w, n in words.items() for _ in range(n)]
    chance.shuffle(tokens)
    texts = [chance.choice((" ", "1", "\n", "漢", "É̈ short ")).join(tokens[i::50]) for i in range(50)] + [None, "", "12 !"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    expected = plain_groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}, spelling_variants.FORM_FACTOR)
    found = spelling_variants.variant_groups(docs, cell_words=cell_words)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert spelling_variants.variant_groups(docs.where("false")).collect() == []


def token_texts():
    chance = random.Random(1)
    # The last ones include letters of recent Unicode versions and a special token's string.
    parts = ["a", "the", " ", "  ", "\n", "'s", "'re", "'", "é", "漢", "字", "　", "\x85", "1", "²", "!!", "\t", "🙂", "ing",
             "<|endoftext|>", "<|endof", "\U000323b0", "\U0003d000", "՘"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(0, 40))) for _ in range(500)]
    return [None, "", "a" * 20_000, " " * 9_999, "ab" * 9_999, "漢字" * 5_000, "Some words, repeated. " * 3_000, *texts, *texts[:9]]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    model = token_counts.read_model()
    library = Tokenizer.from_str(model)
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(token_texts())], "doc_id long, text string, n_tokens string")
    expected = [(i % 50, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(token_texts())]
    assert sorted(map(tuple, token_counts.count_tokens(docs, model).collect())) == sorted(expected)
    assert token_counts.count_tokens(docs.where("false"), model).collect() == []


def test_long_texts_are_split_in_pieces():
    text = "Some  words\n\n and 　 more.   Then\tlast " * 40
    split = token_counts.Splitter("՘")
    assert [t for piece in token_counts.pieces(text, 7) for t in split(piece)] == split(text)
    assert len(list(token_counts.pieces(text, 7))) > 50
