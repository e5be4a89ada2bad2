"""Small document tables for the tests. All texts and credentials are made up."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, _row long"

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n_words, vocabulary=400):
    """Random words of a seeded vocabulary, in lines."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abdeilnorst") for _ in range(pick.randint(2, 9))) for _ in range(vocabulary)]
    return " ".join(pick.choice(words) + ("\n" if pick.random() < 0.05 else "") for _ in range(n_words))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def row(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text), "clash", 7)


def odd_documents():
    """Nulls, blanks, short, very long, repeated and nearly repeated texts."""
    base = prose(1, 300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [
        None, "", " \n\t ", "word", "two Words", "ÀÉÎ straße ñandú 漢字 \U0001f600 don't it's 12.5kg", base, base, base.upper(), " ".join(near),
        prose(2, 9000), "same line of words\n" * 60, "### $$$ %%% " * 20, base[:700] + prose(3, 200), "x" * 5000, prose(4, 120) + base[100:900],
    ]
    rows = [row(i, text, source=None if i == 3 else f"s{i % 3}") for i, text in enumerate(texts)]
    return rows + [row(100, None, lang=None, source=None)]


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def components(ids, linked):
    """Smallest reachable id for each id, from a function that tells whether two are linked."""
    ids, root = list(ids), {}
    for i in sorted(ids):
        if i in root:
            continue
        root[i], waiting = i, [i]
        while waiting:
            a = waiting.pop()
            for b in ids:
                if b not in root and linked(a, b):
                    root[b] = i
                    waiting.append(b)
    return root
