"""Small documents that the tests build, with odd cases among them."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, key string, doc string, n_lines int, words array<string>"


def sentence(rnd, n):
    return " ".join(rnd.choice("lorem ipsum dolor sit amet élan Zürich naïve of the and 42 x".split()) + rnd.choice(["", "", ",", str(rnd.randint(0, 99))]) for _ in range(n))


def texts(seed=1):
    rnd = random.Random(seed)
    shared = ["  Shared LINE\t", "shared line", "Éé shared", "x"]
    out = [None, "", " \n\t", "one", "one", "a " * 3000, "\n".join(["same line here"] * 40)]
    for _ in range(60):
        out.append("\n".join(rnd.choice([sentence(rnd, rnd.randint(0, 30)), rnd.choice(shared)]) for _ in range(rnd.randint(1, 8))))
    for k in range(12):  # copies with a few words replaced
        words = sentence(random.Random(k % 3), 120).split()
        words[rnd.randrange(120)] = f"changed{k}"
        out.append(" ".join(words))
    return out


def documents(spark, values=None):
    """Ids are null or repeated for some rows; the other columns' names clash with common ones."""
    values = texts() if values is None else values
    rows = [(None if k == 8 else 5 if k == 6 else k, t, "k", "d", k, ["w"]) for k, t in enumerate(values)]
    return spark.createDataFrame([*rows, *rows[9:11]], SCHEMA)


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)
