"""Small invented corpora for the tests, with odd rows: null, empty, blank, very long, repeated and periodic texts."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words int, key string, start int, id int, row int, spans int, blob int, label int"
ITEM = "the quick brown fox jumps over one lazy dog near the old river bank"


def texts(seed=3):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "to", "Ünder", "löw", "été", "😀", *(f"w{i}x" for i in range(60))]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = line(50), line(120)
    out = [None, "", "  \n\t ", "x", "ab " * 900, "the the the " * 60, base, base, base + " tail", base.replace("w1x", "w2x"),
           shared, "intro " + shared + " outro " + line(30), shared + "\n" + shared, line(3000)]
    out += [line(rng.randint(1, 90)) for _ in range(25)]
    out += [f"{line(12)} {ITEM.upper()}, {line(9)}", f"{ITEM[:30]} {line(5)}", "MIT License\nApache-License, the General  Public license"]
    return out


def documents(spark, values=None):
    """The texts as a table whose extra columns have names the operators use inside."""
    values = texts() if values is None else values
    return spark.createDataFrame([(i * 3 % 1009, t, "en", f"s{i % 3}", 0, 1, "k", 2, 3, 4, 5, 6, 7) for i, t in enumerate(values)], DOCS)


def pairs(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]
