"""Small made-up documents for the corpus tests, odd rows included."""

import random

WORDS = "river stone lamp cloud paper seven green walk quiet table horse window amber frost lemon".split()

ODD = [None, "", " \n\t ", "x", "A b", "<|endoftext|> it's", "Été déjà vu, où ça?", "日本語 テキスト です", "1234 5678",
       "\x00\x01 odd \x85 spaces\u3000here", "same same same same same same same same same same same same"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(seed=3, n=60):
    """(doc_id, text): plain texts, exact and near copies, shared passages, a very long text, odd rows."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(5, 120)) for _ in range(n)]
    shared = sentence(rng, 40)
    texts += [f"{sentence(rng, 20)}\n{shared}\n{sentence(rng, 20)}" for _ in range(12)]
    base = sentence(rng, 100).split(" ")
    for _ in range(15):
        copy = list(base)
        for at in rng.sample(range(100), rng.randrange(0, 5)):
            copy[at] = "changed" + str(rng.randrange(9))
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[1], texts[1], sentence(rng, 30_000), *ODD]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[j]) for i, j in enumerate(order)]


def frame(spark, rows, columns="doc_id long, text string"):
    """Rows over several partitions, with an extra column named like inner ones."""
    df = spark.createDataFrame([(*r, "extra") for r in rows], columns + ", row string")
    return df.repartition(5)
