"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ra", "Te", "su", "né", "ö", "ish", "an", "語"]


def generate_prose(rng, n_words):
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", "\n", " \t"], [30, 3, 1, 1])[0] for word in words
    ).strip()


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [generate_prose(rng, 1)]
    return " ".join(words)


def make_corpus_with_duplicates(seed=1):
    """Return (id, text) rows with exact and near duplicates, shared passages, periodic texts and edge cases."""
    rng = random.Random(seed)
    base = generate_prose(rng, 120)
    passage = generate_prose(rng, 30)
    long_text = generate_prose(rng, 6000)
    texts = [generate_prose(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += (
        [base] * 25
        + [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(45)]
        + [base.upper()]
    )
    texts += [
        f"{generate_prose(rng, 20)} {passage}\n{generate_prose(rng, 9)} {passage}"
        for _ in range(20)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        "ha " * 400,
        "ha " * 20,
        "x" * 700,
        "x" * 699 + "y",
    ]
    texts += [passage.replace(" ", "  ")]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "one two",
        "two one",
        "a\x00b\xa0c",
        "a\x00b\xa0c",
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[41],
        (rows[1][0], generate_prose(rng, 50)),
        (None, base),
        (None, generate_prose(rng, 40)),
        (None, None),
    ]


def make_documents_df(spark, rows, *extra_columns):
    """Create a documents DataFrame, with extra literal columns for testing name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.withColumns({name: lit("extra") for name in extra_columns})


def collect_multiset(df, *columns):
    """Collect the rows into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
