"""Synthetic text generators and DataFrame builders for tests."""

import random

import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa é ñe ßa an or st th".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "\x00 nul \x1c\x85\xa0 😀 中文",
    "a" * 700,
    "la " * 300,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "version",
    "repeats",
    "size",
    "component_id",
    "score",
    "label",
    "ids",
    "start",
    "_key_hash",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, n_words):
    return " ".join(
        word + ("." if i % 11 == 10 else "")
        for i, word in enumerate(words(seed, n_words))
    )


def apply_random_edits(text, seed, n_edits):
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(
            rng.random(), rng.randint(0, 1)
        )
    return " ".join(tokens)


def table(spark, rows, **column_types):
    """Create a DataFrame with the given column names and types, plus extra columns to expose name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_corpus_with_duplicates():
    """Return (id, text) rows with exact and near duplicates, shared passages, self-repeats, duplicate rows and a null id."""
    base = generate_text("base", 160)
    passage = generate_text("passage", 70)
    line = generate_text("line", 13)
    texts = [
        base,
        *(apply_random_edits(base, seed, seed % 5) for seed in range(24)),
        base.replace(" ", "\n"),
        base.upper(),
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 20)}"
        for seed in range(1, 6)
    ]
    texts += [
        f"{generate_text(seed, 25)} {line} {generate_text(-seed, 25)}"
        for seed in range(10, 40)
    ]
    texts += [
        " ".join([generate_text("own", 120)] * 3),
        " ".join([generate_text("own", 120)] * 2),
        generate_text("long", 9000) + " " + base,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 60 + "x",
        "ê" + "é" * 60,
        "𝄞" * 30 + "𝄢",
        "𝄞" * 30 + "𝄡",
    ]
    ids = random.Random(1).sample(range(-50, 500), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[3],
        (900, generate_text("twice", 80)),
        (900, generate_text("twice", 80)),
        (None, base),
    ]
