"""Small test corpora. All texts are synthetic."""

import random

# Null and empty texts, whitespace variants, multi-byte characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "no break   Kelvin İstanbul \U0001f600 \x00 \x1c end",
    "same line\nsame line\n\n \nsame line \nsame line",
    "x" * 30_000,
    "again and " * 5_000,
]
CONFLICTING_COLUMNS = (
    "n_words n_removed kept kept_text score predicted anchor edges start end root shard slot size "
    "count row words labels token_ids decoded group contaminated component_id"
).split()


def generate_prose(seed, n_words):
    """Generate sentences of random words mixed with stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is it on".split())
        return "".join(rng.choices("abcdeéfghilmnoprstu", k=rng.randint(4, 9)))

    words = [
        generate_word() + rng.choices(["", ",", ".", ".\n"], [85, 7, 6, 2])[0]
        for _ in range(n_words)
    ]
    return " ".join(words).replace("\n ", "\n").strip().rstrip(".,") + "."


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_overlapping_texts():
    """Build a shuffled corpus of exact and near duplicates, repeated passages and edge cases.

    Passages repeat both across documents and within a single document.
    """
    original = generate_prose(1, 150)
    passage = generate_prose(2, 70)
    texts = [original] * 3 + [original.replace(" ", "\t "), original.upper()]
    texts += [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(25)]
    texts += [
        f"{generate_prose(100 + n, 40)} {passage[n * 7 :]} {generate_prose(200 + n % 9, 30)}"
        for n in range(25)
    ]
    texts += [
        f"{generate_prose(3, 80)} {generate_prose(4, 10)} {generate_prose(3, 80)}",
        generate_prose(5, 300),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


def make_docs_df(spark, texts):
    return spark.createDataFrame(
        list(texts.items()), "doc_id bigint, text string"
    ).coalesce(2)


def make_dirty_docs_df(spark, texts):
    """Build a DataFrame like `make_docs_df`, with conflicting column names and dirty rows.

    Add a duplicate row, a duplicate id whose text sorts lower, and a row with a null id.
    """
    doc_id, text = next(
        (doc_id, text) for doc_id, text in texts.items() if text and text > "!"
    )
    rows = [*texts.items(), (doc_id, text), (doc_id, "!"), (None, text)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result
