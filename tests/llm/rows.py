"""Small made-up documents with odd rows, shared by the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone lamp green walk under bright table seven cloud paper north quiet music window garden".split()


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", "ed", "ly"]) for _ in range(n_words))


def odd_texts() -> list:
    """Null, empty, blank, one word, symbols, non-Latin, odd white space, a special token, a very long text."""
    return [None, "", " \n\t ", "word", "### $$$ %%%", "日本語の文章です。", "a b c\x1cd\x0be", "x<|endoftext|>y !",
            "One line\n\nOne line\r\n  two  spaces 'll it's 12345 é́ 🙂", prose(99, 60_000)]


def documents(spark, texts, extra=False):
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:  # columns whose names an operator might use for itself
        for name in ("fp", "id", "key", "label", "count", "size", "node", "part", "word", "score", "copies"):
            df = df.selectExpr("*", f"'x' as {name}")
    return df
