import pytest

#: Rows that every operator has to cope with: nulls, repeats and odd texts.
#: The person and the numbers in them are made up.
ODD = [
    (1, None, "en", "a"), (2, "", "en", None), (3, "  \n ", None, "a"), (4, "one", "en", "b"), (5, "one", "en", "b"), (5, "one", "en", "b"),
    (None, "no id here but some words to read", "en", "b"), (6, "mail ana@mail.example.com or call +1 (201) 555-0143 now", "en", "a"),
    (7, "word " * 30_000, "en", "b"), (8, "é" * 9_000, "fr", "b"), (9, "You are an idiot. Get lost, you scum!", "en", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """With columns named like those that operators add inside."""
    schema = "doc_id long, text string, lang string, source string, key string, size long, item string, n_chars long"
    return spark.createDataFrame([(*row, "k", 1, "i", len(row[1] or "")) for row in ODD], schema).coalesce(2)
