import pytest

COLUMNS = "doc_id long, text string, lang string, source string, row long, found string, copy int"

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards brew strong potions near an old stone bridge in winter rain"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls in every column, empty and wordless texts, copies,
    repeated rows, a very long text, and columns named like those the operators make."""
    rows = [
        (1, PROSE, "en", "a", 9, "x", 1),
        (2, PROSE.replace(" ", "\n"), "en", "a", 9, "x", 1),
        (2, PROSE.replace(" ", "\n"), "en", "a", 9, "x", 1),
        (3, PROSE + " again", None, "b", None, None, None),
        (4, None, "en", "b", 1, "y", 2),
        (5, "", None, None, 1, "y", 2),
        (6, " \t\n", "de", None, 1, "y", 2),
        (7, "12 34 !!", "de", "c", 1, "y", 2),
        (None, "der schnelle braune fuchs springt über den faulen hund und läuft dann weit weg", "de", "c", 1, "y", 2),
        (8, "fuchs und hund sind hier " * 8000, "de", "c", 1, "y", 2),
        (9, "Hi", "en", "c", 1, "y", 2),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
