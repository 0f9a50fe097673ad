import pytest


@pytest.fixture(scope="session")
def texts():
    """Odd texts made up for the tests: null, empty, blank, long, repeated and non-ASCII ones."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potent jade liquids"
    return [None, "", " \t\n ", "x", base, base, base.upper() + "!!", "naïve café 東京 \U0001F600 " + base,
            "a" * 50_000, "word " * 3000, "\r\n\x0b\x0c.\n" + base + "\n" + base, "|" * 99]
