"""What text operators may fetch to the driver: bounded samples, single rows, counts and filters."""

import os
import re

FOLDER = os.path.join(os.path.dirname(__file__), "..", "..", "chairside", "llm")
FETCHES = {
    "languages.py": 1,    # A bounded sample of texts for each language.
    "ngram_model.py": 5,  # Totals, and the filter while it is small enough to broadcast.
    "personal.py": 1,     # Counts for each pattern of votes.
    "quality.py": 1,      # The weights.
    "search.py": 2,       # A block of items, and counts for their terms.
}


def test_only_these_rows_are_fetched():
    found = {}
    for name in os.listdir(FOLDER):
        if name.endswith(".py"):
            with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
                calls = re.findall(r"\.collect\(|\.toPandas\(|\.toLocalIterator\(|\.rdd\b|\.first\(\)|\.head\(", file.read())
            if calls:
                found[name] = len(calls)
    assert found == FETCHES
