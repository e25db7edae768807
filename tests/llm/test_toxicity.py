"""Features of words that the toxicity tagger looks at."""

import xxhash

from shopseg.llm.toxicity import hashes


def test_endings_of_long_words_count():
    assert xxhash.xxh32_intdigest("poison$") in hashes("a" * 300 + "Poison!")
    assert hashes("a" + "!" * 200_000 + "b" + "?" * 200_000) == hashes("a" + "!" * 200_000 + "b")
    assert hashes("!" * 200_000) == ()
