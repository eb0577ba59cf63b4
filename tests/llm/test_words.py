from __future__ import annotations

import pyarrow as pa

from facetwire.llm.words import hash_words
from tests.llm.corpus import VOCABULARY, make_text


def compute_word_hashes(
    *texts: str | None, stem_letters: tuple[int, ...] = ()
) -> list[list[int]]:
    return [
        hashes.tolist()
        for hashes in hash_words(pa.array(texts, pa.string()), stem_letters)
    ]


def test_normalizes_case_punctuation_whitespace_and_unicode():
    normalized_hashes, raw_hashes = compute_word_hashes(
        "café strasse 12", "«CAFE\u0301»—Straße,\u00a0\n１２!"
    )
    assert len(normalized_hashes) == 3 and normalized_hashes == raw_hashes


def test_texts_without_words_return_no_hashes():
    assert compute_word_hashes(None, "", " ?! ") == [[], [], []]
    assert compute_word_hashes() == []


def test_tokenizes_unspaced_scripts_by_character():
    assert compute_word_hashes("ab東京cd") == compute_word_hashes("ab 東 京 cd")


def test_word_hash_is_independent_of_position():
    hash_by_word = dict(zip(VOCABULARY, compute_word_hashes(" ".join(VOCABULARY))[0]))
    texts = [make_text(1, 50_000), "", *(make_text(seed, 900) for seed in range(50))]
    assert len(set(hash_by_word.values())) == len(VOCABULARY)
    assert compute_word_hashes(*texts) == [
        [hash_by_word[word] for word in text.split()] for text in texts
    ]


def test_stem_hashes_follow_word_hash_and_are_shared_across_inflections():
    walking, walked, walk, up, combined = compute_word_hashes(
        "walking", "Walked", "walk", "up", "walking walked walk up", stem_letters=(4, 5)
    )
    assert [len(hashes) for hashes in (walking, walked, walk, up)] == [3, 3, 1, 1]
    assert set(walking) & set(walked) == {walking[1]} != set(walk)
    assert [walking[:1], up] == compute_word_hashes("walking", "up")
    assert combined == walking + walked + walk + up
    assert compute_word_hashes(None, "?", stem_letters=(4,)) == [[], []]
