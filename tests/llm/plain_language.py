"""Reference implementation of language model inference, word by word in log space and double precision."""

from itertools import groupby

import numpy as np

from stallbook.llm.language import HASH_BITS, MAX_NGRAM_LENGTH, LanguageModel


def mix_hash(value: int) -> int:
    value = value * 0x9E3779B1 % 2**32
    return value ^ (value >> 15)


def extract_features(word: str, lexicons: list[set[bytes]]) -> list[int]:
    features = [
        2**HASH_BITS + i
        for i, lexicon in enumerate(lexicons)
        if word.encode("utf-32-le") in lexicon
    ]
    for start in range(len(word)):
        ngram_hash = 0
        for end, char in enumerate(word[start : start + MAX_NGRAM_LENGTH], start + 1):
            ngram_hash = mix_hash(ngram_hash + ord(char))
            ngram_types = [
                i
                for i, applies in enumerate((True, start == 0, end == len(word)))
                if applies
            ]
            features += [
                mix_hash(ngram_hash + ngram_type) >> (32 - HASH_BITS)
                for ngram_type in ngram_types
            ]
    return features


def compute_language_shares(model: LanguageModel, text: str | None) -> dict[str, float]:
    """Return the expected fraction of the text's words in each language, using the forward-backward algorithm."""
    runs = groupby(text or "", str.isalpha)
    words = [
        "".join(char.lower()[0] for char in run) for is_word, run in runs if is_word
    ]
    if not words:
        return {"und": 0.0}
    lexicons = [set(lexicon.to_pylist()) for lexicon in model.lexicons]
    transitions = model.crf.transitions
    emissions = {
        word: model.crf.weights[:, extract_features(word, lexicons)].sum(
            axis=1, dtype=float
        )
        for word in set(words)
    }
    forward = [emissions[words[0]]]
    backward = [np.zeros(len(model.languages))]
    for word in words[1:]:
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0)
            + emissions[word]
        )
    for word in reversed(words[1:]):
        backward.append(
            np.logaddexp.reduce(transitions + emissions[word] + backward[-1], axis=1)
        )
    marginals = np.exp(
        np.add(forward, backward[::-1]) - np.logaddexp.reduce(forward[-1])
    )
    return dict(zip(model.languages, marginals.mean(axis=0)))
