from itertools import pairwise, product

import numpy as np

from stallbook.llm.crf import ChainCrf, Features


def make_one_hot_features(token_types, n_types):
    return [
        Features(
            np.asarray(token_types), np.arange(n_types), np.arange(n_types), n_types
        )
    ]


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, 3, 0, 1, 6, 3, 0])
    crf = ChainCrf(
        rng.normal(size=(3, 13)).astype(np.float32),
        rng.normal(size=(3, 3)).astype(np.float32),
    )
    features = make_one_hot_features(range(13), 13)
    marginals = crf.marginals(features, offsets)
    best_labels = crf.viterbi(features, offsets)
    for start, end in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = crf.weights[paths, np.arange(start, end)].sum(1) + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        probs = np.exp(scores) / np.exp(scores).sum()
        assert np.allclose(
            marginals[:, start:end],
            [probs @ (paths == label) for label in range(3)],
            atol=1e-5,
        )
        assert (best_labels[start:end] == paths[scores.argmax()]).all()


def test_learns_transitions_when_token_features_are_uninformative():
    features = make_one_hot_features([0, 1, 1, 1, 1, 1] * 50, 2)
    offsets = np.arange(0, 301, 6)
    labels = np.array([0, 1, 2] * 100)
    crf = ChainCrf.fit(features, offsets, labels, (3, 2), iterations=40)
    assert (crf.viterbi(features, offsets) == labels).all()


def test_viterbi_breaks_ties_by_lowest_label():
    crf = ChainCrf(np.zeros((3, 1), np.float32), np.zeros((3, 3), np.float32))
    assert crf.viterbi(make_one_hot_features([0, 0], 1), np.array([0, 2])).tolist() == [
        0,
        0,
    ]
