"""The recurrent network's output: chances that sum to one, and training steps as small as their words."""

import numpy as np

from shopframe.llm import gated_network as net
from shopframe.llm import language_model


def test_chances_sum_to_one_before_and_after_training():
    counts = np.arange(1000, 0, -1)
    weights = net.start_weights(counts, 50.0)
    words, bounds = np.arange(1001), np.arange(1002)
    shares = np.append(counts, 50) / (counts.sum() + 50)
    assert np.allclose(np.exp(net.score_texts(weights, words, bounds)), shares, rtol=1e-3)
    texts = np.random.default_rng(1).integers(0, 1001, (200, 40)).astype(np.int32)
    assert abs(np.exp(net.score_texts(net.train(weights, texts), words, bounds)).sum() - 1) < 1e-3


def test_training_changes_only_what_its_words_touch():
    weights = net.start_weights(np.arange(4096, 0, -1), 1.0)
    after = net.train(weights, np.full((32, 8), 3000, np.int32))
    changed = sum(int((weights[k] != after[k]).any(1).sum()) for k in ("input", "halves"))
    assert 0 < changed < 20


def test_shared_choices_are_learned_at_once(monkeypatch):
    learned, follow = [], net._Steps.follow_rows
    monkeypatch.setattr(net._Steps, "follow_rows", lambda self, name, *args: learned.append(name) or follow(self, name, *args))
    net.train(net.start_weights(np.arange(100, 0, -1), 1.0), np.random.default_rng(2).integers(0, 101, (64, 20)).astype(np.int32))
    assert set(learned) == {"input"}


def test_shared_choices_are_learned_as_if_one_by_one(monkeypatch):
    weights = net.start_weights(np.arange(3000, 0, -1), 9.0)
    texts = np.random.default_rng(2).integers(0, 3001, (200, 40)).astype(np.int32)
    words, bounds = texts.ravel(), np.arange(0, texts.size + 1, 40)
    after = net.train(weights, texts)
    scores = net.score_texts(after, words, bounds)
    monkeypatch.setattr(net, "SHARED", 0)
    assert np.allclose(net.score_texts(after, words, bounds), scores, rtol=1e-5)
    single = net.train(weights, texts)
    assert all(np.allclose(single[k], after[k], atol=2e-3) for k in weights)


def test_runs_of_rows_are_summed_whatever_their_length():
    sizes = np.array([1, 2, 9, 1, 4, 5, 30, 3])
    first = np.cumsum(sizes) - sizes
    rows = np.arange(sizes.sum() * 3, dtype=np.float32).reshape(-1, 3)
    assert (net._sum_runs(rows, first) == np.add.reduceat(rows, first, axis=0)).all()


def test_ended_texts_take_no_part_in_a_step(monkeypatch):
    widths, learn = [], net._learn_window
    monkeypatch.setattr(net, "_learn_window", lambda *args: widths.append(args[3].shape[1]) or learn(*args))
    texts = np.full((8, 2 * net.WINDOW), -1, np.int32)
    texts[:, :5] = 1
    texts[3] = 2
    net.train(net.start_weights(np.array([9, 8, 7]), 1.0), texts)
    assert widths == [8, 1]


def test_frequent_words_are_found_by_their_leading_bits():
    codes = np.sort(np.append(np.random.default_rng(3).integers(-(2**63), 2**63, 500), [-(2**63), 5, 6, 7, 8, 2**63 - 1]))
    at, known = language_model._Finder(codes)(np.concatenate([codes, codes[:-1] + 1]))
    assert known[: len(codes)].all() and (at[: len(codes)] == np.arange(len(codes))).all()
    assert (known[len(codes) :] == np.isin(codes[:-1] + 1, codes)).all()
    assert not language_model._Finder(codes[:0])(codes)[1].any()
