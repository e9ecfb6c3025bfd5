"""The parts of words, and the network's gradients against finite differences."""

import numpy as np

from tradebook.llm import toxicity


def small_network(rng):
    width = toxicity.FILTERS * len(toxicity.WIDTHS)
    embedding = rng.normal(0, 0.5, (toxicity.BUCKETS, toxicity.DIMENSIONS))
    embedding[0] = 0
    return toxicity.Network(
        embedding, [rng.normal(0, 0.5, (w, toxicity.DIMENSIONS, toxicity.FILTERS))
                    for w in toxicity.WIDTHS],
        rng.normal(0, 0.1, width), rng.normal(0, 0.3, width), np.array([0.1]), np.zeros(5))


def test_words_with_the_same_beginning_differ():
    words = toxicity.split_words(["harmlessness harmlessly", "", "été harmlessly x"])
    parts = [set(part) for part in np.split(words.parts, words.part_starts[1:])]
    assert len(parts) == 5 and {0} in parts
    first, second = parts[words.codes[0]], parts[words.codes[1]]
    assert first & second and first - second and second - first
    again = words.take(np.array([2, 1]))
    assert [set(np.split(again.parts, again.part_starts[1:])[code]) for code in again.codes[:3]] == [
        parts[code] for code in words.codes[words.starts[2]:words.starts[2] + 3]]


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    net = small_network(rng)
    words = toxicity.split_words(["one two three four", "two", "", "five one six"])
    labels, weight = np.array([1.0, 0, 0, 1]), np.array([1.0, 2, 1, 0.5])

    def loss():
        p = 1 / (1 + np.exp(-net.logits(words)))
        return -(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean()

    parameters = [net.embedding, *net.filters, net.biases, net.output, net.bias]
    for values, slopes in zip(parameters, toxicity.gradients(net, words, labels, weight)):
        for place in rng.permutation(np.flatnonzero(slopes))[:15]:
            if values is net.embedding and place < toxicity.DIMENSIONS:
                continue  # the blank word stays zero
            at = np.unravel_index(place, values.shape)
            old, step = values[at], 1e-6
            values[at] = old + step
            more = loss()
            values[at] = old - step
            less = loss()
            values[at] = old
            assert abs((more - less) / (2 * step) - slopes[at]) < 1e-6
