"""Locality-sensitive hashing (LSH) for edit distance between equal-length word sequences.

A CGK walk emits the word at its pointer, then stays or advances based on a random bit determined by
the step and the word. Walks over two similar sequences resynchronize after an edit, so edit
distance becomes Hamming distance between their outputs (Chakraborty, Goldenberg and Koucky,
"Streaming Algorithms for Embedding and Computing Edit Distance in the Low Distance Regime", 2016).
An LSH key samples a few coordinates of one walk's output. Words are hashed, and 0 is padding.
"""

import numpy as np

_COORDINATES_PER_KEY = 3
_WALK_BATCH_SIZE = 16
_RECALL_TRIALS = 200


class RandomWalks:
    """CGK walks, stored as two multipliers for each step and walk.

    ``coins`` determines whether the pointer advances. ``samples`` is 0 except at the coordinates
    sampled for the key.
    """

    def __init__(self, coins: np.ndarray, samples: np.ndarray):
        self.coins, self.samples = coins, samples

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one LSH key per sequence and walk. A key is 0 if only padding was sampled."""
        num_sequences, length = sequences.shape
        num_steps, num_walks = self.coins.shape
        padded = np.zeros((num_sequences, num_steps), np.uint64)
        padded[:, :length] = sequences
        pointers = np.repeat(np.arange(num_sequences) * num_steps, num_walks).reshape(
            num_sequences, num_walks
        )
        keys = np.zeros((num_sequences, num_walks), np.uint64)
        for step_coins, step_samples in zip(self.coins, self.samples):
            output = padded.take(pointers)
            keys += output * step_samples
            pointers += (output * step_coins).view(np.int64) < 0
        return keys


def sample_walks(length: int, num_walks: int, rng: np.random.Generator) -> RandomWalks:
    """Sample walks of ``2 * length`` steps, the expected number needed to traverse a sequence."""
    coins, samples = _random_odd_uint64(rng, (2, 2 * length, num_walks))
    permutations = rng.random(coins.shape).argsort(axis=0)
    return RandomWalks(coins, samples * (permutations < _COORDINATES_PER_KEY))


def calibrate_walks(
    items: np.ndarray, num_edits: int, target_recall: float, seed: int
) -> RandomWalks:
    """Add walks until reaching ``target_recall`` on item copies with ``num_edits`` random edits.

    Every item also gets at least one nonzero key, so exact copies are always found.
    """
    length = items.shape[1]
    rng = np.random.default_rng([seed, length])
    unmatched_indices = rng.integers(len(items), size=_RECALL_TRIALS)
    copies = edited(items[unmatched_indices], num_edits, rng)
    walk_batches = []
    has_key = np.zeros(len(items), bool)
    while (
        len(unmatched_indices) > (1 - target_recall) * _RECALL_TRIALS
        or not has_key.all()
    ):
        walk_batches.append(sample_walks(length, _WALK_BATCH_SIZE, rng))
        item_keys, copy_keys = np.split(
            walk_batches[-1].keys(np.vstack([items, copies])), [len(items)]
        )
        has_key |= item_keys.any(axis=1)
        is_matched = (
            (item_keys[unmatched_indices] == copy_keys) & (copy_keys != 0)
        ).any(axis=1)
        unmatched_indices = unmatched_indices[~is_matched]
        copies = copies[~is_matched]
    return RandomWalks(
        np.hstack([w.coins for w in walk_batches]),
        np.hstack([w.samples for w in walk_batches]),
    )


def edited(items: np.ndarray, num_edits: int, rng: np.random.Generator) -> np.ndarray:
    """Apply random edits to a padded copy of each item and truncate it to the original length."""
    num_items, length = items.shape
    copies = np.hstack([items, _random_odd_uint64(rng, (num_items, num_edits))])
    columns = np.arange(length + num_edits)
    for _ in range(num_edits):
        edit_position = rng.integers(length, size=(num_items, 1))
        # The remaining words shift left after a deletion (1) and right after an insertion (-1).
        shift = rng.integers(-1, 2, size=(num_items, 1))
        source_indices = (columns + shift * (columns >= edit_position)).clip(
            0, columns[-1]
        )
        copies = np.take_along_axis(copies, source_indices, axis=1)
        is_new_word = (columns == edit_position) & (shift < 1)
        copies[is_new_word] = _random_odd_uint64(rng, is_new_word.sum())
    return copies[:, :length]


def prefix_edit_distances(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute the exact edit distance from each item to every prefix of its paired passage."""
    columns = np.arange(passages.shape[1] + 1, dtype=np.int16)
    costs = np.tile(columns, (len(items), 1))
    for words in items.T:
        substitution_costs = costs[:, :-1] + (passages != words[:, None])
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs


def _random_odd_uint64(
    rng: np.random.Generator, shape: tuple[int, ...] | int
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1
