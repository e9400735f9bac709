"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads the ids before a position and predicts the next in
two steps, first a group and then a member of it, which keeps the cost of a
prediction at the square root of the number of ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

GROUP = 32
IDS = GROUP * GROUP
# Ids with a meaning of their own: the text's end, and any subword too rare for an id.
END, RARE, START = 0, 1, IDS
WIDTH, WINDOW, STEP = 32, 40, 32
# How many sightings of an id the shares over all ids weigh as much as.
PAIR_WEIGHT = 20
# Which positions of a window each of them sees.
_SEEN = np.tri(WINDOW, dtype=np.float32)
_ONE_EACH = np.eye(GROUP, dtype=np.float32)
# Rows of a product at most: small ones take half the time a row.
ROWS = 512


def _exp(x: np.ndarray, most: float, out: np.ndarray | None = None) -> np.ndarray:
    """Exponentials, of ``most`` where ``x`` is larger; the model's logits rarely are."""
    return np.exp(np.minimum(x, most) if x.size and x.max() > most else x, out=out)


def _shares(x: np.ndarray) -> np.ndarray:
    """Each row's exponentials by their sum."""
    e = _exp(x, 80, out=x)
    e /= (e @ np.ones(x.shape[-1], np.float32))[:, None]
    return e


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Of the exponentials in each row."""
    return np.log(_exp(x, 80) @ np.ones(x.shape[-1], np.float32))


def _by_group(group: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts equal groups together, and each group's slices of it."""
    ends = np.cumsum(np.bincount(group, minlength=GROUP)).tolist()
    slices = [(g, slice(k, min(k + ROWS, end))) for g, (start, end) in enumerate(zip([0, *ends], ends)) for k in range(start, end, ROWS)]
    return np.argsort(group.astype(np.int8), kind="stable"), slices


def _summed_product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x.T @ y`` over all windows' positions, a few windows at a time."""
    x, y = (part.reshape(-1, math.gcd(len(x), 8) * WINDOW, part.shape[-1]) for part in (x, y))
    return (x.transpose(0, 2, 1) @ y).sum(axis=0)


@dataclass
class AttentionModel:
    """Weights by name: embeddings ``e``, positions ``p``, attention ``q k v o``, groups ``c`` and members ``u`` with biases.

    ``groups`` and ``members`` are what the id just before says by itself: log
    shares counted in the training sequences, on which attention improves.
    """

    w: dict[str, np.ndarray]
    groups: np.ndarray
    members: np.ndarray

    @staticmethod
    def fresh(pairs: np.ndarray, seed: int = 1) -> AttentionModel:
        """An untrained model over the counts of each id (columns) after each other one (rows)."""
        single = pairs.sum(axis=0) + 0.5
        shares = (pairs + PAIR_WEIGHT * single / single.sum()).reshape(IDS + 1, GROUP, GROUP)
        by_group = shares.sum(axis=2)
        groups = np.log(by_group / by_group.sum(axis=1, keepdims=True)).astype(np.float32)
        members = np.log(shares / by_group[:, :, None]).astype(np.float32)
        rng = np.random.default_rng(seed)
        shapes = {"e": (IDS + 1, WIDTH), "p": (WINDOW, WIDTH), **{k: (WIDTH, WIDTH) for k in "qkvo"}, "c": (WIDTH, GROUP), "u": (GROUP, WIDTH, GROUP)}
        w = {k: (rng.standard_normal(s) * (0.3 if k == "e" else 0.02 if k in "cu" else 0.1)).astype(np.float32) for k, s in shapes.items()}
        return AttentionModel(w | {"cb": np.zeros(GROUP, np.float32), "ub": np.zeros((GROUP, GROUP), np.float32)}, groups, members)

    def _attend(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each position knows, last, and the steps to it."""
        w = self.w
        # What a position asks for, and what it gives, are one product each: q with k, and v with o.
        to_key, to_value = w["q"] @ w["k"].T * np.float32(WIDTH**-0.5), w["v"] @ w["o"]
        x = w["e"].take(before, axis=0)
        x += w["p"]
        across = np.ascontiguousarray(x.transpose(0, 2, 1))
        asks = x @ to_key
        a = asks @ across
        _exp(a, 60, out=a)
        a *= _SEEN
        a /= (a.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(-1, WINDOW, 1)
        met = a @ x
        h = met @ to_value
        h += x
        return to_key, to_value, x, across, asks, a, met, h

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from windows of ids, with those before them, to the natural log probability of each window's last ``STEP`` ids.

        Products of weights with embeddings are worked out once, so a position
        costs lookups, its attention and one softmax each for group and member.
        """
        w, skip = self.w, WINDOW - STEP
        to_key, to_value = w["q"] @ w["k"].T / np.float32(WIDTH**0.5), w["v"] @ w["o"]
        asks, asks_at = w["e"] @ to_key, w["p"] @ to_key
        gives, gives_at = w["e"] @ to_value, w["p"] @ to_value
        seen = _SEEN[skip:]
        group_base, member_base = self.groups + w["cb"], (self.members + w["ub"]).reshape(-1, GROUP)

        def score(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
            last, (group, member) = before[:, skip:].ravel(), np.divmod(ids[:, skip:].ravel(), GROUP)
            x = w["e"].take(before, axis=0)
            x += w["p"]
            a = asks.take(last, axis=0).reshape(-1, STEP, WIDTH)
            a += asks_at[skip:]
            a = a @ np.ascontiguousarray(x.transpose(0, 2, 1))
            _exp(a, 60, out=a)
            a *= seen
            given = gives.take(before, axis=0)
            given += gives_at
            h = a @ given
            h /= (a.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(-1, STEP, 1)
            h += x[:, skip:]
            logits = (h @ w["c"]).reshape(-1, GROUP)
            h = h.reshape(-1, WIDTH)
            at = np.arange(len(h))
            logits += group_base.take(last, axis=0)
            found = logits[at, group] - _log_sum(logits)
            order, slices = _by_group(group)
            logits = member_base.take(last[order] * GROUP + group[order], axis=0)
            h = h.take(order, axis=0)
            for g, part in slices:
                logits[part] += h[part] @ w["u"][g]
            found[order] += logits[at, member[order]] - _log_sum(logits)
            return found.reshape(-1, STEP)

        return score

    def gradients(self, before: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability."""
        w, d, scale = self.w, {}, np.float32(WIDTH**-0.5)
        to_key, to_value, x, across, asks, a, met, h = self._attend(before)
        dz = self._output_gradients(d, before, ids, h)
        # An attention's share of the loss is what it met times that sum's gradient.
        dmet = dz @ np.ascontiguousarray(to_value.T)
        da = dmet @ across
        da -= np.einsum("ij,ij->i", dmet.reshape(-1, WIDTH), met.reshape(-1, WIDTH)).reshape(-1, WINDOW, 1)
        da *= a
        dasks = da @ x
        to_keys, to_values = _summed_product(x, dasks), _summed_product(met, dz)
        d["q"], d["k"] = to_keys @ w["k"] * scale, to_keys.T @ w["q"] * scale
        d["v"], d["o"] = to_values @ w["o"].T, w["v"].T @ to_values
        dx = dz
        dx += dasks @ np.ascontiguousarray(to_key.T)
        dx += da.transpose(0, 2, 1) @ asks
        dx += a.transpose(0, 2, 1) @ dmet
        d["p"] = (np.ones(len(x), np.float32) @ dx.reshape(len(x), -1)).reshape(WINDOW, WIDTH)
        # An embedding's gradient is the sum over its id's positions: for each group, a product with ones at their members.
        group, member = np.divmod(before.ravel(), GROUP)
        order, slices = _by_group(group)
        dx, ones = dx.reshape(-1, WIDTH).take(order, axis=0), _ONE_EACH.take(member[order], axis=0)
        de = np.zeros((GROUP + 1, GROUP, WIDTH), np.float32)
        for g, part in slices:
            de[g] += ones[part].T @ dx[part]
        d["e"] = de.reshape(-1, WIDTH)[: IDS + 1]
        return {name: g / np.float32(ids.size) for name, g in d.items()}

    def _output_gradients(self, d: dict[str, np.ndarray], before: np.ndarray, ids: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The gradient of ``h``, what each position knows; those of groups and members go to ``d``."""
        w = self.w
        last, (group, member), at = before.ravel(), np.divmod(ids.ravel(), GROUP), np.arange(ids.size)
        dc = (h @ w["c"]).reshape(-1, GROUP)
        dc += (self.groups + w["cb"]).take(last, axis=0)
        dc = _shares(dc)
        dc[at, group] -= 1
        d["cb"] = np.ones(len(dc), np.float32) @ dc
        dc = dc.reshape(*ids.shape, GROUP)
        d["c"] = _summed_product(h, dc)
        dh = dc @ np.ascontiguousarray(w["c"].T)
        # Positions are put in the order of their next id's group, so that a group's members are few slices.
        order, slices = _by_group(group)
        h, group = h.reshape(-1, WIDTH).take(order, axis=0), group[order]
        du = self.members.reshape(-1, GROUP).take(last[order] * GROUP + group, axis=0)
        du += w["ub"].take(group, axis=0)
        for g, part in slices:
            du[part] += h[part] @ w["u"][g]
        du = _shares(du)
        du[at, member[order]] -= 1
        d["u"], d["ub"] = np.zeros_like(w["u"]), np.zeros_like(w["ub"])
        back, one = np.ascontiguousarray(w["u"].transpose(0, 2, 1)), np.ones(ROWS, np.float32)
        for g, part in slices:
            rows = du[part]
            d["u"][g] += h[part].T @ rows
            d["ub"][g] += one[: len(rows)] @ rows
            h[part] = rows @ back[g]
        place = np.empty_like(order)
        place[order] = at
        dh += h.take(place, axis=0).reshape(dh.shape)
        return dh


def separate_windows(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``sequences`` laid end to end and cut into windows, each id in one: those before them, and the ids.

    The last window begins earlier if it would be too short; a text's end and ``START`` tell the texts apart.
    """
    ids, before = np.concatenate(sequences), preceding(sequences)
    ids, before = (np.resize(x, max(len(x), WINDOW)) for x in (ids, before))
    start = np.minimum(np.arange(0, len(ids), WINDOW), len(ids) - WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    return before[at], ids[at]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences laid end to end.

    Returns each window's positions, which of its last ``STEP`` ones are in
    the sequence, and its sequence.  Those score a position each, once, with
    ``WINDOW - STEP`` earlier ones in view.  Before a sequence's start its
    first position is repeated, which has the id ``START`` before it.
    """
    n = -(-lengths // STEP)
    owner = np.repeat(np.arange(len(lengths)), n)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STEP - (WINDOW - STEP)
    inside = start[:, None] + np.arange(WINDOW)
    first = (np.cumsum(lengths) - lengths)[owner][:, None]
    own = lengths[owner][:, None]
    return first + np.clip(inside, 0, own - 1), inside[:, WINDOW - STEP :] < own, owner


def preceding(sequences: list[np.ndarray]) -> np.ndarray:
    """The id before each id, ``START`` before the first of a sequence."""
    ids = np.concatenate([[START], *sequences])[:-1]
    ids[np.cumsum([0, *map(len, sequences[:-1])])] = START
    return ids


def pair_counts(ids: np.ndarray, before: np.ndarray) -> np.ndarray:
    return np.bincount(before * IDS + ids, minlength=(IDS + 1) * IDS)


def train(model: AttentionModel, before: np.ndarray, ids: np.ndarray, steps: int = 700, batch: int = 64, rate: float = 4e-3) -> AttentionModel:
    """Continue training on windows drawn at random; the same windows give the same model."""
    rng = np.random.default_rng(4)
    return _descend(model, before, ids, [rng.integers(0, len(ids), batch) for _ in range(steps if len(ids) else 0)], rate)


def train_on_all(model: AttentionModel, before: np.ndarray, ids: np.ndarray, batch: int = 256, rate: float = 2e-3) -> AttentionModel:
    """Continue training on every window once, in random order."""
    order = np.random.default_rng(4).permutation(len(ids))
    return _descend(model, before, ids, [order[k : k + batch] for k in range(0, len(ids), batch)], rate)


def _descend(model: AttentionModel, before: np.ndarray, ids: np.ndarray, batches: list[np.ndarray], rate: float) -> AttentionModel:
    """One step of the Adam method for each batch of windows."""
    model = AttentionModel({k: v.copy() for k, v in model.w.items()}, model.groups, model.members)
    mean, square = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    for step, chosen in enumerate(batches, 1):
        for k, g in model.gradients(before[chosen], ids[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            size = np.float32(rate * (1 - step / (len(batches) + 1)) / (1 - 0.9**step))
            model.w[k] -= size * mean[k] / (np.sqrt(square[k] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return model


def sequence_scores(score: Callable[[np.ndarray, np.ndarray], np.ndarray], sequences: list[np.ndarray], batch: int = 256) -> np.ndarray:
    """Natural log probability of each whole sequence by a model's :meth:`AttentionModel.scorer`."""
    ids, before = np.concatenate(sequences), preceding(sequences)
    at, scored, owner = windows(np.array([len(s) for s in sequences]))
    total = np.zeros(len(sequences))
    for start in range(0, len(at), batch):
        part = slice(start, start + batch)
        found = np.where(scored[part], score(before[at[part]], ids[at[part]]), 0)
        total += np.bincount(owner[part], found.sum(axis=1, dtype=np.float64), len(total))
    return total
