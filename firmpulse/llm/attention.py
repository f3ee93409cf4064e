"""A small causal self-attention model of subword ids, in numpy.

Ids are grouped into classes of similar neighbours. Attention over the ids so
far predicts the class of the next one, and the id's share of its class does
the rest, so a prediction costs a softmax over the classes instead of the
whole vocabulary. Similar classes form groups: the group is predicted first,
then the class among those of the group, so a place is compared with a few
groups and one group's classes only. Ids that begin a word and ids that go on
with one are in different groups, which gives the chance that a word begins.

Long texts are scored in overlapping windows: every id is scored once, and all
but a text's first ids with at least ``OVERLAP`` ids of context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from firmpulse.llm.near_vectors import spherical_kmeans
from firmpulse.llm.text import mix

WIDTH = 16
WINDOW = 32
OVERLAP = 4
CLASSES = 128  # of each kind: beginning and going on
GROUPS = 8  # of each kind's classes
_MEMBERS = CLASSES // GROUPS
_BATCH = 256


def windows_of(ids: np.ndarray, first: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets (places in ``ids``) and which of them to score, one row per window.

    ``ids`` holds texts one after another, each opened by an end id; the
    places ``first[i] + 1`` to ``first[i + 1] - 1`` are to be predicted.
    """
    n = np.maximum(np.diff(first) - 1, 0)
    step = WINDOW - overlap
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (first[text] + nth * step)[:, None] + np.arange(WINDOW)
    target = place + 1
    score = (target < first[text + 1][:, None]) & ((nth == 0)[:, None] | (np.arange(WINDOW) >= overlap))
    last = len(ids) - 1
    return ids[np.minimum(place, last)], np.minimum(target, last), score


@dataclass
class AttentionModel:
    """Parameters, each id's class, the log of its share in that class, and the pairs of subword ids that are one id here."""

    parameters: dict[str, np.ndarray]
    class_of: np.ndarray
    share: np.ndarray
    joins: tuple[bytes, ...] = ()

    def states(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' values for every place of every window; a place sees itself and what stands before it.

        "weight" is what each place gives to the others before division by their sum, "total".
        """
        p, n = self.parameters, inputs.size
        both = np.empty((n, 2 * WIDTH), np.float32)  # each place's own vector, and what it sees
        np.add(p["embed"].take(inputs, axis=0), p["place"], out=both.reshape(*inputs.shape, -1)[..., :WIDTH])
        attend = p["attend"] * _SCALE
        parts = (both[:, :WIDTH] @ attend).reshape(*inputs.shape, -1)
        q, k, v = (parts[..., i * WIDTH : (i + 1) * WIDTH] for i in range(3))
        weight = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        weight *= _MASK
        total = weight.reshape(n, -1) @ _ONES[:WINDOW] + np.float32(1e-30)
        np.divide((weight @ v).reshape(n, -1), total[:, None], out=both[:, WIDTH:])
        hidden = both @ p["hidden"]
        np.maximum(hidden, 0, out=hidden)
        return {"both": both, "attend": attend, "q": q, "k": k, "v": v, "weight": weight, "total": total, "hidden": hidden}

    def shares(self, hidden: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Chances of all groups, and of the classes in each row's own group; rows ``bounds[g]`` to ``bounds[g + 1]`` are of group g."""
        out, bias = self.parameters["out"], self.parameters["bias"]
        groups = hidden @ out[:, : 2 * GROUPS]
        groups += bias[: 2 * GROUPS]
        members = np.empty((len(hidden), _MEMBERS), np.float32)
        for g in range(2 * GROUPS):
            rows, columns = slice(bounds[g], bounds[g + 1]), _columns(g)
            np.add(hidden[rows] @ out[:, columns], bias[columns], out=members[rows])
        for mass in (groups, members):
            np.exp(np.minimum(mass, 60, out=mass), out=mass)
            mass /= (mass @ _ONES[: mass.shape[1]] + np.float32(1e-30))[:, None]
        return groups, members

    def score(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every place: natural log-probability of its id, and that a word begins there."""
        chance, begins = np.zeros(len(ids), np.float32), np.zeros(len(ids), np.float32)
        inputs, target, score = windows_of(ids, first)
        for at in range(0, len(inputs), _BATCH):
            part = slice(at, at + _BATCH)
            rows, own, bounds = _by_group(np.where(score[part], self.class_of[ids[target[part]]], -1).ravel())
            groups, members = self.shares(self.states(inputs[part])["hidden"].take(rows, axis=0), bounds)
            place, row = target[part].ravel()[rows], np.arange(len(rows))
            begins[place] = np.log(groups[:, :GROUPS] @ _ONES[:GROUPS] + 1e-12)
            chance[place] = np.log(groups[row, own // _MEMBERS] * members[row, own % _MEMBERS] + 1e-12) + self.share[ids[place]]
        return chance, begins

    def gradients(self, inputs: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The distinct ids of some windows, and how the mean loss changes with each parameter; with "embed" for those ids alone.

        ``own`` is the class to predict at every place, or -1 where none is.
        """
        p, s = self.parameters, self.states(inputs)
        out, both, hidden, n = p["out"], s["both"], s["hidden"], inputs.size
        rows, own, bounds = _by_group(own)
        chosen, row = hidden.take(rows, axis=0), np.arange(len(rows))
        groups, members = self.shares(chosen, bounds)
        groups[row, own // _MEMBERS] -= 1
        members[row, own % _MEMBERS] -= 1
        d_out, d_bias = np.empty_like(out), np.empty_like(p["bias"])
        d_out[:, : 2 * GROUPS], d_bias[: 2 * GROUPS] = chosen.T @ groups, _ONES[: len(row)] @ groups
        d_chosen = groups @ out[:, : 2 * GROUPS].T
        for g in range(2 * GROUPS):
            part, columns = slice(bounds[g], bounds[g + 1]), _columns(g)
            d_out[:, columns], d_bias[columns] = chosen[part].T @ members[part], _ONES[: bounds[g + 1] - bounds[g]] @ members[part]
            d_chosen[part] += members[part] @ out[:, columns].T
        d_chosen *= chosen > 0
        d_hidden = np.zeros_like(hidden)
        d_hidden[rows] = d_chosen

        d_both = d_hidden @ p["hidden"].T
        d_seen = d_both[:, WIDTH:] / s["total"][:, None]
        along = (d_seen * both[:, WIDTH:]) @ _ONES[:WIDTH]
        d_seen = d_seen.reshape(*inputs.shape, -1)
        d_weight = d_seen @ s["v"].transpose(0, 2, 1)
        d_weight -= along.reshape(*inputs.shape, 1)
        d_weight *= s["weight"]
        d_parts = np.concatenate([d_weight @ s["k"], d_weight.transpose(0, 2, 1) @ s["q"], s["weight"].transpose(0, 2, 1) @ d_seen], -1).reshape(n, -1)
        d_x = d_parts @ s["attend"].T
        d_x += d_both[:, :WIDTH]

        # Each distinct id is known by the last place that holds it.
        flat, places = inputs.ravel(), np.arange(n)
        last = np.empty(len(p["embed"]), np.int64)
        last[flat] = places
        used = flat[last[flat] == places]
        last[used] = np.arange(len(used))
        number = last[flat]
        d_embed = np.stack([np.bincount(number, d_x[:, k], minlength=len(used)) for k in range(WIDTH)], 1)
        found = {"hidden": both.T @ d_hidden, "attend": both[:, :WIDTH].T @ d_parts * _SCALE, "place": d_x.reshape(*inputs.shape, -1).sum(0)}
        found |= {"out": d_out, "bias": d_bias, "embed": d_embed.astype(np.float32)}
        share = np.float32(1 / max(1, len(rows)))
        return used, {k: g * share for k, g in found.items()}


_MASK = np.tril(np.ones((WINDOW, WINDOW), np.float32))
_ONES = np.ones(1 << 15, np.float32)  # sums along short rows are faster as products
_SCALE = np.repeat(np.array([WIDTH**-0.5, 1, 1], np.float32), WIDTH)  # of queries, keys and values


def _columns(group: int) -> slice:
    """Where the output layer holds a group's classes; the groups themselves come first."""
    return slice(2 * GROUPS + group * _MEMBERS, 2 * GROUPS + (group + 1) * _MEMBERS)


def _by_group(own: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Places with a class, ordered by its group, their classes, and where each group begins."""
    group = np.where(own >= 0, own // _MEMBERS, 2 * GROUPS).astype(np.uint8)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=2 * GROUPS)[: 2 * GROUPS])]).tolist()
    rows = np.argsort(group, kind="stable")[: bounds[-1]]
    return rows, own[rows], bounds


def _side_by_side(centres: np.ndarray) -> np.ndarray:
    """A number for each centre that puts similar ones into one group: halves are cut along their main direction."""
    parts = [np.arange(len(centres))]
    while len(parts) < GROUPS:
        halves = []
        for part in parts:
            apart = centres[part] - centres[part].mean(0) if len(part) else centres[part]
            along = apart @ np.linalg.svd(apart, full_matrices=False)[2][0] if len(part) > 1 else np.zeros(len(part))
            halves += np.array_split(part[np.argsort(along, kind="stable")], 2)
        parts = halves
    return np.argsort(np.concatenate(parts))


def log_shares(count: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """Log of each id's share in its class, by how often the ids occur."""
    mass = count + 0.2
    return np.log(mass / np.bincount(class_of, mass, minlength=2 * CLASSES)[class_of]).astype(np.float32)


def _classes(ids: np.ndarray, begins: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id by its neighbours in ``ids``, and the log of its share in that class."""
    size = len(begins)
    signs = np.where(mix(np.arange(size * 32)).reshape(size, 32) >> np.uint64(63), 1.0, -1.0).astype(np.float32)
    around = np.zeros((size, 64))
    for k in range(32):
        around[:, k] = np.bincount(ids[1:], signs[ids[:-1], k], minlength=size)
        around[:, 32 + k] = np.bincount(ids[:-1], signs[ids[1:], k], minlength=size)
    norm = np.linalg.norm(around, axis=1, keepdims=True)
    around /= np.maximum(norm, 1e-9)
    count = np.bincount(ids, minlength=size)
    out = np.zeros(size, np.int64)
    for kind, members in enumerate((np.flatnonzero(begins), np.flatnonzero(~begins))):
        out[members] = (mix(members) % np.uint64(CLASSES)).astype(np.int64) + kind * CLASSES
        common = members[count[members] >= 3]
        if len(common):
            centres = spherical_kmeans(around[common], CLASSES, seed=seed)
            out[common] = _side_by_side(centres)[(around[common] @ centres.T).argmax(1)] + kind * CLASSES
    return out, log_shares(count, out)


def train(
    ids: np.ndarray,
    first: np.ndarray,
    begins: np.ndarray,
    epochs: int = 2,
    seed: int = 11,
    start: AttentionModel | None = None,
    rate: float = 0.005,
    at_once: int = 128,
) -> AttentionModel:
    """Fit the model on texts laid out as in ``windows_of``; ``begins`` tells which ids begin a word.

    With ``start``, a copy of that model is trained further and keeps its
    classes. Every step learns from ``at_once`` windows.
    """
    rng = np.random.default_rng(seed)
    shapes = {"embed": (len(begins), WIDTH), "place": (WINDOW, WIDTH), "attend": (WIDTH, 3 * WIDTH)}
    shapes |= {"hidden": (2 * WIDTH, 2 * WIDTH), "out": (2 * WIDTH, 2 * GROUPS + 2 * CLASSES)}
    if start is not None:
        p = {k: v.copy() for k, v in start.parameters.items()}
    else:
        p = {k: rng.normal(0, s[0] ** -0.5 if k not in ("embed", "place") else 0.3, s).astype(np.float32) for k, s in shapes.items()}
        p["bias"] = np.zeros(2 * GROUPS + 2 * CLASSES, np.float32)
    if start is not None:
        model = AttentionModel(p, start.class_of, start.share, start.joins)
    elif len(ids) < 2:
        return AttentionModel(p, np.where(begins, 0, CLASSES), np.full(len(begins), -np.log(len(begins)), np.float32))
    else:
        model = AttentionModel(p, *_classes(ids, begins, seed))
    inputs, target, score = windows_of(ids, first, overlap=0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), at_once):
            rows, step = order[at : at + at_once], step + 1
            own = np.where(score[rows], model.class_of[ids[target[rows]]], -1)
            used, gradients = model.gradients(inputs[rows], own.ravel())
            fade = (1 - 0.9**step, 1 - 0.99**step)
            for k, g in gradients.items():
                mean, square = moments[k]
                if k == "embed":  # only the ids that occur
                    mean[used] = m = mean[used] * np.float32(0.9) + np.float32(0.1) * g
                    square[used] = q = square[used] * np.float32(0.99) + np.float32(0.01) * g**2
                    p[k][used] -= np.float32(rate / fade[0]) * m / (np.sqrt(q / np.float32(fade[1])) + np.float32(1e-7))
                else:
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g**2 - square)
                    p[k] -= rate * (mean / fade[0]) / (np.sqrt(square / fade[1]) + 1e-7)
    return model
