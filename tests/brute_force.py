"""Brute-force reference implementation of the neighbourhood score, using exact arithmetic."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from functools import cache
from statistics import fmean


def random_ratings(
    seed, users=40, businesses=24, rows=260, stars=(1.0, 2.0, 3.0, 4.0, 5.0)
):
    """Generate ratings skewed towards a few users and businesses, with duplicate (user, business) pairs."""
    rng = random.Random(seed)

    def sample_skewed_id(count):
        return int(count * rng.random() ** 2)

    return [
        (
            f"u{sample_skewed_id(users)}",
            f"b{sample_skewed_id(businesses)}",
            rng.choice(stars),
        )
        for _ in range(rows)
    ]


class BruteForce:
    def __init__(self, ratings):
        self.by_user = defaultdict(list)
        self.by_business = defaultdict(list)
        self.cells = defaultdict(dict)
        for user, business, stars in ratings:
            self.by_user[user].append(stars)
            self.by_business[business].append(stars)
            self.cells[business][user] = Fraction(str(stars))
        self.signed_square = cache(self._signed_square)

    def common_raters(self, a, b):
        return sorted(self.cells[a].keys() & self.cells[b].keys())

    def _signed_square(self, a, b):
        """Return ``r * abs(r)`` for the Pearson correlation ``r``: an exact fraction with the same sort order."""
        raters = self.common_raters(a, b)
        vectors = [
            [self.cells[business][user] for user in raters] for business in (a, b)
        ]
        x, y = (
            [value - sum(vector) / len(vector) for value in vector]
            for vector in vectors
        )
        xy, xx, yy = (
            sum(p * q for p, q in zip(*pair)) for pair in ((x, y), (x, x), (y, y))
        )
        return xy * abs(xy) / (xx * yy) if xy else 0

    def similarity(self, a, b):
        square = self.signed_square(a, b)
        return math.copysign(math.sqrt(abs(square)), square)

    def similarity_table(self):
        pairs = [
            (a, b)
            for a in self.cells
            for b in self.cells
            if a < b and self.common_raters(a, b)
        ]
        return [
            (a, b, len(self.common_raters(a, b)), self.similarity(a, b))
            for a, b in pairs
        ]

    def score(self, user, target, k=14, weights=(0.2, 0.4, 0.4), fallback=3.7):
        rated = [business for business, raters in self.cells.items() if user in raters]
        if rated and target not in self.cells:
            return fmean(self.by_user[user])
        ranked = sorted(
            (-self.signed_square(target, candidate), candidate)
            for candidate in rated
            if candidate != target
        )
        neighbours = [candidate for sort_key, candidate in ranked if sort_key < 0][:k]
        if not neighbours:
            return fallback
        estimate = fmean(
            [self.cells[b][user] for b in neighbours],
            [self.similarity(target, b) for b in neighbours],
        )
        means = estimate, fmean(self.by_user[user]), fmean(self.by_business[target])
        return sum(weight * mean for weight, mean in zip(weights, means))
