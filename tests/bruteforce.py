"""Plain-Python versions of the seeded draws and scores, used as test oracles."""

import hashlib
import math


def h(s: str) -> float:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16) / 4294967296.0


def factors(side: str, x: int, seed: int = 42, rank: int = 10):
    return [math.floor(8 * h(f"{seed}:{side}:{x}:{j}")) - 4 for j in range(rank)]


def negatives(positives_by_user: dict, catalogue: list, seed: int = 42):
    """The sequential draw loop: {user: [(draw, item), ...]}."""
    cat = sorted(catalogue)
    m = len(cat)
    out = {}
    for u, pos in positives_by_user.items():
        q = len(pos)
        got = []
        i = 0
        while len(got) < q and i < m:
            item = cat[math.floor(h(f"{seed}:{u}:{i}") * m)]
            if item not in pos:
                got.append((i, item))
            i += 1
        out[u] = got
    return out


def auc(pos_scores, neg_scores):
    wins = sum(1 for p in pos_scores for n in neg_scores if p > n)
    return wins / (len(pos_scores) * len(neg_scores))
