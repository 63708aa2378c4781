"""A plain-Python silver split and gold marts, the expected answer for the refresh jobs."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict


def _cmp_value(a, b):
    """Ascending comparison with NULL last at the top level and NULL first inside structs and arrays."""
    if a is None and b is None:
        return 0
    if a is None:
        return 1
    if b is None:
        return -1
    return _cmp_inner(a, b)


def _cmp_inner(a, b):
    if a is None or b is None:
        return 0 if a is b else (-1 if a is None else 1)
    if isinstance(a, tuple):
        for x, y in zip(a, b):
            c = _cmp_inner(x, y)
            if c:
                return c
        return (len(a) > len(b)) - (len(a) < len(b))
    return (a > b) - (a < b)


def split(rows, columns, keys, payload, required=None):
    """rows: tuples in ``columns`` order. Returns {'clean': [...], 'quarantine': [...], 'duplicates': [...]}."""
    idx = {c: i for i, c in enumerate(columns)}
    tiebreak = [c for c in payload if c not in keys]
    required = payload if required is None else required

    def cmp(r, s):
        t, u = r[idx["ingestion_time"]], s[idx["ingestion_time"]]
        if t != u:
            if t is None:
                return 1
            if u is None:
                return -1
            return -1 if t > u else 1
        for c in tiebreak + ["ingestion_date"]:
            v = _cmp_value(r[idx[c]], s[idx[c]])
            if v:
                return v
        return 0

    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[idx[k]] for k in keys)].append(r)
    out = {"clean": [], "quarantine": [], "duplicates": []}
    for g in groups.values():
        g.sort(key=functools.cmp_to_key(cmp))
        first, rest = g[0], g[1:]
        valid = all(first[idx[c]] is not None for c in required)
        out["clean" if valid else "quarantine"].append(first)
        out["duplicates"].extend(rest)
    return out


def marts(posts, comments):
    """posts: (id, userId) of clean posts; comments: postId of clean comments. Long rows."""
    activity = Counter(u for _, u in posts)
    per_post = Counter(comments)
    owner = dict(posts)
    engagement = Counter()
    for p, n in per_post.items():
        if p in owner:
            engagement[owner[p]] += n
    return ([("user_activity", k, v) for k, v in activity.items()]
            + [("comments_per_post", k, v) for k, v in per_post.items()]
            + [("user_engagement", k, v) for k, v in engagement.items()])
