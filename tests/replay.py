"""Brute-force, one-batch-at-a-time replays used as test oracles.

They follow the load rules literally in plain Python over small inputs, so
the set-based Spark loads can be compared with an independent reading.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

OPEN = datetime(9999, 12, 31)


def prepare(rows, key, order_key="record_id"):
    """Per batch and key keep the row with the largest record_id."""
    best = {}
    for r in rows:
        if any(r[k] is None for k in key):
            continue
        k = (r["batch_no"], *[r[c] for c in key])
        if k not in best or r[order_key] > best[k][order_key]:
            best[k] = r
    return best


def replay_dimension(rows, t1, t2, nk="gl_string"):
    """Sequential hybrid SCD load. Returns (versions, feed)."""
    best = prepare(rows, [nk])
    by_batch = defaultdict(list)
    for (b, _), r in best.items():
        r = dict(r)
        for c in (*t1, *t2):
            if r[c] is None:
                r[c] = "unknown"
        by_batch[b].append(r)
    versions = []
    feed = []
    for b in sorted(by_batch):
        rows_b = by_batch[b]
        ts = rows_b[0]["extracted_at"]
        members = defaultdict(list)
        for v in versions:
            members[v[nk]].append(v)
        new_rows, t2_rows = [], []
        for r in rows_b:
            vs = members.get(r[nk], [])
            if not vs:
                new_rows.append(r)
                continue
            for v in vs:
                if any(v[c] != r[c] for c in t1):
                    for c in t1:
                        v[c] = r[c]
                    v["last_updated_datetime"] = ts
                    feed.append((b, r[nk], id(v), "UPDATE", "type1"))
            for v in vs:
                if v["is_current"] and any(v[c] != r[c] for c in t2):
                    v["is_current"] = False
                    v["effective_end_datetime"] = ts
                    v["last_updated_datetime"] = ts
                    feed.append((b, r[nk], id(v), "UPDATE", "type2_expire"))
                    t2_rows.append(r)
        for kind, group in ((0, new_rows), (1, t2_rows)):
            for r in group:
                v = {nk: r[nk], **{c: r[c] for c in (*t1, *t2)},
                     "effective_start_datetime": ts, "effective_end_datetime": OPEN,
                     "is_current": True, "last_updated_datetime": ts, "load_datetime": ts,
                     "_batch": b, "_kind": kind}
                versions.append(v)
                feed.append((b, r[nk], id(v), "INSERT",
                             "new_member" if kind == 0 else "type2_insert"))
    return versions, feed


def replay_fact(rows, key, tracked):
    """Sequential fact merge. Returns (facts by key, feed)."""
    best = prepare(rows, key)
    by_batch = defaultdict(list)
    for (b, *_), r in best.items():
        by_batch[b].append(r)
    fact = {}
    feed = []
    for b in sorted(by_batch):
        for r in by_batch[b]:
            k = tuple(r[c] for c in key)
            ts = r["extracted_at"]
            if k not in fact:
                fact[k] = {**{c: r[c] for c in tracked}, "load_datetime": ts,
                           "last_updated_datetime": ts, "first_batch": b}
                feed.append((b, *k, "INSERT"))
            elif any(fact[k][c] != r[c] for c in tracked):
                fact[k].update({c: r[c] for c in tracked})
                fact[k]["last_updated_datetime"] = ts
                feed.append((b, *k, "UPDATE"))
    return fact, feed
