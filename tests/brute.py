"""Plain-Python reference implementations used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math
import re

import numpy as np

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
INDEX = re.compile(r"^[+-]?[0-9]+\Z")


def finite(tok: str) -> bool:
    return bool(NUMBER.match(tok)) and math.isfinite(float(tok))


def check_line(value, n_features: int = 9):
    """(reason, label, values) for one message value."""
    if value is None or re.fullmatch(r" *", value):
        return "empty", None, None
    toks = re.split(r" +", value.rstrip(" "))
    if len(toks) != n_features + 1:
        return "arity", None, None
    feats = toks[1:]
    for t in feats:
        if ":" not in t or not INDEX.match(t.split(":", 1)[0]):
            return "index", None, None
    vals = [t.split(":", 1)[1] for t in feats]
    if not finite(toks[0]) or not all(finite(v) for v in vals):
        return "number", None, None
    return None, float(toks[0]), [float(v) for v in vals]


def unit(v):
    v = np.asarray(v, dtype=float)
    n = math.sqrt(float(v @ v))
    return v / n if n > 0 else np.zeros_like(v)


def ls_steps(x, y, w, max_steps=200, tol=0.001):
    n = len(y)
    for t in range(1, max_steps + 1):
        g = ((x @ w - y) @ x) / n
        w_new = w - g / math.sqrt(t)
        done = t >= 2 and np.linalg.norm(w_new - w) < tol * max(np.linalg.norm(w_new), 1.0)
        w = w_new
        if done:
            break
    return w


def triage(messages, n_features=9, slot_us=2_000_000, publish_every=50, bound=0.25):
    """messages: iterable of dicts (topic, partition, offset, value, timestamp_us).

    Returns (routed dict (partition, offset) -> row, versions dict slot -> (n, w), publications dict slot -> w).
    """
    seen = {}
    for m in messages:
        if m["topic"] not in ("train", "test"):
            continue
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    by_slot: dict[int, dict] = {}
    for m in seen.values():
        reason, label, vals = check_line(m["value"], n_features)
        if reason is not None:
            continue
        slot = m["timestamp_us"] // slot_us
        d = by_slot.setdefault(slot, {"train": [], "test": []})
        d[m["topic"]].append((m, label, unit(vals)))
    w = np.zeros(n_features)
    counter = 0
    routed, versions, pubs = {}, {}, {}
    for slot in sorted(by_slot):
        tr = by_slot[slot]["train"]
        if tr:
            x = np.array([r[2] for r in tr])
            y = np.array([r[1] for r in tr])
            w = ls_steps(x, y, w)
            versions[slot] = (len(tr), w.copy())
            counter += len(tr)
            if counter >= publish_every:
                pubs[slot] = w.copy()
                counter = 0
        for m, _, x in by_slot[slot]["test"]:
            s = float(x @ w)
            conf = abs(s) < bound or abs(s - 1) < bound
            routed[(m["partition"], m["offset"])] = {
                "slot": slot, "route": "confident" if conf else "unconfident",
                "x": x, "label": float(math.floor(s + 0.5)), "score": s}
    return routed, versions, pubs
