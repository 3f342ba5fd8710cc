"""A plain sequential replay of account requests, one request at a time, for tests."""

from __future__ import annotations

import hashlib


def digest(password: str) -> str:
    return hashlib.sha256(password.encode("utf-8")).hexdigest().lstrip("0")


def derive(first: str, last: str) -> str:
    return (last[:3] + first[:3]).lower()


def replay(accounts, signups, renames, resets, deletes, after=lambda request_id, state: None):
    """accounts: list of dicts; request tables: lists of Row-like dicts. Returns final accounts by key.

    New accounts are keyed by ('new', request_id); existing ones by ('old', user_id).
    """
    state = {("old", a["user_id"]): dict(a) for a in accounts}
    after(None, state)
    requests = {}
    for kind, rows in (("signup", signups), ("rename", renames), ("reset", resets), ("delete", deletes)):
        for r in rows:
            requests[r["request_id"]] = (kind, r)
    for rid in sorted(requests):
        apply(state, rid, *requests[rid])
        after(rid, state)
    return state


def apply(state, rid, kind, r):
    if kind == "signup":
        ok = (
            r["first_name"] is not None and len(r["first_name"]) >= 3
            and r["last_name"] is not None and len(r["last_name"]) >= 3
            and r["role"] in ("Admin", "User")
            and r["password"] is not None and len(r["password"]) >= 8
        )
        if ok:
            state[("new", rid)] = {
                "first_name": r["first_name"], "last_name": r["last_name"], "role": r["role"],
                "login": derive(r["first_name"], r["last_name"]), "password_hash": digest(r["password"]),
            }
        return
    if r["login"] is None:
        return
    key = r["login"].lower()
    hits = [k for k, a in state.items() if a["login"] == key]
    if kind == "rename":
        if r["first_name"] is None or r["last_name"] is None:
            return
        for k in hits:
            state[k]["first_name"] = r["first_name"]
            state[k]["last_name"] = r["last_name"]
            state[k]["login"] = derive(r["first_name"], r["last_name"])
    elif kind == "reset":
        if r["password"] is None or len(r["password"]) < 8:
            return
        for k in hits:
            state[k]["password_hash"] = digest(r["password"])
    else:
        for k in hits:
            del state[k]


FIELDS = ("first_name", "last_name", "role", "login", "password_hash")


def history(*tables):
    """Every version of every account: (source, account id, from request, to request, the five fields)."""
    done, current = [], {}

    def note_changes(rid, state):
        now = {key: tuple(account[f] for f in FIELDS) for key, account in state.items()}
        for key, (since, values) in list(current.items()):
            if now.get(key) != values:
                done.append((key, since, rid, values))
                del current[key]
        current.update({key: (rid, values) for key, values in now.items() if key not in current})

    replay(*tables, after=note_changes)
    done += [(key, since, None, values) for key, (since, values) in current.items()]
    return [({"old": "accounts", "new": "signups"}[key[0]], key[1], since, until, *values) for key, since, until, values in done]
