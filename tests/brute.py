"""Plain-Python statements of several queries, computed row by row from the Parquet files.

They are slow and single-process on purpose: an independent reading of the same rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}_]+")
TAG = regex.compile(r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)")
MENTION = regex.compile(r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)")


def _refuse(constant):
    raise ValueError(constant)


def strict(value):
    """(valid, parsed value)."""
    try:
        text = value.decode("utf-8")
        return True, json.loads(text, parse_constant=_refuse)
    except (ValueError, UnicodeDecodeError):
        return False, None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def typed(obj, path, want):
    cur = obj
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return None
        cur = cur[key]
    return cur if kind(cur) == want else None


def messages(root):
    rows = pq.read_table(f"{root}/post_messages.parquet").to_pylist()
    for r in rows:
        r["valid"], r["payload"] = strict(r["value"])
        r["attributes"] = dict(r["attributes"] or [])
    return rows


def posts(rows):
    """post_versions_latest as dicts keyed by post id."""
    best, first, copies = {}, {}, defaultdict(set)
    for r in rows:
        p = r["payload"]
        if not r["valid"] or not isinstance(p, dict) or kind(p.get("id")) != "string":
            continue
        pid = p["id"]
        key = (r["publish_time"], r["message_id"])
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, p)
        first[pid] = min(first.get(pid, r["publish_time"]), r["publish_time"])
        copies[pid].add(r["message_id"])
    out = {}
    for pid, (_, p) in best.items():
        refs = p.get("referenced_tweets")
        out[pid] = {
            "post_id": pid,
            "author_id": typed(p, "author_id", "string"),
            "lang": typed(p, "lang", "string"),
            "text": typed(p, "text", "string"),
            "like_count": typed(p, "organic_metrics.like_count", "integer"),
            "reply_count": typed(p, "organic_metrics.reply_count", "integer"),
            "retweet_count": typed(p, "organic_metrics.retweet_count", "integer"),
            "impression_count": typed(p, "non_public_metrics.impression_count", "integer"),
            "possibly_sensitive": typed(p, "possibly_sensitive", "boolean"),
            "first_published": first[pid],
            "copies": len(copies[pid]),
        }
    return out


def words(text):
    return WORD.findall(unicodedata.normalize("NFKC", text).lower())


def tags(text):
    return {t.lower() for t in TAG.findall(unicodedata.normalize("NFKC", text))}


def mentions(text):
    return {m.lower() for m in MENTION.findall(text)}


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def day(t):
    return t.astimezone(dt.timezone.utc).date()


def engagement(table):
    agg = defaultdict(lambda: [0, 0, 0, 0, None])
    for p in table.values():
        if p["author_id"] is None:
            continue
        a = agg[p["author_id"]]
        a[0] += 1
        a[1] += p["like_count"] or 0
        a[2] += p["reply_count"] or 0
        a[3] += p["retweet_count"] or 0
        if p["impression_count"] is not None:
            a[4] = (a[4] or 0) + p["impression_count"]
    return {k: (v[0], v[1], v[2], v[3], v[4], v[1] / v[0]) for k, v in agg.items()}


def hashtag_hourly(table):
    posts_, authors = Counter(), defaultdict(set)
    for p in table.values():
        if p["text"] is None:
            continue
        for t in tags(p["text"]):
            k = (hour(p["first_published"]), t)
            posts_[k] += 1
            if p["author_id"] is not None:
                authors[k].add(p["author_id"])
    return {k: (n, len(authors[k])) for k, n in posts_.items()}


def mention_counts(table):
    posts_, authors = Counter(), defaultdict(set)
    for p in table.values():
        if p["text"] is None:
            continue
        for m in mentions(p["text"]):
            posts_[m] += 1
            if p["author_id"] is not None:
                authors[m].add(p["author_id"])
    return {k: (n, len(authors[k])) for k, n in posts_.items()}


def token_frequencies(table):
    occ, docs = Counter(), Counter()
    for p in table.values():
        if p["text"] is None:
            continue
        ws = words(p["text"])
        for w in ws:
            occ[(p["lang"], w)] += 1
        for w in set(ws):
            docs[(p["lang"], w)] += 1
    return {k: (occ[k], docs[k]) for k in occ}


def language_mix(table):
    per, tot = Counter(), Counter()
    for p in table.values():
        h = hour(p["first_published"])
        per[(h, p["lang"])] += 1
        tot[h] += 1
    return {k: (n, n / tot[k[0]]) for k, n in per.items()}


def sensitive_share(table):
    agg = defaultdict(lambda: [0, 0, 0])
    for p in table.values():
        a = agg[(day(p["first_published"]), p["lang"])]
        a[0] += 1
        a[1] += p["possibly_sensitive"] is True
        a[2] += p["possibly_sensitive"] is None
    return {k: (v[0], v[1], v[2], (v[1] / (v[0] - v[2])) if v[0] - v[2] else None) for k, v in agg.items()}


def top_liked(table, k=10):
    by_day = defaultdict(list)
    for p in table.values():
        if p["like_count"] is not None:
            by_day[day(p["first_published"])].append((-p["like_count"], p["post_id"], p["author_id"]))
    out = {}
    for d, items in by_day.items():
        for rank, (neg, pid, aid) in enumerate(sorted(items)[:k], 1):
            out[(d, rank)] = (pid, aid, -neg)
    return out


def exact_duplicates(table):
    import hashlib

    groups = defaultdict(list)
    for p in table.values():
        if p["text"] is None:
            continue
        norm = " ".join(unicodedata.normalize("NFKC", p["text"]).lower().split())
        norm = regex.sub(r"^rt @[A-Za-z0-9_]+: ?", "", norm)
        groups[norm].append(p)
    out = {}
    for norm, ps in groups.items():
        if len(ps) < 2:
            continue
        first = min(ps, key=lambda p: (p["first_published"], p["post_id"]))
        out[hashlib.sha256(norm.encode()).hexdigest()] = (
            len(ps), len({p["author_id"] for p in ps if p["author_id"] is not None}), first["post_id"]
        )
    return out


def distinct_authors(rows):
    out = defaultdict(set)
    for r in rows:
        a = r["attributes"].get("author_id")
        if r["valid"] and a is not None:
            t = r["publish_time"]
            out[("hour", hour(t))].add(a)
            out[("day", t.replace(hour=0, minute=0, second=0, microsecond=0))].add(a)
    return {k: len(v) for k, v in out.items()}


def all_tokens(table):
    c = Counter()
    for p in table.values():
        if p["text"] is not None:
            c.update(words(p["text"]))
    return c


def rank_bounds(values, q, eps=0.01):
    """Values whose rank among sorted ``values`` lies within (q +- eps) * n."""
    s = sorted(values)
    n = len(s)
    lo, hi = max(0, math.floor((q - eps) * n) - 1), min(n - 1, math.ceil((q + eps) * n))
    return s[lo], s[hi]


def trending(table, hours=24, min_posts=5, factor=3.0):
    per = Counter()
    for p in table.values():
        if p["text"] is not None:
            for t in tags(p["text"]):
                per[(t, hour(p["first_published"]))] += 1
    out = {}
    for (t, h), n in per.items():
        base = sum(per.get((t, h - dt.timedelta(hours=i)), 0) for i in range(1, hours + 1)) / hours
        if n >= min_posts and n >= factor * base:
            out[(t, h)] = (n, base)
    return out


def top_tags(table, k=10):
    per = Counter()
    for p in table.values():
        if p["text"] is not None:
            for t in tags(p["text"]):
                per[(day(p["first_published"]), t)] += 1
    by_day = defaultdict(list)
    for (d, t), n in per.items():
        by_day[d].append((-n, t.encode("utf-8"), t))
    return {(d, r): (t, -n) for d, items in by_day.items() for r, (n, _, t) in enumerate(sorted(items)[:k], 1)}


def cooccurrence(table):
    c = Counter()
    for p in table.values():
        if p["text"] is not None:
            ts = sorted(tags(p["text"]), key=lambda x: x.encode("utf-8"))
            for i in range(len(ts)):
                for j in range(i + 1, len(ts)):
                    c[(ts[i], ts[j])] += 1
    return {k: v for k, v in c.items() if v >= 2}


def cohorts(table):
    active = defaultdict(set)
    for p in table.values():
        if p["author_id"] is not None:
            active[p["author_id"]].add(day(p["first_published"]))
    out, size = Counter(), Counter()
    for a, days in active.items():
        c = min(days)
        size[c] += 1
        for d in days:
            out[(c, (d - c).days)] += 1
    return {k: (size[k[0]], v) for k, v in out.items()}


def top_authors(rows, table, k=100):
    per = Counter(p["author_id"] for p in table.values() if p["author_id"] is not None)
    sent = Counter(r["attributes"].get("author_id") for r in rows if r["valid"])
    ranked = sorted(per.items(), key=lambda x: (-x[1], x[0]))[:k]
    return {i: (a, n, sent[a], n / len(table)) for i, (a, n) in enumerate(ranked, 1)}


def redelivery(rows):
    firsts = {}
    for r in rows:
        m = r["message_id"]
        if m not in firsts or r["received_at"] < firsts[m]["received_at"]:
            firsts[m] = r
    ids = defaultdict(set)
    for m, r in firsts.items():
        pid = r["attributes"].get("id")
        if pid is not None:
            ids[pid].add(m)
    out = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        out[hour(r["received_at"])][0] += 1
    for m, r in firsts.items():
        o = out[hour(r["received_at"])]
        o[1] += 1
        pid = r["attributes"].get("id")
        if pid is not None and len(ids[pid]) >= 2:
            o[2].add(pid)
    return {h: (d, f, d - f, len(s)) for h, (d, f, s) in out.items()}


def attribute_mismatch(rows):
    out = Counter()
    for r in rows:
        p, a = r["payload"], r["attributes"]
        if not r["valid"] or not isinstance(p, dict):
            problem = "unparsed"
        elif "id" not in a or "author_id" not in a:
            problem = "missing_attribute"
        elif typed(p, "id", "string") is None or a["id"] != p["id"]:
            problem = "id_mismatch"
        elif typed(p, "author_id", "string") is None or a["author_id"] != p["author_id"]:
            problem = "author_mismatch"
        else:
            continue
        out[(r["message_id"], r["publish_time"], problem)] += 1
    return out


def anomalies(rows, history=60):
    c = Counter()
    for r in rows:
        if r["valid"]:
            c[int(r["publish_time"].timestamp()) // 60] += 1
    lo = min(c)
    out = {}
    for m, n in c.items():
        if m < lo + history:
            continue
        past = [c.get(m - i, 0) for i in range(1, history + 1)]
        mean = sum(past) / history
        sd = math.sqrt(max(sum(x * x for x in past) / history - mean * mean, 0.0))
        if n > mean + 4 * sd and n >= 10:
            out[m] = (n, mean, sd)
    return out


def key_paths(value, prefix=""):
    """(path, kind) of every key occurrence; array elements add no key."""
    if isinstance(value, dict):
        for k, v in value.items():
            path = f"{prefix}.{k}" if prefix else k
            yield path, kind(v)
            yield from key_paths(v, path)
    elif isinstance(value, list):
        for v in value:
            yield from key_paths(v, prefix)


def inferred_paths(rows):
    n_rows, n_nonnull, kinds = Counter(), Counter(), defaultdict(set)
    for r in rows:
        if r["valid"] and isinstance(r["payload"], dict):
            occ = list(key_paths(r["payload"]))
            for p in {p for p, _ in occ}:
                n_rows[p] += 1
            for p in {p for p, k in occ if k != "null"}:
                n_nonnull[p] += 1
            for p, k in occ:
                if k != "null":
                    kinds[p].add(k)
    return {p: (sorted(kinds[p]), n, n - n_nonnull[p]) for p, n in n_rows.items()}


def shingles(text, width=3):
    ws = words(text)
    if len(ws) < width:
        return None
    return {" ".join(ws[i:i + width]) for i in range(len(ws) - width + 1)}


def similar_pairs(table, threshold):
    sets = {pid: shingles(p["text"]) for pid, p in table.items() if p["text"] is not None}
    sets = {k: v for k, v in sets.items() if v}
    index = defaultdict(set)
    for pid, s in sets.items():
        for sh in s:
            index[sh].add(pid)
    out = {}
    for pid, s in sets.items():
        cands = set().union(*(index[sh] for sh in s))
        for other in cands:
            if pid < other:
                j = len(s & sets[other]) / len(s | sets[other])
                if j >= threshold:
                    out[(pid, other)] = j
    return out


def responses(root):
    return pq.read_table(f"{root}/feed_responses.parquet").to_pylist()


def rules(root):
    return {(r["rule_id"], r["stream_rule"], r["valid_from"]) for r in pq.read_table(f"{root}/stream_rules.parquet").to_pylist()}


def rule_terms(text):
    return set(words(text))


def iso(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def in_force(rule_set, t):
    best = None
    for rid, text, frm in rule_set:
        if frm <= t and (best is None or (frm, rid) > (best[2], best[0])):
            best = (rid, text, frm)
    return best


def apply_history(resp, rule_set):
    out = Counter()
    for r in resp:
        d = r["data"]
        if not d or d["id"] is None or d["created_at"] is None:
            continue
        t = iso(d["created_at"])
        rule = in_force(rule_set, t) if t else None
        if rule and d["text"] is not None and rule_terms(rule[1]) <= set(words(d["text"])):
            out[(d["id"], t, rule[0], rule[1])] += 1
    return out


def backtest(resp, rule_set):
    latest = {}
    for r in resp:
        d = r["data"]
        if d and d["id"] is not None and d["text"] is not None:
            key = (r["received_at"], r["source_file"], r["line_no"])
            if d["id"] not in latest or key > latest[d["id"]][0]:
                latest[d["id"]] = (key, d)
    out = defaultdict(lambda: [0, set()])
    ids = {(rid, text) for rid, text, _ in rule_set}
    for rid, text in ids:
        terms = rule_terms(text)
        for pid, (key, d) in latest.items():
            if terms <= set(words(d["text"])):
                o = out[(rid, day(key[0]))]
                o[0] += 1
                if d["author_id"] is not None:
                    o[1].add(d["author_id"])
    return {k: (v[0], len(v[1])) for k, v in out.items()}


def rule_audit(rows, rule_set):
    out = Counter()
    for r in rows:
        p = r["payload"]
        if not r["valid"] or not isinstance(p, dict):
            continue
        rule = in_force(rule_set, r["publish_time"])
        tag = typed(p, "stream_rule", "string")
        outcome = "no_rule" if rule is None else "missing" if tag is None else "match" if tag == rule[1] else "mismatch"
        out[(day(r["publish_time"]), outcome)] += 1
    return dict(out)


def feed_messages(resp, rule):
    terms = rule_terms(rule)
    out = Counter()
    for r in resp:
        d = r["data"]
        if not d or d["id"] is None or d["author_id"] is None or d["text"] is None:
            continue
        if terms <= set(words(d["text"])):
            users = (r["includes"] or {}).get("users") or []
            out[(d["id"], d["author_id"], users[0]["id"] if users else None, rule, d["text"])] += 1
    return out


def profiles(root):
    return pq.read_table(f"{root}/author_profiles.parquet").to_pylist()


def current_profiles(snaps):
    best = {}
    for s in snaps:
        f = (s["public_metrics"] or {}).get("followers_count")
        key = (s["observed_at"], f is not None, f or 0, s["username"], s["name"], s["location"] is not None,
               s["location"] or "", s["verified"] is not None, s["verified"] or False)
        if s["id"] not in best or key > best[s["id"]][0]:
            best[s["id"]] = (key, s)
    return {k: v[1] for k, v in best.items()}


def by_location(current):
    out = defaultdict(lambda: [set(), set()])
    for s in current.values():
        loc = s["location"]
        key = None
        if loc is not None:
            key = " ".join(unicodedata.normalize("NFKC", loc).lower().split()) or None
        out[key][0].add(s["id"])
        if s["verified"]:
            out[key][1].add(s["id"])
    return {k: (len(v[0]), len(v[1])) for k, v in out.items()}


def mention_edges(table, current):
    keys = defaultdict(set)
    for s in current.values():
        keys[s["username"].lower()].add(s["id"])
    out = {}
    for p in table.values():
        if p["text"] is None:
            continue
        for m in mentions(p["text"]):
            ids = keys.get(m, set())
            out[(p["post_id"], m)] = (p["author_id"], next(iter(ids)) if len(ids) == 1 else None, len(ids) >= 2)
    return out


def presence_daily(rows):
    payloads, present, nonnull = Counter(), Counter(), Counter()
    for r in rows:
        if r["valid"] and isinstance(r["payload"], dict):
            d = day(r["publish_time"])
            payloads[d] += 1
            occ = list(key_paths(r["payload"]))
            for p in {p for p, _ in occ}:
                present[(d, p)] += 1
            for p in {p for p, k in occ if k != "null"}:
                nonnull[(d, p)] += 1
    return {k: (payloads[k[0]], n, nonnull[k], n / payloads[k[0]]) for k, n in present.items()}


def first_seen(rows, known):
    first, count = {}, Counter()
    for r in rows:
        if r["valid"] and isinstance(r["payload"], dict):
            for p in {p for p, _ in key_paths(r["payload"])}:
                if p in known:
                    continue
                count[p] += 1
                key = (r["publish_time"], r["message_id"])
                if p not in first or key < first[p]:
                    first[p] = key
    return {p: (first[p][0], first[p][1], count[p]) for p in count}
