"""Plain-Python statements of the corpus rules, for checking the Spark code.

They run on small inputs only and follow the rules literally: Java-style
regular expressions whose ``.`` stops at line terminators, the last title of
a line, links only inside text blocks, out-degree up to the last non-empty
link, and the corpus rank rule with lost shares.
"""

from __future__ import annotations

import re

# Java's "." matches anything except these line terminators.
_ANY = r"[^\n\r\u0085\u2028\u2029]"
TITLE = re.compile(rf"<title>({_ANY}*?)</title>")
TEXT = re.compile(rf"<text({_ANY}*?)</text>")
LINK = re.compile(rf"\[\[({_ANY}*?)\]\]")


def title_of(line):
    if line is None:
        return None
    found = TITLE.findall(line)
    return found[-1] if found else None


def links_of(line):
    if line is None:
        return []
    out = []
    for block in TEXT.findall(line):
        for target in LINK.findall(block):
            out.append(target.replace("[[", "").replace("]]", ""))
    return out


def out_degree(links):
    last = 0
    for i, x in enumerate(links or [], start=1):
        if x != "":
            last = i
    return last


def one_per_id(rows):
    """Rows (line_id, line) once per line_id."""
    seen = {}
    for line_id, line in rows:
        seen.setdefault(line_id, line)
    return list(seen.items())


def graph(rows):
    """(line_id, title, links) of every page line."""
    out = []
    for line_id, line in one_per_id(rows):
        t = title_of(line)
        if t:
            out.append((line_id, t, links_of(line)))
    return out


def n_pages(rows):
    return sum(1 for _, line in one_per_id(rows) if line)


def rank(rows, rounds=10, d=0.85):
    """Title -> rank after ``rounds`` rounds of the corpus rank rule."""
    g = graph(rows)
    n = n_pages(rows)
    state = [(t, 1.0 / n, links) for _, t, links in g]
    pages = {}
    for _, t, links in g:
        pages[t] = max(pages.get(t, links), links)
    for _ in range(rounds):
        incoming = {}
        for t, r, links in state:
            deg = out_degree(links)
            for x in links:
                if x != "":
                    incoming[x] = incoming.get(x, 0.0) + r / deg
        state = [(t, (1 - d) + d * incoming.get(t, 0.0), pages[t]) for t in pages]
    return {t: r for t, r, _ in state}


def step(state, d=0.85):
    """One round over stored (title, rank, links) rows (titles unique)."""
    incoming = {}
    for t, r, links in state:
        deg = out_degree(links)
        for x in links:
            if x != "":
                incoming[x] = incoming.get(x, 0.0) + r / deg
    return {t: (1 - d) + d * incoming.get(t, 0.0) for t, _, _ in state}


def title_edges(pages):
    """Distinct (a, b) with b a title in a's list; ``pages`` maps title -> list."""
    return {(a, b) for a, links in pages.items() for b in links if b in pages}


def weak_labels(pages):
    parent = {t: t for t in pages}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in title_edges(pages):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in pages:
        groups.setdefault(find(t), []).append(t)
    return {t: min(members) for members in groups.values() for t in members}


def strong_labels(pages):
    out = {t: set() for t in pages}
    for a, b in title_edges(pages):
        out[a].add(b)

    def reach(start):
        seen, todo = {start}, [start]
        while todo:
            for y in out[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    reaches = {t: reach(t) for t in pages}
    return {
        t: min(u for u in reaches[t] if t in reaches[u]) for t in pages
    }


def hops_from(pages, seeds, max_hops):
    """Least number of edges from any seed to each title, up to ``max_hops``."""
    out = {t: set() for t in pages}
    for a, b in title_edges(pages):
        out[a].add(b)
    dist = {s: 0 for s in seeds if s in pages}
    frontier = list(dist)
    for h in range(1, max_hops + 1):
        nxt = []
        for x in frontier:
            for y in out[x]:
                if y not in dist:
                    dist[y] = h
                    nxt.append(y)
        frontier = nxt
    return dist


def two_hop(pages):
    """(out_1, out_2) per title: other titles within one and within two edges."""
    out = {t: set() for t in pages}
    for a, b in title_edges(pages):
        out[a].add(b)
    res = {}
    for t in pages:
        one = out[t] - {t}
        two = set(out[t])
        for x in out[t]:
            two |= out[x]
        res[t] = (len(one), len(two - {t}))
    return res


def hits(pages, rounds):
    """Hub and authority per title after ``rounds`` normalised power steps."""
    edges = title_edges(pages)
    hub = {t: 1.0 for t in pages}
    auth = {}
    for _ in range(rounds):
        auth = {t: 0.0 for t in pages}
        for a, b in edges:
            auth[b] += hub[a]
        norm = sum(v * v for v in auth.values()) ** 0.5
        if norm > 0:
            auth = {t: v / norm for t, v in auth.items()}
        hub = {t: 0.0 for t in pages}
        for a, b in edges:
            hub[a] += auth[b]
        norm = sum(v * v for v in hub.values()) ** 0.5
        if norm > 0:
            hub = {t: v / norm for t, v in hub.items()}
    return hub, auth


def textbook(pages, rounds=10, d=0.85):
    """Rank that sums to one: teleport (1-d)/P, dangling rank spread evenly."""
    p = len(pages)
    counting = {t: [x for x in links if x in pages] for t, links in pages.items()}
    r = {t: 1.0 / p for t in pages}
    for _ in range(rounds):
        dangling = sum(r[t] for t in pages if not counting[t])
        inc = {t: 0.0 for t in pages}
        for t, targets in counting.items():
            for x in targets:
                inc[x] += r[t] / len(targets)
        r = {t: (1 - d) / p + d * (inc[t] + dangling / p) for t in pages}
    return r


def topic(pages, seeds, rounds=20, d=0.85):
    """Rank restarting at weighted seed titles; only entries above zero."""
    weights = {t: w for t, w in seeds.items() if t in pages}
    total = sum(weights.values())
    if not weights:
        return {}
    s = {t: w / total for t, w in weights.items()}
    r = dict(s)
    for _ in range(rounds):
        inc = {}
        for q, rq in r.items():
            links = pages[q]
            deg = out_degree(links)
            for x in links:
                if x != "" and x in pages:
                    inc[x] = inc.get(x, 0.0) + rq / deg
        keys = set(inc) | set(s)
        r = {t: (1 - d) * s.get(t, 0.0) + d * inc.get(t, 0.0) for t in keys}
    return {t: v for t, v in r.items() if v > 0}
