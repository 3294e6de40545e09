"""Plain Python statements of what the operators return."""

import re
from hashlib import sha256

import xxhash

BLANK = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text):
    words = re.findall(BLANK, lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable, for {id: fingerprint}."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return group


def without_repeats(texts, window):
    """(removed bytes, runs, what is left) for {id: text}."""
    first = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(data):
        for k in range(len(data[i]) - window + 1):
            first.setdefault(data[i][k:k + window], i)
    out = {}
    for i, body in data.items():
        gone = [any(first[body[k:k + window]] < i for k in range(max(0, at - window + 1), at + 1)
                    if k + window <= len(body)) for at in range(len(body))]
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (sum(gone), runs, bytes(b for b, g in zip(body, gone) if not g))
    return out


def contamination(text, items, window):
    """(words, hit words, items found)."""
    words = re.findall(ALNUM, lower(text))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(ALNUM, lower(body))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def merkle(groups):
    """(subroots, root, siblings from the leaf up, left to right) for lists of leaves."""
    def hashed(*parts):
        return sha256("".join(parts).encode()).hexdigest()

    def tree(level):
        paths, at = [[] for _ in level], list(range(len(level)))
        while len(level) > 1:
            for path, place in zip(paths, at):
                path.append(level[place ^ 1] if place ^ 1 < len(level) else "")
            level = [hashed(*level[i:i + 2]) for i in range(0, len(level), 2)]
            at = [place >> 1 for place in at]
        return level[0], paths

    trees = [tree(leaves) for leaves in groups]
    root, above = tree([subroot for subroot, _ in trees])
    return [subroot for subroot, _ in trees], root, [["".join(p + top) for p in paths] for (_, paths), top in zip(trees, above)]


def prefixes(conversations):
    """{(smallest member, depth): the node's other columns} for {id: [(role, text)]}."""
    members, below = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
            below.setdefault(tuple(turns[:depth]), set())
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                                              leaves[node], saved[node], sha256(ends.encode()).hexdigest())
    return out


def shingles(text):
    """Distinct three-word shingles, or the whole of a shorter text."""
    words = re.findall(BLANK, lower(text))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def alike(texts, percent):
    """Smallest id reachable, for {id: text}."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}
