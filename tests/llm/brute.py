"""Plain versions of the corpus operators, for comparison on small tables."""

import re
from collections import defaultdict

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text, width=5):
    found = words(text)
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def components(n, links):
    """For each node, a number that all nodes it can reach share."""
    group = list(range(n))
    for a, b in links:
        one, other = group[a], group[b]
        if one != other:
            group = [one if g == other else g for g in group]
    return group


def smallest_ids(ids, links):
    group, lowest = components(len(ids), links), defaultdict(list)
    for own, g in zip(ids, group):
        if own is not None:
            lowest[g].append(own)
    return [min(lowest[g], default=None) for g in group]
