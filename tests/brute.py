"""Plain-Python versions of the text rules and the scoring arithmetic,
written loop by loop, to check the Spark expressions against."""

from __future__ import annotations

import math
import re

# Python's own notion of white space (str.isspace) through \S
NS = r"\S"
SUFFIX = r"(?:\.com|\.edu|\.gov|\.org|\.net|\.us)"
LINK = re.compile(r"\[([^\n]*)\]\(" + NS + "+" + SUFFIX + NS + r"*\)")
BARE = re.compile(NS + "+" + SUFFIX + NS + "*")
STOPS = {".", "!", "?", ":", ";", ","}


def strip_links(text):
    if text is None:
        return None
    return BARE.sub("", LINK.sub(r"\1", text))


def normalize(text):
    if text is None:
        return None
    t = text.replace("\n", " ").replace("\t", " ")
    t = strip_links(t).lower()
    return "".join(ch for ch in t if " " <= ch <= "~")


def tokens(text):
    """Scan left to right: a word runs from a letter or digit to the last
    letter or digit of its space-free chunk; a stop mark is one token."""
    t = normalize(text)
    if not t:
        return []
    out = []
    i, n = 0, len(t)
    alnum = set("abcdefghijklmnopqrstuvwxyz0123456789")
    while i < n:
        ch = t[i]
        if ch in alnum:
            j = i
            while j < n and t[j] != " ":
                j += 1
            k = j - 1
            while t[k] not in alnum:
                k -= 1
            out.append(t[i:k + 1])
            i = k + 1
        elif ch in STOPS:
            out.append(ch)
            i += 1
        else:
            i += 1
    return out


def ngrams(toks, n):
    out = []
    for i in range(len(toks) - n + 1):
        window = toks[i:i + n]
        if not any(w in STOPS for w in window):
            out.append("_".join(window))
    return out


def terms(text):
    t = tokens(text)
    return ngrams(t, 1) + ngrams(t, 2) + ngrams(t, 3)


def margin(text, weights, intercept):
    """Intercept plus the weights of the distinct terms that have one."""
    return intercept + sum(weights[t] for t in set(terms(text)) if t in weights)


def probability(m):
    return 1.0 / (1.0 + math.exp(-m))


def auc(pairs):
    """Probability that a positive outscores a negative, ties half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
