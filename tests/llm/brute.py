"""Plain versions of the corpus operators, for small inputs."""

import hashlib
import re
import zlib
from collections import defaultdict


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_groups(rows, size=5, percent=75):
    """Id -> (number of shingles, smallest id reachable)."""
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = defaultdict(list)
    for i, found in sets.items():
        for s in found:
            holders[s].append(i)
    for i, found in sets.items():
        for j in {j for s in found for j in holders[s] if j > i}:
            both = len(found & sets[j])
            if 100 * both >= percent * (len(found) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def without_repeats(rows, size=13):
    """Id -> (words, removed, hash of the kept text)."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k:k + size]), i)
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def benchmark_hits(rows, items, size=10):
    """Id -> (words, hit words, item ids as sorted strings)."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[k:k + size])].add(str(item))
    out = {}
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (x := tuple(w[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[x]
        out[i] = (len(w), len(hit), sorted(found))
    return out


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def personal_spans(text):
    """(kind, start, end) by start, then kind in the order of the patterns."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            found.append((m.start(), k, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def spelling_forms(rows, slip_one_in=199, shortest=6, least=5, factor=5):
    """Word -> (form, root, n, near words, n of the form)."""
    counts = defaultdict(int)
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            check = zlib.crc32(f"{i}:{word}".encode())
            if check % slip_one_in == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {}
    for a, n in counts.items():
        around = [b for b in counts if near(a, b)]
        best = min(around, key=lambda b: (-counts[b], b), default=None)
        usual = best is not None and counts[best] >= factor * n
        found[a] = (best if usual else None, n, len(around), counts[best] if usual else None)

    def root(w):
        return root(found[w][0]) if found[w][0] else w

    return {w: (form, root(w), n, around, form_n) for w, (form, n, around, form_n) in found.items()}


def collocations(rows, least=30, top=2000, percent=80):
    """(lang, phrase) -> (rank, a, l, r, n, score) from (lang, text) pairs."""
    found = {}
    for lang in {lang for lang, _ in rows}:
        f, n = defaultdict(int), 0
        for text in (t for x, t in rows if x == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
                w = re.findall(r"[^\x20\x09]+", piece)
                n += len(w)
                for size in range(1, 5):
                    for k in range(len(w) - size + 1):
                        f[tuple(w[k:k + size])] += 1
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= percent * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found[lang or "und", phrase.decode()] = (rank, -a, left, right, n, -score)
    return found
