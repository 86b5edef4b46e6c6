"""Plain, slow versions of the operators, against which the real ones are checked."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words(text):
    return WORD.findall(text or "")


def text_metrics(text):
    found = words(text)
    triples = list(zip(found, found[1:], found[2:]))
    uses = Counter(triples)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + step
                for i, triple in enumerate(triples)
                if uses[triple] > 1
                for step in range(3)
            }
        ),
    }


def shingles(text, width):
    found = words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return frozenset(
        tuple(found[i : i + width])
        for i in range(max(len(found) - width + 1, bool(found)))
    )


def links(sets, threshold):
    """All pairs of ids, lower first, whose sets are similar enough."""
    holders = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    overlapping = {
        pair
        for ids in set(map(tuple, holders.values()))
        for pair in combinations(ids, 2)
    }
    least = Fraction(str(threshold))
    return {
        (a, b)
        for a, b in overlapping
        if len(sets[a] & sets[b]) * (1 + least) >= least * (len(sets[a]) + len(sets[b]))
    }


def components(texts, width, threshold):
    """``(n_shingles, component_id)`` by id."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    lowest = {doc_id: doc_id for doc_id in sets}
    pairs = links(sets, threshold)
    while unequal := [(a, b) for a, b in pairs if lowest[a] != lowest[b]]:
        for a, b in unequal:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {doc_id: (len(sets[doc_id]), lowest[doc_id]) for doc_id in sets}


def mixing_targets(sizes, weights, cap):
    """Share out all words by weight, stopping each source at ``cap`` times its size."""
    settled = {}
    while open_sources := [source for source in sizes if source not in settled]:
        unit = Fraction(
            sum(sizes.values()) - sum(settled.values()),
            sum(weights[source] for source in open_sources),
        )
        over = {
            source: cap * sizes[source]
            for source in open_sources
            if unit * weights[source] > cap * sizes[source]
        }
        settled |= over or {source: unit * weights[source] for source in open_sources}
    return {source: float(target) for source, target in settled.items()}


def quantized(vector, scale):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def top_k(queries, vectors, k, score=math.sumprod, sign=-1):
    """``(query_id, rank, vec_id, score)`` for vectors of equal length, given by id."""
    rows = []
    for query_id, query in queries.items():
        scored = sorted(
            (sign * score(query, vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, sign * value)
            for rank, (value, i) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_ranks(name):
    return {
        base64.b64decode(a): int(b)
        for a, b in map(bytes.split, vocabulary(name).read_bytes().splitlines())
    }


def rank_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def library_encoder(name):
    tokenizer = Tokenizer.from_file(str(vocabulary(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def alignments(texts):
    """The groups ``(a ids, b ids)`` and the links ``(a id, b id)`` of texts by id, from the token at every byte."""
    encode_a = library_encoder("byte_bpe_50k.json")
    a_bytes = {
        rank: token for token, rank in load_ranks("byte_bpe_50k.tiktoken").items()
    }
    model = SentencePieceProcessor(model_file=str(vocabulary("piece_bpe_32k.model")))
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(model.id_to_piece, range(len(model)))
    ]

    def align(text):
        a, b = encode_a(f" {text}"), model.encode(text)
        spelled = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
        if any(b"".join(pieces) != f" {text}".encode() for pieces in spelled):
            return [], []
        at_each_byte = [
            [place for place, piece in enumerate(pieces) for _ in piece]
            for pieces in spelled
        ]
        groups, links, last = [], [], (-1, -1)
        for (i, j), _ in groupby(zip(*at_each_byte)):
            if i != last[0] and j != last[1]:
                groups.append(([], []))
            groups[-1][0].extend(a[last[0] + 1 : i + 1])
            groups[-1][1].extend(b[last[1] + 1 : j + 1])
            links.append((a[i], b[j]))
            last = i, j
        return groups, links

    return {doc_id: align(text or "") for doc_id, text in texts.items()}


def benchmark_hits(text, items, width):
    """A text's number of words, the places of those in a window of ``(item_id, text)`` items, and these items' ids."""

    def split(any_text):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), any_text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    own = split(text)
    starts = defaultdict(list)
    places = set()
    ids = set()
    for place, word in enumerate(own):
        starts[word].append(place)
    for item_id, item in items:
        item = split(item)
        for first in range(max(len(item) - width + 1, bool(item))):
            window = item[first : first + width]
            for start in starts.get(window[0], []):
                if own[start : start + len(window)] == window:
                    places.update(range(start, start + len(window)))
                    ids.add(item_id)
    return len(own), sorted(places), sorted(ids - {None})


def infill(doc_id, units):
    """``(n, form, prefix size, middle size, output)`` of a text that is given as its units."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    text = "".join(units)
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:first], units[first:second], units[second:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            first,
            second - first,
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        first,
        second - first,
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )
